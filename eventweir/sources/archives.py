"""Read source archives: headerless CSV files with the target column followed by the feature columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.functions.expressions import computed_once
from eventweir.functions.features import FEATURE_NAMES
from eventweir.functions.json_values import DECIMAL_NUMBER

# The leading fields of a line, by position. Any further fields are ignored.
ARCHIVE_FIELDS = ("target", *FEATURE_NAMES)

_NUMERIC_FIELD_PATTERN = rf' *+(?:{DECIMAL_NUMBER}|" *+{DECIMAL_NUMBER} *+") *+'
_LEADING_NUMBERS_PATTERN = rf"^{_NUMERIC_FIELD_PATTERN}(?:,{_NUMERIC_FIELD_PATTERN}){{{len(ARCHIVE_FIELDS) - 1}}}(?=,|\z)"


def read_archive_lines(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return `file_name`, `line_text` and a sortable `position` for each line of the text and gzip files in a directory.

    Gzip files are not splittable, so each is read by a single task. Larger archives can be stored as part files in
    a `file_name=<archive name>` partition directory; all archives in `archive_dir` must then use that layout.
    """
    lines = spark.read.text(archive_dir)
    is_partitioned = "file_name" in lines.columns
    file_name_sql = (
        "string(file_name)"
        if is_partitioned
        else "url_decode(replace(_metadata.file_name, '+', '%2B'))"
    )
    position_sql = "struct(_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id() AS line)"
    return lines.selectExpr(
        f"{file_name_sql} AS file_name",
        "value AS line_text",
        f"{position_sql} AS position",
    )


def parse_archive_lines(lines: DataFrame) -> DataFrame:
    """Add `target`, `vector` and a `good` flag that is true if all leading fields are finite decimal numbers.

    Lines are parsed with a regex because the CSV reader would accept `NaN`, `1.5f` and hexadecimal as numbers,
    and would treat commas after an unmatched quote as part of the field.
    """
    leading_fields = F.regexp_extract("line_text", _LEADING_NUMBERS_PATTERN, 0)
    numbers = F.split(F.replace(leading_fields, F.lit('"')), ",").try_cast(
        "array<double>"
    )
    # Truncate plain decimals as strings to avoid the precision loss of casting through double.
    first_field_sql = """btrim(substring_index(line_text, ',', 1), ' "')"""
    target_sql = f"""coalesce(try_cast(regexp_replace({first_field_sql}, '[.][0-9]*$', '') AS bigint),
        IF(abs(_numbers[0]) < pow(2, 63), bigint(_numbers[0]), NULL))"""
    finite_sql = "array_min(_numbers) > double('-Infinity') AND array_max(_numbers) < double('Infinity')"
    parsed_df = lines.withColumn("_numbers", numbers).withColumn(
        "target", F.expr(target_sql)
    )
    return parsed_df.select(
        *lines.columns,
        computed_once(
            "target",
            F.slice("_numbers", 2, len(FEATURE_NAMES)).alias("vector"),
            F.expr(
                f"size(_numbers) = {len(ARCHIVE_FIELDS)} AND {finite_sql} AND target IS NOT NULL"
            ).alias("good"),
        ),
    )
