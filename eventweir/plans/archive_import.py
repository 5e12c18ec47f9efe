"""Import source archives into a typed table of labelled readings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.functions.features import FEATURE_NAMES, feature_columns
from eventweir.operators.ranking import running_total
from eventweir.operators.skew import (
    lookup_join,
    compute_range_slices,
    repartition_small_scan,
)
from eventweir.session import cached, map_concurrently, get_shuffle_partitions
from eventweir.sources.archives import parse_archive_lines, read_archive_lines
from eventweir.sources.warehouse import Transaction, Warehouse, Written, read_segments
from eventweir.tables import Table

ARCHIVE_READINGS = Table(
    "archive_readings",
    ", ".join(
        [
            "file_name string, target bigint",
            *(f"{name} double" for name in FEATURE_NAMES),
        ]
    ),
)
ARCHIVE_QUARANTINE = Table("archive_quarantine", "file_name string, line_text string")
TRIAL_READINGS = Table("archive_trial_readings", ARCHIVE_READINGS.ddl)
TRIAL_QUARANTINE = Table("archive_trial_quarantine", ARCHIVE_QUARANTINE.ddl)


@dataclass(frozen=True)
class ImportResult:
    readings: Written
    bad_lines: Written


def import_archives(
    warehouse: Warehouse, archive_dir: str, max_rows: int | None = None
) -> ImportResult:
    """Import the archives in `archive_dir`, quarantining invalid lines and replacing earlier imports by file name.

    Setting `max_rows` runs a trial import, which stops after that many valid lines, ordered by file name and line.
    Trials use separate tables and overwrite only the previous trial.
    """
    spark = warehouse.spark
    lines_df = read_archive_lines(spark, archive_dir)
    if max_rows is None:
        lines_df = lines_df.drop("position")
    # Gzip is not splittable, so one task decompresses each file, but parsing can still be parallelized.
    has_gzip = any(path.endswith(".gz") for path in lines_df.inputFiles())

    with cached(
        parse_archive_lines(
            lines_df.repartition(get_shuffle_partitions(spark))
            if has_gzip
            else repartition_small_scan(lines_df)
        )
    ) as parsed_df:
        selected_df = (
            parsed_df
            if max_rows is None
            else _limit_by_valid_lines(parsed_df, max_rows)
        )
        output_dfs = selected_df.filter("good").select(
            "file_name", "target", *feature_columns()
        ), selected_df.filter("NOT good")

        def write_outputs(transaction: Transaction) -> list[Written]:
            if max_rows is not None:
                return list(
                    map(
                        transaction.replace,
                        (TRIAL_READINGS, TRIAL_QUARANTINE),
                        output_dfs,
                    )
                )
            file_names_df = parsed_df.select("file_name").distinct()
            table_outputs = zip((ARCHIVE_READINGS, ARCHIVE_QUARANTINE), output_dfs)
            return map_concurrently(
                spark,
                lambda output: _replace_rows_by_file_name(
                    transaction, *output, file_names_df
                ),
                table_outputs,
            )

        return ImportResult(*warehouse.transact(write_outputs))


def _limit_by_valid_lines(parsed_df: DataFrame, max_valid_lines: int) -> DataFrame:
    sliced_df = compute_range_slices(parsed_df, ["position"]).assign(parsed_df)
    cumulative_df = running_total(
        sliced_df, by=[], order=["position"], weight=F.col("good").cast("long")
    )
    return cumulative_df.filter(f"running - int(good) < {max_valid_lines}")


def _replace_rows_by_file_name(
    transaction: Transaction, table: Table, df: DataFrame, file_names_df: DataFrame
) -> Written:
    """Replace the rows matching `file_names_df` with `df`. Only segments containing matching rows are rewritten."""
    existing_df = transaction.read(table)
    if transaction.segments(table):
        locations_df = existing_df.selectExpr(
            "file_name", "element_at(split(_metadata.file_path, '/'), -2) AS folder"
        ).distinct()
        stale_dirs = {
            row.folder
            for row in locations_df.join(file_names_df, "file_name")
            .select("folder")
            .distinct()
            .collect()
        }
        stale_segments = [
            segment
            for segment in transaction.segments(table)
            if segment.path.rpartition("/")[2] in stale_dirs
        ]
        transaction.retire(table, stale_segments)
        retained_df = lookup_join(
            read_segments(transaction.spark, table, stale_segments),
            file_names_df,
            ["file_name"],
            "left_anti",
        )
        transaction.append(table, retained_df)
    return transaction.append(table, df)
