"""Data quality queries for landing tables: quarantine, reports, quality gates and reconciliation."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.functions.expressions import safe_divide
from eventweir.functions.features import FEATURE_NAMES, feature_vector
from eventweir.functions.times import EPOCH, window_end
from eventweir.operators import rules
from eventweir.operators.events import select_events, with_vector
from eventweir.operators.keyed import union_by_name
from eventweir.operators.skew import lookup_join
from eventweir.plans.catch_up import Schedule, evaluate_backlog_gates
from eventweir.plans.run_records import FAILED, SUCCESS
from eventweir.queries.workspace import (
    EXPORT_TIME,
    MANUAL_RUN,
    union_datasets,
    resolve_output_dir,
)
from eventweir.session import create_local_df, map_concurrently
from eventweir.sources.lake import Lake
from eventweir.sources.warehouse import open_tables
from eventweir.tables import DATASETS, FEATURES, LABELS, Dataset

HOURLY_CATCH_UP = Schedule(
    EPOCH, first_bound=datetime(2025, 3, 11, 1), step=timedelta(hours=1), runs=72
)


def quarantine_features(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = EXPORT_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Write landed readings partitioned by validity and return the invalid rows with all their rule violations."""
    return _quarantine_invalid_rows(spark, data_dir, FEATURES, now, output_dir).select(
        "event_id",
        "entity_id",
        "event_timestamp",
        "kafka_partition",
        "kafka_offset",
        "failures",
    )


def quarantine_labels(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = EXPORT_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Write landed labels partitioned by validity and return the invalid rows with all their rule violations."""
    return _quarantine_invalid_rows(spark, data_dir, LABELS, now, output_dir).select(
        "event_id",
        "entity_id",
        "target",
        "label_timestamp",
        "kafka_partition",
        "kafka_offset",
        "failures",
    )


def validation_report(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = EXPORT_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Return failure counts per rule and landing table, and write them as a single JSON report."""
    tables = open_tables(spark, data_dir)

    def build_report(dataset: Dataset) -> rules.ValidationReport:
        return rules.summarize(
            rules.apply_rules(
                select_events(tables.read(dataset.landing), dataset), dataset, now
            )
        )

    reports = dict(
        zip(
            (dataset.name for dataset in DATASETS),
            map_concurrently(spark, build_report, DATASETS),
        )
    )
    json_reports = {name: report.as_json() for name, report in reports.items()}
    Lake(spark, resolve_output_dir(spark, output_dir)).write_report(
        MANUAL_RUN, json_reports
    )
    return create_local_df(
        spark,
        (
            {
                **json_reports[name],
                "dataset": name,
                "column_name": column,
                "check_name": check,
                "failure_count": count,
                "invalid_fraction": report.invalid_fraction,
            }
            for name, report in reports.items()
            for (column, check), count in report.failures.items()
        ),
        """dataset string, column_name string, check_name string, failure_count bigint, total_rows bigint,
        valid_rows bigint, invalid_rows bigint, invalid_fraction double""",
    )


def quality_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    window: timedelta = timedelta(minutes=5),
    now: datetime = EXPORT_TIME,
) -> DataFrame:
    """Evaluate the quality gate independently for each ingestion window to help locate incidents."""
    tables = open_tables(spark, data_dir)

    def flag_invalid_rows(dataset: Dataset) -> DataFrame:
        landed = tables.read(dataset.landing).withColumn(
            "window_end", window_end(F.col("ingested_at"), window)
        )
        validated = rules.apply_rules(
            select_events(landed, dataset, "window_end"), dataset, now, ["window_end"]
        )
        return validated.select("window_end", rules.is_invalid().alias("invalid"))

    counts = (
        union_datasets(spark, flag_invalid_rows)
        .groupBy("window_end")
        .agg(
            F.expr(f"count_if(dataset = '{FEATURES.name}') AS feature_rows"),
            F.expr(
                f"count_if(dataset = '{FEATURES.name}' AND invalid) AS invalid_features"
            ),
            F.expr(f"count_if(dataset = '{LABELS.name}') AS label_rows"),
            F.expr(
                f"count_if(dataset = '{LABELS.name}' AND invalid) AS invalid_labels"
            ),
        )
    )
    fractions = {
        "feature_fraction": safe_divide("invalid_features", "feature_rows"),
        "label_fraction": safe_divide("invalid_labels", "label_rows"),
    }
    return counts.withColumns(fractions).withColumn(
        "passed", F.greatest(*fractions) <= rules.MAX_INVALID_FRACTION
    )


def gated_catch_up(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: Schedule = HOURLY_CATCH_UP,
    now: datetime = EXPORT_TIME,
) -> DataFrame:
    """Simulate backlog catch-up runs. A failed run leaves the watermark unchanged, widening the next run's window."""
    return create_local_df(
        spark,
        (
            {
                "upper_bound": run.upper_bound,
                "status": SUCCESS if run.passed else FAILED,
                "watermark_before": run.watermark_before,
                "watermark_after": (
                    run.upper_bound if run.passed else run.watermark_before
                ),
                "feature_rows": run.batches[FEATURES].total_rows,
                "invalid_features": run.batches[FEATURES].invalid_rows,
                "label_rows": run.batches[LABELS].total_rows,
                "invalid_labels": run.batches[LABELS].invalid_rows,
            }
            for run in evaluate_backlog_gates(
                open_tables(spark, data_dir), schedule, now
            )
        ),
        """upper_bound timestamp_ntz, status string, watermark_before timestamp_ntz, watermark_after timestamp_ntz,
        feature_rows bigint, invalid_features bigint, label_rows bigint, invalid_labels bigint""",
    )


def landing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed rows per ingest date that match, differ from or are missing from the curated tables."""
    tables = open_tables(spark, data_dir)

    def reconcile(dataset: Dataset) -> DataFrame:
        values = feature_vector("features") if dataset is FEATURES else F.col("target")
        content = F.struct("entity_id", dataset.time_column, values.alias("values"))
        ingest_date = F.col("ingested_at").cast("date").alias("ingest_date")
        landed = tables.read(dataset.landing).select(
            "event_id", ingest_date, content.alias("landed")
        )
        curated = tables.read(dataset.curated).select(
            "event_id", content.alias("curated")
        )
        return (
            lookup_join(landed, curated, ["event_id"])
            .selectExpr(
                "ingest_date", "event_id IS NULL AS no_id", "landed = curated AS same"
            )
            .groupBy("ingest_date")
            .agg(
                F.expr("count(*) AS landed_rows"),
                F.expr("count_if(no_id) AS no_id"),
                F.expr("count_if(NOT no_id AND same IS NULL) AS not_curated"),
                F.expr("count_if(same) AS same_content"),
                F.expr("count_if(NOT same) AS other_content"),
            )
        )

    return union_datasets(spark, reconcile)


def feature_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count absent, null and NaN values per feature in the landing and curated tables."""
    tables = open_tables(spark, data_dir)
    stats_exprs = (
        f"""struct('{name}' AS feature, count(*) AS n_rows,
            count_if(vector[{index}] IS NULL AND NOT map_contains_key(features, '{name}')) AS absent_rows,
            count(vector[{index}]) AS with_value, count_if(isnan(vector[{index}])) AS nan_rows)"""
        for index, name in enumerate(FEATURE_NAMES)
    )
    profile = F.expr(f"array({', '.join(stats_exprs)}) AS profile")
    profiles = union_by_name(
        with_vector(tables.read(table)).agg(
            F.lit(table.name).alias("table_name"), profile
        )
        for table in (FEATURES.landing, FEATURES.curated)
    )
    return profiles.select("table_name", F.inline("profile")).select(
        "table_name",
        "feature",
        "n_rows",
        "absent_rows",
        F.expr("n_rows - with_value - absent_rows AS null_rows"),
        "nan_rows",
        safe_divide(F.expr("n_rows - with_value + nan_rows"), "n_rows").alias(
            "missing_fraction"
        ),
    )


def _quarantine_invalid_rows(
    spark: SparkSession,
    data_dir: str,
    dataset: Dataset,
    now: datetime,
    output_dir: str | None,
) -> DataFrame:
    """Write a landing table to `verdict=valid` and `verdict=quarantined` partitions; return the quarantined rows."""
    tables = open_tables(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    tables.verify(dataset.landing)
    validated = rules.apply_rules(
        with_vector(tables.read(dataset.landing)), dataset, now
    ).drop("vector")
    classified = validated.withColumn(
        "verdict", F.when(rules.is_invalid(), "quarantined").otherwise("valid")
    )
    classified.write.partitionBy("verdict").parquet(output_path)
    return (
        spark.read.schema(classified.schema)
        .parquet(output_path)
        .filter("verdict = 'quarantined'")
    )
