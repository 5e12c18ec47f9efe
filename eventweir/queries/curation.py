"""Queries that run the curation job and its individual steps, from bronze to gold."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.functions.features import FEATURE_NAMES
from eventweir.functions.times import time_literal
from eventweir.operators import rules
from eventweir.operators.events import select_events, flatten, with_vector
from eventweir.operators.keyed import union_by_name
from eventweir.plans import curation
from eventweir.plans.silver_rebuild import rebuild_silver
from eventweir.plans.training_records import build_gold
from eventweir.plans.watermarks import read_watermarks
from eventweir.queries.workspace import (
    EXPORT_TIME,
    MANUAL_RUN,
    union_datasets,
    resolve_output_dir,
    create_scratch_warehouse,
)
from eventweir.session import cached, create_local_df, map_concurrently
from eventweir.sources.lake import BRONZE, Lake
from eventweir.sources.warehouse import Transaction, open_tables
from eventweir.tables import (
    CURATED_TABLES,
    DATASETS,
    LABELS,
    LANDING_TABLES,
    TRAINING_RECORDS,
    Dataset,
)

log = logging.getLogger(__name__)

DAILY_BOUNDS = (datetime(2025, 3, 12), datetime(2025, 3, 13), datetime(2025, 3, 14))

_EVENT_COLUMNS = ("event_id", "entity_id", "event_time", "schema_version")


def batch_curation_job(
    spark: SparkSession,
    data_dir: str,
    *,
    bounds: Sequence[datetime] = DAILY_BOUNDS,
    now: datetime = EXPORT_TIME,
) -> DataFrame:
    """Run the curation job once per upper bound, starting from initial watermarks, and return each run's summary."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, *LANDING_TABLES, *CURATED_TABLES
    )
    run_records = [
        curation.curate(warehouse, curation.scheduled_run_id(bound), bound, now=now)
        for bound in bounds
    ]
    return create_local_df(
        spark,
        (
            {
                **record,
                "upper_bound": bound,
                "watermark_before": record["features_watermark_before"],
                "watermark_after": record["features_watermark_after"],
                "inserted_features": record["curated_features_upserted"],
                "inserted_labels": record["curated_labels_upserted"],
            }
            for bound, record in zip(bounds, run_records)
        ),
        """upper_bound timestamp_ntz, status string, watermark_before timestamp_ntz, watermark_after timestamp_ntz,
        extracted_features bigint, extracted_labels bigint, invalid_features bigint, invalid_labels bigint,
        inserted_features bigint, inserted_labels bigint, training_records_new bigint, materialized_entities bigint""",
    )


def bronze_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    upper_bound: datetime = DAILY_BOUNDS[-1],
    output_dir: str | None = None,
) -> DataFrame:
    """Write rows ingested since the watermarks to bronze twice to demonstrate idempotency, then read them back."""
    tables = open_tables(spark, data_dir)
    lake = Lake(spark, resolve_output_dir(spark, output_dir))
    watermarks = read_watermarks(tables)
    run_id = curation.scheduled_run_id(upper_bound)

    def extract_twice(dataset: Dataset) -> DataFrame:
        extracted_df = flatten(
            curation.extract(tables, dataset, watermarks[dataset], upper_bound)
        )
        for _ in range(2):
            lake.write_run(BRONZE, dataset, upper_bound.date(), run_id, extracted_df)
        return lake.read(BRONZE, dataset, extracted_df.schema)

    bronze_df = union_datasets(spark, extract_twice)
    return bronze_df.selectExpr(
        "dataset", "dt", "run_key", *_EVENT_COLUMNS, "target", *FEATURE_NAMES
    )


def silver_rebuild(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Sequence[date] | None = None,
    now: datetime = EXPORT_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild the silver layer from valid landing rows, for all days or only `days`, and read it back."""
    tables = open_tables(spark, data_dir)
    lake = Lake(spark, resolve_output_dir(spark, output_dir))
    silver_df = union_datasets(
        spark, lambda dataset: rebuild_silver(tables, lake, dataset, now, days)
    )
    return silver_df.selectExpr(
        "dataset", "dt", *_EVENT_COLUMNS, "target", *FEATURE_NAMES
    )


def curated_insert_if_absent(
    spark: SparkSession,
    data_dir: str,
    *,
    run_id: str = MANUAL_RUN,
    now: datetime = EXPORT_TIME,
) -> DataFrame:
    """Run an insert-only merge of all valid landing rows into the curated tables, and return both tables."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, *LANDING_TABLES, *CURATED_TABLES
    )

    def merge_datasets(transaction: Transaction) -> list[str]:
        def insert_valid_rows(dataset: Dataset) -> str:
            landing_df = select_events(
                transaction.snapshot.read(dataset.landing), dataset
            )
            with cached(
                rules.valid_rows(rules.apply_rules(landing_df, dataset, now))
            ) as valid_df:
                valid_count = valid_df.count()
                inserted_count = curation.insert_curated(
                    transaction, dataset, valid_df, run_id
                ).count
            return f"{dataset.name}: {inserted_count} inserted, {valid_count - inserted_count} skipped"

        return map_concurrently(spark, insert_valid_rows, DATASETS)

    log.info("; ".join(warehouse.transact(merge_datasets)))
    tables = warehouse.snapshot()
    curated_df = union_datasets(
        spark,
        lambda dataset: select_events(
            tables.read(dataset.curated), dataset, "source_run_id"
        ),
    )
    return flatten(
        curated_df.select(
            "dataset", *_EVENT_COLUMNS, "source_run_id", "target", "vector"
        )
    )


def gold_training_records(
    spark: SparkSession, data_dir: str, *, run_id: str = MANUAL_RUN
) -> DataFrame:
    """Join each entity's earliest feature row to its earliest label, and read the records back from gold."""
    features_df, labels_df = map(open_tables(spark, data_dir).read, CURATED_TABLES)
    gold_df = build_gold(
        create_scratch_warehouse(spark, data_dir), features_df, labels_df, run_id
    ).rows
    record_columns = (
        "entity_id",
        "feature_event_id",
        "label_event_id",
        "event_timestamp",
        "schema_version",
        "target",
    )
    return flatten(with_vector(gold_df).select(*record_columns, "vector"))


def late_label_pickup(
    spark: SparkSession, data_dir: str, *, first_run: datetime = datetime(2025, 3, 6)
) -> DataFrame:
    """Build training records in two insert-only runs: rows loaded by `first_run`, then the remaining rows."""
    warehouse = create_scratch_warehouse(spark, data_dir, *CURATED_TABLES)
    features_df, labels_df = map(warehouse.snapshot().read, CURATED_TABLES)
    in_first_run = F.col("loaded_at") <= time_literal(first_run)
    for run_id, run_filter in (("first", in_first_run), ("second", ~in_first_run)):
        build_gold(
            warehouse,
            features_df.filter(run_filter),
            labels_df.filter(run_filter),
            run_id,
        )
    return warehouse.read(TRAINING_RECORDS).selectExpr(
        "entity_id",
        "IF(source_run_id = 'first', 1, 2) AS run_no",
        "feature_event_id",
        "label_event_id",
        "target",
        "label_was_late",
    )


def unmatched_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entities that lack either features or a label, with the missing side and their earliest load time."""
    tables = open_tables(spark, data_dir)
    return (
        union_by_name(
            tables.read(dataset.curated).select(
                "entity_id", "loaded_at", F.lit(dataset is LABELS).alias("is_label")
            )
            for dataset in DATASETS
        )
        .groupBy("entity_id")
        .agg(
            F.expr("count_if(is_label) AS labels"),
            F.expr("count(*) AS n_rows"),
            F.min("loaded_at").alias("waiting_since"),
        )
        .filter("labels IN (0, n_rows)")
        .selectExpr(
            "entity_id",
            "IF(labels = 0, 'label', 'features') AS waiting_for",
            "n_rows",
            "waiting_since",
        )
    )
