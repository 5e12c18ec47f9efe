"""Queries on curation run history: run records, watermarks, outputs and lineage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.functions.times import EPOCH, seconds_between, time_literal
from eventweir.operators.keyed import union_by_name
from eventweir.operators.ranking import running_max, get_top_n_rows
from eventweir.plans.run_records import SUCCESS, fold_updates, upsert_records
from eventweir.plans.watermarks import advance_watermark, recorded_watermarks
from eventweir.queries.workspace import read, create_scratch_warehouse
from eventweir.sources.lake import DATED_KEY, GOLD_KEY, REPORT_KEY, run_key_column
from eventweir.sources.warehouse import Transaction, open_tables
from eventweir.tables import (
    CURATED_FEATURES,
    CURATED_TABLES,
    DATASETS,
    RUN_RECORDS,
    RUN_UPDATES,
    Dataset,
)


def run_records_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the run update log into a table with one current record per run, and return that table."""
    warehouse = create_scratch_warehouse(spark, data_dir, RUN_UPDATES)
    warehouse.transact(
        lambda transaction: upsert_records(transaction, transaction.read(RUN_UPDATES))
    )
    return warehouse.read(RUN_RECORDS)


def watermark_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's watermark after every commit, flagging stale commits, and persist the final watermarks."""
    warehouse = create_scratch_warehouse(spark, data_dir, RUN_UPDATES)
    updates = warehouse.read(RUN_UPDATES)

    def save_final_watermarks(transaction: Transaction) -> None:
        for dataset, watermark in recorded_watermarks(updates).items():
            advance_watermark(transaction, dataset, watermark)

    warehouse.transact(save_final_watermarks)
    proposed = [
        F.col(f"{dataset.name}_watermark_after").alias(dataset.name)
        for dataset in DATASETS
    ]
    commits = updates.filter(F.col("status") == SUCCESS).unpivot(
        ["write_id", "run_id"], proposed, "dataset", "proposed"
    )
    bucketed = commits.filter("proposed IS NOT NULL").withColumn(
        "slice", F.shiftright("write_id", 16)
    )
    history = running_max(
        bucketed, by=["dataset"], order=["write_id"], value="proposed", into="highest"
    )
    return history.withColumn(
        "watermark", F.greatest("highest", time_literal(EPOCH))
    ).selectExpr(
        "dataset",
        "write_id",
        "run_id",
        "proposed",
        "watermark",
        "proposed < watermark AS stale",
    )


def recent_runs(spark: SparkSession, data_dir: str, *, count: int = 20) -> DataFrame:
    """Return the most recently started runs with their status, row counts and duration."""
    records = fold_updates(read(spark, data_dir, RUN_UPDATES)).select(
        "run_id",
        "status",
        "started_at",
        "extracted_features",
        "curated_features_upserted",
        "training_records_new",
        seconds_between(F.col("started_at"), F.col("finished_at")).alias(
            "duration_seconds"
        ),
    )
    return get_top_n_rows(records, ["started_at", "run_id"], count, into="recency")


def lake_object_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data lake object keys of each successful run's datasets, gold output and validation report."""
    run_key = run_key_column("run_id")
    partition_date = F.expr("string(date(features_watermark_after))")

    def build_dataset_key(dataset: Dataset) -> Column:
        key = F.format_string(DATED_KEY, F.lit(dataset.name), partition_date, run_key)
        return F.when(partition_date.isNotNull(), key).alias(f"{dataset.name}_key")

    return fold_updates(
        read(spark, data_dir, RUN_UPDATES).filter(F.col("status") == SUCCESS)
    ).select(
        "run_id",
        *map(build_dataset_key, DATASETS),
        F.when(
            F.col("training_records_new") > 0, F.format_string(GOLD_KEY, run_key)
        ).alias("gold_key"),
        F.format_string(REPORT_KEY, run_key).alias("report_key"),
    )


def run_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts, event time range and latest status of each run that inserted curated rows."""
    tables = open_tables(spark, data_dir)
    readings, labels = map(tables.read, CURATED_TABLES)
    inserted_rows = union_by_name(
        [
            readings.select("source_run_id", "entity_id", "event_timestamp"),
            labels.selectExpr("source_run_id", "true AS is_label"),
        ]
    )
    run_stats = inserted_rows.groupBy("source_run_id").agg(
        F.expr("count(*) - count(is_label) AS feature_rows"),
        F.count("is_label").alias("label_rows"),
        F.count_distinct("entity_id").alias("entities"),
        F.min("event_timestamp").alias("min_event_timestamp"),
        F.max("event_timestamp").alias("max_event_timestamp"),
    )
    statuses = fold_updates(tables.read(RUN_UPDATES)).selectExpr(
        "run_id AS source_run_id", "status"
    )
    source_range = readings.selectExpr(
        "struct(min(event_timestamp) AS source_min, max(event_timestamp) AS source_max)"
    )
    return (
        run_stats.join(statuses, "source_run_id", "left")
        .withColumn("source", source_range.scalar())
        .select(*statuses.columns, *run_stats.columns[1:], "source.*")
    )


def recent_entity_probe(
    spark: SparkSession, data_dir: str, *, newest: int = 5, offset: int = 500
) -> DataFrame:
    """Select entities for a serving smoke test: the `newest` most recently loaded rows, plus the row at `offset`."""
    readings = read(spark, data_dir, CURATED_FEATURES).select(
        "event_id", "entity_id", "loaded_at"
    )
    latest_readings = get_top_n_rows(
        readings, ["loaded_at", "event_id"], max(newest, offset + 1), into="recency"
    )
    return latest_readings.filter(
        (F.col("recency") <= newest) | (F.col("recency") == offset + 1)
    )
