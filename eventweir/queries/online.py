"""Online store queries: backfill planning and execution, merges, lookups and consistency checks."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.functions.features import feature_columns
from eventweir.functions.times import MICROSECOND, interval, time_literal
from eventweir.operators.keyed import prefilter_by_keys
from eventweir.operators.windows import balanced_windows
from eventweir.plans import backfill, online_store
from eventweir.plans.scoring import ENTITY
from eventweir.queries.workspace import (
    EXPORT_TIME,
    populate_online_store,
    read,
    create_scratch_warehouse,
)
from eventweir.sources.warehouse import open_tables
from eventweir.tables import CURATED_FEATURES, SCORE_REQUESTS

log = logging.getLogger(__name__)

INITIAL_LOAD_TIME = datetime(2025, 3, 6)
WINDOW_SIZES = (backfill.DEFAULT_WINDOW_ROWS, 250)

_WINDOW_COLUMNS = ("window_no", "window_start", "window_end", "n_rows")


def online_backfill_job(
    spark: SparkSession,
    data_dir: str,
    *,
    ends: Sequence[datetime] = (INITIAL_LOAD_TIME, EXPORT_TIME),
    window_rows: int = backfill.DEFAULT_WINDOW_ROWS,
    windows_per_commit: int | None = None,
) -> DataFrame:
    """Populate an empty store with one incremental backfill per end time and return its contents."""
    warehouse = create_scratch_warehouse(spark, data_dir, CURATED_FEATURES)
    for end in ends:
        backfill.backfill(warehouse, end, window_rows, windows_per_commit)
    return online_store.as_columns(online_store.read_store(warehouse.snapshot()))


def materialize_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    resume_from: datetime = INITIAL_LOAD_TIME,
    end: datetime = EXPORT_TIME,
    window_sizes: Sequence[int] = WINDOW_SIZES,
) -> DataFrame:
    """Plan the time windows of a full and a resumed backfill for each target window size in rows."""
    readings = read(spark, data_dir, CURATED_FEATURES)
    source_span = backfill.source_span(readings)
    spans = [
        backfill.remaining_span(source_span, end, start)
        for start in (None, resume_from)
    ]
    windows = backfill.plan_windows(readings, spans, window_sizes).filter(
        "window_start < window_end"
    )
    return windows.selectExpr("chunk_rows", "plan = 1 AS resumed", *_WINDOW_COLUMNS)


def materialize_run_windows(
    spark: SparkSession, data_dir: str, *, window_sizes: Sequence[int] = WINDOW_SIZES
) -> DataFrame:
    """Split the readings inserted by each curation run into time windows balanced by row count."""
    event_times = read(spark, data_dir, CURATED_FEATURES).selectExpr(
        "source_run_id", "event_timestamp AS time"
    )
    end = F.max("time") + interval(MICROSECOND)
    spans = event_times.groupBy("source_run_id").agg(
        F.min("time").alias("start"), end.alias("end")
    )
    return balanced_windows(event_times, spans, ["source_run_id"], window_sizes)


def online_merge(
    spark: SparkSession, data_dir: str, *, first_fill: datetime = INITIAL_LOAD_TIME
) -> DataFrame:
    """Populate a store with rows loaded by `first_fill`, upsert the rest, and return each entity's merge outcome."""
    warehouse = create_scratch_warehouse(spark, data_dir, CURATED_FEATURES)
    readings = warehouse.read(CURATED_FEATURES)
    is_incremental = F.col("loaded_at") > time_literal(first_fill)
    populate_online_store(warehouse, readings.filter(~is_incremental))
    initial_store = online_store.read_store(warehouse.snapshot())
    log.info(
        "second merge: %s",
        populate_online_store(warehouse, readings.filter(is_incremental)).status,
    )

    outcome_sql = """CASE WHEN stored_id IS NULL THEN 'inserted' WHEN stored_id != event_id THEN 'replaced'
        WHEN offered THEN 'kept' ELSE 'untouched' END"""
    comparison = (
        online_store.read_store(warehouse.snapshot())
        .join(
            initial_store.selectExpr("entity_id", "event_id AS stored_id"),
            "entity_id",
            "left",
        )
        .join(
            readings.filter(is_incremental)
            .selectExpr("entity_id", "true AS offered")
            .distinct(),
            "entity_id",
            "left",
        )
    )
    return online_store.as_columns(
        comparison.withColumn("outcome", F.expr(outcome_sql)), "outcome"
    )


def online_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the current features for each entity request; `found` is true only if they are complete."""
    tables = open_tables(spark, data_dir)
    requests = (
        tables.read(SCORE_REQUESTS)
        .filter(F.col("source") == ENTITY)
        .select("request_id", "entity_id")
    )
    readings = prefilter_by_keys(tables.read(CURATED_FEATURES), requests, ["entity_id"])
    lookup_results = online_store.lookup(
        requests, online_store.current_features(readings)
    )
    found = F.col("feature_event_id").isNotNull().alias("found")
    return lookup_results.select(
        "request_id", "entity_id", found, "feature_timestamp", *feature_columns()
    )


def online_offline_consistency(
    spark: SparkSession, data_dir: str, *, filled_at: datetime = datetime(2025, 3, 10)
) -> DataFrame:
    """Populate a store with rows loaded by `filled_at` and return entities that differ from current offline data."""
    warehouse = create_scratch_warehouse(spark, data_dir, CURATED_FEATURES)
    readings = warehouse.read(CURATED_FEATURES)
    populate_online_store(
        warehouse, readings.filter(F.col("loaded_at") <= time_literal(filled_at))
    )
    return online_store.inconsistencies(
        online_store.read_store(warehouse.snapshot()), readings
    )
