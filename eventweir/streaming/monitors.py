"""Streaming dashboard metrics. Late-arriving rows are always included."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.functions.histograms import (
    LATENCY_BOUNDS_MS,
    bucket_quantile,
    cumulative_counts,
)
from eventweir.functions.times import from_micros, to_instant
from eventweir.plans import scoring
from eventweir.sources.warehouse import Snapshot, Transaction, Warehouse
from eventweir.streaming.ingest import INGEST_LEDGER
from eventweir.streaming.runner import StreamJob, commit_each_batch
from eventweir.tables import Table

# Partial per-minute counts, appended by each micro-batch.
REQUEST_COUNTS = Table(
    "request_counts",
    "window_start timestamp_ntz, source string, outcome string, count bigint",
)
# The full histogram for each window, appended again on every update.
LATENCY_WINDOWS = Table(
    "latency_windows", "window_start timestamp_ntz, counts array<bigint>"
)
_STATE_PARTITIONS = 8


def ingest_rates(snapshot: Snapshot) -> DataFrame:
    """Compute message rates from the ingest ledger by minute of broker time, topic and outcome."""
    counts = _count_per_minute(
        snapshot.read(INGEST_LEDGER), "broker_timestamp", ["topic", "outcome"]
    )
    return counts.selectExpr(
        "window_start",
        "topic",
        "outcome",
        "count AS messages",
        "count / 60 AS per_second",
    )


def request_rates_job(
    warehouse: Warehouse, requests: DataFrame, *, name: str = "request_rates"
) -> StreamJob:
    """Count requests per minute by source and outcome: servable, missing online features or invalid."""

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        enriched_df = scoring.find_features(
            batch_df, transaction.snapshot, scoring.SOURCES
        )
        transaction.append(
            REQUEST_COUNTS,
            _count_per_minute(enriched_df, "received_at", ["source", "outcome"]),
        )

    return StreamJob(
        warehouse,
        name,
        requests,
        commit_each_batch(warehouse, process_batch, [REQUEST_COUNTS]),
    )


def request_rates(snapshot: Snapshot) -> DataFrame:
    grouped_counts = snapshot.read(REQUEST_COUNTS).groupBy(
        "window_start", "source", "outcome"
    )
    return grouped_counts.agg(
        F.expr("sum(count) AS requests"), F.expr("sum(count) / 60 AS per_second")
    )


def latency_job(
    warehouse: Warehouse, predictions: DataFrame, *, name: str = "latency"
) -> StreamJob:
    """Maintain latency histograms over five-minute windows that slide every minute.

    State grows by only ten numbers per minute regardless of traffic, so windows are never evicted.
    """
    latencies = predictions.select(
        to_instant(F.col("created_at")).alias("served"), "latency_ms"
    )
    histograms = (
        latencies.groupBy(F.window("served", "5 minutes", "1 minute"))
        .agg(cumulative_counts("latency_ms", LATENCY_BOUNDS_MS).alias("counts"))
        .select(
            from_micros(F.unix_micros("window.start")).alias("window_start"), "counts"
        )
    )
    batch_handler = commit_each_batch(
        warehouse,
        lambda transaction, batch_df: transaction.append(LATENCY_WINDOWS, batch_df),
        [LATENCY_WINDOWS],
    )
    return StreamJob(
        warehouse,
        name,
        histograms,
        batch_handler,
        output_mode="update",
        state_partitions=_STATE_PARTITIONS,
    )


def latency_quantiles(snapshot: Snapshot) -> DataFrame:
    """Estimate the p50 and p95 latency of each window from its histogram."""
    # Counts never decrease, so the maximum histogram for a window is also its latest.
    latest_histograms = (
        snapshot.read(LATENCY_WINDOWS)
        .groupBy("window_start")
        .agg(F.max("counts").alias("counts"))
    )
    return latest_histograms.select(
        "window_start",
        F.element_at("counts", -1).alias("predictions"),
        bucket_quantile("counts", LATENCY_BOUNDS_MS, 0.5).alias("p50_ms"),
        bucket_quantile("counts", LATENCY_BOUNDS_MS, 0.95).alias("p95_ms"),
    )


def _count_per_minute(
    df: DataFrame, time_col: str, group_by: Sequence[str]
) -> DataFrame:
    counts = df.groupBy(F.window(time_col, "1 minute"), *group_by).count()
    return counts.select(
        F.col("window.start").alias("window_start"), *group_by, "count"
    )
