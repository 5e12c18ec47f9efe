"""Shared query helpers: the export timestamp and scratch warehouses for running jobs."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.feature_view import READINGS
from eventweir.operators.keyed import union_by_name
from eventweir.plans import online_store
from eventweir.session import map_concurrently
from eventweir.sources.files import new_scratch_dir
from eventweir.sources.topics import ARRIVAL_ORDER, TableReplay, replay
from eventweir.sources.warehouse import Warehouse, open_tables
from eventweir.tables import DATASETS, TOPIC_MESSAGES, Dataset, Table

log = logging.getLogger(__name__)

EXPORT_TIME = datetime(2025, 3, 15)
MANUAL_RUN = "manual__2025-03-15"


def read(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read one table from `data_dir`. Use `open_tables` to read several tables from a consistent snapshot."""
    return open_tables(spark, data_dir).read(table)


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Warehouse:
    """Create a warehouse in the shared scratch directory, seeded with `tables` from `data_dir`."""
    return Warehouse(spark, new_scratch_dir(spark, "warehouse")).adopt(
        open_tables(spark, data_dir), tables
    )


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if set, otherwise a new scratch directory."""
    resolved_dir = str(output_dir or new_scratch_dir(spark, "output"))
    log.info("writing to %s", resolved_dir)
    return resolved_dir


def replay_messages(
    spark: SparkSession, data_dir: str, batch_rows: int | None = None
) -> TableReplay:
    """Replay the message table as a stream in broker arrival order."""
    return replay(
        read(spark, data_dir, TOPIC_MESSAGES), ARRIVAL_ORDER, batch_rows=batch_rows
    )


def populate_online_store(
    warehouse: Warehouse, readings: DataFrame
) -> online_store.MergeResult:
    return warehouse.transact(
        lambda transaction: online_store.merge(transaction, READINGS.rows(readings))
    )


def union_datasets(
    spark: SparkSession, build_df: Callable[[Dataset], DataFrame]
) -> DataFrame:
    """Build one DataFrame per dataset concurrently and union them with common `dataset` and `event_time` columns."""

    def build_tagged_df(dataset: Dataset) -> DataFrame:
        df = build_df(dataset).withColumnRenamed(dataset.time_column, "event_time")
        return df.select(F.lit(dataset.name).alias("dataset"), "*")

    return union_by_name(map_concurrently(spark, build_tagged_df, DATASETS))
