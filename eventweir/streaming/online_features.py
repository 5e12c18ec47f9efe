"""Streaming job that updates the online store directly from landed feature events."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.functions.expressions import computed_once
from eventweir.functions.features import feature_vector
from eventweir.functions.times import utc_now
from eventweir.operators.rules import is_sound
from eventweir.plans import online_store
from eventweir.sources.warehouse import Transaction, Warehouse
from eventweir.streaming.runner import StreamJob, commit_each_batch
from eventweir.tables import FEATURES


def online_features_job(
    warehouse: Warehouse,
    landed: DataFrame,
    *,
    name: str = "online_features",
    clock: Callable[[], datetime] = utc_now,
) -> StreamJob:
    """Build a job that upserts valid feature events. Late events are accepted but never overwrite newer ones."""

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        events_df = batch_df.select(
            "*", computed_once(feature_vector("features").alias("vector"))
        )
        valid_df = events_df.filter(is_sound(FEATURES, clock())).select(
            "entity_id",
            *online_store.NEWEST_ORDER,
            # Break ties between duplicate events by lowest Kafka partition, then lowest offset.
            F.expr("array(~kafka_partition, ~kafka_offset) AS precedence"),
            F.col("vector").cast("array<float>"),
        )
        online_store.merge(transaction, valid_df)

    return StreamJob(
        warehouse, name, landed, commit_each_batch(warehouse, process_batch)
    )
