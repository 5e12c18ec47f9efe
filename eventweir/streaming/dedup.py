"""Streaming deduplication of valid events with bounded state."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.functions.times import MICROSECOND, interval, format_iso_time
from eventweir.operators.keyed import first_per_key, prefilter_by_keys
from eventweir.operators.wire import filter_valid_events
from eventweir.session import cached
from eventweir.sources.topics import ARRIVAL_ORDER, Stream
from eventweir.sources.warehouse import Transaction, Warehouse
from eventweir.streaming.runner import StreamJob, commit_each_batch
from eventweir.tables import Table

DEFAULT_HORIZON = timedelta(days=31)

_EVENT_KEY = ["topic", "event_id"]
_EVENT_DDL = """topic string, event_id string, entity_id string, kafka_partition int, kafka_offset bigint,
    broker_timestamp timestamp_ntz"""
DISTINCT_EVENTS = Table("distinct_events", _EVENT_DDL, arrival="broker_timestamp")
# References the same data files as DISTINCT_EVENTS, each until all of its event IDs have expired.
DEDUP_STATE = Table("remembered_events", _EVENT_DDL, arrival="broker_timestamp")
_LAST_BATCH_START = "dedup.last_batch_start"


def dedup_job(
    warehouse: Warehouse,
    messages: Stream,
    *,
    horizon: timedelta = DEFAULT_HORIZON,
    name: str = "dedup",
) -> StreamJob:
    """Append the first occurrence of each event and keep its ID in state for `horizon` of broker time.

    Unlike a watermark, the horizon only expires state and never drops late data. An ID that is not in state is
    always emitted, regardless of its event or broker timestamp.
    """

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        with cached(first_per_key(batch_df, _EVENT_KEY, ARRIVAL_ORDER)) as deduped_df:
            state_df = prefilter_by_keys(
                transaction.read(DEDUP_STATE), deduped_df, _EVENT_KEY
            )
            last_emitted_df = state_df.groupBy(_EVENT_KEY).agg(
                F.max("broker_timestamp").alias("emitted_at")
            )
            is_duplicate = F.col("broker_timestamp") <= F.col("emitted_at") + interval(
                horizon
            )
            new_events = deduped_df.join(last_emitted_df, _EVENT_KEY, "left").filter(
                ~is_duplicate.eqNullSafe(True)
            )
            transaction.append(DISTINCT_EVENTS, new_events, also_to=DEDUP_STATE)
            if batch_start := deduped_df.agg(F.min("broker_timestamp")).first()[0]:
                _evict_expired_state(transaction, batch_start, horizon)

    events = messages.transform(
        lambda df: filter_valid_events(df).select(DISTINCT_EVENTS.schema.names)
    )
    return StreamJob(
        warehouse,
        name,
        events,
        commit_each_batch(warehouse, process_batch, [DISTINCT_EVENTS, DEDUP_STATE]),
    )


def _evict_expired_state(
    transaction: Transaction, batch_start: datetime, horizon: timedelta
) -> None:
    """Evict state that is expired for two consecutive batches, so one far-future timestamp cannot clear all state."""
    if previous_start := transaction.get(_LAST_BATCH_START):
        cutoff = (
            min(batch_start, datetime.fromisoformat(previous_start))
            - horizon
            - MICROSECOND
        )
        transaction.retire_until(DEDUP_STATE, cutoff)
    transaction.set(_LAST_BATCH_START, format_iso_time(batch_start))
