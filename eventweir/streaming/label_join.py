"""Join a label stream to a reading stream, with a bounded wait for either side.

Unlike the batch join, this does not match rows whose load times differ by more than `max_wait`.

A stream-stream join would emit every candidate pair for a hot entity within the hour before the best match
could be selected. Instead, both sides are buffered in tables. A label is finalized with a point-in-time join
once no matching reading can still arrive; rows that can no longer match are then evicted. A label that arrives
out of order, at or behind the watermark, may have had its reading evicted, so it is routed to `late_labels`.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.functions.times import MICROSECOND, time_literal, format_iso_time
from eventweir.operators.banded_asof import banded_as_of_join
from eventweir.operators.keyed import prefilter_by_keys
from eventweir.session import map_concurrently
from eventweir.sources.topics import Stream, union_streams
from eventweir.sources.warehouse import Transaction, Warehouse
from eventweir.streaming.runner import StreamJob, commit_each_batch
from eventweir.tables import Table

PENDING_READINGS = Table(
    "label_join_readings",
    "feature_event_id string, entity_id string, event_timestamp timestamp_ntz, loaded_at timestamp_ntz",
    arrival="loaded_at",
)
PENDING_LABELS = Table(
    "label_join_labels",
    "label_event_id string, entity_id string, label_timestamp timestamp_ntz, target smallint, loaded_at timestamp_ntz",
    arrival="loaded_at",
)
LATE_LABELS = Table("late_labels", PENDING_LABELS.ddl)
LABELLED_READINGS = Table(
    "labelled_readings",
    """label_event_id string, entity_id string, label_timestamp timestamp_ntz, target smallint,
    feature_event_id string, event_timestamp timestamp_ntz""",
)
_ID_COLUMNS = {PENDING_READINGS: "feature_event_id", PENDING_LABELS: "label_event_id"}
_WATERMARK_KEY = "label_join.settled_until"


@dataclass(frozen=True)
class LabelJoin:
    """Joins each label to the latest reading at most `max_age` before it and loaded within `max_wait` of it."""

    warehouse: Warehouse
    max_age: timedelta = timedelta(hours=1)
    max_wait: timedelta = timedelta(hours=24)

    def job(
        self, readings: Stream, labels: Stream, *, name: str = "label_join"
    ) -> StreamJob:
        """Build a job that joins two curated streams, each of which arrives in `loaded_at` order."""
        streams = (
            stream.transform(partial(_to_pending_schema, table))
            for stream, table in zip((readings, labels), _ID_COLUMNS)
        )
        batch_handler = commit_each_batch(
            self.warehouse,
            self._take_in,
            [LABELLED_READINGS, LATE_LABELS, *_ID_COLUMNS],
        )
        return StreamJob(self.warehouse, name, union_streams(*streams), batch_handler)

    def close(self) -> None:
        """Finalize all pending labels. Call only after both streams have permanently ended."""

        def flush_pending_labels(transaction: Transaction) -> None:
            if last_label_arrival := _get_last_arrival_time(
                transaction, PENDING_LABELS
            ):
                self._settle(transaction, last_label_arrival)

        self.warehouse.transact(flush_pending_labels)

    def _take_in(self, transaction: Transaction, batch_df: DataFrame) -> None:
        def buffer_rows(table: Table) -> datetime | None:
            rows = batch_df.filter(F.col(_ID_COLUMNS[table]).isNotNull())
            if table is PENDING_LABELS and (
                watermark := transaction.get(_WATERMARK_KEY)
            ):
                is_late = F.col("loaded_at") <= time_literal(
                    datetime.fromisoformat(watermark)
                )
                transaction.append(LATE_LABELS, rows.filter(is_late))
                rows = rows.filter(~is_late)
            transaction.append(table, rows)
            return _get_last_arrival_time(transaction, table)

        last_reading_arrival, last_label_arrival = map_concurrently(
            transaction.spark, buffer_rows, (PENDING_READINGS, PENDING_LABELS)
        )
        if last_reading_arrival and last_label_arrival:
            # Exclude the boundary: the next batch may contain more rows with the latest load time.
            self._settle(
                transaction,
                min(last_label_arrival, last_reading_arrival - self.max_wait)
                - MICROSECOND,
            )

    def _settle(self, transaction: Transaction, until: datetime) -> None:
        """Join pending labels loaded up to `until`, advance the watermark and evict rows no longer needed."""
        watermark = datetime.fromisoformat(
            transaction.get(_WATERMARK_KEY, format_iso_time(datetime.min))
        )
        if until <= watermark:
            return
        ready_labels_df = transaction.read(PENDING_LABELS, after=watermark).filter(
            F.col("loaded_at") <= time_literal(until)
        )
        joined_df = banded_as_of_join(
            ready_labels_df,
            prefilter_by_keys(
                transaction.read(PENDING_READINGS), ready_labels_df, ["entity_id"]
            ),
            keys=["entity_id"],
            probe_id="label_event_id",
            probe_time="label_timestamp",
            history_time="event_timestamp",
            tie_breaker="feature_event_id",
            ttl=self.max_age,
            band_time="loaded_at",
            band=self.max_wait,
        )
        transaction.append(
            LABELLED_READINGS,
            joined_df.select("*", "match.feature_event_id", "match.event_timestamp"),
        )
        transaction.set(_WATERMARK_KEY, format_iso_time(until))
        transaction.retire_until(PENDING_LABELS, until)
        transaction.retire_until(PENDING_READINGS, until - self.max_wait)


def _get_last_arrival_time(transaction: Transaction, table: Table) -> datetime | None:
    latest = max(
        (segment.last_arrival for segment in transaction.segments(table)), default=None
    )
    return latest and datetime.fromisoformat(latest)


def _to_pending_schema(table: Table, rows: DataFrame) -> DataFrame:
    return rows.withColumnRenamed("event_id", _ID_COLUMNS[table]).select(
        table.schema.names
    )
