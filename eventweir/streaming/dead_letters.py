"""Publish dead letters to their DLQ topics and replay those rejected only for having unknown fields."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.functions.json_values import as_text
from eventweir.functions.times import ISO_JSON_TIMES, utc_now
from eventweir.operators import wire
from eventweir.operators.keyed import prefilter_by_keys, union_by_name
from eventweir.operators.skew import lookup_join
from eventweir.plans.watermarks import write_landing
from eventweir.session import map_concurrently
from eventweir.sources.files import materialize
from eventweir.sources.topics import MESSAGE_KEY, TopicNames
from eventweir.sources.warehouse import Snapshot, Transaction, Warehouse, read_segments
from eventweir.streaming.ingest import DUPLICATE_SKIPPED, PERSISTED, land_new_events
from eventweir.tables import DATASETS, DEAD_LETTER_DDL, Dataset

# Columns common to Spark's Kafka source and sink.
PUBLISHED_RECORD_DDL = "topic string, key binary, value binary"
_REPLAY_ORDER = ("kafka_partition", "kafka_offset")


def forward_dead_letters(
    warehouse: Warehouse,
    send: Callable[[DataFrame], None],
    topics: TopicNames = TopicNames(),
) -> int:
    """Publish unsent dead letters as JSON envelopes via `send` and return their count.

    Delivery is at-least-once: stopping before the commit causes a resend. The dead-letter tables retain all records.
    """

    def forward_unsent(transaction: Transaction) -> int:
        unsent_segments = {
            dataset: transaction.segments(dataset.unsent_dead_letters)
            for dataset in DATASETS
        }

        def build_envelopes(dataset: Dataset) -> DataFrame:
            dead_letters = read_segments(
                warehouse.spark, dataset.dead_letters, unsent_segments[dataset]
            )
            return dead_letters.withColumn(
                "original_topic", topics.on_broker("original_topic")
            ).select(
                F.lit(dataset.dead_letters.name).alias("topic"),
                F.concat_ws(":", "original_partition", "original_offset")
                .cast("binary")
                .alias("key"),
                F.to_json(F.struct("*"), ISO_JSON_TIMES).cast("binary").alias("value"),
            )

        if any(unsent_segments.values()):
            send(
                union_by_name(map(build_envelopes, DATASETS)).withColumn(
                    "topic", topics.on_broker()
                )
            )
        for dataset, segments in unsent_segments.items():
            transaction.retire(dataset.unsent_dead_letters, segments)
        return sum(
            segment.rows
            for segments in unsent_segments.values()
            for segment in segments
        )

    return warehouse.transact(forward_unsent)


def replay_dead_letters(
    warehouse: Warehouse,
    dlq_records: DataFrame,
    topics: TopicNames = TopicNames(),
    clock: Callable[[], datetime] = utc_now,
) -> DataFrame:
    """Write DLQ events to the landing tables if they are valid after dropping unknown fields and features.

    Events are deduplicated by ID, keeping the lowest partition and offset. IDs that have already landed are skipped,
    so replay is idempotent. Returns one row per dead letter, with its `outcome` and whether its event has landed.
    """
    repaired_df = materialize(_repair_messages(topics.received(dlq_records)))

    def ingest_repaired(
        transaction: Transaction, ingested_at: datetime
    ) -> list[DataFrame]:
        def ingest_dataset(dataset: Dataset) -> DataFrame:
            return land_new_events(
                transaction, repaired_df, dataset, _REPLAY_ORDER, ingested_at
            )

        return map_concurrently(transaction.spark, ingest_dataset, DATASETS)

    landed_df = union_by_name(
        write_landing(
            warehouse, f"dead_letter_replay-{uuid.uuid4().hex}", ingest_repaired, clock
        )
    )
    persisted_df = landed_df.selectExpr(*MESSAGE_KEY, "true AS won")
    candidates = repaired_df.selectExpr(
        *MESSAGE_KEY, "dlq_topic", "status", "claimed_id AS event_id"
    )
    status_df = lookup_join(
        candidates,
        _find_landed_events(warehouse.snapshot(), candidates),
        ["topic", "event_id"],
    )
    outcome_sql = f"""CASE WHEN won THEN '{PERSISTED}' WHEN status = '{wire.VALID}' THEN '{DUPLICATE_SKIPPED}'
        ELSE 'still_invalid' END"""
    return status_df.join(persisted_df, list(MESSAGE_KEY), "left").select(
        topics.on_broker("dlq_topic").alias("dlq_topic"),
        F.col("kafka_partition").alias("original_partition"),
        F.col("kafka_offset").alias("original_offset"),
        F.expr(outcome_sql).alias("outcome"),
        "event_id",
        F.expr("nvl2(event_id, landed IS NOT NULL, NULL) AS event_landed"),
    )


def _repair_messages(dlq_records: DataFrame) -> DataFrame:
    """Extract the original messages from their envelopes, deduplicate them, drop unknown fields and revalidate."""
    source_topics = (
        F.when(F.col("topic") == dataset.dead_letters.name, dataset.topic)
        for dataset in DATASETS
    )
    parsed_df = dlq_records.withColumn(
        "letter",
        F.from_json(F.col("value").cast("string"), DEAD_LETTER_DDL, ISO_JSON_TIMES),
    )
    original_messages = parsed_df.select(
        F.col("topic").alias("dlq_topic"),
        F.coalesce(*source_topics).alias("topic"),
        F.col("letter.original_partition").alias("kafka_partition"),
        F.col("letter.original_offset").alias("kafka_offset"),
        F.try_to_binary("letter.raw_value_base64", F.lit("base64")).alias("payload"),
    )
    validated_df = wire.validate_messages(original_messages.distinct())
    payload_json = F.when(
        F.col("error_count").isNotNull(), F.col("payload").cast("string")
    )
    cleaned_df = validated_df.select(
        *MESSAGE_KEY,
        "dlq_topic",
        as_text(F.from_json(payload_json, "event_id variant")["event_id"]).alias(
            "claimed_id"
        ),
        wire.drop_unknown_fields(payload_json, F.col("topic"))
        .cast("binary")
        .alias("payload"),
    )
    return wire.validate_messages(cleaned_df).drop("payload")


def _find_landed_events(snapshot: Snapshot, candidates: DataFrame) -> DataFrame:
    def find_landed_ids(dataset: Dataset) -> DataFrame:
        event_ids = prefilter_by_keys(
            snapshot.read(dataset.landing).select("event_id"), candidates, ["event_id"]
        ).distinct()
        return event_ids.withColumns(
            {"topic": F.lit(dataset.topic), "landed": F.lit(True)}
        )

    return union_by_name(map(find_landed_ids, DATASETS))
