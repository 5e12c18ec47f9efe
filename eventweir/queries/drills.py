"""Failure drills: jobs are stopped or raced on purpose, to show what readers see then."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import suppress
from dataclasses import replace
from datetime import datetime
from typing import Any

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.functions.times import EPOCH, time_literal
from eventweir.operators import rules
from eventweir.operators.keyed import union_by_name
from eventweir.plans import curation
from eventweir.plans.run_records import SUCCESS
from eventweir.plans.watermarks import read_watermarks
from eventweir.queries.curation import DAILY_BOUNDS
from eventweir.queries.workspace import (
    EXPORT_TIME,
    replay_messages,
    create_scratch_warehouse,
)
from eventweir.session import create_local_df, map_concurrently
from eventweir.sources.files import materialize
from eventweir.sources.warehouse import Snapshot, Transaction
from eventweir.streaming import ingest
from eventweir.streaming.runner import StreamJob
from eventweir.tables import (
    CURATED_TABLES,
    DATASETS,
    FEATURES,
    LABELS,
    LANDING_TABLES,
    RUN_RECORDS,
    TRAINING_RECORDS,
    Dataset,
    Table,
)


class DrillStop(Exception):
    """Raised where a drill wants a job to die."""


def atomic_curated_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    bounds: Sequence[datetime] = DAILY_BOUNDS,
    now: datetime = EXPORT_TIME,
) -> DataFrame:
    """What a reader sees after a commit, a crash between two writes, its retry, and a stale commit.

    Of three rising bounds, the first commits, the third crashes and is retried, and the second comes last.
    """
    warehouse = create_scratch_warehouse(
        spark, data_dir, *LANDING_TABLES, *CURATED_TABLES
    )
    landed = warehouse.snapshot()

    def validate(batch: tuple[datetime, Dataset]) -> DataFrame:
        bound, dataset = batch
        checked = rules.apply_rules(
            curation.extract(landed, dataset, EPOCH, bound), dataset, now
        )
        return materialize(rules.valid_rows(checked))

    batches = [(bound, dataset) for bound in bounds for dataset in DATASETS]
    valid = dict(zip(batches, map_concurrently(spark, validate, batches)))

    def attempt(bound: datetime, crash: bool = False) -> Snapshot:
        def handed_over() -> Iterator[tuple[Dataset, DataFrame]]:
            yield FEATURES, valid[bound, FEATURES]
            if crash:
                raise DrillStop
            yield LABELS, valid[bound, LABELS]

        # Like a killed process, the crashed attempt leaves its written features lying where they are.
        transaction = Transaction(warehouse)
        with suppress(DrillStop):
            curation.publish_curated(
                transaction, handed_over(), curation.scheduled_run_id(bound), bound
            )
            transaction.commit()
        return warehouse.snapshot()

    def reader_sees(tables: Snapshot) -> dict[str, Any]:
        watermarks = {
            f"{dataset.name}_watermark": mark
            for dataset, mark in read_watermarks(tables).items()
        }
        feature_rows, label_rows = (
            tables.read(table).count() for table in CURATED_TABLES
        )
        return {"feature_rows": feature_rows, "label_rows": label_rows, **watermarks}

    first, stale, last = bounds
    states = map_concurrently(
        spark,
        reader_sees,
        [attempt(first), attempt(last, True), attempt(last), attempt(stale)],
    )
    return create_local_df(
        spark,
        ({"attempt": number, **state} for number, state in enumerate(states, start=1)),
        """attempt int, feature_rows bigint, label_rows bigint, features_watermark timestamp_ntz,
        labels_watermark timestamp_ntz""",
    )


def overlapping_curation_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    bounds: Sequence[datetime] = DAILY_BOUNDS,
    attempts: int = 2,
    now: datetime = EXPORT_TIME,
) -> DataFrame:
    """Start the scheduled run of every bound, and retries of each under the same id, all at the same moment.

    One row per table that they add to. Whoever wins, no key may be there twice, the runs' records must account for
    exactly the rows added, and the watermarks must end at the greatest bound whose batch passed the quality gate.
    """
    warehouse = create_scratch_warehouse(
        spark, data_dir, *LANDING_TABLES, *CURATED_TABLES
    )
    before = warehouse.snapshot()

    def run(bound: datetime) -> None:
        curation.curate(warehouse, curation.scheduled_run_id(bound), bound, now=now)

    map_concurrently(spark, run, [*bounds] * attempts)
    tables = warehouse.snapshot()
    records = tables.read(RUN_RECORDS).collect()

    def audit(table: Table, key: str, recorded: str) -> DataFrame:
        return tables.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS total_rows",
            f"count(DISTINCT {key}) AS distinct_keys",
            f"count(*) - count(DISTINCT {key}) AS duplicate_rows",
            f"count(*) - {before.read(table).count()} AS added_rows",
            f"{sum(record[recorded] or 0 for record in records)}L AS recorded_rows",
        )

    audits = [
        audit(dataset.curated, "event_id", f"curated_{dataset.name}_upserted")
        for dataset in DATASETS
    ]
    watermarks = {
        f"{dataset.name}_watermark": time_literal(mark)
        for dataset, mark in read_watermarks(tables).items()
    }
    committed = sum(record.status == SUCCESS for record in records)
    runs = {
        "committed_runs": F.lit(committed),
        "gated_runs": F.lit(len(records) - committed),
    }
    return union_by_name(
        [*audits, audit(TRAINING_RECORDS, "entity_id", "training_records_new")]
    ).withColumns(runs | watermarks)


def stream_ingest_restart(
    spark: SparkSession, data_dir: str, *, batch_rows: int | None = None
) -> DataFrame:
    """Kill the ingest after a write and before its position is saved, restart it, and account for every message."""
    warehouse = create_scratch_warehouse(spark, data_dir, *LANDING_TABLES)
    before = warehouse.snapshot()
    job = ingest.ingest_job(warehouse, replay_messages(spark, data_dir, batch_rows))
    crash_after_write(job, batch_id=0)
    job.drain()

    after = warehouse.snapshot()
    handled = after.read(ingest.INGEST_LEDGER).select(
        "topic", "kafka_partition", "kafka_offset", "outcome"
    )
    dead = ingest.read_dead_letters(after).selectExpr(
        "original_topic AS topic",
        "original_partition AS kafka_partition",
        "true AS dead",
    )

    def landed(dataset: Dataset) -> DataFrame:
        rows = after.added_since(before).read(dataset.landing)
        return rows.selectExpr(
            f"'{dataset.topic}' AS topic", "kafka_partition", "true AS landed"
        )

    return (
        union_by_name([handled, dead, *map(landed, DATASETS)])
        .groupBy("topic", "kafka_partition")
        .agg(
            F.count("outcome").alias("messages"),
            F.count("landed").alias(ingest.PERSISTED),
            F.count_if(F.col("outcome") == ingest.DUPLICATE_SKIPPED).alias(
                ingest.DUPLICATE_SKIPPED
            ),
            F.count("dead").alias(ingest.DLQ),
            (F.max("kafka_offset") + 1).alias("next_offset"),
        )
    )


def crash_after_write(job: StreamJob, batch_id: int) -> None:
    """Run a stream until it has written a batch, and fail it before Spark can save its position."""

    def handle_then_die(batch: DataFrame, number: int) -> None:
        job.handle(batch, number)
        if number == batch_id:
            raise DrillStop(f"stopped on purpose after batch {number}")

    try:
        replace(job, handle=handle_then_die).drain()
    except StreamingQueryException as error:
        if DrillStop.__name__ not in str(error):
            raise
