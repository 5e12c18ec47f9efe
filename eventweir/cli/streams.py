"""Commands for running streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import SparkSession

from eventweir.cli.common import (
    AddCommand,
    Arguments,
    add_topic_options,
    open_warehouse,
    read_input,
    report_result,
    topic_names,
)
from eventweir.errors import EventweirError
from eventweir.plans.prediction_events import forward_events
from eventweir.sources import files, topics
from eventweir.streaming import ingest, monitors
from eventweir.streaming.dead_letters import (
    PUBLISHED_RECORD_DDL,
    forward_dead_letters,
    replay_dead_letters,
)
from eventweir.streaming.dedup import dedup_job
from eventweir.streaming.label_join import LATE_LABELS, LabelJoin
from eventweir.streaming.online_features import online_features_job
from eventweir.streaming.pairing import pairing_job
from eventweir.streaming.runner import StreamJob
from eventweir.streaming.serving import ModelRouter, build_scoring_job
from eventweir.tables import (
    CURATED_TABLES,
    LANDING_FEATURES,
    SCORE_REQUESTS,
    SERVED_PREDICTIONS,
    TOPIC_MESSAGES,
    Table,
)

# Job name -> (tables defining the input schemas, factory taking a warehouse and the input streams).
STREAM_JOBS: dict[str, tuple[Sequence[Table], Callable[..., StreamJob]]] = {
    "dead-letters": ([TOPIC_MESSAGES], ingest.dead_letter_job),
    "dedup": ([TOPIC_MESSAGES], dedup_job),
    "pairing": ([TOPIC_MESSAGES], pairing_job),
    "label-join": (
        CURATED_TABLES,
        lambda warehouse, *streams: LabelJoin(warehouse).job(*streams),
    ),
    "online-features": ([LANDING_FEATURES], online_features_job),
    "scoring": (
        [SCORE_REQUESTS],
        lambda *inputs: build_scoring_job(*inputs, ModelRouter()),
    ),
    "request-rates": ([SCORE_REQUESTS], monitors.request_rates_job),
    "latency": ([SERVED_PREDICTIONS], monitors.latency_job),
}


def add_commands(add_command: AddCommand) -> None:
    ingest_parser = add_command("ingest", _ingest)
    source_group = ingest_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--kafka", metavar="SERVERS")
    source_group.add_argument(
        "--replay", metavar="PARQUET", help="a table of captured messages"
    )
    ingest_parser.add_argument("--batch-rows", type=int, default=1_000_000)
    ingest_parser.add_argument(
        "--name",
        default="ingest",
        help="under which the position is saved; one name per source",
    )

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "inputs",
        nargs="+",
        help="one folder; for label-join, that of readings and that of labels",
    )
    stream_parser.add_argument(
        "--batch-bytes",
        type=int,
        default=topics.DEFAULT_BATCH_BYTES,
        help="of files per batch",
    )
    stream_parser.add_argument(
        "--close",
        action="store_true",
        help="label-join: no more rows will come, so settle all",
    )

    for parser in (ingest_parser, stream_parser):
        parser.add_argument(
            "--every",
            metavar="INTERVAL",
            help="such as '30 seconds'; without it, stop at the end",
        )
        parser.add_argument(
            "--partitions",
            type=int,
            help="the width of shuffles; a stream keeps its first one",
        )

    forward_parser = add_command("forward", _forward)
    forward_parser.add_argument("--kafka", metavar="SERVERS", required=True)
    replay_parser = add_command("replay-dead-letters", _replay_dead_letters)
    replay_parser.add_argument(
        "published",
        help="a Parquet table with the topic, key and value of dead letters",
    )
    for parser in (ingest_parser, forward_parser, replay_parser):
        add_topic_options(parser)


def _ingest(spark: SparkSession, arguments: Arguments) -> int:
    """Ingest messages from both topics exactly once, and dead-letter the malformed ones."""
    warehouse = open_warehouse(spark, arguments)
    if arguments.kafka:
        messages = topics.read_kafka_messages(
            spark, arguments.kafka, arguments.batch_rows, topic_names(arguments)
        )
    else:
        messages = topics.replay(
            read_input(spark, arguments.replay, TOPIC_MESSAGES),
            topics.ARRIVAL_ORDER,
            batch_rows=arguments.batch_rows,
            folder=f"{warehouse.root}/replays/{arguments.name}",
            source=files.qualify_path(spark, arguments.replay),
        )
    _run_stream_job(
        spark,
        ingest.ingest_job(
            warehouse, messages, name=arguments.name, topics=topic_names(arguments)
        ),
        arguments,
    )
    return report_result(
        [
            row.asDict()
            for row in ingest.outcome_counts(warehouse.snapshot())
            .orderBy("topic")
            .collect()
        ]
    )


def _stream(spark: SparkSession, arguments: Arguments) -> int:
    """Run a named streaming job on directories of incoming Parquet files."""
    tables, build_job = STREAM_JOBS[arguments.job]
    if len(arguments.inputs) != len(tables):
        raise EventweirError(
            f"{arguments.job} takes a folder for each of {[table.name for table in tables]}"
        )
    if arguments.close and (arguments.job != "label-join" or arguments.every):
        raise EventweirError(
            "only a label-join that runs to the end of its inputs can be closed"
        )
    warehouse = open_warehouse(spark, arguments)
    streams = (
        spark.readStream.schema(table.ddl)
        .option("maxBytesPerTrigger", arguments.batch_bytes)
        .parquet(input_dir)
        for table, input_dir in zip(tables, arguments.inputs)
    )
    summary = {
        "job": arguments.job,
        "last_batch": _run_stream_job(spark, build_job(warehouse, *streams), arguments),
    }
    if arguments.close:
        LabelJoin(warehouse).close()
    if arguments.job == "label-join":
        summary["late_labels"] = warehouse.read(LATE_LABELS).count()
    return report_result(summary)


def _forward(spark: SparkSession, arguments: Arguments) -> int:
    """Publish pending prediction events and dead letters to Kafka."""
    warehouse = open_warehouse(spark, arguments)
    names = topic_names(arguments)
    send = partial(topics.send_to_kafka, servers=arguments.kafka)
    events = forward_events(warehouse, send, names)
    return report_result(
        {
            "prediction_events": events,
            "dead_letters": forward_dead_letters(warehouse, send, names),
        }
    )


def _replay_dead_letters(spark: SparkSession, arguments: Arguments) -> int:
    """Re-ingest dead letters that were rejected only because of unknown fields."""
    dead_letters = read_input(
        spark, arguments.published, Table("published", PUBLISHED_RECORD_DDL)
    )
    outcomes = replay_dead_letters(
        open_warehouse(spark, arguments), dead_letters, topic_names(arguments)
    )
    return report_result(dict(outcomes.groupBy("outcome").count().collect()))


def _run_stream_job(spark: SparkSession, job: StreamJob, arguments: Arguments) -> int:
    """Run a streaming job until it terminates and return its last micro-batch ID."""
    if arguments.partitions:
        spark.conf.set("spark.sql.shuffle.partitions", arguments.partitions)
    query = job.start(arguments.every)
    query.awaitTermination()
    return query.lastProgress["batchId"]
