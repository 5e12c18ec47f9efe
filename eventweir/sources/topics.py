"""Streaming sources: live Kafka topics and table replays."""

from __future__ import annotations

import json
import math
import posixpath
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.errors import EventweirError
from eventweir.functions.expressions import constant
from eventweir.functions.times import ISO_JSON_TIMES
from eventweir.operators.keyed import union_by_name
from eventweir.operators.skew import repartition_small_scan
from eventweir.sources import files
from eventweir.sources.warehouse import Snapshot
from eventweir.tables import FEATURES, LABELS, Table

MESSAGE_KEY = ("topic", "kafka_partition", "kafka_offset")
ARRIVAL_ORDER = ("broker_timestamp", "kafka_partition", "kafka_offset")

DEFAULT_BATCH_BYTES = 16 * 2**30
# Small enough for a Bloom filter on the batch's keys to prune nearly all historical rows before the shuffle.
DEFAULT_BATCH_ROWS = 50_000_000
_SAMPLES_PER_BATCH = 100


@dataclass(frozen=True)
class TopicNames:
    """Topic names on the broker. Internally, the library always uses the default names."""

    features: str = FEATURES.topic
    labels: str = LABELS.topic
    features_dlq: str = FEATURES.dead_letters.name
    labels_dlq: str = LABELS.dead_letters.name
    predictions: str = "predictions.v1"

    def received(self, messages: DataFrame) -> DataFrame:
        """Filter messages to these topics and map them to their internal names. A no-op with the default names."""
        if self == TopicNames():
            return messages
        topic_map = dict(zip(asdict(self).values(), asdict(TopicNames()).values()))
        return messages.filter(F.col("topic").isin(*topic_map)).withColumn(
            "topic", _map_topic_names("topic", topic_map)
        )

    def on_broker(self, column: str = "topic") -> Column:
        """Map a column of internal topic names to their names on the broker."""
        return _map_topic_names(
            column, dict(zip(asdict(TopicNames()).values(), asdict(self).values()))
        )


@dataclass(frozen=True)
class TableReplay:
    """A table replayed as a stream without copying its data.

    Spark streams one small tick file per micro-batch to track progress. File order does not matter, because
    the batch ID determines which rows of the table to read.
    """

    ticks: DataFrame
    length: int
    batch: Callable[[int], DataFrame]

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> TableReplay:
        """Apply a stateless transformation to each batch, like `DataFrame.transform` on a stream."""
        return TableReplay(
            self.ticks, self.length, lambda batch_id: func(self.batch(batch_id))
        )


Stream = DataFrame | TableReplay


def kafka_options(
    servers: str,
    batch_rows: int,
    min_partitions: int,
    topics: TopicNames = TopicNames(),
) -> dict[str, str]:
    """Build options to read both topics from the earliest offsets. `min_partitions` lets Spark split hot partitions."""
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": f"{topics.features},{topics.labels}",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": str(batch_rows),
        "minPartitions": str(min_partitions),
    }


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the message table schema."""
    return records.selectExpr(
        "topic",
        "partition AS kafka_partition",
        "offset AS kafka_offset",
        "string(key) AS message_key",
        "value AS payload",
        "TIMESTAMP_NTZ '1970-01-01' + unix_micros(timestamp) * INTERVAL 1 MICROSECOND AS broker_timestamp",
    )


def read_kafka_messages(
    spark: SparkSession,
    servers: str,
    batch_rows: int,
    topics: TopicNames = TopicNames(),
) -> DataFrame:
    """Read the feature and label topics as one stream. Requires Spark's Kafka connector on the classpath."""
    options = kafka_options(
        servers, batch_rows, spark.sparkContext.defaultParallelism, topics
    )
    return from_kafka_records(
        spark.readStream.format("kafka").options(**options).load()
    )


def send_to_kafka(messages: DataFrame, servers: str) -> None:
    """Write rows with `topic`, `key` and `value` columns to Kafka. Requires Spark's Kafka connector on the classpath."""
    messages.write.format("kafka").option("kafka.bootstrap.servers", servers).save()


def replay(
    df: DataFrame,
    order_by: Sequence[str],
    *,
    batch_rows: int | None = None,
    folder: str | None = None,
    source: str | None = None,
) -> TableReplay:
    """Replay `df` in ordered micro-batches of about `batch_rows` rows, using at least two batches by default.

    Each batch is a range of the `order_by` sort key. Bounds on the first column are pushed down to the scan, enabling
    data skipping if the table was written in roughly that order. If `folder` already holds batch boundaries for the
    same `source`, they are reused so that a new process can resume.
    """
    spark = df.sparkSession
    folder = folder or files.new_scratch_dir(spark, "replay")
    manifest_path = f"{folder}/replay.json"
    if not files.exists(spark, manifest_path):
        splits = _sample_batch_boundaries(df.select(*order_by), batch_rows)
        ticks_dir = files.make_unique_path(folder, "ticks")
        for batch_id in range(len(splits) + 1):
            files.write_json(spark, f"{ticks_dir}/{batch_id}.json", batch_id)
        files.publish_json(
            spark, manifest_path, {"source": source, "ticks": ticks_dir, "cuts": splits}
        )
    manifest = files.read_json(spark, manifest_path)
    if manifest["source"] != source:
        raise EventweirError(
            f"{folder} holds a replay of {manifest['source']}, not of {source}"
        )
    bounds = [None, *manifest["cuts"], None]

    def read_batch(batch_id: int) -> DataFrame:
        if batch_id > len(manifest["cuts"]):
            return df.limit(0)
        return repartition_small_scan(
            _filter_position_range(df, order_by, bounds[batch_id], bounds[batch_id + 1])
        )

    return TableReplay(
        spark.readStream.option("maxFilesPerTrigger", 1).text(manifest["ticks"]),
        len(bounds) - 1,
        read_batch,
    )


def union_streams(*streams: Stream) -> Stream:
    """Union several live streams, or several replays, by column name. Missing columns are filled with nulls."""
    if not isinstance(streams[0], TableReplay):
        return union_by_name(streams)
    longest = max(streams, key=lambda stream: stream.length)
    return TableReplay(
        longest.ticks,
        longest.length,
        lambda batch_id: union_by_name(s.batch(batch_id) for s in streams),
    )


def stream_table_files(
    snapshot: Snapshot, table: Table, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataFrame:
    """Stream a table's data files, about `batch_bytes` per trigger. Row order is not guaranteed."""
    paths = [segment.path for segment in snapshot.segments(table)] or [
        files.new_scratch_dir(snapshot.spark, "no-rows")
    ]
    reader = snapshot.spark.readStream.schema(table.ddl).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The file stream source only accepts a single file if its path is a glob pattern.
    return union_by_name(
        reader.parquet(f"{folder}/{{{name}}}")
        for folder, name in map(posixpath.split, paths)
    )


def _sample_batch_boundaries(
    sort_keys: DataFrame, batch_rows: int | None
) -> list[dict]:
    """Estimate the starting sort key of each batch after the first, using a fixed sample size per batch."""
    row_count = sort_keys.count()
    num_batches = min(
        row_count,
        max(
            1 if batch_rows else 2,
            math.ceil(row_count / (batch_rows or DEFAULT_BATCH_ROWS)),
        ),
    )
    if num_batches < 2:
        return []
    sample_df = sort_keys.sample(
        min(1.0, _SAMPLES_PER_BATCH * num_batches / row_count), seed=1
    )
    sorted_df = sample_df.agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("sample")
    )
    splits = F.expr(
        f"transform(sequence(1L, {num_batches - 1}), n -> get(sample, int(n * size(sample) div {num_batches})))"
    )
    return json.loads(sorted_df.select(F.to_json(splits, ISO_JSON_TIMES)).first()[0])


def _filter_position_range(
    df: DataFrame, order_by: Sequence[str], start: dict | None, end: dict | None
) -> DataFrame:
    """Filter to sort keys in `[start, end)`, nulls first. Filters on the first column only enable predicate pushdown."""
    sort_key = F.struct(*order_by)
    first_col = order_by[0]

    def to_literal(bound: dict) -> Column:
        return F.from_json(
            F.lit(json.dumps(bound)), df.select(*order_by).schema, ISO_JSON_TIMES
        )

    if start is not None:
        df = df.filter(sort_key >= to_literal(start))
        if first_col in start:
            df = df.filter(F.col(first_col) >= to_literal(start)[first_col])
    if end is not None:
        df = df.filter(
            (sort_key < to_literal(end))
            & ((F.col(first_col) <= to_literal(end)[first_col]) | F.isnull(first_col))
        )
    return df


def _map_topic_names(column: str, topic_map: Mapping[str, str]) -> Column:
    return constant(dict(topic_map), "map<string, string>")[F.col(column)]
