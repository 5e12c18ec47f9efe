"""Validation, audit and monitoring queries for Kafka topics and landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventweir.functions.features import missing_names, unexpected_names
from eventweir.functions.histograms import (
    BATCH_SIZE_BOUNDS,
    bucket_labels,
    cumulative_counts,
)
from eventweir.operators import wire
from eventweir.operators.keyed import first_per_key, union_by_name
from eventweir.operators.skew import repartition_small_scan
from eventweir.queries.workspace import union_datasets, resolve_output_dir, read
from eventweir.sources import files
from eventweir.sources.topics import ARRIVAL_ORDER
from eventweir.sources.warehouse import Snapshot, open_tables
from eventweir.tables import (
    CURATED_TABLES,
    DATASETS,
    FEATURES,
    LABELS,
    LANDING_ORDER,
    LANDING_TABLES,
    TOPIC_MESSAGES,
    Dataset,
    Table,
)

ENTITY_PREFIX = "det-"
ENTITY_DIGITS = 9


def validate_feature_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature message's validation status, error count and, if valid, parsed fields."""
    fields = (
        "event_id",
        "entity_id",
        "trace_id",
        "event_timestamp",
        "schema_version",
        "source",
    )
    return _validate_dataset_messages(spark, data_dir, FEATURES, fields)


def validate_label_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label message's validation status, error count and, if valid, parsed fields."""
    return _validate_dataset_messages(
        spark,
        data_dir,
        LABELS,
        ("event_id", "entity_id", "target", "label_timestamp", "schema_version"),
    )


def dead_letter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, share and first occurrence of pending dead letters per topic and failure reason."""
    validated = wire.validate_messages(
        repartition_small_scan(read(spark, data_dir, TOPIC_MESSAGES))
    )
    messages = validated.select(
        "topic", *ARRIVAL_ORDER, "status", wire.failure_reason().alias("reason")
    ).distinct()
    reason_counts = first_per_key(
        messages,
        ["topic", "status", "reason"],
        ARRIVAL_ORDER,
        F.count("*").alias("messages"),
    )
    shares = reason_counts.withColumn(
        "share", F.col("messages") / F.sum("messages").over(Window.partitionBy("topic"))
    )
    return shares.filter(F.col("status") != wire.VALID).selectExpr(
        "topic",
        "reason",
        "messages",
        "share",
        "broker_timestamp AS first_seen",
        "kafka_partition AS first_partition",
        "kafka_offset AS first_offset",
    )


def feature_name_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing and unexpected feature names with message counts and first and last seen times."""
    validated = wire.validate_messages(
        repartition_small_scan(read(spark, data_dir, TOPIC_MESSAGES)), [FEATURES]
    )
    schema_failures = validated.filter(F.col("status") == wire.SCHEMA_FAILED).select(
        "kafka_partition",
        "kafka_offset",
        "broker_timestamp",
        missing_names("feature_names").alias("missing"),
        unexpected_names("feature_names").alias("unexpected"),
    )
    return (
        schema_failures.distinct()
        .unpivot("broker_timestamp", ["missing", "unexpected"], "problem", "names")
        .withColumn("feature_name", F.explode("names"))
        .groupBy("problem", "feature_name")
        .agg(
            F.count("*").alias("messages"),
            F.min("broker_timestamp").alias("first_seen"),
            F.max("broker_timestamp").alias("last_seen"),
        )
    )


def duplicate_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event ids that were resent or already ingested. Multiple distinct payloads indicate id reuse."""
    tables = open_tables(spark, data_dir)
    # Compare payloads by a collision-resistant hash to avoid shuffling the full payloads.
    messages = wire.filter_valid_events(
        repartition_small_scan(tables.read(TOPIC_MESSAGES))
    ).selectExpr(
        "topic",
        "event_id",
        "kafka_partition",
        "kafka_offset",
        "broker_timestamp",
        "unhex(sha2(payload, 256)) AS digest",
    )
    return (
        union_by_name(
            [messages.distinct(), _landed_by_topic(tables).select("topic", "event_id")]
        )
        .groupBy("topic", "event_id")
        .agg(
            F.count("digest").alias("messages"),
            F.count_distinct("digest").alias("distinct_payloads"),
            F.expr("any(digest IS NULL) AS already_landed"),
            F.min("broker_timestamp").alias("first_seen"),
            F.max("broker_timestamp").alias("last_seen"),
        )
        .filter("messages > 1 OR (messages = 1 AND already_landed)")
    )


def landing_keep_first(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate both landing tables by event id, keeping the first ingested row; write and return the result."""
    tables = open_tables(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)

    def write_deduplicated(dataset: Dataset) -> DataFrame:
        rows_with_id = tables.read(dataset.landing).filter("event_id IS NOT NULL")
        deduplicated = first_per_key(
            rows_with_id,
            ["event_id"],
            LANDING_ORDER,
            F.expr("count(*) - 1 AS skipped_rows"),
        )
        return files.write_parquet(
            deduplicated, f"{output_path}/{dataset.landing.name}.parquet"
        ).rows

    lineage_columns = ("kafka_partition", "kafka_offset", "ingested_at")
    return union_datasets(spark, write_deduplicated).select(
        "dataset",
        "event_id",
        "entity_id",
        "event_time",
        *lineage_columns,
        "skipped_rows",
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingest consumer's offset lag per partition and per topic."""
    tables = open_tables(spark, data_dir)
    pending = tables.read(TOPIC_MESSAGES).filter(
        F.col("topic").isin([dataset.topic for dataset in DATASETS])
    )
    return (
        union_by_name(
            [pending, _landed_by_topic(tables).withColumn("landed", F.lit(True))]
        )
        .groupBy("topic", "kafka_partition")
        .agg(
            F.expr(
                "coalesce(max(kafka_offset) FILTER (WHERE landed) + 1, min(kafka_offset)) AS next_offset"
            ),
            F.expr("max(kafka_offset) + 1 AS end_offset"),
        )
        .withColumn("partition_lag", F.expr("end_offset - next_offset"))
        .withColumn(
            "topic_lag", F.sum("partition_lag").over(Window.partitionBy("topic"))
        )
    )


def uniqueness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that event ids are unique and non-null in each landing and curated table, using exact counts."""
    tables = open_tables(spark, data_dir)

    def audit_table(table: Table) -> DataFrame:
        id_counts = tables.read(table).groupBy("event_id").count()
        return id_counts.selectExpr(
            f"'{table.name}' AS table_name",
            "coalesce(sum(count), 0) AS total_rows",
            "coalesce(sum(count) FILTER (WHERE event_id IS NULL), 0) AS null_ids",
            "count(event_id) AS distinct_ids",
            "count(event_id) FILTER (WHERE count > 1) AS repeated_ids",
        )

    audits = union_by_name(map(audit_table, (*LANDING_TABLES, *CURATED_TABLES)))
    return audits.withColumn("passed", F.expr("total_rows = distinct_ids"))


def next_entity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index a restarted producer must resume from to avoid reusing a known entity id."""
    tables = open_tables(spark, data_dir)
    entity_ids = union_by_name(
        tables.read(table).select("entity_id")
        for table in (FEATURES.landing, FEATURES.curated)
    )
    entity_index = F.regexp_extract(
        "entity_id", rf"^{ENTITY_PREFIX}([0-9]{{{ENTITY_DIGITS}}})\z", 1
    ).try_cast("bigint")
    id_format = f"{ENTITY_PREFIX}%0{ENTITY_DIGITS}d"
    return entity_ids.agg(
        F.coalesce(F.max(entity_index), F.lit(0)).alias("highest")
    ).selectExpr(
        f"printf('{id_format}', highest) AS max_entity_id",
        "highest + 1 AS next_index",
        f"printf('{id_format}', highest + 1) AS next_entity_id",
    )


def ingest_batch_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cumulative histogram of ingest batch sizes, with batch and row counts per bucket."""
    tables = open_tables(spark, data_dir)
    batch_sizes = (
        union_by_name(
            tables.read(table).select("ingested_at") for table in LANDING_TABLES
        )
        .groupBy("ingested_at")
        .count()
    )
    histogram = batch_sizes.agg(
        bucket_labels(BATCH_SIZE_BOUNDS).alias("upper_bound"),
        cumulative_counts("count", BATCH_SIZE_BOUNDS).alias("batches"),
        cumulative_counts("count", BATCH_SIZE_BOUNDS, weight="count").alias(
            "landed_rows"
        ),
    )
    return histogram.select(F.inline(F.arrays_zip(*histogram.columns)))


def _validate_dataset_messages(
    spark: SparkSession, data_dir: str, dataset: Dataset, members: tuple[str, ...]
) -> DataFrame:
    validated = wire.validate_messages(
        repartition_small_scan(read(spark, data_dir, TOPIC_MESSAGES)), [dataset]
    )
    return validated.select(
        "kafka_partition", "kafka_offset", "status", "error_count", *members
    ).distinct()


def _landed_by_topic(tables: Snapshot) -> DataFrame:
    return union_by_name(
        tables.read(dataset.landing).withColumn("topic", F.lit(dataset.topic))
        for dataset in DATASETS
    )
