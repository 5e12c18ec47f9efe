"""Table definitions for the platform. Schemas are declared here and never inferred; all timestamps are UTC."""

from __future__ import annotations

from collections.abc import Container
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from eventweir.errors import SchemaMismatch
from eventweir.session import parse_schema


@dataclass(frozen=True)
class Table:
    """A table's name, schema and storage options.

    `arrival` is a timestamp column that lets incremental readers skip entire writes. `dated_by` is a timestamp
    column used to partition each write by day, so date-range reads can prune partitions. Externally written
    files may omit the `optional` columns, which are then read as null.
    """

    name: str
    ddl: str
    arrival: str | None = None
    file_format: str = "parquet"
    optional: tuple[str, ...] = ()
    dated_by: str | None = None

    @property
    def schema(self) -> StructType:
        return parse_schema(self.ddl)


def require_columns(
    df: DataFrame, ddl: str, source_name: str, optional: Container[str] = ()
) -> None:
    """Raise `SchemaMismatch` listing any missing required columns and type mismatches in `df`."""
    if mismatches := find_schema_mismatches(df, ddl, optional):
        raise SchemaMismatch(f"{source_name}: {'; '.join(mismatches.values())}")


def find_schema_mismatches(
    df: DataFrame, ddl: str, optional: Container[str] = ()
) -> dict[str, str]:
    """Return error messages, keyed by column name, for missing required columns and type mismatches in `df`."""
    actual_types = dict(df.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString() for field in parse_schema(ddl)
    }
    return {
        name: (
            f"{name} is {actual_types[name]}, not {expected_type}"
            if name in actual_types
            else f"{name} is missing"
        )
        for name, expected_type in expected_types.items()
        if actual_types.get(name) != expected_type
        and (name in actual_types or name not in optional)
    }


TOPIC_MESSAGES = Table(
    "topic_messages",
    """topic string, kafka_partition int, kafka_offset bigint, message_key string, payload binary,
    broker_timestamp timestamp_ntz""",
)
LANDING_FEATURES = Table(
    "landing_features",
    """event_id string, entity_id string, event_timestamp timestamp_ntz, schema_version string,
    source string, features map<string, double>, trace_id string, kafka_partition int,
    kafka_offset bigint, ingested_at timestamp_ntz""",
    arrival="ingested_at",
)
LANDING_LABELS = Table(
    "landing_labels",
    """event_id string, entity_id string, target smallint, label_timestamp timestamp_ntz,
    schema_version string, kafka_partition int, kafka_offset bigint, ingested_at timestamp_ntz""",
    arrival="ingested_at",
)
LANDING_ORDER = ("ingested_at", "kafka_partition", "kafka_offset")
DEAD_LETTER_DDL = """original_topic string, original_partition int, original_offset bigint, reason string,
    raw_value_base64 string, failed_at timestamp_ntz"""
CURATED_FEATURES = Table(
    "curated_features",
    """event_id string, entity_id string, event_timestamp timestamp_ntz, schema_version string,
    features map<string, double>, source_run_id string, loaded_at timestamp_ntz""",
    dated_by="event_timestamp",
)
CURATED_LABELS = Table(
    "curated_labels",
    """event_id string, entity_id string, target smallint, label_timestamp timestamp_ntz,
    schema_version string, source_run_id string, loaded_at timestamp_ntz""",
)
TRAINING_RECORDS = Table(
    "training_records",
    """entity_id string, feature_event_id string, label_event_id string, event_timestamp timestamp_ntz,
    schema_version string, target smallint, features map<string, double>, label_was_late boolean,
    source_run_id string""",
)
ARCHIVE_LINES = Table(
    "archive_lines", "file_name string, line_no bigint, line_text string"
)
SCORE_REQUESTS = Table(
    "score_requests",
    "request_id bigint, source string, entity_id string, body string, trace_id string, received_at timestamp_ntz",
)
SERVED_PREDICTIONS = Table(
    "served_predictions",
    """prediction_id string, entity_id string, source string, model_name string, model_version string,
    model_run_id string, features map<string, double>, prediction smallint, probability double,
    latency_ms double, trace_id string, created_at timestamp_ntz, request_id bigint, feature_event_id string,
    waited_ms double""",
    arrival="created_at",
    optional=("request_id", "feature_event_id", "waited_ms"),
)
RUN_RECORDS = Table(
    "run_records",
    """run_id string, dag_id string, status string,
    features_watermark_before timestamp_ntz, features_watermark_after timestamp_ntz,
    labels_watermark_before timestamp_ntz, labels_watermark_after timestamp_ntz,
    extracted_features bigint, extracted_labels bigint, invalid_features bigint, invalid_labels bigint,
    curated_features_upserted bigint, curated_labels_upserted bigint, training_records_new bigint,
    error_message string, started_at timestamp_ntz, finished_at timestamp_ntz""",
)
RUN_UPDATES = Table("run_updates", f"write_id bigint, {RUN_RECORDS.ddl}")
MODEL_VERSIONS = Table(
    "model_versions",
    """model_name string, version string, run_id string, aliases array<string>,
    params map<string, string>, tags map<string, string>, signature array<struct<name string, type string>>,
    nodes array<struct<node_id int, feature string, threshold double, left_id int, right_id int,
        n_rows bigint, n_positive bigint>>,
    created_at timestamp_ntz""",
)
RUN_METRICS = Table(
    "run_metrics",
    "run_id string, metric_name string, metric_value double, step bigint, logged_at timestamp_ntz",
)
PROMOTION_REQUESTS = Table(
    "promotion_requests",
    """request_id bigint, model_name string, version string, decided_by string, forced boolean,
    requested_at timestamp_ntz""",
)
MODEL_PROMOTIONS = Table(
    "model_promotions",
    """promotion_id bigint, model_name string, version string, run_id string, from_alias string, to_alias string,
    previous_champion_version string, decided_by string, reason string, criteria map<string, double>,
    candidate_metrics map<string, double>, champion_metrics map<string, double>, promoted_at timestamp_ntz,
    request_id bigint, requested_at timestamp_ntz, overridden boolean""",
    optional=("request_id", "requested_at", "overridden"),
)

# Tables that an export directory may contain, each stored as `<name>.parquet`.
EXPORTED_TABLES = (
    TOPIC_MESSAGES,
    LANDING_FEATURES,
    LANDING_LABELS,
    CURATED_FEATURES,
    CURATED_LABELS,
    ARCHIVE_LINES,
    SCORE_REQUESTS,
    SERVED_PREDICTIONS,
    RUN_UPDATES,
    MODEL_VERSIONS,
    RUN_METRICS,
    PROMOTION_REQUESTS,
    MODEL_PROMOTIONS,
)


@dataclass(frozen=True)
class Dataset:
    """An event type with its source topic and its landing and curated tables."""

    name: str
    topic: str
    time_column: str
    landing: Table
    curated: Table

    @property
    def origin(self) -> list[str]:
        """Lineage columns that are in the landing table but not the curated table."""
        return [
            name
            for name in self.landing.schema.names
            if name not in self.curated.schema.names
        ]

    @property
    def dead_letters(self) -> Table:
        return Table(f"{self.name}.dlq", DEAD_LETTER_DDL, file_format="json")

    @property
    def unsent_dead_letters(self) -> Table:
        """The `dead_letters` files not yet published to the dead-letter topic."""
        return Table(f"{self.name}.dlq.unsent", DEAD_LETTER_DDL, file_format="json")


FEATURES = Dataset(
    "features", "features.v1", "event_timestamp", LANDING_FEATURES, CURATED_FEATURES
)
LABELS = Dataset(
    "labels", "labels.v1", "label_timestamp", LANDING_LABELS, CURATED_LABELS
)
DATASETS = (FEATURES, LABELS)
LANDING_TABLES = (LANDING_FEATURES, LANDING_LABELS)
CURATED_TABLES = (CURATED_FEATURES, CURATED_LABELS)
