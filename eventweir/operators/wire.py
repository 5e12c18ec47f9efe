"""Strict validation of JSON payloads: each yields a typed record, or a failure status with an error count."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.functions.expressions import computed_once, sql_text, sql_string_array
from eventweir.functions.features import (
    FEATURE_NAMES,
    feature_names_array,
    feature_vector,
    is_complete,
)
from eventweir.functions.json_values import as_number_map, as_target, as_text, as_time
from eventweir.tables import DATASETS, FEATURES, LABELS, Dataset

VALID = "valid"
EMPTY = "empty_message_value"
INVALID_JSON = "invalid_json"
SCHEMA_FAILED = "schema_validation_failed"

SCHEMA_VERSION = "1.0.0"
MAX_REQUEST_ENTITY_LENGTH = 64

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


@dataclass(frozen=True)
class JsonField:
    """A field of a JSON object. `read` converts its value to the expected type, or to null if it is invalid."""

    name: str
    read: Callable[[Column], Column]
    required: bool = True
    nullable: bool = False
    default: str | None = None


def _as_request_entity(value: Column) -> Column:
    return F.when(
        F.length(as_text(value)) <= MAX_REQUEST_ENTITY_LENGTH, value.cast("string")
    )


# A JSON object with exactly the declared feature names, each mapped to a number.
FEATURES_FIELD = JsonField("features", as_number_map)

FEATURE_EVENT_SCHEMA = (
    JsonField("event_id", as_text),
    JsonField("entity_id", as_text),
    JsonField("trace_id", as_text),
    JsonField("event_timestamp", as_time),
    JsonField("schema_version", as_text, required=False, default=SCHEMA_VERSION),
    JsonField("source", as_text, required=False, default="source_simulator"),
    FEATURES_FIELD,
)
LABEL_EVENT_SCHEMA = (
    JsonField("event_id", as_text),
    JsonField("entity_id", as_text),
    JsonField("target", as_target),
    JsonField("label_timestamp", as_time),
    JsonField("schema_version", as_text, required=False, default=SCHEMA_VERSION),
)
SCORE_REQUEST_SCHEMA = (
    JsonField("entity_id", _as_request_entity, required=False, nullable=True),
    FEATURES_FIELD,
)

EVENT_SCHEMAS = {FEATURES.topic: FEATURE_EVENT_SCHEMA, LABELS.topic: LABEL_EVENT_SCHEMA}


def validate_messages(
    messages_df: DataFrame, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Validate messages from the datasets' topics, each against its topic's schema, in a single pass."""
    schemas = {dataset.topic: EVENT_SCHEMAS[dataset.topic] for dataset in datasets}
    return validate_payloads(
        messages_df.filter(F.col("topic").isin(*schemas)), "payload", "topic", schemas
    )


def filter_valid_events(messages_df: DataFrame) -> DataFrame:
    """Return the messages from both topics that pass `validate_messages`."""
    return validate_messages(messages_df).filter(F.col("status") == VALID)


def drop_unknown_fields(json_text: Column, topic: Column) -> Column:
    """Drop fields and feature names that are not in the topic's schema. Return null unless given a JSON object."""

    def filter_keys(value: Column, allowed_keys: Column) -> Column:
        return F.map_filter(
            value.try_cast("map<string, variant>"),
            lambda key, _: F.array_contains(allowed_keys, key),
        )

    def drop_unknown_features(name: Column, value: Column) -> Column:
        filtered = F.parse_json(F.to_json(filter_keys(value, feature_names_array())))
        return F.coalesce(F.when(name == FEATURES_FIELD.name, filtered), value)

    fields_by_topic = {
        name: [field.name for field in schema] for name, schema in EVENT_SCHEMAS.items()
    }
    allowed_fields = (
        F.when(topic == name, F.lit(names)) for name, names in fields_by_topic.items()
    )
    return F.to_json(
        F.transform_values(
            filter_keys(F.try_parse_json(json_text), F.coalesce(*allowed_fields)),
            drop_unknown_features,
        )
    )


def failure_reason() -> Column:
    """Return a validated row's status, followed by its error count if it has one."""
    return F.expr("concat_ws(': ', status, error_count || ' error(s)')")


def validate_payloads(
    df: DataFrame,
    payload_col: str,
    schema_col: str,
    schemas: Mapping[str, Sequence[JsonField]],
) -> DataFrame:
    """Validate `payload_col` against the schema named in `schema_col`. No rows are dropped.

    Adds `status`, `error_count` and one typed column per field, which is null unless the payload is valid. The
    features object yields two columns instead: `vector` for valid payloads and `feature_names` for invalid ones.
    Behavior is undefined for objects with duplicate keys, which may be accepted or rejected.
    """
    fields = {field.name: field for schema in schemas.values() for field in schema}
    scalar_fields = [field for field in fields.values() if field is not FEATURES_FIELD]
    parsed_df = _parse_payload(df, payload_col, list(fields.values()))

    typed_columns = {
        f"_typed_{field.name}": field.read(F.col(f"_raw_{field.name}"))
        for field in scalar_fields
    }
    if FEATURES_FIELD.name in fields:
        typed_columns["_vector"] = F.when(
            F.col("_features").isNotNull(), feature_vector("_features")
        )

    def dispatch_by_schema(value: Callable[[Sequence[JsonField]], Column]) -> Column:
        return F.coalesce(
            *(
                F.when(F.col(schema_col) == name, value(schema))
                for name, schema in schemas.items()
            )
        )

    def build_output_column(name: str) -> Column:
        defaults = (
            f"IF({schema_col} = {sql_text(schema_name)}, {sql_text(field.default)}, NULL)"
            for schema_name, schema in schemas.items()
            for field in schema
            if field.name == name and field.default is not None
        )
        return F.expr(
            f"IF(_errors = 0, coalesce({', '.join([f'_typed_{name}', *defaults])}), NULL) AS {name}"
        )

    status_sql = f"""CASE WHEN {payload_col} IS NULL THEN '{EMPTY}' WHEN _errors IS NULL THEN '{INVALID_JSON}'
        WHEN _errors > 0 THEN '{SCHEMA_FAILED}' ELSE '{VALID}' END AS status"""
    outputs = [
        F.expr(status_sql),
        F.expr("_errors AS error_count"),
        *(build_output_column(field.name) for field in scalar_fields),
    ]
    if FEATURES_FIELD.name in fields:
        outputs.append(F.expr("IF(_errors = 0, _vector, NULL) AS vector"))
        outputs.append(
            F.expr("IF(_errors > 0, map_keys(_features), NULL) AS feature_names")
        )

    error_count = F.when(
        F.col("_names").isNotNull(), dispatch_by_schema(_count_errors)
    ).when(F.col("_is_json"), 1)
    return (
        parsed_df.withColumns(typed_columns)
        .withColumn("_errors", error_count)
        .select(*df.columns, computed_once(*outputs))
    )


def _parse_payload(
    df: DataFrame, payload_col: str, fields: Sequence[JsonField]
) -> DataFrame:
    """Add `_is_json`, the object's keys as `_names`, a `_raw_` column per scalar field, and `_features`.

    Spark's JSON parsers ignore trailing content after the first value. To detect it, the payload is wrapped in
    an array and followed by a sentinel: it is a single JSON value if and only if the sentinel is the second element.
    The sentinel (`_seal`) contains the payload's own hash, so a payload cannot forge it.

    The typed parser is the fast path and handles nearly all payloads. Only those it fails on, such as quoted
    numbers, fall back to variant parsing, which accepts any JSON but costs three times as much.
    """
    field_ddls = [
        f"{field.name} {'map<string, double>' if field is FEATURES_FIELD else 'variant'}"
        for field in fields
    ]
    typed_schema = (
        f"items array<struct<{', '.join(field_ddls)}, _seal bigint>>, error string"
    )
    text_sql = f"string({payload_col})"
    wrapped_sql = f"""concat('{{"items":[', try_validate_utf8({text_sql}), ',{{"_seal":', _seal, '}}]}}')"""
    parsed_df = (
        df.withColumn("_seal", F.xxhash64(payload_col))
        .withColumn(
            "_quick",
            F.from_json(F.expr(wrapped_sql), typed_schema, _STRICT_JSON_OPTIONS),
        )
        .withColumn(
            "_settled",
            F.expr("_quick.error IS NULL AND get(_quick.items, 1)._seal <=> _seal"),
        )
        .withColumn(
            "_thorough", F.expr(f"IF(_settled, NULL, try_parse_json({wrapped_sql}))")
        )
        .withColumn(
            "_is_json",
            F.expr(
                "_settled OR try_variant_get(_thorough, '$.items[1]._seal', 'long') <=> _seal"
            ),
        )
    )

    columns = {"_names": F.expr(f"IF(_is_json, json_object_keys({text_sql}), NULL)")}
    for field in fields:
        fast_path = F.when(
            F.col("_settled"), F.expr(f"get(_quick.items, 0).{field.name}")
        )
        fallback = F.expr(
            f"IF(_is_json, try_variant_get(_thorough, '$.items[0].{field.name}'), NULL)"
        )
        if field is FEATURES_FIELD:
            columns["_features"] = fast_path.otherwise(field.read(fallback))
        else:
            columns[f"_raw_{field.name}"] = fast_path.otherwise(fallback)
    return parsed_df.withColumns(columns)


def _count_errors(schema: Sequence[JsonField]) -> Column:
    """Count one error per unknown field, missing required field and invalid value."""
    error_count = F.expr(
        f"size(array_except(_names, {sql_string_array(field.name for field in schema)}))"
    )
    for field in schema:
        error_count += (
            _count_feature_errors()
            if field is FEATURES_FIELD
            else _count_field_errors(field)
        )
    return error_count


def _count_field_errors(field: JsonField) -> Column:
    valid_conditions = [f"_typed_{field.name} IS NOT NULL"]
    if not field.required:
        valid_conditions.append(f"NOT array_contains(_names, {sql_text(field.name)})")
    if field.nullable:
        valid_conditions.append(
            f"_raw_{field.name} IS NULL OR is_variant_null(_raw_{field.name})"
        )
    return F.expr(f"IF({' OR '.join(valid_conditions)}, 0, 1)")


def _count_feature_errors() -> Column:
    """Count one error per non-numeric value, or else one if the feature names are wrong or there is no object."""
    matches_schema = is_complete("_vector") & (
        F.size("_features") == len(FEATURE_NAMES)
    )
    non_numeric_count = F.expr(
        "size(filter(map_values(_features), value -> value IS NULL))"
    )
    return F.when(matches_schema, 0).otherwise(F.greatest(non_numeric_count, F.lit(1)))
