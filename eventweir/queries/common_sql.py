"""Shared DuckDB SQL fragments, written for readability rather than performance."""

from __future__ import annotations

from eventweir.functions.features import FEATURE_NAMES

FEATURE_NAMES_SQL = str(list(FEATURE_NAMES))
FEATURE_VALUES = f"[features[name] FOR name IN {FEATURE_NAMES_SQL}]"
IS_COMPLETE = "len([x FOR x IN v IF NOT isnan(x)]) = 28"


def columns(values: str = "v", kind: str = "DOUBLE") -> str:
    """Expand a list of values into one column per feature, cast to the SQL type `kind`."""
    return ", ".join(
        f"CAST({values}[{index}] AS {kind}) AS {name}"
        for index, name in enumerate(FEATURE_NAMES, 1)
    )


def count_feature_mismatches(left: str, right: str) -> str:
    """Count the features in two lists that are missing, non-finite or differ by more than 1e-6."""
    return f"28 - len([i FOR i IN range(1, 29) IF abs({left}[i]::DOUBLE - {right}[i]::DOUBLE) <= 0.000001])"


def latest_readings(where: str = "true") -> str:
    """Select the latest curated reading for each entity, with its feature values as `v`."""
    return f"""(SELECT *, {FEATURE_VALUES} AS v FROM curated_features WHERE {where}
        QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY event_timestamp DESC, event_id DESC) = 1)"""


def safe_ratio(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


# Curated readings that retrieval can return, deduplicated by entity and timestamp.
RETRIEVABLE_READINGS = f"""(SELECT entity_id, event_timestamp, event_id, {FEATURE_VALUES} AS v FROM curated_features
    QUALIFY row_number() OVER (PARTITION BY entity_id, event_timestamp ORDER BY event_id DESC) = 1)"""


def as_of_join_sql(spine: str, timestamp_col: str) -> str:
    """Join `feature_event_id`, `feature_timestamp` and `v` to the spine as of `timestamp_col`."""
    within_ttl = f"f.event_timestamp >= s.{timestamp_col} - INTERVAL 3650 DAYS"
    return f"""(SELECT s.*, CASE WHEN {within_ttl} THEN f.event_id END AS feature_event_id,
        CASE WHEN {within_ttl} THEN f.event_timestamp END AS feature_timestamp, CASE WHEN {within_ttl} THEN f.v END AS v
        FROM {spine} s ASOF LEFT JOIN {RETRIEVABLE_READINGS} f ON s.entity_id = f.entity_id AND s.{timestamp_col} >= f.event_timestamp)"""


LABELS_WITH_FEATURES = as_of_join_sql("curated_labels", "label_timestamp")
TRAINING_FRAME = f"(SELECT * FROM {LABELS_WITH_FEATURES} WHERE {IS_COMPLETE})"

# Union of both landing tables. `unsound` flags rows that violate a rule other than uniqueness.
LANDED = f"""(SELECT *, NOT coalesce(event_id IS NOT NULL AND entity_id IS NOT NULL
        AND event_time BETWEEN TIMESTAMP '2000-01-01' AND TIMESTAMP '2025-03-16'
        AND (len([x FOR x IN v IF x BETWEEN -50 AND 50]) = 28 OR target IN (0, 1)), false) AS unsound
    FROM (SELECT 'features' AS dataset, * EXCLUDE (features), event_timestamp AS event_time, {FEATURE_VALUES} AS v
        FROM landing_features
        UNION ALL BY NAME SELECT 'labels' AS dataset, *, label_timestamp AS event_time FROM landing_labels))"""
CURATED = f"""(SELECT 'features' AS dataset, * EXCLUDE (features), event_timestamp AS event_time, {FEATURE_VALUES} AS v
    FROM curated_features
    UNION ALL BY NAME SELECT 'labels' AS dataset, *, label_timestamp AS event_time FROM curated_labels)"""


def validated_batches(batch_expr: str = "0", where: str = "true") -> str:
    """Select landing rows with their `batch` and an `invalid` flag evaluated within that batch."""
    return f"""(SELECT *, unsound OR count(*) OVER (PARTITION BY dataset, batch, event_id) > 1 AS invalid
        FROM (SELECT *, {batch_expr} AS batch FROM {LANDED} WHERE {where}))"""


def _is_number(value: str) -> str:
    return rf"""coalesce(json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR json_type({value}) = 'VARCHAR'
        AND regexp_full_match(json_extract_string({value}, '$'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), false)"""


def _text_error(field_name: str, default_type: str = "") -> str:
    return f"(coalesce(json_type(doc, '$.{field_name}'), '{default_type}') != 'VARCHAR')::INT"


def _parse_timestamp(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
        THEN TRY_CAST(regexp_replace({text}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
            - to_minutes(coalesce(TRY_CAST(regexp_extract({text}, '([+-]\d\d):\d\d$', 1) AS INT) * 60
                + TRY_CAST(regexp_replace({text}, '.*([+-])\d\d:(\d\d)$', '\1\2') AS INT), 0)) END"""


_PAYLOAD_FEATURE_NAMES = "CASE WHEN json_type(doc, '$.features') = 'OBJECT' THEN json_keys(doc, '$.features') END"
_FEATURE_ERRORS = f"""CASE WHEN names IS NULL THEN 1 ELSE coalesce(
    nullif(len([x FOR x IN json_extract(doc, '$.features.*') IF NOT {_is_number("x")}]), 0),
    (list_sort(names) != list_sort({FEATURE_NAMES_SQL}))::INT) END"""
_PAYLOAD_FEATURE_VALUES = f"TRY_CAST(json_extract_string(doc, {[f'$.features.{name}' for name in FEATURE_NAMES]}) AS DOUBLE[])"
MISSING_NAMES = f"list_sort([name FOR name IN {FEATURE_NAMES_SQL} IF NOT list_contains(names, name)])"
UNEXPECTED_NAMES = f"list_sort([name FOR name IN names IF NOT list_contains({FEATURE_NAMES_SQL}, name)])"

# Deduplicated messages from both topics, with their validation status, error count and parsed fields.
MESSAGES = f"""(WITH documents AS (
    SELECT *, CASE WHEN json_valid(try(decode(payload))) THEN try(decode(payload))::JSON END AS doc
    FROM (SELECT DISTINCT * FROM topic_messages WHERE topic IN ('features.v1', 'labels.v1'))
), members AS (
    SELECT *, json_extract_string(doc, '$.event_id') AS event_id, json_extract_string(doc, '$.entity_id') AS entity_id,
        json_extract_string(doc, '$.trace_id') AS trace_id,
        coalesce(json_extract_string(doc, '$.schema_version'), '1.0.0') AS schema_version,
        CASE topic WHEN 'features.v1'
            THEN coalesce(json_extract_string(doc, '$.source'), 'source_simulator') END AS source,
        json_extract_string(doc, IF(topic = 'labels.v1', '$.label_timestamp', '$.event_timestamp')) AS time_text,
        CASE WHEN {_is_number("json_extract(doc, '$.target')")}
            THEN list_position([0, 1], TRY_CAST(json_extract_string(doc, '$.target') AS DOUBLE)) - 1 END AS target,
        {_PAYLOAD_FEATURE_NAMES} AS names, {_PAYLOAD_FEATURE_VALUES} AS v,
        ['event_id', 'entity_id', 'schema_version'] || IF(topic = 'labels.v1', ['target', 'label_timestamp'],
            ['trace_id', 'event_timestamp', 'source', 'features']) AS allowed
    FROM documents
), counted AS (
    SELECT *, {_parse_timestamp("time_text")} AS event_time,
        CASE WHEN doc IS NULL THEN NULL WHEN json_type(doc) != 'OBJECT' THEN 1
        ELSE len([name FOR name IN json_keys(doc) IF NOT list_contains(allowed, name)]) + (event_time IS NULL)::INT
            + {_text_error("event_id")} + {_text_error("entity_id")} + {_text_error("schema_version", "VARCHAR")}
            + IF(topic = 'labels.v1', (target IS NULL)::INT,
                {_text_error("trace_id")} + {_text_error("source", "VARCHAR")} + {_FEATURE_ERRORS})
        END AS error_count
    FROM members
)
SELECT *, CASE WHEN payload IS NULL THEN 'empty_message_value' WHEN doc IS NULL THEN 'invalid_json'
    WHEN error_count > 0 THEN 'schema_validation_failed' ELSE 'valid' END AS status
FROM counted)"""

# Whether a row of MESSAGES would be valid after dropping its unknown fields and feature names.
_NUMERIC_FEATURE_COUNT = f"""len([x FOR x IN json_extract(doc, {[f"$.features.{name}" for name in FEATURE_NAMES]})
    IF {_is_number("x")}])"""
IS_REPAIRABLE = f"""coalesce(json_type(doc) = 'OBJECT' AND (topic = 'labels.v1' OR {_NUMERIC_FEATURE_COUNT} = 28)
    AND error_count = len([name FOR name IN json_keys(doc) IF NOT list_contains(allowed, name)])
        + IF(topic = 'labels.v1', 0, {_FEATURE_ERRORS}), false)"""
FAILURE_REASON = "coalesce(status || ': ' || error_count || ' error(s)', status)"
ARRIVAL_ORDER = "broker_timestamp, kafka_partition, kafka_offset"
LANDED_IDS = """(SELECT 'features.v1' AS topic, event_id FROM landing_features
    UNION SELECT 'labels.v1', event_id FROM landing_labels)"""
MESSAGE_OUTCOMES = f"""(SELECT m.*, CASE WHEN status != 'valid' THEN 'dlq'
        WHEN l.event_id IS NULL AND row_number() OVER (PARTITION BY m.topic, status, m.event_id ORDER BY {ARRIVAL_ORDER}) = 1
        THEN 'persisted' ELSE 'duplicate_skipped' END AS outcome
    FROM {MESSAGES} m LEFT JOIN {LANDED_IDS} l ON m.topic = l.topic AND m.event_id = l.event_id)"""

RAW_REQUESTS = f"""(SELECT *, {_PAYLOAD_FEATURE_VALUES} AS v, coalesce({_FEATURE_ERRORS} = 0
        AND list_has_all(['features', 'entity_id'], json_keys(doc))
        AND (coalesce(json_type(doc, '$.entity_id'), 'NULL') = 'NULL' OR json_type(doc, '$.entity_id') = 'VARCHAR'
            AND length(json_extract_string(doc, '$.entity_id')) <= 64), false) AS servable
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc, {_PAYLOAD_FEATURE_NAMES} AS names
        FROM score_requests WHERE source = 'raw'))"""
ENTITY_REQUESTS = f"""(SELECT r.*, o.event_id, o.event_timestamp, o.v, o.event_id IS NOT NULL AS servable
    FROM score_requests r LEFT JOIN (SELECT * FROM {latest_readings()} WHERE {IS_COMPLETE}) o USING (entity_id)
    WHERE r.source = 'entity')"""
REQUESTS = f"""(SELECT request_id, source, received_at, servable, v FROM {RAW_REQUESTS}
    UNION ALL SELECT request_id, source, received_at, servable, v FROM {ENTITY_REQUESTS})"""


def aliased_version_column(alias: str, column: str = "version") -> str:
    """Select a column from the served model's version with the given alias."""
    return f"""(SELECT {column} FROM model_versions
        WHERE model_name = 'signal_tree' AND list_contains(aliases, '{alias}'))"""


def loadable_version(alias: str) -> str:
    """Select the served model's version with the given alias, if its signature matches the feature view."""
    expected_signature = [f"{name} float" for name in FEATURE_NAMES]
    actual_signature = "[field.name || ' ' || field.type FOR field IN signature]"
    return aliased_version_column(
        alias, f"CASE WHEN {actual_signature} = {expected_signature} THEN version END"
    )


def tree_predictions(input_sql: str) -> str:
    """Compute the `probability` for each input `id`, `model_name` and `version` from its feature values `v`."""
    feature_value = f"v[list_position({FEATURE_NAMES_SQL}, feature)]"
    return f"""(WITH RECURSIVE
    tree AS (SELECT model_name, version, unnest(nodes, recursive := true) FROM model_versions),
    walk AS (
        SELECT id, model_name, version, v, 0 AS node_id FROM ({input_sql})
        UNION ALL
        SELECT id, model_name, version, v,
            IF(coalesce(TRY_CAST({feature_value} AS FLOAT)::DOUBLE, {feature_value}) <= threshold, left_id, right_id)
        FROM walk JOIN tree USING (model_name, version, node_id) WHERE feature IS NOT NULL
    )
    SELECT id, model_name, version, n_positive / n_rows AS probability, (probability >= 0.5)::SMALLINT AS prediction
    FROM walk JOIN tree USING (model_name, version, node_id) WHERE feature IS NULL)"""


def served_model_predictions(relation: str, id_column: str, version: str) -> str:
    """Apply `tree_predictions` with the given version of the served model."""
    return tree_predictions(
        f"SELECT {id_column} AS id, 'signal_tree' AS model_name, {version} AS version, v FROM {relation}"
    )


# Aggregates over rows with `target`, `prediction` and `probability`.
CONFUSION_METRICS = f"""count(*) FILTER (target = 0 AND prediction = 0) AS tn,
    count(*) FILTER (target = 0 AND prediction = 1) AS fp,
    count(*) FILTER (target = 1 AND prediction = 0) AS fn,
    count(*) FILTER (target = 1 AND prediction = 1) AS tp,
    {safe_ratio("tp + tn", "tn + fp + fn + tp")} AS accuracy, {safe_ratio("tp", "tp + fp")} AS "precision",
    {safe_ratio("tp", "tp + fn")} AS recall, {safe_ratio("2 * tp", "2 * tp + fp + fn")} AS f1"""
LOG_LOSS = """avg(-ln(least(greatest(IF(target = 1, probability, 1 - probability), pow(2, -52)), 1 - pow(2, -52))))
    FILTER (target IS NOT NULL)"""
# The Mann-Whitney form of the ROC AUC, for rows with a `mid_rank`.
ROC_AUC = """(sum(mid_rank * target) - sum(target) * (sum(target) + 1) / 2)
    / nullif(sum(target) * sum(1 - target), 0)"""


def mid_rank(partition_by: str) -> str:
    return f"""rank() OVER (PARTITION BY {partition_by} ORDER BY probability)
        + (count(*) OVER (PARTITION BY {partition_by}, probability) - 1) / 2 AS mid_rank"""
