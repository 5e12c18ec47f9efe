"""DuckDB reference SQL for the scoring queries."""

from eventweir.queries.common_sql import (
    ENTITY_REQUESTS,
    IS_COMPLETE,
    MISSING_NAMES,
    FEATURE_NAMES_SQL,
    RAW_REQUESTS,
    UNEXPECTED_NAMES,
    aliased_version_column,
    loadable_version,
    latest_readings,
    served_model_predictions,
)

_CHAMPION_WALKS = served_model_predictions(
    "requests WHERE servable", "request_id", loadable_version("champion")
)
_PREDICTION_ID = "md5(request_id || ':' || version || ':signal_tree') AS prediction_id"
_SCORE = f"""version AS model_version,
    CASE WHEN version IS NOT NULL THEN {aliased_version_column("champion", "run_id")} END AS model_run_id,
    probability, prediction"""

RAW_ANSWERS = f"""
WITH requests AS MATERIALIZED {RAW_REQUESTS}
SELECT request_id, CASE WHEN NOT servable THEN 'invalid' WHEN version IS NULL THEN 'error' ELSE 'ok' END AS outcome,
    {_PREDICTION_ID}, CASE WHEN version IS NOT NULL THEN json_extract_string(doc, '$.entity_id') END AS entity_id,
    {_SCORE}
FROM requests LEFT JOIN {_CHAMPION_WALKS} ON id = request_id
"""

ENTITY_ANSWERS = f"""
WITH requests AS MATERIALIZED {ENTITY_REQUESTS}
SELECT request_id, entity_id,
    CASE WHEN NOT servable THEN 'no_features' WHEN version IS NULL THEN 'error' ELSE 'ok' END AS outcome,
    {_PREDICTION_ID}, CASE WHEN version IS NOT NULL THEN event_id END AS feature_event_id, {_SCORE}
FROM requests LEFT JOIN {_CHAMPION_WALKS} ON id = request_id
"""

REJECTED_REQUESTS = f"""
SELECT request_id, CASE WHEN body IS NULL THEN 'empty_body' WHEN doc IS NULL THEN 'invalid_json'
        WHEN list_sort(names) != list_sort({FEATURE_NAMES_SQL}) THEN 'wrong_feature_names'
        ELSE 'schema_validation_failed' END AS reason,
    CASE reason WHEN 'wrong_feature_names' THEN coalesce(array_to_string({MISSING_NAMES}, ','), '') END AS missing,
    CASE reason WHEN 'wrong_feature_names' THEN coalesce(array_to_string({UNEXPECTED_NAMES}, ','), '') END AS unexpected
FROM {RAW_REQUESTS} WHERE NOT servable
"""

ENTITY_SCORES = f"""
WITH online AS MATERIALIZED (FROM {latest_readings()} WHERE {IS_COMPLETE})
SELECT entity_id, event_id AS feature_event_id,
    champion.probability AS champion_probability, champion.prediction AS champion_prediction,
    candidate.probability AS candidate_probability, candidate.prediction AS candidate_prediction,
    champion.prediction != candidate.prediction AS changed
FROM online
LEFT JOIN {served_model_predictions("online", "entity_id", aliased_version_column("champion"))} champion ON champion.id = entity_id
LEFT JOIN {served_model_predictions("online", "entity_id", aliased_version_column("candidate"))} candidate ON candidate.id = entity_id
"""

PREDICTION_EVENTS = """
SELECT 'predictions.v1' AS topic, IF(entity_id != '', entity_id, prediction_id) AS message_key, prediction_id,
    entity_id, source, model_name, model_version, model_run_id, prediction, probability, created_at AS predicted_at,
    '1.0.0' AS schema_version, trace_id
FROM served_predictions
"""
