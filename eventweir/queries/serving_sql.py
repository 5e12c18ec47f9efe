"""DuckDB reference SQL for the served prediction queries."""

from eventweir.queries.common_sql import (
    CONFUSION_METRICS,
    IS_COMPLETE,
    LOG_LOSS,
    ROC_AUC,
    FEATURE_VALUES,
    mid_rank,
    tree_predictions,
)

_PREDICTIONS_WITH_TARGETS = """(FROM served_predictions LEFT JOIN (SELECT entity_id, target FROM curated_labels
    QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY label_timestamp DESC, event_id DESC) = 1
) USING (entity_id))"""

PREDICTIONS_PER_VERSION = """
SELECT model_name, model_version, count(*) AS predictions, round(avg(latency_ms), 2) AS avg_latency_ms,
    round(avg(probability), 3) AS avg_probability
FROM served_predictions WHERE created_at > TIMESTAMP '2025-03-14' GROUP BY ALL
"""

SERVED_MODEL_HISTORY = """
SELECT model_name, model_version, count(*) AS predictions, min(created_at) AS first_served,
    max(created_at) AS last_served, count(version) > 0 AS is_champion, NOT is_champion AND bool_or(is_last) AS stale
FROM (SELECT *, created_at = max(created_at) OVER (PARTITION BY model_name) AS is_last FROM served_predictions)
LEFT JOIN (SELECT model_name AS name, version FROM model_versions WHERE list_contains(aliases, 'champion'))
    ON name = model_name AND version = model_version
GROUP BY model_name, model_version
"""

LATENCY_HISTOGRAM = """
SELECT source, upper_bound_ms, count(*) FILTER (latency_ms <= upper_bound_ms::DOUBLE) AS predictions,
    quantile_cont(latency_ms, 0.5) AS p50_ms, quantile_cont(latency_ms, 0.95) AS p95_ms
FROM served_predictions,
    unnest(['5', '10', '25', '50', '100', '250', '500', '1000', '2500', '+Inf']) bounds(upper_bound_ms)
GROUP BY ALL
"""

CLASSIFICATION_METRICS = f"""
SELECT model_name, model_version, count(*) - count(target) AS unlabelled, {CONFUSION_METRICS}
FROM {_PREDICTIONS_WITH_TARGETS} GROUP BY model_name, model_version
"""

ROC_AUC_BY_VERSION = f"""
SELECT model_name, model_version, count(*) FILTER (target = 1) AS positives, count(*) FILTER (target = 0) AS negatives,
    {ROC_AUC} AS roc_auc
FROM (SELECT *, {mid_rank("model_name, model_version")} FROM {_PREDICTIONS_WITH_TARGETS} WHERE target IS NOT NULL) GROUP BY ALL
"""

DAILY_LOG_LOSS = f"""
SELECT model_name, model_version, created_at::DATE AS served_date, count(*) AS labelled, {LOG_LOSS} AS log_loss
FROM {_PREDICTIONS_WITH_TARGETS} WHERE target IS NOT NULL GROUP BY ALL
"""

TRACE_LINKS = """
SELECT prediction_id, trace_id, count(*) OVER (PARTITION BY trace_id) AS trace_predictions,
    coalesce(events, 0) AS trace_events, event_id, kafka_partition, kafka_offset
FROM served_predictions LEFT JOIN (
    SELECT trace_id, event_id, kafka_partition, kafka_offset, count(*) OVER (PARTITION BY trace_id) AS events
    FROM landing_features
    QUALIFY row_number() OVER (PARTITION BY trace_id ORDER BY ingested_at, kafka_partition, kafka_offset) = 1
) USING (trace_id)
"""

_REPLAYS = tree_predictions(
    f"SELECT prediction_id AS id, model_name, model_version AS version, v FROM stored WHERE {IS_COMPLETE}"
)
REPLAYED_PREDICTIONS = f"""
WITH stored AS MATERIALIZED (SELECT *, {FEATURE_VALUES} AS v FROM served_predictions)
SELECT prediction_id, s.model_name, model_version,
    CASE WHEN m.version IS NULL THEN 'unknown_model' WHEN r.id IS NULL THEN 'incomplete'
        WHEN r.prediction = s.prediction AND abs(r.probability - s.probability) <= 0.000001 THEN 'reproduced'
        ELSE 'differs' END AS status,
    r.probability AS replayed_probability, r.prediction AS replayed_prediction
FROM stored s LEFT JOIN model_versions m ON m.model_name = s.model_name AND m.version = s.model_version
LEFT JOIN {_REPLAYS} r ON r.id = prediction_id
"""

POINT_IN_TIME_CHAMPIONS = """
WITH promotions AS (
    SELECT *, row_number() OVER along AS turn, lead(promoted_at) OVER along AS replaced_at
    FROM model_promotions WINDOW along AS (PARTITION BY model_name ORDER BY promoted_at, promotion_id)
), histories AS (
    SELECT prediction_id, s.model_name, model_version, created_at, arg_max(promotion_id, turn) AS promotion_id,
        arg_max(version, turn) AS champion_version, max(replaced_at) FILTER (version = model_version) AS replaced_at
    FROM served_predictions s LEFT JOIN promotions p ON s.model_name = p.model_name AND promoted_at <= created_at
    GROUP BY ALL
)
SELECT * EXCLUDE (replaced_at),
    CASE WHEN champion_version IS NULL THEN 'no_champion' WHEN champion_version = model_version THEN 'current'
        WHEN replaced_at IS NOT NULL THEN 'stale' ELSE 'unpromoted' END AS status,
    CASE status WHEN 'stale' THEN replaced_at END AS stale_since
FROM histories
"""
