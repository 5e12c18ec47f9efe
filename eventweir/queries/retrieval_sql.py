"""DuckDB reference SQL for the historical feature retrieval queries."""

from eventweir.queries.common_sql import (
    LABELS_WITH_FEATURES,
    RETRIEVABLE_READINGS,
    FEATURE_VALUES,
    columns,
    count_feature_mismatches,
    as_of_join_sql,
)

FLAT_FEATURES = f"""
SELECT event_id, entity_id, event_timestamp, schema_version, {columns()}
FROM (SELECT *, {FEATURE_VALUES} AS v FROM curated_features)
"""

POINT_IN_TIME_JOIN = f"""
SELECT event_id AS label_event_id, entity_id, label_timestamp, target, feature_event_id, feature_timestamp, {columns()}
FROM {LABELS_WITH_FEATURES}
"""

TTL_COVERAGE = f"""
WITH ages AS (
    SELECT epoch_us(label_timestamp) - epoch_us(event_timestamp) AS age,
        l.entity_id IN (SELECT entity_id FROM curated_features) AS known
    FROM curated_labels l ASOF LEFT JOIN {RETRIEVABLE_READINGS} f
        ON l.entity_id = f.entity_id AND label_timestamp >= event_timestamp
)
SELECT ttl_seconds, count(known) AS n_labels, count(*) FILTER (age <= ttl_seconds * 1000000) AS matched,
    count(*) FILTER (age > ttl_seconds * 1000000) AS expired, count(*) FILTER (known AND age IS NULL) AS only_later,
    count(*) FILTER (NOT known) AS unknown_entity
FROM unnest([60, 3600, 86400, 315360000]::BIGINT[]) lifetimes(ttl_seconds) LEFT JOIN ages ON true GROUP BY ALL
"""

_FEATURES_DAY_EARLIER = as_of_join_sql(
    "(SELECT *, label_timestamp - INTERVAL 24 HOURS AS asked FROM curated_labels)",
    "asked",
)

LEAK_CHECK = f"""
SELECT own.label_timestamp::DATE AS label_date, count(*) AS n_labels, count(own.feature_event_id) AS matched,
    count(earlier.feature_event_id) AS matched_day_earlier, 0::BIGINT AS leaked,
    count(*) FILTER (newest > own.label_timestamp) AS latest_would_leak
FROM {LABELS_WITH_FEATURES} own JOIN {_FEATURES_DAY_EARLIER} earlier USING (event_id, entity_id)
LEFT JOIN (SELECT entity_id, max(event_timestamp) AS newest FROM curated_features GROUP BY ALL) USING (entity_id)
GROUP BY label_date
"""

_PREDICTIONS_WITH_FEATURES = as_of_join_sql(
    f"""(SELECT prediction_id, entity_id, model_name, model_version, created_at, {FEATURE_VALUES} AS served
        FROM served_predictions WHERE source = 'entity')""",
    "created_at",
)

TRAIN_SERVE_SKEW = f"""
SELECT prediction_id, entity_id, model_name, model_version, feature_event_id,
    CASE WHEN feature_event_id IS NOT NULL THEN {count_feature_mismatches("served", "v")} END::INT AS differing_features,
    differing_features > 0 AS skewed
FROM {_PREDICTIONS_WITH_FEATURES}
"""
