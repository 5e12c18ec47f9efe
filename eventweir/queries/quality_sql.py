"""DuckDB reference SQL defining the expected results of the data quality queries."""

from eventweir.queries.common_sql import (
    CURATED,
    LANDED,
    FEATURE_NAMES_SQL,
    validated_batches,
    safe_ratio,
)

_FAILURES = f"""(SELECT *, list_sort([label FOR label IN [
        CASE WHEN event_id IS NULL THEN 'event_id:not_null' WHEN copies > 1 THEN 'event_id:unique' END,
        CASE WHEN entity_id IS NULL THEN 'entity_id:not_null' END,
        IF(dataset = 'labels', 'label_timestamp:', 'event_timestamp:') || CASE WHEN event_time IS NULL THEN 'not_null'
            WHEN event_time < TIMESTAMP '2000-01-01' THEN 'min_time'
            WHEN event_time > TIMESTAMP '2025-03-16' THEN 'max_time' END,
        CASE WHEN dataset = 'labels' AND target IS NULL THEN 'target:not_null'
            WHEN target NOT IN (0, 1) THEN 'target:in_set' END
    ] || [{FEATURE_NAMES_SQL}[i] || CASE WHEN dataset = 'labels' THEN NULL WHEN coalesce(isnan(v[i]), true) THEN ':not_null'
        WHEN abs(v[i]) > 50 THEN ':in_range' END FOR i IN range(1, 29)] IF label IS NOT NULL]) AS broken
    FROM (SELECT *, count(*) OVER (PARTITION BY dataset, event_id) AS copies FROM {LANDED}))"""

QUARANTINED_FEATURES = f"""
SELECT event_id, entity_id, event_timestamp, kafka_partition, kafka_offset, array_to_string(broken, ',') AS failures
FROM {_FAILURES} WHERE dataset = 'features' AND len(broken) > 0
"""

QUARANTINED_LABELS = f"""
SELECT event_id, entity_id, target, label_timestamp, kafka_partition, kafka_offset,
    array_to_string(broken, ',') AS failures
FROM {_FAILURES} WHERE dataset = 'labels' AND len(broken) > 0
"""

VALIDATION_REPORT = f"""
WITH checked AS {_FAILURES}, totals AS (
    SELECT dataset, count(*) AS total_rows, count(*) FILTER (len(broken) = 0) AS valid_rows,
        total_rows - valid_rows AS invalid_rows, invalid_rows / total_rows AS invalid_fraction
    FROM checked GROUP BY dataset
), counts AS (
    SELECT dataset, split_part(label, ':', 1) AS column_name, split_part(label, ':', 2) AS check_name,
        count(*) AS failure_count
    FROM (SELECT dataset, unnest(broken) AS label FROM checked) GROUP BY ALL
)
FROM counts JOIN totals USING (dataset)
"""

_WINDOW_END = "time_bucket(INTERVAL 5 MINUTES, ingested_at - INTERVAL 1 MICROSECOND) + INTERVAL 5 MINUTES"
_BATCH_COUNTS = """count(*) FILTER (dataset = 'features') AS feature_rows,
    count(*) FILTER (dataset = 'features' AND invalid) AS invalid_features,
    count(*) FILTER (dataset = 'labels') AS label_rows,
    count(*) FILTER (dataset = 'labels' AND invalid) AS invalid_labels"""
_PASSES_GATE = (
    "invalid_features * 20 <= feature_rows AND invalid_labels * 20 <= label_rows"
)

GATE_BY_WINDOW = f"""
SELECT batch AS window_end, {_BATCH_COUNTS}, {safe_ratio("invalid_features", "feature_rows")} AS feature_fraction,
    {safe_ratio("invalid_labels", "label_rows")} AS label_fraction, {_PASSES_GATE} AS passed
FROM {validated_batches(_WINDOW_END)} GROUP BY batch
"""

GATED_CATCH_UP = f"""
WITH RECURSIVE landed AS MATERIALIZED (SELECT dataset, event_id, ingested_at, unsound FROM {LANDED}),
runs AS (
    SELECT TIMESTAMP '2025-03-11' AS upper_bound, TIMESTAMP '1970-01-01' AS watermark_before,
        0::BIGINT AS feature_rows, 0::BIGINT AS invalid_features, 0::BIGINT AS label_rows, 0::BIGINT AS invalid_labels,
        NULL::VARCHAR AS status, TIMESTAMP '1970-01-01' AS watermark_after
    UNION ALL
    SELECT *, IF({_PASSES_GATE}, 'success', 'failed'), IF({_PASSES_GATE}, bound, watermark)
    FROM (
        SELECT bound, watermark, {_BATCH_COUNTS}
        FROM (
            SELECT *, unsound OR count(*) OVER (PARTITION BY dataset, event_id) > 1 AS invalid
            FROM (SELECT upper_bound + INTERVAL 1 HOUR AS bound, watermark_after AS watermark
                FROM runs WHERE upper_bound < TIMESTAMP '2025-03-14')
            LEFT JOIN landed ON ingested_at > watermark AND ingested_at <= bound
        ) GROUP BY bound, watermark
    )
)
SELECT upper_bound, status, watermark_before, watermark_after,
    feature_rows, invalid_features, label_rows, invalid_labels
FROM runs WHERE status IS NOT NULL
"""

LANDING_RECONCILIATION = f"""
SELECT l.dataset, l.ingested_at::DATE AS ingest_date, count(*) AS landed_rows, count(*) - count(l.event_id) AS no_id,
    count(l.event_id) - count(c.event_id) AS not_curated,
    count(*) FILTER (l.entity_id = c.entity_id AND l.event_time = c.event_time
        AND l.target IS NOT DISTINCT FROM c.target AND l.v IS NOT DISTINCT FROM c.v) AS same_content,
    count(c.event_id) - same_content AS other_content
FROM {LANDED} l LEFT JOIN {CURATED} c ON l.dataset = c.dataset AND l.event_id = c.event_id
GROUP BY l.dataset, ingest_date
"""

FEATURE_NULL_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, feature, count(features) AS n_rows,
        count(*) FILTER (NOT map_contains(features, feature)) AS absent_rows,
        count(*) FILTER (map_contains(features, feature) AND features[feature] IS NULL) AS null_rows,
        count(*) FILTER (isnan(features[feature])) AS nan_rows,
        {safe_ratio("absent_rows + null_rows + nan_rows", "n_rows")} AS missing_fraction
    FROM unnest({FEATURE_NAMES_SQL}) declared(feature) LEFT JOIN {table} ON true GROUP BY feature"""
    for table in ("landing_features", "curated_features")
)
