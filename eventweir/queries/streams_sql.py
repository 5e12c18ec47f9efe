"""DuckDB reference SQL for the streaming jobs, whose output must match a single batch over all rows."""

from eventweir.queries.common_sql import (
    ARRIVAL_ORDER,
    FAILURE_REASON,
    LANDED,
    LANDED_IDS,
    MESSAGE_OUTCOMES,
    MESSAGES,
    IS_REPAIRABLE,
    REQUESTS,
    columns,
    loadable_version,
    served_model_predictions,
)

NEWLY_LANDED_EVENTS = f"""
SELECT topic, event_id, entity_id, event_time, schema_version, source, trace_id, target::SMALLINT AS target,
    kafka_partition, kafka_offset, {columns()}
FROM {MESSAGE_OUTCOMES} WHERE outcome = 'persisted'
"""

DEAD_LETTERS = f"""
SELECT replace(topic, '.v1', '.dlq') AS dlq_topic, topic AS original_topic, kafka_partition AS original_partition,
    kafka_offset AS original_offset, status AS reason_class,
    {FAILURE_REASON} AS reason,
    coalesce(to_base64(payload), '') AS raw_value_base64
FROM {MESSAGES} WHERE status != 'valid'
"""

REPLAYED_DEAD_LETTERS = f"""
WITH messages AS MATERIALIZED {MESSAGES}, landed AS (
    FROM {LANDED_IDS} UNION SELECT topic, event_id FROM messages WHERE status = 'valid'
), letters AS (
    SELECT topic, kafka_partition, kafka_offset, {IS_REPAIRABLE} AS repairable,
        CASE WHEN json_type(doc, '$.event_id') = 'VARCHAR' THEN event_id END AS event_id
    FROM messages WHERE status != 'valid'
)
SELECT replace(d.topic, '.v1', '.dlq') AS dlq_topic, kafka_partition AS original_partition,
    kafka_offset AS original_offset,
    CASE WHEN NOT repairable THEN 'still_invalid'
        WHEN l.event_id IS NULL AND 1 = row_number() OVER (
            PARTITION BY d.topic, d.event_id, repairable ORDER BY kafka_partition, kafka_offset) THEN 'persisted'
        ELSE 'duplicate_skipped' END AS outcome,
    d.event_id,
    CASE WHEN d.event_id IS NOT NULL
        THEN l.event_id IS NOT NULL OR bool_or(repairable) OVER (PARTITION BY d.topic, d.event_id) END AS event_landed
FROM letters d LEFT JOIN landed l ON d.topic = l.topic AND d.event_id = l.event_id
"""

INGEST_OUTCOMES = f"""
SELECT topic, count(*) AS messages, count(*) FILTER (outcome = 'persisted') AS persisted,
    count(*) FILTER (outcome = 'duplicate_skipped') AS duplicate_skipped, count(*) FILTER (outcome = 'dlq') AS dlq
FROM {MESSAGE_OUTCOMES} GROUP BY ALL
"""

INGEST_RATES = f"""
SELECT date_trunc('minute', broker_timestamp) AS window_start, topic, outcome, count(*) AS messages,
    count(*) / 60 AS per_second
FROM {MESSAGE_OUTCOMES} GROUP BY ALL
"""

# Deduplication may keep any one of the messages that share a topic and event id.
VALID_MESSAGES = f"""
SELECT topic, event_id, entity_id, kafka_partition, kafka_offset FROM {MESSAGES} WHERE status = 'valid'
"""

STREAMED_RECORDS = f"""
WITH counted AS (
    FROM {MESSAGES} WHERE status = 'valid'
    QUALIFY row_number() OVER (PARTITION BY topic, event_id ORDER BY {ARRIVAL_ORDER}) = 1
), firsts AS MATERIALIZED (
    FROM counted QUALIFY row_number() OVER (PARTITION BY topic, entity_id ORDER BY {ARRIVAL_ORDER}) = 1
)
SELECT entity_id, f.event_id AS feature_event_id, l.event_id AS label_event_id, f.event_time AS event_timestamp,
    l.event_time AS label_timestamp, l.target::SMALLINT AS target,
    greatest(f.broker_timestamp, l.broker_timestamp) AS completed_at
FROM firsts f JOIN firsts l USING (entity_id) WHERE f.topic = 'features.v1' AND l.topic = 'labels.v1'
"""

LABELLED_READINGS = """
SELECT l.event_id AS label_event_id, l.entity_id, label_timestamp, target,
    f.event_id AS feature_event_id, event_timestamp
FROM curated_labels l JOIN curated_features f ON l.entity_id = f.entity_id
    AND event_timestamp BETWEEN label_timestamp - INTERVAL 1 HOUR AND label_timestamp
    AND f.loaded_at BETWEEN l.loaded_at - INTERVAL 24 HOURS AND l.loaded_at + INTERVAL 24 HOURS
QUALIFY row_number() OVER (PARTITION BY l.event_id ORDER BY event_timestamp DESC, f.event_id DESC) = 1
"""

STREAMED_STORE = f"""
SELECT entity_id, event_id, event_timestamp, {columns(kind="FLOAT")}
FROM {LANDED} WHERE dataset = 'features' AND NOT unsound
QUALIFY row_number() OVER (
    PARTITION BY entity_id ORDER BY event_timestamp DESC, event_id DESC, kafka_partition, kafka_offset) = 1
"""

_SWAPPED_VERSION = f"""IF(received_at < TIMESTAMP '2025-03-14 12:00:00', {loadable_version("champion")},
    coalesce({loadable_version("candidate")}, {loadable_version("champion")}))"""

PREDICTIONS_ACROSS_SWAP = f"""
WITH requests AS MATERIALIZED (FROM {REQUESTS} WHERE servable)
SELECT request_id, source, version AS model_version, probability, prediction
FROM requests JOIN {served_model_predictions("requests", "request_id", _SWAPPED_VERSION)} ON id = request_id
"""

REQUEST_RATES = f"""
SELECT date_trunc('minute', received_at) AS window_start, source,
    CASE WHEN servable THEN 'ok' WHEN source = 'raw' THEN 'invalid' ELSE 'no_features' END AS outcome,
    count(*) AS requests, count(*) / 60 AS per_second
FROM {REQUESTS} GROUP BY ALL
"""


def _histogram_quantile(quantile: float) -> str:
    rank = f"{quantile}::DOUBLE * total"
    return f"""coalesce(min(low + (high - low) * ({rank} - earlier) / (up_to - earlier))
        FILTER (up_to >= {rank} AND earlier < {rank}), 2500)"""


SLIDING_LATENCY_QUANTILES = f"""
WITH buckets AS (
    SELECT lag(high, 1, 0) OVER (ORDER BY high) AS low, high
    FROM unnest([5, 10, 25, 50, 100, 250, 500, 1000, 2500]) bounds(high)
), histograms AS (
    SELECT date_trunc('minute', created_at) - to_minutes(back) AS window_start, low, high, count(*) AS total,
        count(*) FILTER (low > 0 AND latency_ms <= low) AS earlier, count(*) FILTER (latency_ms <= high) AS up_to
    FROM served_predictions, range(5) minutes(back), buckets GROUP BY ALL
)
SELECT window_start, total AS predictions, {_histogram_quantile(0.5)} AS p50_ms, {_histogram_quantile(0.95)} AS p95_ms
FROM histograms GROUP BY window_start, total
"""
