"""DuckDB reference SQL defining the expected results of the topic and landing table queries."""

from eventweir.queries.common_sql import (
    ARRIVAL_ORDER,
    FAILURE_REASON,
    LANDED,
    LANDED_IDS,
    MESSAGES,
    MISSING_NAMES,
    UNEXPECTED_NAMES,
)

_VALIDATED_MESSAGES = f"""(WITH messages AS {MESSAGES}
    SELECT m.topic, m.kafka_partition, m.kafka_offset, m.status, m.error_count,
        v.event_id, v.entity_id, v.trace_id, v.event_time, v.schema_version, v.source, v.target
    FROM messages m LEFT JOIN (FROM messages WHERE status = 'valid') v USING (topic, kafka_partition, kafka_offset))"""

VALIDATED_FEATURE_MESSAGES = f"""
SELECT kafka_partition, kafka_offset, status, error_count, event_id, entity_id, trace_id,
    event_time AS event_timestamp, schema_version, source
FROM {_VALIDATED_MESSAGES} WHERE topic = 'features.v1'
"""

VALIDATED_LABEL_MESSAGES = f"""
SELECT kafka_partition, kafka_offset, status, error_count, event_id, entity_id, target,
    event_time AS label_timestamp, schema_version
FROM {_VALIDATED_MESSAGES} WHERE topic = 'labels.v1'
"""

DEAD_LETTER_SUMMARY = f"""
SELECT topic, {FAILURE_REASON} AS reason, count(*) OVER alike AS messages,
    count(*) OVER alike / count(*) OVER (PARTITION BY topic) AS share,
    broker_timestamp AS first_seen, kafka_partition AS first_partition, kafka_offset AS first_offset
FROM {MESSAGES} WINDOW alike AS (PARTITION BY topic, status, error_count)
QUALIFY status != 'valid' AND row_number() OVER (alike ORDER BY {ARRIVAL_ORDER}) = 1
"""

FEATURE_NAME_DRIFT = f"""
WITH objects AS (FROM {MESSAGES} WHERE topic = 'features.v1' AND names IS NOT NULL)
SELECT problem, feature_name, count(*) AS messages,
    min(broker_timestamp) AS first_seen, max(broker_timestamp) AS last_seen
FROM (SELECT 'missing' AS problem, unnest({MISSING_NAMES}) AS feature_name, broker_timestamp FROM objects
    UNION ALL SELECT 'unexpected', unnest({UNEXPECTED_NAMES}), broker_timestamp FROM objects)
GROUP BY ALL
"""

DUPLICATE_MESSAGES = f"""
SELECT m.topic, m.event_id, count(*) AS messages, count(DISTINCT payload) AS distinct_payloads,
    count(l.event_id) > 0 AS already_landed, min(broker_timestamp) AS first_seen, max(broker_timestamp) AS last_seen
FROM {MESSAGES} m LEFT JOIN {LANDED_IDS} l ON m.topic = l.topic AND m.event_id = l.event_id
WHERE status = 'valid' GROUP BY m.topic, m.event_id HAVING messages > 1 OR already_landed
"""

FIRST_LANDED_ROWS = f"""
SELECT dataset, event_id, entity_id, event_time, kafka_partition, kafka_offset, ingested_at,
    count(*) OVER (PARTITION BY dataset, event_id) - 1 AS skipped_rows
FROM {LANDED} WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dataset, event_id ORDER BY ingested_at, kafka_partition, kafka_offset) = 1
"""

CONSUMER_LAG = f"""
WITH waiting AS (
    SELECT topic, kafka_partition, min(kafka_offset) AS first_waiting, max(kafka_offset) AS last_waiting
    FROM topic_messages WHERE topic IN ('features.v1', 'labels.v1') GROUP BY ALL
), landed AS (
    SELECT dataset || '.v1' AS topic, kafka_partition, max(kafka_offset) AS last_landed FROM {LANDED} GROUP BY ALL
), lags AS (
    SELECT topic, kafka_partition, coalesce(last_landed + 1, first_waiting) AS next_offset,
        greatest(last_landed, last_waiting) + 1 AS end_offset, greatest(end_offset - next_offset, 0) AS partition_lag
    FROM waiting FULL JOIN landed USING (topic, kafka_partition)
)
SELECT *, (sum(partition_lag) OVER (PARTITION BY topic))::BIGINT AS topic_lag FROM lags
"""

EVENT_ID_UNIQUENESS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS total_rows, count(*) - count(event_id) AS null_ids,
        count(DISTINCT event_id) AS distinct_ids,
        (SELECT count(*) FROM (SELECT 1 FROM {table} GROUP BY event_id HAVING count(event_id) > 1)) AS repeated_ids,
        count(*) = count(DISTINCT event_id) AS passed
    FROM {table}"""
    for table in (
        "landing_features",
        "landing_labels",
        "curated_features",
        "curated_labels",
    )
)

NEXT_ENTITY_INDEX = """
SELECT coalesce(max(entity_id), 'det-000000000') AS max_entity_id, max_entity_id[5:]::BIGINT + 1 AS next_index,
    printf('det-%09d', next_index) AS next_entity_id
FROM (SELECT entity_id FROM landing_features UNION ALL SELECT entity_id FROM curated_features)
WHERE regexp_full_match(entity_id, 'det-[0-9]{9}')
"""

BATCH_SIZE_HISTOGRAM = f"""
SELECT upper_bound, count(n) AS batches, coalesce(sum(n), 0)::BIGINT AS landed_rows
FROM unnest(['1', '5', '25', '100', '250', '500', '1000', '2500', '+Inf']) bounds(upper_bound)
LEFT JOIN (SELECT count(*) AS n FROM {LANDED} GROUP BY ingested_at) ON n <= upper_bound::DOUBLE
GROUP BY ALL
"""
