"""DuckDB reference SQL for the failure drills, whose results must match those of a failure-free run."""

from eventweir.queries.common_sql import CURATED, MESSAGE_OUTCOMES, validated_batches


def _state_after_commits(attempt_no: int, *bounds: str) -> str:
    batches = (
        validated_batches(
            where=f"ingested_at > '1970-01-01' AND ingested_at <= '{bound}'"
        )
        for bound in bounds
    )
    valid_keys_sql = " UNION ".join(
        f"SELECT dataset, event_id FROM {batch} WHERE NOT invalid" for batch in batches
    )
    return f"""SELECT {attempt_no} AS attempt, count(*) FILTER (dataset = 'features') AS feature_rows,
        count(*) FILTER (dataset = 'labels') AS label_rows,
        TIMESTAMP '{max(bounds)}' AS features_watermark, TIMESTAMP '{max(bounds)}' AS labels_watermark
    FROM (SELECT dataset, event_id FROM {CURATED} UNION {valid_keys_sql})"""


STATES_AFTER_ATTEMPTS = " UNION ALL ".join(
    [
        _state_after_commits(1, "2025-03-12"),
        _state_after_commits(2, "2025-03-12"),
        _state_after_commits(3, "2025-03-12", "2025-03-14"),
        _state_after_commits(4, "2025-03-12", "2025-03-14", "2025-03-13"),
    ]
)

MESSAGE_RECONCILIATION = f"""
SELECT topic, kafka_partition, count(*) AS messages, count(*) FILTER (outcome = 'persisted') AS persisted,
    count(*) FILTER (outcome = 'duplicate_skipped') AS duplicate_skipped, count(*) FILTER (outcome = 'dlq') AS dlq,
    max(kafka_offset) + 1 AS next_offset
FROM {MESSAGE_OUTCOMES} GROUP BY ALL
"""
