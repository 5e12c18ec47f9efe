"""DuckDB reference SQL for the expected results of the training set queries."""

from eventweir.queries.common_sql import (
    IS_COMPLETE,
    LABELS_WITH_FEATURES,
    TRAINING_FRAME,
    columns,
)

LATEST_LABELS = """
SELECT event_id AS label_event_id, row_number() OVER (ORDER BY label_timestamp DESC, event_id DESC) AS recency,
    entity_id, label_timestamp AS event_timestamp, target
FROM curated_labels WHERE label_timestamp <= TIMESTAMP '2025-03-10' QUALIFY recency <= 200000
"""

TRAINING_ROWS = f"""
SELECT event_id AS label_event_id, entity_id, label_timestamp AS event_timestamp, target::TINYINT AS target,
    {columns(kind="FLOAT")}
FROM {TRAINING_FRAME}
"""

# Dataset versions without the fingerprint, whose value is specific to this library's implementation.
DATASET_PROFILES = f"""
SELECT as_of, count(event_id) AS n_rows, count(DISTINCT entity_id) AS n_entities,
    min(label_timestamp) AS min_event_timestamp, max(label_timestamp) AS max_event_timestamp,
    max(entity_id) AS max_entity_id, coalesce(avg(target), 0) AS positive_fraction
FROM unnest(['2025-03-06', '2025-03-12', '2025-03-15']::TIMESTAMP[]) pins(as_of)
LEFT JOIN {TRAINING_FRAME} ON label_timestamp <= as_of GROUP BY ALL
"""

DATASET_GATE = f"""
SELECT as_of, complete_only, count(event_id) AS n_rows, avg(target) AS positive_fraction, n_rows < 1000 AS too_few_rows,
    coalesce(list_unique(flatten(list(gaps))), 0)::INT AS incomplete_features,
    count(*) FILTER (target NOT IN (0, 1)) > 0 AS bad_target,
    NOT bad_target AND coalesce(greatest(sum(target), sum(1 - target)) * 10 > n_rows * 9, false) AS imbalanced,
    NOT (too_few_rows OR incomplete_features > 0 OR bad_target OR imbalanced) AS valid
FROM (FROM unnest(['2025-03-02', '2025-03-15']::TIMESTAMP[]) pins(as_of), unnest([false, true]) kinds(complete_only))
LEFT JOIN (SELECT *, {IS_COMPLETE} AS complete, [i FOR i IN range(1, 29) IF coalesce(isnan(v[i]), true)] AS gaps
    FROM {LABELS_WITH_FEATURES}) ON label_timestamp <= as_of AND (complete OR NOT complete_only)
GROUP BY as_of, complete_only
"""
