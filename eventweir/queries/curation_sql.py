"""DuckDB reference SQL for the expected results of the curation job and its individual steps."""

from eventweir.queries.common_sql import (
    CURATED,
    LANDED,
    FEATURE_VALUES,
    validated_batches,
    columns,
)


def _build_run_ctes(run_no: int, bound: str) -> str:
    """Build the CTEs for one run's batch, quality gate result and curated rows, based on the previous run's CTEs."""
    watermark_before = f"(SELECT watermark_after FROM run_{run_no - 1})"
    batch_filter = (
        f"ingested_at > {watermark_before} AND ingested_at <= TIMESTAMP '{bound}'"
    )
    return f"""batch_{run_no} AS MATERIALIZED {validated_batches(where=batch_filter)},
    gate_{run_no} AS (
        SELECT count(*) FILTER (dataset = 'features') AS extracted_features,
            count(*) FILTER (dataset = 'labels') AS extracted_labels,
            count(*) FILTER (dataset = 'features' AND invalid) AS invalid_features,
            count(*) FILTER (dataset = 'labels' AND invalid) AS invalid_labels,
            invalid_features * 20 <= extracted_features AND invalid_labels * 20 <= extracted_labels AS passed
        FROM batch_{run_no}
    ), new_{run_no} AS MATERIALIZED (
        SELECT dataset, event_id, entity_id FROM batch_{run_no} ANTI JOIN curated_{run_no - 1} USING (dataset, event_id)
        WHERE NOT invalid AND (SELECT passed FROM gate_{run_no})
    ), curated_{run_no} AS MATERIALIZED (FROM curated_{run_no - 1} UNION ALL FROM new_{run_no}),
    run_{run_no} AS MATERIALIZED (
        SELECT TIMESTAMP '{bound}' AS upper_bound, IF(passed, 'success', 'failed') AS status,
            {watermark_before} AS watermark_before, IF(passed, TIMESTAMP '{bound}', {watermark_before}) AS watermark_after,
            extracted_features, extracted_labels, invalid_features, invalid_labels,
            (SELECT count(*) FROM new_{run_no} WHERE dataset = 'features') AS inserted_features,
            (SELECT count(*) FROM new_{run_no} WHERE dataset = 'labels') AS inserted_labels,
            IF(passed, paired - (SELECT records FROM run_{run_no - 1}), 0) AS training_records_new,
            (SELECT count(DISTINCT entity_id) FROM new_{run_no} WHERE dataset = 'features') AS materialized_entities,
            IF(passed, paired, (SELECT records FROM run_{run_no - 1})) AS records
        FROM gate_{run_no}, (SELECT count(*) AS paired
            FROM (SELECT 1 FROM curated_{run_no} GROUP BY entity_id HAVING count(DISTINCT dataset) = 2))
    )"""


CURATION_RUNS = f"""
WITH curated_0 AS (SELECT dataset, event_id, entity_id FROM {CURATED}),
run_0 AS (SELECT TIMESTAMP '1970-01-01' AS watermark_after, 0 AS records),
{_build_run_ctes(1, "2025-03-12")}, {_build_run_ctes(2, "2025-03-13")}, {_build_run_ctes(3, "2025-03-14")}
SELECT * EXCLUDE (records) FROM (FROM run_1 UNION ALL FROM run_2 UNION ALL FROM run_3)
"""

BRONZE_ROWS = f"""
WITH watermarks AS (
    SELECT max(features_watermark_after) AS of_features, max(labels_watermark_after) AS of_labels
    FROM run_updates WHERE status = 'success'
)
SELECT dataset, DATE '2025-03-14' AS dt, 'scheduled__2025-03-14T00_00_00_00_00' AS run_key,
    event_id, entity_id, event_time, schema_version, target, {columns()}
FROM {LANDED}, watermarks
WHERE ingested_at > coalesce(IF(dataset = 'labels', of_labels, of_features), TIMESTAMP '1970-01-01')
    AND ingested_at <= TIMESTAMP '2025-03-14'
"""

SILVER_ROWS = f"""
SELECT dataset, batch AS dt, event_id, entity_id, event_time, schema_version, target::BIGINT AS target, {columns()}
FROM {validated_batches("(ingested_at - INTERVAL 1 MICROSECOND)::DATE + 1")} WHERE NOT invalid
"""

CURATED_AFTER_MERGE = f"""
SELECT dataset, event_id, entity_id, event_time, schema_version, source_run_id, target, {columns()}
FROM (FROM {CURATED} UNION ALL BY NAME
    SELECT *, 'manual__2025-03-15' AS source_run_id
    FROM {validated_batches()} ANTI JOIN {CURATED} USING (dataset, event_id) WHERE NOT invalid)
"""


def _earliest_pairs(where: str = "true") -> str:
    return f"""(SELECT entity_id, f.event_id AS feature_event_id, l.event_id AS label_event_id,
        event_timestamp, f.schema_version, target, {FEATURE_VALUES} AS v
    FROM (FROM curated_features WHERE {where}
        QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY event_timestamp, event_id) = 1) f
    JOIN (FROM curated_labels WHERE {where}
        QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY label_timestamp, event_id) = 1) l
    USING (entity_id))"""


GOLD_RECORDS = f"SELECT * EXCLUDE (v), {columns()} FROM {_earliest_pairs()}"

_IN_FIRST_RUN = "loaded_at <= TIMESTAMP '2025-03-06'"

RECORDS_AFTER_TWO_RUNS = f"""
WITH first_run AS {_earliest_pairs(_IN_FIRST_RUN)}
SELECT entity_id, run_no, feature_event_id, label_event_id, target,
    entity_id IN (SELECT entity_id FROM curated_features WHERE {_IN_FIRST_RUN}
        EXCEPT SELECT entity_id FROM curated_labels WHERE {_IN_FIRST_RUN}) AS label_was_late
FROM (SELECT *, 1 AS run_no FROM first_run
    UNION ALL SELECT *, 2 FROM {_earliest_pairs()} ANTI JOIN first_run USING (entity_id))
"""

UNMATCHED_ENTITIES = """
SELECT entity_id, 'label' AS waiting_for, count(*) AS n_rows, min(loaded_at) AS waiting_since
FROM curated_features ANTI JOIN curated_labels USING (entity_id) GROUP BY entity_id
UNION ALL
SELECT entity_id, 'features', count(*), min(loaded_at)
FROM curated_labels ANTI JOIN curated_features USING (entity_id) GROUP BY entity_id
"""
