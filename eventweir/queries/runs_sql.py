"""DuckDB reference SQL for the curation run history queries."""


def _latest_write_per_run(predicate: str) -> str:
    return f"(FROM run_updates WHERE {predicate} QUALIFY write_id = max(write_id) OVER (PARTITION BY run_id))"


RUN_RECORDS = f"""
SELECT run_id, w.dag_id, w.status,
    s.* EXCLUDE (write_id, run_id, dag_id, status, error_message, started_at, finished_at),
    f.error_message, w.started_at, w.finished_at
FROM {_latest_write_per_run("true")} w
LEFT JOIN {_latest_write_per_run("status = 'success'")} s USING (run_id)
LEFT JOIN {_latest_write_per_run("status != 'success'")} f USING (run_id)
"""

WATERMARK_HISTORY = """
SELECT dataset, write_id, run_id, proposed,
    greatest(TIMESTAMP '1970-01-01', max(proposed) OVER (PARTITION BY dataset ORDER BY write_id)) AS watermark,
    proposed < watermark AS stale
FROM (SELECT *, 'features' AS dataset, features_watermark_after AS proposed FROM run_updates
    UNION ALL SELECT *, 'labels', labels_watermark_after FROM run_updates)
WHERE status = 'success' AND proposed IS NOT NULL
"""

RECENT_RUNS = f"""
SELECT (row_number() OVER (ORDER BY started_at DESC, run_id DESC))::INT AS recency, run_id, status, started_at,
    extracted_features, curated_features_upserted, training_records_new,
    (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS duration_seconds
FROM ({RUN_RECORDS}) QUALIFY recency <= 20
"""

LAKE_OBJECT_KEYS = f"""
SELECT run_id, 'features' || dated AS features_key, 'labels' || dated AS labels_key,
    CASE WHEN training_records_new > 0 THEN 'training/run_id=' || safe || '.parquet' END AS gold_key,
    'artifacts/validation_reports/run_id=' || safe || '.json' AS report_key
FROM (SELECT *, translate(run_id, ':+', '__') AS safe,
        '/dt=' || features_watermark_after::DATE || '/run_id=' || safe || '.parquet' AS dated
    FROM {_latest_write_per_run("status = 'success'")})
"""

RUN_LINEAGE = f"""
SELECT source_run_id, status, coalesce(feature_rows, 0) AS feature_rows, coalesce(label_rows, 0) AS label_rows,
    coalesce(entities, 0) AS entities, min_event_timestamp, max_event_timestamp,
    min(min_event_timestamp) OVER () AS source_min, max(max_event_timestamp) OVER () AS source_max
FROM (SELECT source_run_id, count(*) AS feature_rows, count(DISTINCT entity_id) AS entities,
        min(event_timestamp) AS min_event_timestamp, max(event_timestamp) AS max_event_timestamp
    FROM curated_features GROUP BY ALL)
FULL JOIN (SELECT source_run_id, count(*) AS label_rows FROM curated_labels GROUP BY ALL) USING (source_run_id)
LEFT JOIN {_latest_write_per_run("true")} ON source_run_id = run_id
"""

RECENT_ENTITY_PROBE = """
SELECT (row_number() OVER (ORDER BY loaded_at DESC, event_id DESC))::INT AS recency, event_id, entity_id, loaded_at
FROM curated_features QUALIFY recency IN (1, 2, 3, 4, 5, 501)
"""
