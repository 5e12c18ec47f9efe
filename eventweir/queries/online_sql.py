"""DuckDB reference SQL defining the expected results of the online store queries."""

from eventweir.queries.common_sql import (
    ENTITY_REQUESTS,
    columns,
    count_feature_mismatches,
    latest_readings,
)

_FLOAT_COLUMNS = columns(kind="FLOAT")

BACKFILLED_STORE = f"""
SELECT entity_id, event_id, event_timestamp, {_FLOAT_COLUMNS}
FROM {latest_readings("event_timestamp <= TIMESTAMP '2025-03-15'")}
"""


def _balanced_windows(key: str, spans_sql: str, times_sql: str) -> str:
    """Build SQL splitting `spans_sql` (key, first, last) into row-balanced windows over `times_sql` (key, moment)."""
    return f"""WITH spans AS (FROM ({spans_sql}) WHERE first < last),
    plans AS (FROM spans, unnest([25000, 250]) sizes(chunk_rows)),
    numbered AS (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY moment) AS n FROM ({times_sql})),
    edges AS (
        SELECT {key}, chunk_rows, last, unnest([first, last]) AS edge FROM plans
        UNION SELECT {key}, chunk_rows, last, moment FROM plans JOIN numbered USING ({key}) WHERE n % chunk_rows = 0
    ), cut AS (
        SELECT *, row_number() OVER along AS window_no, lead(edge) OVER along AS window_end
        FROM edges WINDOW along AS (PARTITION BY {key}, chunk_rows ORDER BY edge)
    )
    SELECT cut.{key}, chunk_rows, window_no, edge AS window_start, window_end, count(moment) AS n_rows
    FROM cut LEFT JOIN numbered
        ON cut.{key} = numbered.{key} AND moment >= edge AND (moment < window_end OR window_end = last)
    WHERE window_end IS NOT NULL GROUP BY ALL"""


_BACKFILL_WINDOWS = _balanced_windows(
    "resumed",
    """SELECT unnest([false, true]) AS resumed, unnest([min(event_timestamp), TIMESTAMP '2025-03-06']) AS first,
        least(max(event_timestamp), TIMESTAMP '2025-03-15') AS last FROM curated_features HAVING count(*) > 0""",
    """SELECT resumed, event_timestamp AS moment
        FROM spans JOIN curated_features ON event_timestamp BETWEEN first AND last""",
)

BACKFILL_PLANS = f"SELECT chunk_rows, resumed, window_no, window_start, window_end, n_rows FROM ({_BACKFILL_WINDOWS})"

RUN_WINDOWS = _balanced_windows(
    "source_run_id",
    """SELECT source_run_id, min(event_timestamp) AS first, max(event_timestamp) + INTERVAL 1 MICROSECOND AS last
        FROM curated_features GROUP BY ALL""",
    "SELECT source_run_id, event_timestamp AS moment FROM curated_features",
)

MERGED_STORE = f"""
SELECT entity_id,
    CASE WHEN stored.event_id IS NULL THEN 'inserted' WHEN stored.event_id != merged.event_id THEN 'replaced'
        WHEN entity_id IN (SELECT entity_id FROM curated_features WHERE loaded_at > TIMESTAMP '2025-03-06') THEN 'kept'
        ELSE 'untouched' END AS outcome,
    merged.event_id, merged.event_timestamp, {columns("merged.v", "FLOAT")}
FROM {latest_readings()} merged
LEFT JOIN {latest_readings("loaded_at <= TIMESTAMP '2025-03-06'")} stored USING (entity_id)
"""

ONLINE_LOOKUP = f"""
SELECT request_id, entity_id, servable AS found, event_timestamp AS feature_timestamp, {_FLOAT_COLUMNS} FROM {ENTITY_REQUESTS}
"""

INCONSISTENT_ENTITIES = f"""
SELECT entity_id, CASE WHEN online.event_id IS NULL THEN 'not_online'
        WHEN online.event_id != offline.event_id THEN 'stale' ELSE 'values' END AS problem,
    online.event_id AS online_event_id, offline.event_id AS offline_event_id,
    CASE WHEN online.event_id IS NOT NULL
        THEN {count_feature_mismatches("TRY_CAST(online.v AS FLOAT[])", "offline.v")} END::INT AS mismatched_features
FROM {latest_readings()} offline
LEFT JOIN {latest_readings("loaded_at <= TIMESTAMP '2025-03-10'")} online USING (entity_id)
WHERE mismatched_features IS DISTINCT FROM 0
"""
