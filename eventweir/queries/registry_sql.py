"""DuckDB reference SQL for the model registry queries."""

from eventweir.models.tracking import LOGGED_METRICS
from eventweir.queries.common_sql import (
    IS_COMPLETE,
    MISSING_NAMES,
    FEATURE_NAMES_SQL,
    UNEXPECTED_NAMES,
    FEATURE_VALUES,
    safe_ratio,
    tree_predictions,
)

_LATEST_METRICS = """(FROM run_metrics QUALIFY row_number() OVER (
    PARTITION BY run_id, metric_name ORDER BY step DESC, logged_at DESC, metric_value DESC) = 1)"""
# Detect NaN by string comparison: Parquet statistics exclude NaN, so DuckDB can optimize away an `isnan` filter.
_VERSIONS_WITH_METRICS = f"""(FROM model_versions LEFT JOIN (
    SELECT run_id, max(metric_value) FILTER (metric_name = 'test_accuracy') AS test_accuracy,
        max(metric_value) FILTER (metric_name = 'test_roc_auc') AS test_roc_auc
    FROM {_LATEST_METRICS} WHERE metric_value::VARCHAR != 'nan' GROUP BY run_id) USING (run_id))"""
_MEETS_PROMOTION_CRITERIA = """coalesce(test_accuracy >= 0.66::DOUBLE AND test_roc_auc >= 0.70::DOUBLE
    AND (champion IS NULL OR test_accuracy >= accuracy - 0.005::DOUBLE), false)"""

_PROMOTION_DECISIONS = f"""(WITH RECURSIVE measured AS MATERIALIZED {_VERSIONS_WITH_METRICS}, queue AS MATERIALIZED (
    SELECT r.* EXCLUDE (version), m.version, test_accuracy, test_roc_auc,
        row_number() OVER (PARTITION BY r.model_name ORDER BY requested_at, request_id) AS turn
    FROM promotion_requests r LEFT JOIN measured m ON r.model_name = m.model_name
        AND IF(r.version IS NULL, list_contains(aliases, 'candidate'), r.version = m.version)
), reigns AS (
    SELECT model_name, 1::BIGINT AS turn, version AS champion, coalesce(test_accuracy, 0) AS accuracy
    FROM (SELECT DISTINCT model_name FROM queue)
    LEFT JOIN (FROM measured WHERE list_contains(aliases, 'champion')) USING (model_name)
    UNION ALL
    SELECT model_name, turn + 1, IF(wins, version, champion), IF(wins, coalesce(test_accuracy, 0), accuracy)
    FROM (SELECT *, version IS NOT NULL AND (forced OR {_MEETS_PROMOTION_CRITERIA}) AS wins
        FROM reigns JOIN queue USING (model_name, turn))
)
SELECT *, CASE WHEN version IS NULL THEN 'unknown_version' WHEN {_MEETS_PROMOTION_CRITERIA} THEN 'approved'
    WHEN forced THEN 'forced' ELSE 'rejected' END AS outcome
FROM queue JOIN reigns USING (model_name, turn))"""

PROMOTION_OUTCOMES = f"""
SELECT request_id, model_name, version, outcome, champion AS champion_before,
    IF(outcome IN ('approved', 'forced'), version, champion) AS champion_after, decided_by
FROM {_PROMOTION_DECISIONS}
"""

# RECENT_PROMOTIONS and PROMOTION_CHECKS omit the free-text reason column.
RECENT_PROMOTIONS = f"""
SELECT (row_number() OVER (ORDER BY requested_at DESC, request_id DESC))::INT AS recency, request_id, model_name,
    version, champion AS previous_champion_version, decided_by, requested_at, outcome = 'forced' AS overridden
FROM {_PROMOTION_DECISIONS} WHERE outcome IN ('approved', 'forced') QUALIFY recency <= 10
"""

PROMOTION_CHECKS = f"""
SELECT model_name, version, test_accuracy, test_roc_auc, champion AS champion_version, accuracy AS champion_accuracy,
    CASE WHEN test_roc_auc IS NOT NULL THEN test_accuracy >= 0.66::DOUBLE END AS accuracy_ok,
    CASE WHEN test_accuracy IS NOT NULL THEN test_roc_auc >= 0.70::DOUBLE END AS roc_auc_ok,
    CASE WHEN accuracy_ok IS NOT NULL
        THEN champion IS NULL OR test_accuracy >= accuracy - 0.005::DOUBLE END AS regression_ok,
    {_MEETS_PROMOTION_CRITERIA} AS approved
FROM {_VERSIONS_WITH_METRICS} LEFT JOIN (SELECT model_name, version AS champion, coalesce(test_accuracy, 0) AS accuracy
    FROM {_VERSIONS_WITH_METRICS} WHERE list_contains(aliases, 'champion')) USING (model_name)
"""

RESOLVED_ALIASES = f"""
SELECT a.model_name, alias, version, run_id, created_at, tags['git_sha'] AS git_sha,
    tags['dataset_fingerprint'] AS dataset_fingerprint, tags['feature_view'] AS feature_view, test_accuracy
FROM (SELECT DISTINCT model_name, unnest(['candidate', 'champion']) AS alias FROM model_versions) a
LEFT JOIN {_VERSIONS_WITH_METRICS} m ON a.model_name = m.model_name AND list_contains(aliases, alias)
"""

METRICS_BY_RUN = f"""
SELECT run_id, model_name, version,
    params['max_depth'] AS max_depth, tags['dataset_fingerprint'] AS dataset_fingerprint,
    {", ".join(f"max(metric_value) FILTER (metric_name = '{name}') AS {name}" for name in LOGGED_METRICS)}
FROM {_LATEST_METRICS} LEFT JOIN (FROM model_versions
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY version::HUGEINT DESC, model_name DESC) = 1) USING (run_id)
GROUP BY ALL
"""

REPRODUCIBILITY = f"""
WITH quality AS (FROM {_LATEST_METRICS} WHERE starts_with(metric_name, 'validation_') OR starts_with(metric_name, 'test_')),
compared AS (
    SELECT model_name, version, run_id, tags['dataset_fingerprint'] AS dataset_fingerprint,
        first(version) OVER alike AS baseline_version, first(run_id) OVER alike AS baseline_run
    FROM model_versions WHERE run_id IS NOT NULL AND tags['dataset_fingerprint'] IS NOT NULL
    WINDOW alike AS (
        PARTITION BY model_name, tags['dataset_fingerprint'], list_sort(map_entries(params)) ORDER BY version::HUGEINT)
)
SELECT model_name, version, baseline_version, dataset_fingerprint,
    differing_metrics, differing_metrics = 0 AS reproduced
FROM compared, LATERAL (
    SELECT count(DISTINCT metric_name)::INT AS differing_metrics
    FROM (SELECT metric_name FROM quality WHERE quality.run_id IN (compared.run_id, baseline_run)
        AND compared.run_id != baseline_run GROUP BY metric_name, metric_value HAVING count(*) = 1))
WHERE version != baseline_version
"""

SIGNATURE_CHECK = f"""
SELECT model_name, version, coalesce(array_to_string({MISSING_NAMES}, ','), '') AS missing,
    coalesce(array_to_string({UNEXPECTED_NAMES}, ','), '') AS unexpected,
    coalesce(array_to_string(list_sort(list_intersect({FEATURE_NAMES_SQL}, mistyped)), ','), '') AS wrong_type,
    signature IS NOT DISTINCT FROM [{{'name': name, 'type': 'float'}} FOR name IN {FEATURE_NAMES_SQL}] AS compatible
FROM (SELECT *, list_distinct([entry.name FOR entry IN signature]) AS names,
    [entry.name FOR entry IN signature IF entry.type IS DISTINCT FROM 'float'] AS mistyped FROM model_versions)
"""

# Scale impurities to large integers, because floating-point subtraction loses small impurity decreases.
TREE_IMPORTANCES = f"""
WITH RECURSIVE tree AS (
    SELECT *, 2000000000000000::HUGEINT * n_positive * (n_rows - n_positive) // n_rows AS impurity
    FROM (SELECT model_name, version, unnest(nodes, recursive := true) FROM model_versions)
), levels AS (
    SELECT model_name, version, 0 AS node_id, 0 AS depth FROM model_versions
    UNION ALL
    SELECT model_name, version, unnest([left_id, right_id]), depth + 1
    FROM levels JOIN tree USING (model_name, version, node_id) WHERE feature IS NOT NULL
), shapes AS (
    SELECT model_name, version, max(depth) AS tree_depth, ((count(*) + 1) // 2)::INT AS n_leaves
    FROM levels GROUP BY ALL
), gains AS (
    SELECT p.model_name, p.version, p.feature, sum((p.impurity - l.impurity - r.impurity) // 2) AS decrease,
        count(*) AS splits
    FROM tree p
    JOIN tree l ON p.model_name = l.model_name AND p.version = l.version AND p.left_id = l.node_id
    JOIN tree r ON p.model_name = r.model_name AND p.version = r.version AND p.right_id = r.node_id
    GROUP BY ALL
)
SELECT model_name, version, feature,
    {safe_ratio("decrease", "sum(decrease) OVER (PARTITION BY model_name, version)")} AS importance,
    coalesce(splits, 0)::INT AS splits, tree_depth, n_leaves
FROM (FROM shapes, unnest({FEATURE_NAMES_SQL}) declared(feature)) LEFT JOIN gains USING (model_name, version, feature)
"""

_RESCORED = tree_predictions(
    f"SELECT prediction_id AS id, model_name, version, v FROM affected WHERE {IS_COMPLETE}"
)
ROLLBACKS = f"""
WITH measured AS MATERIALIZED {_VERSIONS_WITH_METRICS}, moves AS MATERIALIZED (
    SELECT model_name, champion, version, measured.run_id, NOT {_MEETS_PROMOTION_CRITERIA} AS overridden
    FROM model_promotions JOIN measured USING (model_name, version)
    JOIN (SELECT model_name, version AS champion, coalesce(test_accuracy, 0) AS accuracy
        FROM measured WHERE list_contains(aliases, 'champion')) USING (model_name)
    WHERE version != champion
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY promoted_at DESC, promotion_id DESC) = 1
), affected AS MATERIALIZED (
    SELECT prediction_id, model_name, version, prediction AS stored, {FEATURE_VALUES} AS v
    FROM served_predictions JOIN moves USING (model_name) WHERE model_version = champion
), counted AS (
    SELECT a.model_name, count(*) AS rescored, count(*) FILTER (prediction != stored) AS changed
    FROM affected a JOIN {_RESCORED} ON id = prediction_id GROUP BY ALL
)
SELECT model_name, champion AS withdrawn_version, version AS restored_version, run_id, 'candidate' AS from_alias,
    'champion' AS to_alias, TIMESTAMP '2025-03-15' AS promoted_at, overridden, coalesce(rescored, 0) AS rescored,
    coalesce(changed, 0) AS changed
FROM moves LEFT JOIN counted USING (model_name)
"""
