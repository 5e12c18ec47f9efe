"""DuckDB reference SQL for evaluating registered trees. Queries that fit new trees have no fixed expected result."""

from eventweir.queries.common_sql import (
    CONFUSION_METRICS,
    LOG_LOSS,
    ROC_AUC,
    TRAINING_FRAME,
    mid_rank,
    tree_predictions,
)

_PREDICTIONS = tree_predictions(
    "SELECT event_id AS id, model_name, version, v FROM frame, (SELECT DISTINCT model_name, version FROM held)"
)

ALIASED_MODEL_METRICS = f"""
WITH frame AS MATERIALIZED {TRAINING_FRAME}, held AS MATERIALIZED (
    FROM (SELECT DISTINCT model_name, unnest(aliases) AS alias, version FROM model_versions)
    WHERE alias IN ('champion', 'candidate')
), scored AS (
    SELECT model_name, version, target, prediction, probability, {mid_rank("model_name, version")}
    FROM {_PREDICTIONS} JOIN frame ON id = event_id
)
SELECT model_name, alias, version, {CONFUSION_METRICS}, {ROC_AUC} AS roc_auc, {LOG_LOSS} AS log_loss
FROM held LEFT JOIN scored USING (model_name, version) GROUP BY model_name, alias, version
"""
