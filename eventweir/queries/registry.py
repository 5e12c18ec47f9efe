"""Model registry queries: promotions and audits of registered model versions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventweir.feature_view import READINGS
from eventweir.functions.expressions import constant, safe_divide, sort_and_join
from eventweir.functions.features import (
    feature_names_array,
    missing_names,
    unexpected_names,
)
from eventweir.models.registry import VERSION_NUMBER
from eventweir.models.rollback import roll_back
from eventweir.models.tracking import (
    LOGGED_METRICS,
    current_metric_columns,
    current_metric_maps,
)
from eventweir.operators.keyed import last_per_key
from eventweir.operators.ranking import get_top_n_rows
from eventweir.queries.workspace import EXPORT_TIME, read, create_scratch_warehouse
from eventweir.tables import (
    MODEL_PROMOTIONS,
    MODEL_VERSIONS,
    PROMOTION_REQUESTS,
    RUN_METRICS,
    SERVED_PREDICTIONS,
)

REASON_DISPLAY_LENGTH = 80

# Compute tree depth with a breadth-first traversal from the root (node 0, depth 0).
_TREE_DEPTH = """aggregate(nodes, named_struct('level', array(0), 'depth', -1),
    (walk, _) -> IF(size(walk.level) = 0, walk, named_struct(
        'level', flatten(transform(
            filter(nodes, node -> node.feature IS NOT NULL AND array_contains(walk.level, node.node_id)),
            node -> array(node.left_id, node.right_id))),
        'depth', walk.depth + 1)),
    walk -> walk.depth)"""


def champion_rollback_job(
    spark: SparkSession,
    data_dir: str,
    *,
    models: Sequence[str] | None = None,
    decided_by: str = "operator",
    now: datetime = EXPORT_TIME,
) -> DataFrame:
    """Roll each model back to its previous champion and count the withdrawn version's predictions that change."""
    warehouse = create_scratch_warehouse(
        spark,
        data_dir,
        MODEL_PROMOTIONS,
        MODEL_VERSIONS,
        RUN_METRICS,
        SERVED_PREDICTIONS,
    )
    return roll_back(warehouse, decided_by, models, now=now).selectExpr(
        "model_name",
        "previous_champion_version AS withdrawn_version",
        "version AS restored_version",
        *(
            "run_id",
            "from_alias",
            "to_alias",
            "promoted_at",
            "overridden",
            "rescored",
            "changed",
        ),
    )


def model_signature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each registered version's input signature with the feature view and report any differences."""
    input_names = F.array_compact("signature.name")
    type_mismatches = F.expr(
        f"filter(signature, input -> NOT input.type <=> '{READINGS.field_type}').name"
    )
    expected_signature = constant(
        READINGS.signature, "array<struct<name string, type string>>"
    )
    return read(spark, data_dir, MODEL_VERSIONS).select(
        "model_name",
        "version",
        sort_and_join(missing_names(input_names)).alias("missing"),
        sort_and_join(unexpected_names(input_names)).alias("unexpected"),
        sort_and_join(F.array_intersect(feature_names_array(), type_mismatches)).alias(
            "wrong_type"
        ),
        (F.col("signature") == expected_signature).alias("compatible"),
    )


def registered_tree_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered tree's normalized Gini feature importances, split counts, depth and leaf count."""
    versions = read(spark, data_dir, MODEL_VERSIONS)
    keys = ["model_name", "version"]
    nodes = versions.select(*keys, F.inline("nodes"))
    left_children = nodes.selectExpr(
        *keys,
        "node_id AS left_id",
        "n_rows AS left_rows",
        "n_positive AS left_positive",
    )
    # Weighted Gini impurity decrease (parent minus children), rearranged so rounding cannot make it negative.
    impurity_decrease = """2D * left_rows * (n_rows - left_rows) / n_rows
        * pow(left_positive / left_rows - (n_positive - left_positive) / (n_rows - left_rows), 2)"""
    feature_gains = (
        nodes.join(left_children, [*keys, "left_id"])
        .groupBy(*keys, "feature")
        .agg(
            F.expr(f"sum({impurity_decrease}) AS decrease"),
            F.expr("int(count(*)) AS splits"),
        )
    )
    tree_stats = versions.selectExpr(
        *keys,
        f"{_TREE_DEPTH} AS tree_depth",
        "size(filter(nodes, node -> node.feature IS NULL)) AS n_leaves",
    )
    importance = safe_divide(
        "decrease", F.sum("decrease").over(Window.partitionBy(keys))
    )
    return (
        tree_stats.withColumn("feature", F.explode(feature_names_array()))
        .join(feature_gains, [*keys, "feature"], "left")
        .fillna({"splits": 0})
        .select(
            *keys,
            "feature",
            importance.alias("importance"),
            "splits",
            "tree_depth",
            "n_leaves",
        )
    )
