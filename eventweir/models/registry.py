"""Model registry for versioned decision trees and their aliases."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from eventweir.errors import ModelUnavailable
from eventweir.feature_view import READINGS
from eventweir.functions.expressions import computed_once, constant
from eventweir.functions.features import is_complete
from eventweir.functions.times import utc_now
from eventweir.models.tracking import current_metric_columns
from eventweir.models.tree import Tree, predict_leaf
from eventweir.session import create_local_df
from eventweir.tables import MODEL_VERSIONS, RUN_METRICS

SERVED_MODEL = "signal_tree"
CANDIDATE, CHAMPION = ALIASES = ("candidate", "champion")
# Versions are integers stored as strings, so they must be cast before comparison.
VERSION_NUMBER = "CAST(version AS decimal(38, 0))"


@dataclass(frozen=True)
class Model:
    name: str
    version: str
    run_id: str | None
    tree: Tree


def load_model(versions_df: DataFrame, name: str, alias: str) -> Model:
    """Load the model version with the given alias for serving.

    Raises `ModelUnavailable` if no version has the alias, or if its signature does not match the feature view.
    """
    rows = versions_df.filter(
        (F.col("model_name") == name) & F.array_contains("aliases", alias)
    ).take(1)
    if not rows:
        raise ModelUnavailable(f"{name} has no {alias}")
    if rows[0].asDict(recursive=True)["signature"] != READINGS.signature:
        raise ModelUnavailable(
            f"the signature of {name} version {rows[0].version} differs from {READINGS.tag}"
        )
    return _as_model(rows[0])


def load_aliased_models(versions_df: DataFrame) -> dict[tuple[str, str], Model]:
    """Load all candidates and champions, keyed by model name and alias. Collects at most two trees per model."""
    rows = versions_df.filter(
        F.arrays_overlap("aliases", F.lit(list(ALIASES)))
    ).collect()
    return {
        (row.model_name, alias): _as_model(row)
        for row in rows
        for alias in ALIASES
        if alias in row.aliases
    }


def with_probability(
    df: DataFrame, versions_df: DataFrame, version_col: str, into: str
) -> DataFrame:
    """Score each row's `vector` with the tree identified by its `model_name` and `version_col`.

    Adds `model_known` and the probability column `into`, which is null for unknown models or incomplete vectors.
    The referenced trees, bounded by the registry size, are embedded in the plan as one literal to avoid shuffling
    the input rows.
    """
    keys_df = df.select("model_name", F.col(version_col).alias("version")).distinct()
    models = [
        _as_model(row)
        for row in versions_df.join(keys_df, keys_df.columns, "left_semi").collect()
    ]
    tree_indices: dict[str, dict[str, int]] = {}
    for tree_index, model in enumerate(models):
        tree_indices.setdefault(model.name, {})[model.version] = tree_index
    tree_index = constant(tree_indices, "map<string, map<string, int>>")[
        F.col("model_name")
    ][F.col(version_col)]
    leaf = predict_leaf([model.tree for model in models], tree_index, F.col("vector"))
    probability = F.when(tree_index.isNotNull() & is_complete(), leaf["probability"])
    return df.select(
        "*",
        computed_once(
            tree_index.isNotNull().alias("model_known"), probability.alias(into)
        ),
    )


def register_candidate(
    transaction: Transaction,
    name: str,
    tree: Tree,
    run_id: str,
    params: Mapping[str, str],
    tags: Mapping[str, str],
) -> str:
    """Register a run's tree as the model's next version and move the candidate alias to it.

    Idempotent: if the run is already registered, returns its existing version.
    """
    versions_df = transaction.read(MODEL_VERSIONS)
    model_filter = F.col("model_name") == name
    run_version = F.when(F.col("run_id") == run_id, F.col("version"))
    latest, existing = (
        versions_df.filter(model_filter)
        .agg(F.max(F.expr(VERSION_NUMBER)), F.max(run_version))
        .collect()[0]
    )
    if existing is not None:
        return existing

    record = {
        "model_name": name,
        "version": str(int(latest or 0) + 1),
        "run_id": run_id,
        "aliases": [CANDIDATE],
        "params": dict(params),
        "tags": dict(tags),
        "signature": READINGS.signature,
        "nodes": tree.to_records(),
        "created_at": utc_now(),
    }
    aliases = F.when(model_filter, F.array_remove("aliases", CANDIDATE)).otherwise(
        F.col("aliases")
    )
    updated_df = versions_df.withColumn("aliases", aliases).union(
        create_local_df(transaction.spark, [record], MODEL_VERSIONS.ddl)
    )
    transaction.replace(MODEL_VERSIONS, updated_df.hint("rebalance"))
    return record["version"]


def _as_model(row: Row) -> Model:
    return Model(
        row.model_name,
        row.version,
        row.run_id,
        Tree.from_records(row.asDict(recursive=True)["nodes"]),
    )
