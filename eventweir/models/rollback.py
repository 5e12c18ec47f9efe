"""Roll a model back to its previous champion and identify the predictions that would have differed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.functions.expressions import computed_once
from eventweir.functions.features import feature_vector
from eventweir.functions.times import time_literal, utc_now
from eventweir.models.promotion import DEFAULT_CRITERIA, Criteria, carry_out
from eventweir.models.registry import CHAMPION, with_probability
from eventweir.operators.classification import predicted_class
from eventweir.operators.keyed import last_per_key
from eventweir.sources.files import materialize
from eventweir.sources.warehouse import Transaction, Warehouse
from eventweir.tables import MODEL_PROMOTIONS, MODEL_VERSIONS, SERVED_PREDICTIONS, Table

RESCORED_PREDICTIONS = Table(
    "rescored_predictions",
    """prediction_id string, model_name string, withdrawn_version string, withdrawn_probability double,
    withdrawn_prediction smallint, restored_version string, restored_probability double, restored_prediction smallint,
    rolled_back_at timestamp_ntz""",
)


def roll_back(
    warehouse: Warehouse,
    decided_by: str,
    model_names: Sequence[str] | None = None,
    *,
    now: datetime | None = None,
    criteria: Criteria = DEFAULT_CRITERIA,
) -> DataFrame:
    """Restore the previous champion of each model in `model_names`, or of all models by default.

    The previous champion is the latest version in the audit log that is still registered and is not the current
    champion. A rollback is a regular promotion, forced if it fails the criteria. In the same commit, the withdrawn
    version's predictions that have complete features are rescored into `rescored_predictions`.

    Returns the new audit rows with counts of `rescored` and `changed` predictions.
    """
    now = now or utc_now()

    def apply_rollback(transaction: Transaction) -> DataFrame:
        versions_df = transaction.read(MODEL_VERSIONS)
        audit_df = transaction.read(MODEL_PROMOTIONS)
        selected_df = (
            versions_df
            if model_names is None
            else versions_df.filter(F.col("model_name").isin(*model_names))
        )
        rollbacks_df = materialize(_previous_champions(selected_df, audit_df))
        request_cols = {
            "request_id": F.lit(None).cast("long"),
            "version": F.col("restored_version"),
            "decided_by": F.lit(decided_by),
            "forced": F.lit(True),
            "requested_at": time_literal(now),
        }
        carry_out(transaction, rollbacks_df.withColumns(request_cols), criteria, now)
        rescored_df = _rescore_predictions(
            transaction.snapshot.read(SERVED_PREDICTIONS), rollbacks_df, versions_df
        )
        written = transaction.append(
            RESCORED_PREDICTIONS,
            rescored_df.withColumn("rolled_back_at", time_literal(now)),
        )
        changed = F.count_if(
            F.col("withdrawn_prediction") != F.col("restored_prediction")
        )
        counts_df = written.rows.groupBy("model_name").agg(
            F.count("*").alias("rescored"), changed.alias("changed")
        )
        new_audit_df = transaction.read(MODEL_PROMOTIONS).join(
            audit_df, "promotion_id", "left_anti"
        )
        return new_audit_df.join(counts_df, "model_name", "left").fillna(
            0, ["rescored", "changed"]
        )

    return warehouse.transact(apply_rollback)


def _previous_champions(versions_df: DataFrame, audit_df: DataFrame) -> DataFrame:
    champions_df = versions_df.filter(F.array_contains("aliases", CHAMPION)).selectExpr(
        "model_name", "version AS withdrawn"
    )
    registered_df = audit_df.select(
        "model_name", "version", "promoted_at", "promotion_id"
    ).join(versions_df, ["model_name", "version"], "left_semi")
    previous_df = registered_df.join(champions_df, "model_name").filter(
        "version != withdrawn"
    )
    latest_df = last_per_key(
        previous_df, ["model_name"], ["promoted_at", "promotion_id"]
    )
    return latest_df.selectExpr(
        "model_name", "withdrawn AS withdrawn_version", "version AS restored_version"
    )


def _rescore_predictions(
    predictions_df: DataFrame, rollbacks_df: DataFrame, versions_df: DataFrame
) -> DataFrame:
    renames = {name: f"withdrawn_{name}" for name in ("probability", "prediction")}
    renames["model_version"] = "withdrawn_version"
    affected_df = predictions_df.withColumnsRenamed(renames).join(
        rollbacks_df, ["model_name", "withdrawn_version"]
    )
    inputs_df = affected_df.select(
        "*", computed_once(feature_vector("features", element="float").alias("vector"))
    )
    scored_df = with_probability(
        inputs_df, versions_df, "restored_version", into="restored_probability"
    )
    valid_df = scored_df.filter("restored_probability IS NOT NULL")
    return valid_df.withColumn(
        "restored_prediction", predicted_class(F.col("restored_probability"))
    )
