"""Exact evaluation metrics for binary classification. Target 1 is the positive class."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventweir.functions.expressions import safe_divide
from eventweir.operators.ranking import running_total
from eventweir.operators.skew import compute_range_slices
from eventweir.sources.files import materialize

DECISION_THRESHOLD = 0.5
# Clip probabilities this far from 0 and 1 to keep log loss finite.
PROBABILITY_CLIP = 2.0**-52

# The (target, prediction) pair for each confusion matrix cell.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
METRIC_NAMES = ("accuracy", "precision", "recall", "f1", "roc_auc", "log_loss")
EMPTY_EVALUATION = {
    **dict.fromkeys(CONFUSION_CELLS, 0),
    **dict.fromkeys(METRIC_NAMES, 0.0),
    "roc_auc": None,
    "log_loss": None,
}
EVALUATION_DDL = ", ".join(
    f"{name} {'bigint' if name in CONFUSION_CELLS else 'double'}"
    for name in EMPTY_EVALUATION
)


def predicted_class(probability: Column) -> Column:
    return (probability >= DECISION_THRESHOLD).cast("smallint")


def confusion_counts() -> list[Column]:
    """Return `tn`, `fp`, `fn` and `tp` aggregates over `target` and `prediction`, ignoring unlabeled rows."""
    return [
        F.expr(f"count_if(target = {target} AND prediction = {predicted}) AS {cell}")
        for cell, (target, predicted) in CONFUSION_CELLS.items()
    ]


def confusion_ratios() -> dict[str, Column]:
    """Compute accuracy, precision, recall and F1 from the confusion counts. Undefined metrics default to 0."""
    tn, fp, fn, tp = map(F.col, CONFUSION_CELLS)
    return {
        "accuracy": safe_divide(tp + tn, tn + fp + fn + tp),
        "precision": safe_divide(tp, tp + fp),
        "recall": safe_divide(tp, tp + fn),
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
    }


def row_log_loss() -> Column:
    """Return the per-row log loss: the negative log of the probability predicted for the true `target`."""
    return _clipped_negative_log(F.expr("IF(target = 1, probability, 1 - probability)"))


def roc_auc(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute `positives`, `negatives` and `roc_auc` per group. Scales to any number of distinct probabilities."""
    counts_df = materialize(_count_by_probability(scored_df, by))
    sliced_df = compute_range_slices(counts_df, [*by, "probability"]).assign(counts_df)
    cumulative_df = running_total(
        sliced_df, by=by, order=["probability"], weight=F.col("negatives")
    )
    totals = (F.sum(name).alias(name) for name in ("positives", "negatives"))
    return cumulative_df.groupBy(*by).agg(*totals, _area_under_curve())


def evaluate_discrete(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the confusion counts and all `METRIC_NAMES` per group from `target` and `probability`.

    Intended for models such as trees, where model size bounds the number of distinct probabilities. Rows are
    counted per probability and the counts are summed in sorted order, so the metrics are exactly reproducible.
    """
    probability, negatives, positives = map(
        F.col, ("probability", "negatives", "positives")
    )
    cumulative_negatives = F.sum(negatives).over(
        Window.partitionBy(*by).orderBy(probability)
    )
    prediction = predicted_class(probability)
    confusion_aggs = (
        F.sum(
            F.when(
                prediction == predicted, positives if target else negatives
            ).otherwise(0)
        ).alias(cell)
        for cell, (target, predicted) in CONFUSION_CELLS.items()
    )
    loss = F.sum(
        positives * _clipped_negative_log(probability)
        + negatives * _clipped_negative_log(1 - probability)
    )
    return (
        _count_by_probability(scored_df, by)
        .withColumn("running", cumulative_negatives)
        .groupBy(*by)
        .agg(
            *confusion_aggs,
            _area_under_curve(),
            (loss / F.sum(positives + negatives)).alias("log_loss"),
        )
        .withColumns(confusion_ratios())
        .select(*by, *CONFUSION_CELLS, *METRIC_NAMES)
    )


def _count_by_probability(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    counts = F.expr("count_if(target = 1) AS positives"), F.expr(
        "count_if(target = 0) AS negatives"
    )
    return scored_df.groupBy(*by, "probability").agg(*counts)


def _area_under_curve() -> Column:
    """Compute AUC as the fraction of concordant (positive, negative) pairs, using the `running` total of negatives."""
    concordant_pairs = "sum(positives * (running - negatives / 2))"
    return F.expr(
        f"try_divide({concordant_pairs}, double(sum(positives)) * sum(negatives)) AS roc_auc"
    )


def _clipped_negative_log(probability: Column) -> Column:
    return -F.log(
        F.least(
            F.greatest(probability, F.lit(PROBABILITY_CLIP)),
            F.lit(1 - PROBABILITY_CLIP),
        )
    )
