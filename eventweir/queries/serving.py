"""Queries on the served prediction log: volume, latency, model quality and traces."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventweir.functions.expressions import computed_once
from eventweir.functions.features import VALUE_TOLERANCE, feature_vector
from eventweir.functions.histograms import (
    LATENCY_BOUNDS_MS,
    bucket_labels,
    cumulative_counts,
)
from eventweir.models.registry import CHAMPION, with_probability
from eventweir.operators import classification
from eventweir.operators.keyed import last_per_key, union_by_name
from eventweir.operators.ranking import exact_quantiles
from eventweir.operators.skew import lookup_join
from eventweir.queries.workspace import EXPORT_TIME, read
from eventweir.sources.warehouse import Snapshot, open_tables
from eventweir.tables import (
    CURATED_LABELS,
    LANDING_FEATURES,
    LANDING_ORDER,
    MODEL_PROMOTIONS,
    MODEL_VERSIONS,
    SERVED_PREDICTIONS,
)

_MODEL = ("model_name", "model_version")


def predictions_per_version(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = EXPORT_TIME,
    period: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Return the prediction count, mean latency and mean probability per model version over the last `period`."""
    recent_predictions = open_tables(spark, data_dir).read(
        SERVED_PREDICTIONS, after=now - period
    )
    return recent_predictions.groupBy(*_MODEL).agg(
        F.count("*").alias("predictions"),
        F.round(F.avg("latency_ms"), 2).alias("avg_latency_ms"),
        F.round(F.avg("probability"), 3).alias("avg_probability"),
    )


def served_model_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version's serving period. `stale` flags a non-champion that served its model's latest request."""
    tables = open_tables(spark, data_dir)
    periods = (
        tables.read(SERVED_PREDICTIONS)
        .groupBy(*_MODEL)
        .agg(
            F.count("*").alias("predictions"),
            F.min("created_at").alias("first_served"),
            F.max("created_at").alias("last_served"),
        )
    )
    champions = (
        tables.read(MODEL_VERSIONS)
        .filter(F.array_contains("aliases", CHAMPION))
        .select("model_name", "version")
    )
    is_last_served = F.col("last_served") == F.max("last_served").over(
        Window.partitionBy("model_name")
    )
    is_champion = F.col("model_version").eqNullSafe(F.col("version"))
    return periods.join(champions, "model_name", "left").select(
        *periods.columns,
        is_champion.alias("is_champion"),
        (is_last_served & ~is_champion).alias("stale"),
    )


def stale_champion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each prediction's model version with the champion at prediction time, using the promotion audit log.

    The status is `current` if that champion served it, `stale` if a former champion did (replaced at
    `stale_since`), `unpromoted` if its version had never been champion, and `no_champion` before any promotion.
    """
    tables = open_tables(spark, data_dir)
    promotions = F.sort_array(
        F.collect_list(F.struct("promoted_at", "promotion_id", "version"))
    )
    promotions_by_model = (
        tables.read(MODEL_PROMOTIONS)
        .groupBy("model_name")
        .agg(promotions.alias("promotions"))
    )
    predictions = tables.read(SERVED_PREDICTIONS).select(
        "prediction_id", *_MODEL, "created_at"
    )
    prior_promotions = F.expr(
        "filter(promotions, promotion -> promotion.promoted_at <= created_at) AS history"
    )
    with_history = lookup_join(predictions, promotions_by_model, ["model_name"]).select(
        "*", prior_promotions
    )
    status = """CASE WHEN champion IS NULL THEN 'no_champion' WHEN reigns_ago = 1 THEN 'current'
        WHEN reigns_ago > 1 THEN 'stale' ELSE 'unpromoted' END"""
    return with_history.selectExpr(
        "*",
        "try_element_at(history, -1) AS champion",
        "int(array_position(reverse(history.version), model_version)) AS reigns_ago",
    ).selectExpr(
        *predictions.columns,
        "champion.promotion_id",
        "champion.version AS champion_version",
        f"{status} AS status",
        "IF(reigns_ago > 1, get(history, size(history) - reigns_ago + 1).promoted_at, NULL) AS stale_since",
    )


def prediction_replay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore each logged prediction using its stored features and the model version that served it.

    The status is `reproduced` or `differs`, or `unknown_model` or `incomplete` if the model or features are missing.
    """
    tables = open_tables(spark, data_dir)
    vector = feature_vector("features", element="float").alias("vector")
    inputs = tables.read(SERVED_PREDICTIONS).select("*", computed_once(vector))
    replayed = with_probability(
        inputs,
        tables.read(MODEL_VERSIONS),
        "model_version",
        into="replayed_probability",
    )
    rescored = replayed.withColumn(
        "replayed_prediction",
        classification.predicted_class(F.col("replayed_probability")),
    )
    is_match = f"replayed_prediction = prediction AND abs(replayed_probability - probability) <= {VALUE_TOLERANCE}D"
    status = f"""CASE WHEN NOT model_known THEN 'unknown_model' WHEN replayed_probability IS NULL THEN 'incomplete'
        WHEN {is_match} THEN 'reproduced' ELSE 'differs' END AS status"""
    return rescored.selectExpr(
        "prediction_id", *_MODEL, status, "replayed_probability", "replayed_prediction"
    )


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cumulative latency histogram and the exact p50 and p95 latency per request source."""
    latency_stats = exact_quantiles(
        read(spark, data_dir, SERVED_PREDICTIONS),
        ["source"],
        "latency_ms",
        {"p50_ms": 0.5, "p95_ms": 0.95},
        bucket_labels(LATENCY_BOUNDS_MS).alias("upper_bound_ms"),
        cumulative_counts("latency_ms", LATENCY_BOUNDS_MS, weight="count").alias(
            "predictions"
        ),
    )
    return latency_stats.select(
        "source",
        F.inline(F.arrays_zip("upper_bound_ms", "predictions")),
        "p50_ms",
        "p95_ms",
    )


def served_classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and derived metrics per served version, using each entity's latest label."""
    labelled = _join_latest_targets(open_tables(spark, data_dir), "prediction")
    counts = labelled.groupBy(*_MODEL).agg(
        F.expr("count_if(target IS NULL) AS unlabelled"),
        *classification.confusion_counts(),
    )
    return counts.withColumns(classification.confusion_ratios())


def served_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per served version, counting tied pairs as 0.5."""
    labelled = _join_latest_targets(open_tables(spark, data_dir), "probability").filter(
        "target IS NOT NULL"
    )
    return classification.roc_auc(labelled, _MODEL)


def served_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily log loss per served version."""
    return (
        _join_latest_targets(
            open_tables(spark, data_dir),
            "probability",
            "date(created_at) AS served_date",
        )
        .filter("target IS NOT NULL")
        .groupBy(*_MODEL, "served_date")
        .agg(
            F.count("*").alias("labelled"),
            F.avg(classification.row_log_loss()).alias("log_loss"),
        )
    )


def trace_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each prediction to the first ingested reading in its trace, with per-trace prediction and reading counts."""
    tables = open_tables(spark, data_dir)
    predictions = tables.read(SERVED_PREDICTIONS).select("prediction_id", "trace_id")
    events = tables.read(LANDING_FEATURES).select(
        "trace_id", F.struct(*LANDING_ORDER, "event_id").alias("event")
    )
    traces = (
        union_by_name([predictions.select("trace_id"), events])
        .groupBy("trace_id")
        .agg(
            F.expr("count_if(event IS NULL) AS trace_predictions"),
            F.count("event").alias("trace_events"),
            F.min("event").alias("first"),
        )
    )
    return lookup_join(
        predictions, traces.filter("trace_predictions > 0"), ["trace_id"]
    ).select(
        *predictions.columns,
        "trace_predictions",
        "trace_events",
        "first.event_id",
        "first.kafka_partition",
        "first.kafka_offset",
    )


def _join_latest_targets(tables: Snapshot, *columns: str) -> DataFrame:
    """Join each prediction to the `target` of its entity's latest label, or null if the entity has no label."""
    labels = tables.read(CURATED_LABELS).select(
        "entity_id", "label_timestamp", "event_id", "target"
    )
    targets = last_per_key(
        labels, ["entity_id"], ["label_timestamp", "event_id"]
    ).select("entity_id", "target")
    predictions = tables.read(SERVED_PREDICTIONS).selectExpr(
        "entity_id", *_MODEL, *columns
    )
    return lookup_join(predictions, targets, ["entity_id"])
