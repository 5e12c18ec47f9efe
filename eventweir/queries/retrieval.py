"""Historical feature retrieval: look up an entity's feature values as of a given time."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.feature_view import READINGS
from eventweir.functions.features import (
    count_differing,
    feature_columns,
    feature_vector,
)
from eventweir.functions.times import interval
from eventweir.operators.events import select_events, flatten
from eventweir.operators.keyed import union_by_name
from eventweir.operators.skew import lookup_join
from eventweir.plans.scoring import ENTITY
from eventweir.queries.workspace import read
from eventweir.sources.warehouse import open_tables
from eventweir.tables import (
    CURATED_FEATURES,
    CURATED_TABLES,
    FEATURES,
    SERVED_PREDICTIONS,
)

TTL_VALUES = (timedelta(minutes=1), timedelta(hours=1), timedelta(days=1), READINGS.ttl)


def flatten_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated readings with one typed column per feature."""
    return flatten(select_events(read(spark, data_dir, CURATED_FEATURES), FEATURES))


def point_in_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each label to its entity's latest reading as of the label timestamp."""
    readings, labels = map(open_tables(spark, data_dir).read, CURATED_TABLES)
    spine = labels.selectExpr(
        "event_id AS label_event_id", "entity_id", "label_timestamp", "target"
    )
    return READINGS.retrieve(
        spine, "label_timestamp", READINGS.rows(readings, rounded=False)
    ).select(
        *spine.columns,
        F.col("match.event_id").alias("feature_event_id"),
        F.col("match.event_timestamp").alias("feature_timestamp"),
        *feature_columns("match.vector"),
    )


def feature_ttl_coverage(
    spark: SparkSession, data_dir: str, *, lifetimes: Sequence[timedelta] = TTL_VALUES
) -> DataFrame:
    """For each feature TTL, count the labels that match a reading and break down the unmatched labels by cause."""
    readings, labels = map(open_tables(spark, data_dir).read, CURATED_TABLES)
    spine = labels.select("event_id", "entity_id", "label_timestamp")
    matched = replace(READINGS, ttl=None).retrieve(
        spine, "label_timestamp", READINGS.times(readings)
    )
    feature_ages = matched.selectExpr(
        "event_id", "label_timestamp - match.event_timestamp AS age"
    )
    label_counts = labels.groupBy("entity_id").agg(F.count("*").alias("strangers"))
    orphan_counts = label_counts.join(
        readings.select("entity_id").distinct(), "entity_id", "left_anti"
    ).drop("entity_id")
    orphan_total = F.coalesce(F.sum("strangers"), F.lit(0))

    def build_coverage(ttl: timedelta) -> Column:
        return F.struct(
            F.lit(int(ttl.total_seconds())).cast("bigint").alias("ttl_seconds"),
            F.count("event_id").alias("n_labels"),
            F.count_if(F.col("age") <= interval(ttl)).alias("matched"),
            F.count_if(F.col("age") > interval(ttl)).alias("expired"),
            (F.count("event_id") - F.count("age") - orphan_total).alias("only_later"),
            orphan_total.alias("unknown_entity"),
        )

    totals = union_by_name([feature_ages, orphan_counts]).agg(
        F.array(*map(build_coverage, lifetimes)).alias("lifetimes")
    )
    return totals.select(F.inline("lifetimes"))


def point_in_time_leak_check(
    spark: SparkSession, data_dir: str, *, shift: timedelta = timedelta(days=1)
) -> DataFrame:
    """Run training retrieval at each label timestamp and `shift` earlier; fail if it returns a future reading.

    Also counts, per day, the labels for which a naive join to the entity's latest reading would leak future data.
    """
    readings, labels = map(open_tables(spark, data_dir).read, CURATED_TABLES)
    spine = labels.select("event_id", "entity_id", "label_timestamp")
    as_of_times = F.array("label_timestamp", F.col("label_timestamp") - interval(shift))
    lookups = spine.select("*", F.posexplode(as_of_times).alias("earlier", "asked"))
    retrieved = READINGS.retrieve(lookups, "asked", READINGS.times(readings))
    latest_timestamps = readings.groupBy("entity_id").agg(
        F.max("event_timestamp").alias("latest")
    )
    daily_counts = (
        union_by_name([retrieved, lookup_join(spine, latest_timestamps, ["entity_id"])])
        .groupBy(F.expr("date(label_timestamp) AS label_date"))
        .agg(
            F.expr("count_if(earlier = 0) AS n_labels"),
            F.expr("count_if(earlier = 0 AND match IS NOT NULL) AS matched"),
            F.expr(
                "count_if(earlier = 1 AND match IS NOT NULL) AS matched_day_earlier"
            ),
            F.expr("count_if(match.event_timestamp > asked) AS leaked"),
            F.expr("count_if(latest > label_timestamp) AS latest_would_leak"),
        )
    )
    leak_error_sql = (
        "raise_error('retrieval returned future readings for labels of ' || label_date)"
    )
    return daily_counts.withColumn(
        "leaked", F.expr(f"IF(leaked = 0, leaked, {leak_error_sql})")
    )


def train_serve_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each entity prediction, count the features whose served value differs from the training value."""
    tables = open_tables(spark, data_dir)
    id_columns = ("prediction_id", "entity_id", "model_name", "model_version")
    predictions = tables.read(SERVED_PREDICTIONS).filter(F.col("source") == ENTITY)
    spine = predictions.select(
        *id_columns, "created_at", feature_vector("features").alias("served")
    )
    matched = READINGS.retrieve(
        spine, "created_at", READINGS.rows(tables.read(CURATED_FEATURES), rounded=False)
    )
    feature_diffs = matched.select(
        *id_columns,
        F.col("match.event_id").alias("feature_event_id"),
        count_differing("served", "match.vector").alias("differing_features"),
    )
    return feature_diffs.withColumn("skewed", F.col("differing_features") > 0)
