"""Approximate aggregations using mergeable sketches: a single pass, with shuffle size independent of row count."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.functions.expressions import computed_once
from eventweir.functions.features import FEATURE_NAMES, feature_vector
from eventweir.functions.times import from_micros, seconds_between, to_micros
from eventweir.operators.keyed import union_by_name
from eventweir.operators.rules import FEATURE_RANGE
from eventweir.queries.workspace import read
from eventweir.sources.warehouse import open_tables
from eventweir.tables import (
    CURATED_FEATURES,
    DATASETS,
    LANDING_FEATURES,
    SERVED_PREDICTIONS,
)

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# 2 ** 14 hashes per sketch: exact up to that many distinct values, with a 0.8% standard error above that.
DISTINCT_SKETCH_BITS = 14
# A KLL sketch of this size has a rank error of about 0.04%.
BOUNDARY_SKETCH_SIZE = 8_192


def approx_daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landing rows and estimate distinct entities and event ids, per day and overall, to detect replays."""
    tables = open_tables(spark, data_dir)
    distinct_columns = {"entities": "entity_id", "event_ids": "event_id"}
    landing_df = union_by_name(
        tables.read(dataset.landing).withColumn("dataset", F.lit(dataset.name))
        for dataset in DATASETS
    )
    # Theta sketches ignore empty strings, so hash the values first.
    sketches = (
        F.expr(
            f"theta_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {DISTINCT_SKETCH_BITS}) AS {name}"
        )
        for name, column in distinct_columns.items()
    )
    daily_df = landing_df.groupBy("dataset", F.expr("date(ingested_at) AS day")).agg(
        F.count("*").alias("n_rows"), *sketches
    )
    estimates = (
        F.expr(
            f"theta_sketch_estimate(theta_union_agg({name}, {DISTINCT_SKETCH_BITS})) AS {name}"
        )
        for name in distinct_columns
    )
    periods_df = daily_df.withColumn(
        "period", F.explode(F.expr("array(string(day), 'all')"))
    )
    return periods_df.groupBy("dataset", "period").agg(
        F.sum("n_rows").alias("n_rows"), *estimates
    )


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50 and p95 latency per model version and request source."""
    percentiles = {"p50_ms": 0.5, "p95_ms": 0.95}
    group_keys = ("model_name", "model_version", "source")
    return (
        read(spark, data_dir, SERVED_PREDICTIONS)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("predictions"),
            _approx_quantiles("latency_ms", percentiles),
            F.max("latency_ms").alias("max_ms"),
        )
        .select(*group_keys, "predictions", *_unpack_quantiles(percentiles), "max_ms")
    )


def approx_materialize_boundaries(
    spark: SparkSession, data_dir: str, *, windows: int = 32
) -> DataFrame:
    """Estimate event-time boundaries that split a very large backfill into windows of roughly equal row count.

    The sketch stores integer microseconds, so every boundary is an actual event time, even for extreme timestamps.
    """
    times_df = read(spark, data_dir, CURATED_FEATURES).select(
        to_micros(F.col("event_timestamp")).alias("micros")
    )
    sketch_df = times_df.selectExpr(
        f"kll_sketch_agg_bigint(micros, {BOUNDARY_SKETCH_SIZE}) AS sketch",
        "count(*) AS source_rows",
    )
    ranks_sql = ", ".join(
        f"{boundary_no / windows}D" for boundary_no in range(1, windows)
    )
    quantiles = F.expr(
        f"IF(source_rows > 0, kll_sketch_get_quantile_bigint(sketch, array({ranks_sql})), NULL)"
    )
    return sketch_df.select(
        F.posexplode(quantiles).alias("index", "micros"), "source_rows"
    ).select(
        F.expr("index + 1 AS boundary_no"),
        from_micros(F.col("micros")).alias("boundary"),
        "source_rows",
    )


def approx_label_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the arrival delay from an entity's first feature row to its first label, to size join windows."""
    tables = open_tables(spark, data_dir)
    percentiles = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
    arrivals_df = union_by_name(
        tables.read(dataset.landing).selectExpr(
            "entity_id", f"ingested_at AS {dataset.name}"
        )
        for dataset in DATASETS
    )
    return (
        arrivals_df.groupBy("entity_id")
        .agg(
            F.min("features").alias("first_reading"),
            F.min("labels").alias("first_label"),
        )
        .dropna()
        .withColumn(
            "delay", seconds_between(F.col("first_reading"), F.col("first_label"))
        )
        .groupBy(F.expr("date(first_reading) AS landed_date"))
        .agg(
            F.count("*").alias("entities"),
            _approx_quantiles("delay", percentiles),
            F.max("delay").alias("max_seconds"),
        )
        .select(
            "landed_date", "entities", *_unpack_quantiles(percentiles), "max_seconds"
        )
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each feature's finite values per ingest date, to find features sent in the wrong units."""
    percentiles = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    low, high = FEATURE_RANGE

    def profile_feature(index: int, name: str) -> Column:
        finite_value = (
            f"IF(abs(vector[{index}]) < double('Infinity'), vector[{index}], NULL)"
        )
        return F.struct(
            F.expr(f"'{name}' AS feature"),
            F.expr(f"count({finite_value}) AS n_values"),
            F.expr(
                f"count_if({finite_value} NOT BETWEEN {low}D AND {high}D) AS out_of_range"
            ),
            _approx_quantiles(finite_value, percentiles),
        )

    return (
        read(spark, data_dir, LANDING_FEATURES)
        .select(
            F.expr("date(ingested_at) AS ingest_date"),
            computed_once(feature_vector("features").alias("vector")),
        )
        .groupBy("ingest_date")
        .agg(
            F.array(
                *(
                    profile_feature(index, name)
                    for index, name in enumerate(FEATURE_NAMES)
                )
            ).alias("profiles")
        )
        .select("ingest_date", F.inline("profiles"))
        .filter("n_values > 0")
        .select(
            "ingest_date",
            "feature",
            "n_values",
            "out_of_range",
            *_unpack_quantiles(percentiles),
        )
    )


def _approx_quantiles(value: str, percentiles: Mapping[str, float]) -> Column:
    return F.expr(
        f"percentile_approx({value}, array{tuple(percentiles.values())}, {QUANTILE_ACCURACY}) AS quantiles"
    )


def _unpack_quantiles(percentiles: Mapping[str, float]) -> list[Column]:
    return [
        F.expr(f"quantiles[{index}] AS {name}")
        for index, name in enumerate(percentiles)
    ]
