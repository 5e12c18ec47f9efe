"""Convert events between the table storage schema, the processing schema and the flattened data lake schema."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventweir.functions.features import (
    FEATURE_NAMES,
    feature_columns,
    feature_vector,
    vector_from_columns,
)
from eventweir.tables import FEATURES, Dataset


def select_events(df: DataFrame, dataset: Dataset, *extra_cols: str) -> DataFrame:
    """Select the event columns and `extra_cols` from landed or curated rows, with any features as `vector`."""
    payload = "vector" if dataset is FEATURES else "target"
    return with_vector(df).select(
        "event_id",
        "entity_id",
        dataset.time_column,
        "schema_version",
        *extra_cols,
        payload,
    )


def with_vector(df: DataFrame) -> DataFrame:
    """Add a `vector` column built from the `features` map, if present."""
    return (
        df.withColumn("vector", feature_vector("features"))
        if "features" in df.columns
        else df
    )


def flatten(df: DataFrame) -> DataFrame:
    """Replace the `vector` column, if present, with one column per feature."""
    return (
        df.select("*", *feature_columns()).drop("vector")
        if "vector" in df.columns
        else df
    )


def unflatten(df: DataFrame) -> DataFrame:
    """Assemble the feature columns, if present, into `vector`. Inverse of `flatten`."""
    non_feature_cols = [name for name in df.columns if name not in FEATURE_NAMES]
    return (
        df
        if non_feature_cols == df.columns
        else df.select(*non_feature_cols, vector_from_columns().alias("vector"))
    )
