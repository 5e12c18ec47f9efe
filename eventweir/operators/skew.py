"""Skew handling: distribute hot keys and large sorts across tasks.

Sampling only affects where a row is processed, so results are the same for any sample.
The collected hot keys and range boundaries are bounded by the constants below and the shuffle partition count,
not by the data size. They are embedded in the plan as literals, so a retried task partitions its rows identically.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType

from eventweir.errors import SchemaMismatch
from eventweir.functions.expressions import computed_once
from eventweir.functions.times import ISO_JSON_TIMES
from eventweir.session import get_shuffle_partitions
from eventweir.thresholds import SPLIT_ROWS, estimate_size_bytes

# A key outside the 1,000 most frequent accounts for under 0.1% of the rows and is not split.
MAX_HOT_KEYS = 1_000
_SAMPLES_PER_SPLIT = 40
_SPLITS_PER_TASK = 4
_SAMPLE_SEED = 1
_BYTES_PER_KEY = 50


@dataclass(frozen=True)
class HotKeys:
    """Skewed keys: `holds` is a predicate matching their rows, and `rows` is their estimated row count."""

    holds: Column
    rows: int


@dataclass(frozen=True)
class RangeSlices:
    """`count` contiguous ranges of a sort order, with their boundaries in the sorted array `cuts`."""

    order: Sequence[str]
    cuts: Column
    count: int

    def assign(self, df: DataFrame) -> DataFrame:
        """Add `slice`, the number of boundaries at or before the row, by binary search with one projection per step."""
        search_df = df.withColumns(
            {"slice": F.lit(0), "_position": F.struct(*self.order), "_cuts": self.cuts}
        )
        for power in reversed(range(self.count.bit_length())):
            step_sql = f"IF(get(_cuts, slice + {2**power - 1}) <= _position, slice + {2**power}, slice)"
            search_df = search_df.withColumn("slice", F.expr(step_sql))
        return search_df.select(*df.columns, computed_once("slice"))


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], key_counts: DataFrame | None = None
) -> HotKeys | None:
    """Sample for keys with high row counts, both in absolute terms and for one shuffle task. Null counts as a key.

    If `key_counts` provides the `count` of every repeated key, `df` is scanned only if one reaches the split threshold.
    """
    keys_df = df.select(*keys)
    if estimate_size_bytes(keys_df) < SPLIT_ROWS.of(df) * _BYTES_PER_KEY:
        return None
    if (
        key_counts is not None
        and key_counts.filter(F.col("count") >= SPLIT_ROWS.of(df)).isEmpty()
    ):
        return None
    fraction = min(1.0, _SAMPLES_PER_SPLIT / SPLIT_ROWS.of(df))
    key_hash = f"xxhash64({', '.join(keys)})"
    sample_df = keys_df.sample(fraction, _SAMPLE_SEED).selectExpr(
        f"{key_hash} AS key_hash"
    )
    frequent_df = (
        sample_df.rollup("key_hash")
        .count()
        .filter(F.col("count") >= fraction * SPLIT_ROWS.of(df))
    )
    key_counts = dict(
        frequent_df.orderBy(F.desc("count")).limit(MAX_HOT_KEYS + 1).collect()
    )
    skew_threshold = key_counts.pop(None, 0) / _max_splits(df)
    hot_counts = {
        value: count for value, count in key_counts.items() if count >= skew_threshold
    }
    if not hot_counts:
        return None
    hashes = ", ".join(f"{value}L" for value in hot_counts)
    return HotKeys(
        F.expr(f"{key_hash} IN ({hashes})"), int(sum(hot_counts.values()) / fraction)
    )


def compute_range_slices(
    df: DataFrame,
    order_by: Sequence[str],
    row_count: int | None = None,
    min_rows: int | None = None,
) -> RangeSlices:
    """Split the sort order of `df` into ranges of roughly equal size, a few per shuffle partition.

    `min_rows` is the minimum range size. Set it well below the default for wide rows.
    """
    sort_keys_df = df.select(*order_by)
    row_count = sort_keys_df.count() if row_count is None else row_count
    num_slices = max(
        2, min(row_count // (min_rows or SPLIT_ROWS.of(df)), _max_splits(df))
    )
    fraction = min(1.0, _SAMPLES_PER_SPLIT * num_slices / max(row_count, 1))
    sample_sql = f"sort_array(collect_list(struct({', '.join(order_by)})))"
    bounds = F.expr(
        f"filter({sample_sql}, (_, index) -> (index + 1) % {_SAMPLES_PER_SPLIT} = 0)"
    )
    bounds_df = sort_keys_df.sample(fraction, _SAMPLE_SEED).agg(
        F.to_json(bounds, ISO_JSON_TIMES), F.size(bounds)
    )
    bounds_json, num_bounds = bounds_df.collect()[0]
    return RangeSlices(
        order_by,
        F.from_json(F.lit(bounds_json), ArrayType(sort_keys_df.schema), ISO_JSON_TIMES),
        num_bounds + 1,
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join `df`, whose join keys may be arbitrarily skewed, to `lookup_df`, which has one row per key.

    Adaptive query execution cannot split a skewed join whose other side comes directly from an aggregation.
    Rows with hot keys therefore skip the shuffle and are broadcast-joined to their lookup rows, of
    which there are at most `MAX_HOT_KEYS`. `how` can be any join type that drops unmatched lookup rows.
    `key_counts` is passed to `find_hot_keys`.
    """
    require_same_key_types(df, lookup_df, keys)
    keys, hot_keys = list(keys), find_hot_keys(df, keys, key_counts)
    if hot_keys is None:
        return df.join(lookup_df, keys, how)
    hot_joined_df = df.filter(hot_keys.holds).join(
        F.broadcast(lookup_df.filter(hot_keys.holds)), keys, how
    )
    return hot_joined_df.union(df.filter(~hot_keys.holds).join(lookup_df, keys, how))


def require_same_key_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> None:
    """Raise if join key types differ: hot keys are matched by hash, and a value's hash depends on its type."""
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if mismatched_keys := [key for key in keys if left_types[key] != right_types[key]]:
        raise SchemaMismatch(
            f"the two sides of a join have different types for {', '.join(mismatched_keys)}"
        )


def deterministic_salt(df: DataFrame) -> Column:
    """Return a salt that breaks sort key ties, so that tied rows can be split across ranges.

    Unlike a random salt, it is stable across task retries.
    """
    atomic_columns = (
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    )
    return F.hash(F.spark_partition_id(), *atomic_columns)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan, such as a single row group or gzip file, across all cores before expensive work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() <= parallelism else df
    )


def _max_splits(df: DataFrame) -> int:
    return _SPLITS_PER_TASK * get_shuffle_partitions(df.sparkSession)
