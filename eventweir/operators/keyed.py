"""Deduplication and join helpers that enforce primary key uniqueness."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.operators.bloom import BloomFilter
from eventweir.thresholds import LARGE_TABLE_BYTES, estimate_size_bytes


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Deduplicate to the first row per key by `order`, keeping all columns and adding any `extra_aggs`.

    Rows are partially aggregated before the shuffle, so a hot key shuffles only one row per task.
    """
    return _select_extreme_per_key(df, keys, order, extra_aggs, F.min, F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Like `first_per_key`, but keep the last row per key."""
    return _select_extreme_per_key(df, keys, order, extra_aggs, F.max, F.max_by)


def anti_join(df: DataFrame, existing_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose key is not in `existing_df`. Only `existing_df` may have duplicate keys."""
    existing_keys_df = prefilter_by_keys(existing_df.select(*keys), df, keys).distinct()
    return df.join(existing_keys_df, list(keys), "left_anti").select(df.columns)


def prefilter_by_keys(
    table_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter `table_df` for a join with `batch_df`, returning a superset of the rows with matching keys.

    An anti-join or left join cannot broadcast its left side, so even a small batch would shuffle the entire large
    table. Instead, a bounded-size Bloom filter of the batch keys drops rows at scan time. Small tables are
    returned unchanged because filtering them is not worth the extra jobs.
    """
    if estimate_size_bytes(table_df) < LARGE_TABLE_BYTES.of(table_df):
        return table_df
    batch_keys_df = batch_df.select(*keys)
    return BloomFilter(batch_keys_df, keys, batch_keys_df.count()).possible(table_df)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _select_extreme_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    extra_aggs: Sequence[Column],
    agg_fn: Callable[[Column], Column],
    agg_by_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    row_struct = F.struct(
        *order, *(name for name in df.columns if name not in (*keys, *order))
    )
    # Comparing whole-row structs is faster, but map types are not orderable in Spark.
    is_orderable = not any("map<" in dtype for _, dtype in df.dtypes)
    selected_row = (
        agg_fn(row_struct) if is_orderable else agg_by_fn(row_struct, F.struct(*order))
    )
    grouped_df = df.groupBy(*keys).agg(selected_row.alias("_row"), *extra_aggs)
    columns = (name if name in keys else f"_row.{name}" for name in df.columns)
    return grouped_df.selectExpr(*columns, *grouped_df.columns[len(keys) + 1 :])
