"""Running totals, ranks and exact quantiles over groups of any size.

A window over a whole group runs in a single task. To avoid this, rows are range-partitioned into slices, windows
run within each slice, and the offset from preceding slices comes from a summary with one row per slice.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from eventweir.functions.expressions import constant
from eventweir.operators.skew import compute_range_slices


def running_total(
    sliced_df: DataFrame,
    *,
    by: Sequence[str],
    order: Sequence[Column | str],
    weight: Column,
    into: str = "running",
) -> DataFrame:
    """Add `into`, the inclusive cumulative sum of `weight` within each group, and `group_total`.

    The `by` columns must not contain nulls, and `slice` must be non-decreasing when sorted by `order`.
    """
    summary_df = sliced_df.groupBy(*by, "slice").agg(F.sum(weight).alias("_in_slice"))
    offsets_df = summary_df.select(
        *by,
        "slice",
        (
            F.sum("_in_slice").over(_cumulative_window(by, ["slice"]))
            - F.col("_in_slice")
        ).alias("_before"),
        F.sum("_in_slice").over(Window.partitionBy(*by)).alias("group_total"),
    )
    total = F.col("_before") + F.sum(weight).over(
        _cumulative_window([*by, "slice"], order)
    )
    return sliced_df.join(offsets_df, [*by, "slice"]).select(
        *sliced_df.columns, total.alias(into), "group_total"
    )


def running_max(
    sliced_df: DataFrame,
    *,
    by: Sequence[str],
    order: Sequence[str],
    value: str,
    into: str,
) -> DataFrame:
    """Add `into`, the cumulative maximum of `value` per group. Has the same preconditions as `running_total`."""
    preceding_window = _cumulative_window(by, ["slice"]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    summary_df = sliced_df.groupBy(*by, "slice").agg(F.max(value).alias("_in_slice"))
    preceding_max_df = summary_df.select(
        *by, "slice", F.max("_in_slice").over(preceding_window).alias("_before")
    )
    cumulative_max = F.greatest(
        "_before", F.max(value).over(_cumulative_window([*by, "slice"], order))
    )
    return sliced_df.join(preceding_max_df, [*by, "slice"]).select(
        *sliced_df.columns, cumulative_max.alias(into)
    )


def add_descending_rank(
    df: DataFrame, order: Sequence[str], into: str, limit: int | None = None
) -> DataFrame:
    """Add a 1-based row number in descending `order`. Slices beyond `limit` are dropped before the shuffle."""
    slices = compute_range_slices(df, order)
    sliced_df = slices.assign(df).withColumn("slice", slices.count - 1 - F.col("slice"))
    slice_sizes = dict(sliced_df.groupBy("slice").count().collect())
    offsets = list(
        accumulate(
            (slice_sizes.get(slice_id, 0) for slice_id in range(slices.count)),
            initial=0,
        )
    )
    if limit is not None:
        sliced_df = sliced_df.filter(F.col("slice") < bisect_left(offsets, limit))
    local_rank = F.row_number().over(
        _cumulative_window(["slice"], [F.desc(name) for name in order])
    )
    ranked_df = sliced_df.select(
        *df.columns,
        (constant(offsets, "array<bigint>")[F.col("slice")] + local_rank).alias(into),
    )
    return ranked_df if limit is None else ranked_df.filter(F.col(into) <= limit)


def get_top_n_rows(df: DataFrame, order: Sequence[str], n: int, into: str) -> DataFrame:
    """Return the top `n` rows by `order`, ranked from 1. Keep `n` small: the result is gathered in a single task."""
    descending = [F.desc(name) for name in order]
    row_struct = F.struct(*order, *(name for name in df.columns if name not in order))
    top_df = (
        df.orderBy(*descending)
        .limit(n)
        .agg(F.sort_array(F.collect_list(row_struct), asc=False).alias("_top"))
    )
    ranked_df = top_df.select(F.posexplode("_top").alias("_index", "_row"))
    return ranked_df.selectExpr(
        f"_index + 1 AS {into}", *(f"_row.{name}" for name in df.columns)
    )


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    *extra_aggs: Column,
) -> DataFrame:
    """Return one row per group with the named quantiles of `value`, using linear interpolation.

    Unlike `percentile`, this never gathers a group's values in a single task. `extra_aggs` are evaluated
    over one row per distinct value, with its frequency in `count`.
    """
    value_counts_df = compute_range_slices(df, [*by, value]).assign(
        df.groupBy(*by, value).count()
    )
    cumulative_df = running_total(
        value_counts_df, by=by, order=[value], weight=F.col("count")
    )

    def value_at(index: Column) -> Column:
        return F.min(F.when(F.col("running") > index, F.col(value)))

    def quantile(q: float) -> Column:
        index = (F.col("group_total") - 1) * q
        lower = value_at(F.floor(index))
        upper = value_at(F.ceil(index))
        return lower + (upper - lower) * F.max(index - F.floor(index))

    return cumulative_df.groupBy(*by).agg(
        *(quantile(q).alias(name) for name, q in quantiles.items()), *extra_aggs
    )


def _cumulative_window(by: Sequence[str], order: Sequence[Column | str]) -> WindowSpec:
    return (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
