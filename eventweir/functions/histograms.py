"""Prometheus-style histograms with fixed, cumulative buckets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventweir.functions.expressions import sql_string_array

# Inclusive bucket upper bounds. Each list is followed by an implicit +Inf bucket.
BATCH_SIZE_BOUNDS = (1, 5, 25, 100, 250, 500, 1000, 2500)
LATENCY_BOUNDS_MS = (5, 10, 25, 50, 100, 250, 500, 1000, 2500)


def bucket_labels(bounds: Sequence[int]) -> Column:
    """Return the bucket bounds as a string array ending in `+Inf`."""
    return F.expr(sql_string_array([*map(str, bounds), "+Inf"]))


def cumulative_counts(
    value_col: str, bounds: Sequence[int], weight: str | None = None
) -> Column:
    """Aggregate into an array of row counts (or `weight` sums) at or below each bound, followed by the total."""
    conditions = [*(f"{value_col} <= {bound}" for bound in bounds), "true"]
    agg_expr = f"sum({weight})" if weight else "count(*)"
    bucket_exprs = (
        f"coalesce({agg_expr} FILTER (WHERE {condition}), 0L)"
        for condition in conditions
    )
    return F.expr(f"array({', '.join(bucket_exprs)})")


def bucket_quantile(counts_col: str, bounds: Sequence[int], quantile: float) -> Column:
    """Estimate a quantile from `cumulative_counts` by linear interpolation within its bucket.

    A quantile that falls in the `+Inf` bucket is reported as the highest finite bound.
    """
    rank = f"{quantile}D * {counts_col}[{len(bounds)}]"
    when_clauses = []
    for bucket, (lower, upper) in enumerate(zip((0, *bounds), bounds)):
        prev_count = f"{counts_col}[{bucket - 1}]" if bucket else "0"
        estimate = f"{lower} + {upper - lower} * ({rank} - {prev_count}) / ({counts_col}[{bucket}] - {prev_count})"
        when_clauses.append(f"WHEN {counts_col}[{bucket}] >= {rank} THEN {estimate}")
    return F.expr(f"CASE {' '.join(when_clauses)} ELSE {bounds[-1]}D END")
