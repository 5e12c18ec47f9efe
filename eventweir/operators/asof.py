"""A point-in-time (as-of) join that avoids a per-key Cartesian product."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventweir.functions.times import interval
from eventweir.operators.keyed import last_per_key, union_by_name
from eventweir.operators.skew import (
    HotKeys,
    find_hot_keys,
    compute_range_slices,
    require_same_key_types,
    deterministic_salt,
)

# History rows sort before probes with the same timestamp, so exact timestamp matches are included.
_TIMELINE_ORDER = ("_time", "_is_probe", "_tie")


def as_of_join(
    probes: DataFrame,
    history: DataFrame,
    *,
    keys: Sequence[str],
    probe_time: str,
    history_time: str,
    tie_breaker: str,
    ttl: timedelta | None = None,
) -> DataFrame:
    """Add a `match` struct to each probe with the latest `history` row for its key at or before its timestamp.

    Ties are resolved by the highest `tie_breaker`. `match` is null if no such row exists or it is older
    than `ttl`. Null keys and timestamps never match.

    Both sides are unioned into one sorted timeline per key and history rows are forward-filled, which
    takes one shuffle and causes no row explosion. Hot keys are range-partitioned into slices.
    """
    require_same_key_types(probes, history, keys)
    history_df = history.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in (*keys, history_time))
    ).select(
        *keys,
        F.col(history_time).alias("_time"),
        F.lit(False).alias("_is_probe"),
        F.col(tie_breaker).alias("_tie"),
        F.struct(*(name for name in history.columns if name not in keys)).alias(
            "match"
        ),
    )
    probes_df = probes.withColumns(
        {"_time": F.col(probe_time), "_is_probe": F.lit(True)}
    )
    timeline_df = union_by_name([history_df, probes_df])
    partition_cols = list(keys)
    hot_keys = find_hot_keys(timeline_df, keys)
    if hot_keys is not None:
        timeline_df = _sliced_timeline(history_df, probes_df, keys, hot_keys)
        partition_cols = [*keys, "slice"]

    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*_TIMELINE_ORDER)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matched_df = timeline_df.withColumn(
        "match", F.last("match", ignorenulls=True).over(window)
    ).filter("_is_probe")
    match = F.col("match")
    if ttl is not None:
        match = F.when(match[history_time] >= F.col(probe_time) - interval(ttl), match)
    return matched_df.select(*probes.columns, match.alias("match"))


def _sliced_timeline(
    history_df: DataFrame, probes_df: DataFrame, keys: Sequence[str], hot_keys: HotKeys
) -> DataFrame:
    """Build the timeline with a `slice` column, seeding each hot-key slice with the latest preceding history row.

    The sort order starts with the key hash and slice boundaries fall only within hot keys, so other keys are not split.
    """
    salt = F.when(hot_keys.holds, deterministic_salt(probes_df)).cast(
        history_df.schema["_tie"].dataType
    )
    probes_df = probes_df.withColumn("_tie", salt)
    history_df, probes_df = (
        df.withColumn("_key_hash", F.xxhash64(*keys)) for df in (history_df, probes_df)
    )
    slices = compute_range_slices(
        union_by_name([history_df, probes_df]).filter(hot_keys.holds),
        ["_key_hash", *_TIMELINE_ORDER],
        hot_keys.rows,
    )

    hot_history_df = slices.assign(history_df.filter(hot_keys.holds))
    next_history_slice = F.lead("slice", 1, slices.count).over(
        Window.partitionBy(*keys).orderBy("slice")
    )
    seed_df = (
        last_per_key(hot_history_df, [*keys, "slice"], _TIMELINE_ORDER)
        .withColumn("_reach", next_history_slice)
        .withColumn("slice", F.explode(F.sequence(F.col("slice") + 1, "_reach")))
    )
    return union_by_name(
        [slices.assign(union_by_name([history_df, probes_df])), seed_df]
    ).drop("_key_hash", "_reach")
