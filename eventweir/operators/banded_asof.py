"""A point-in-time join with an additional band condition on a second timestamp column.

The band differs for each probe, so a single timeline per key is not sufficient. In almost all cases, however,
the regular as-of match already falls within the band and can be used directly.

For the remaining probes, the second time axis is bucketed into aligned blocks of 1, 32, 1,024, ... microseconds.
Any band decomposes exactly into a few dozen blocks of each size. Each history row is assigned to one block per
size, each probe is as-of joined on every block in its band, and the latest match is kept. The cost is linear in
the row count, whereas a range join on the band would produce a Cartesian product for each hot key.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.functions.times import MICROSECOND, window_end, interval, to_micros
from eventweir.operators.asof import as_of_join
from eventweir.operators.keyed import last_per_key, union_by_name
from eventweir.operators.skew import lookup_join
from eventweir.sources.files import materialize

_BITS_PER_LEVEL = 5
_BLOCKS_PER_PARENT = 2**_BITS_PER_LEVEL


def banded_as_of_join(
    probes_df: DataFrame,
    history_df: DataFrame,
    *,
    keys: Sequence[str],
    probe_id: str,
    probe_time: str,
    history_time: str,
    tie_breaker: str,
    ttl: timedelta,
    band_time: str,
    band: timedelta,
) -> DataFrame:
    """Perform an inner `as_of_join` against history rows whose `band_time` is within `band` of the probe's."""
    join = partial(
        as_of_join,
        probe_time=probe_time,
        history_time=history_time,
        tie_breaker=tie_breaker,
        ttl=ttl,
    )
    match = F.col("match")
    as_of_df = materialize(
        join(probes_df, history_df, keys=keys).filter(match.isNotNull())
    )
    in_band = F.abs(match[band_time] - F.col(band_time)) <= interval(band)
    unmatched_df = as_of_df.filter(~in_band).drop("match")
    if unmatched_df.isEmpty():
        return as_of_df

    time_us = to_micros(F.col(band_time))
    band_us = band // MICROSECOND
    levels = F.explode(
        F.lit(list(range(0, (2 * band_us + 1).bit_length(), _BITS_PER_LEVEL)))
    )
    history_blocks_df = (
        _prefilter_history(
            history_df, history_time, unmatched_df, probe_time, keys, ttl
        )
        .withColumn("_level", levels)
        .withColumn("_block", F.call_function("shiftright", time_us, F.col("_level")))
    )
    probe_blocks_df = _split_range_into_blocks(
        unmatched_df.withColumn("_level", levels),
        time_us - band_us,
        time_us + band_us + 1,
    )
    candidates_df = join(
        probe_blocks_df, history_blocks_df, keys=[*keys, "_level", "_block"]
    ).filter(match.isNotNull())
    sortable_df = candidates_df.select(
        *as_of_df.columns,
        match[history_time].alias("_time"),
        match[tie_breaker].alias("_tie"),
    )
    latest_df = last_per_key(sortable_df, [probe_id], ["_time", "_tie"]).select(
        as_of_df.columns
    )
    return union_by_name([as_of_df.filter(in_band), latest_df])


def _prefilter_history(
    history_df: DataFrame,
    history_time: str,
    probes_df: DataFrame,
    probe_time: str,
    keys: Sequence[str],
    ttl: timedelta,
) -> DataFrame:
    """Keep history rows in the same or preceding `ttl`-sized period as any probe with the same key."""
    duration = max(ttl, MICROSECOND)
    period = window_end(F.col(probe_time), duration)
    periods_df = probes_df.select(
        *keys, F.explode(F.array(period, period - interval(duration))).alias("_period")
    )
    bucketed_df = history_df.withColumn(
        "_period", window_end(F.col(history_time), duration)
    )
    return materialize(
        lookup_join(
            bucketed_df, periods_df.distinct(), [*keys, "_period"], "left_semi"
        ).select(history_df.columns)
    )


def _split_range_into_blocks(
    probes_df: DataFrame, low: Column, high: Column
) -> DataFrame:
    """Emit a row for each `_block` of `2 ** _level` microseconds contained in `[low, high)` whose parent is not.

    Blocks `[_first, _end)` are contained in the range. Only those before the first parent boundary
    or after the last one are emitted.
    """
    return (
        probes_df.withColumns({"_low": low, "_high": high})
        .withColumns(
            {
                "_first": F.expr("-shiftright(-_low, _level)"),
                "_end": F.expr("shiftright(_high, _level)"),
            }
        )
        .filter("_first < _end")
        .withColumn(
            "_leading",
            F.expr(f"least(pmod(-_first, {_BLOCKS_PER_PARENT}), _end - _first)"),
        )
        .withColumn(
            "_trailing",
            F.expr(
                f"least(pmod(_end, {_BLOCKS_PER_PARENT}), _end - _first - _leading)"
            ),
        )
        .filter("_leading + _trailing > 0")
        .withColumn("_step", F.explode(F.expr("sequence(-_trailing, _leading - 1)")))
        .select(
            *probes_df.columns, F.expr("IF(_step < 0, _end, _first) + _step AS _block")
        )
    )
