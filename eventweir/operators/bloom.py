"""A Bloom filter on join keys, used to prefilter a large table at scan time, before any shuffle.

The filter is a table of blocks of eight 64-bit lanes; each key sets one bit per lane in a single block. It is
capped at `MAX_BLOCKS` rows, so it can be broadcast regardless of the key count. The false positive rate is under
0.1% for up to 64 million keys, 3% at twice that, and higher beyond. There are no false negatives, so a
subsequent exact join returns the same result at any size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.operators.skew import require_same_key_types

MAX_BLOCKS = 2**21
_KEYS_PER_BLOCK = 32
_LANES = 8


class BloomFilter:
    """A Bloom filter on the `keys` columns of `build_df`, sized for about `num_rows` rows. Null counts as a value."""

    def __init__(self, build_df: DataFrame, keys: Sequence[str], num_rows: int) -> None:
        self._members, self._keys = build_df, list(keys)
        key_hash = f"xxhash64({', '.join(keys)})"
        block = f"pmod({key_hash}, {min(num_rows // _KEYS_PER_BLOCK + 1, MAX_BLOCKS)})"
        masks = [
            f"shiftleft(1L, int(shiftright(xxhash64({key_hash}), {6 * lane}) & 63))"
            for lane in range(_LANES)
        ]
        lanes = (
            F.expr(f"bit_or({mask}) AS _lane{lane}") for lane, mask in enumerate(masks)
        )
        self._blocks = build_df.groupBy(F.expr(f"{block} AS _block")).agg(*lanes)
        all_bits_set = " AND ".join(
            f"_lane{lane} & {mask} != 0" for lane, mask in enumerate(masks)
        )
        self._holds = F.expr(f"_block = {block} AND {all_bits_set}")

    def possible(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key might be in the filter, including false positives."""
        return self._joined(df, "left_semi")

    def impossible(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter (the complement of `possible`)."""
        return self._joined(df, "left_anti")

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        require_same_key_types(df, self._members, self._keys)
        return df.join(F.broadcast(self._blocks), self._holds, how)
