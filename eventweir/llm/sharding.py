"""Hilbert curve sharding, which clusters each file on several metadata columns at once for data skipping.

Each column is bucketed by quantile, a row's buckets determine its Hilbert index, and the sorted rows are split into
contiguous runs. Rows that are close on the curve are close in every column, so a filter on any of those columns can
prune most files using their min/max statistics.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.llm.batches import chunked_udf
from eventweir.operators.ranking import running_total
from eventweir.operators.skew import compute_range_slices
from eventweir.session import map_concurrently
from eventweir.sources.scratch import ScratchSpace

_MIN_ROWS_PER_RUN = 1_000


def write_shards(
    rows: DataFrame,
    folder: str,
    dimensions: Sequence[str],
    num_shards: int,
    *,
    key: str = "doc_id",
    weight: Column | None = None,
    bits: int = 8,
) -> DataFrame:
    """Write `rows` to a new `folder`, partitioned as `shard=S/run=R/`, and return them with four added columns.

    The added columns are `curve`, the Hilbert index on a grid of `2**bits` cells per dimension; `shard`; `slot`, the
    zero-based position within the shard; and `run`, which identifies a file holding a contiguous range of the curve.
    Shard row counts differ by at most one. Given a positive integer `weight`, shards are instead balanced by total
    weight, as evenly as possible without splitting rows.

    Nulls sort first in each dimension. Rows in the same cell, regardless of its size, are ordered by `key` (nulls
    first) and then by a hash of the whole row, so only exact duplicates can tie, and each still gets its own slot.
    Some shards are empty if there are fewer rows than shards. All input columns are preserved, except those
    overwritten by an added column of the same name.
    """
    if not 0 < bits * len(dimensions) < 64 or num_shards < 1:
        raise ValueError("a curve needs 1 to 63 bits in all, and there must be a shard")
    spark = rows.sparkSession
    cell_cols = map_concurrently(
        spark, lambda name: _quantile_cell(rows, name, bits), dimensions
    )
    curve_index = chunked_udf(lambda points: _curve_indexes(points, bits), "long")(
        F.array(*cell_cols)
    )
    indexed_df = rows.select(
        F.struct("*").alias("row"),
        F.explode(F.array(curve_index)).alias("curve"),
        F.col(key).alias("key"),
        (F.lit(1) if weight is None else weight).cast("long").alias("weight"),
    )
    sliced_df = compute_range_slices(
        indexed_df, ["curve", "key"], min_rows=_MIN_ROWS_PER_RUN
    ).assign(indexed_df)
    sort_keys = ["curve", "key", F.xxhash64(F.to_json("row"))]
    ranked_df = running_total(sliced_df, by=[], order=sort_keys, weight=F.col("weight"))
    shard_id = F.expr(
        f"int(cast(running - weight AS decimal(20)) * {num_shards} div group_total)"
    )
    ranked_df = ranked_df.withColumn("shard", shard_id)
    if weight is None:
        ranked_df = ranked_df.withColumn(
            "slot",
            F.expr(
                f"running - 1 - (shard * group_total + {num_shards - 1}) div {num_shards}"
            ),
        )
    else:
        sharded_df = ranked_df.drop("group_total").withColumnRenamed("running", "place")
        ranked_df = running_total(
            sharded_df, by=["shard"], order=["place"], weight=F.lit(1)
        )
        ranked_df = ranked_df.withColumn("slot", F.col("running") - 1)
    row_struct = F.col("row")
    for field_name, source_col in {
        "curve": "curve",
        "slot": "slot",
        "shard": "shard",
        "run": "slice",
    }.items():
        row_struct = row_struct.withField(field_name, F.col(source_col))
    output_df = ranked_df.select(row_struct.alias("row")).select("row.*")
    output_df.sortWithinPartitions("shard", "run", "slot").write.parquet(
        folder, partitionBy=["shard", "run"]
    )
    return spark.read.schema(output_df.schema).parquet(folder)


def file_bounds(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return file pruning statistics per `shard` and `run`: the row count and each dimension's `min` and `max`."""
    bounds = (
        F.struct(F.min(name).alias("min"), F.max(name).alias("max")).alias(name)
        for name in dimensions
    )
    return sharded_df.groupBy("shard", "run").agg(F.count("*").alias("rows"), *bounds)


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Return each point's Hilbert index using Skilling's transform (2004). Coordinates must be below `2**bits`."""
    axes = points.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_reflected = axis >> level & 1 == 1
            swap_bits = np.where(is_reflected, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_reflected, low_mask, swap_bits)
            axis ^= swap_bits
    index = np.zeros(len(points), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def _curve_indexes(points: pa.Array, bits: int) -> pa.Array:
    return pa.array(
        hilbert_index(points.flatten().to_numpy().reshape(len(points), -1), bits)
    )


def _quantile_cell(rows: DataFrame, dimension: str, bits: int) -> Column:
    """Build an expression for a value's quantile cell, based on the exact percentile of its midrank among all rows.

    Only the minimum value of each cell is collected to the driver, so at most `2**bits` values.
    """
    with ScratchSpace(rows.sparkSession) as scratch:
        value_counts = scratch.keep(
            rows.groupBy(F.col(dimension).alias("value")).count()
        )
        sliced_df = compute_range_slices(
            value_counts.rows, ["value"], value_counts.count
        ).assign(value_counts.rows)
        ranked_df = running_total(
            sliced_df, by=[], order=["value"], weight=F.col("count")
        )
        cell_col = F.expr(
            f"(2 * running - count) * {2**bits} div (2 * group_total) AS cell"
        )
        lower_bounds = sorted(
            ranked_df.filter("value IS NOT NULL")
            .groupBy(cell_col)
            .agg(F.min("value"))
            .collect()
        )
    value = F.col(dimension)
    data_type = value_counts.rows.schema["value"].dataType
    matching_bounds = F.filter(
        F.array(*(F.lit(bound).cast(data_type) for _, bound in lower_bounds)),
        lambda bound: bound <= value,
    )
    return F.lit([0, *(cell for cell, _ in lower_bounds)])[F.size(matching_bounds)]
