"""Compute global positions across documents without moving them to a single partition.

Documents are range-partitioned into sorted blocks. Each task computes zero-based positions within its block, and a
summary with a few rows per block provides the offsets that convert them to global positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventweir.llm.documents import select_id_and_text
from eventweir.sources.files import materialize_with_count

_MAX_BROADCAST_BLOCKS = 1_000_000


def sort_by_id(docs_df: DataFrame) -> DataFrame:
    """Return `doc_id` and `text`, range-partitioned and sorted by id with nulls first and ties broken by text hash."""
    keyed_df = select_id_and_text(docs_df).withColumns(
        {"content": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    # Salt with the input partition id to spread heavily duplicated rows. They are identical, so any order is fine.
    partitioned_df = keyed_df.repartitionByRange("doc_id", "content", "origin")
    return partitioned_df.sortWithinPartitions("doc_id", "content").select(
        "doc_id", "text"
    )


def add_block_offsets(
    df: DataFrame, block_cols: Sequence[str], **totals: Column
) -> DataFrame:
    """Convert each block-local counter in `totals` to a global one by adding its aggregate over preceding blocks."""
    totals_df = df.groupBy(*block_cols).agg(
        *(total.alias(name) for name, total in totals.items())
    )
    cumulative_window = Window.orderBy(*block_cols)
    offset_cols = (
        (F.sum(name).over(cumulative_window) - F.col(name)).alias(f"{name}_before")
        for name in totals
    )
    offsets = materialize_with_count(totals_df.select(*block_cols, *offset_cols))
    can_broadcast = offsets.count <= _MAX_BROADCAST_BLOCKS
    joined_df = df.join(
        F.broadcast(offsets.rows) if can_broadcast else offsets.rows, list(block_cols)
    )
    return joined_df.withColumns(
        {name: F.col(name) + F.col(f"{name}_before") for name in totals}
    ).select(df.columns)
