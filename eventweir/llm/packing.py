"""Sequence packing by power-of-two decomposition ("Dataset Decomposition", Pouransari et al., 2024).

Each document is split into maximum-length sequences, followed by one sequence per set bit of the remaining token
count. Sequences therefore need no padding and never cross document boundaries. They are bucketed by length, and a
trainer samples each batch from one bucket.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from eventweir.llm.batches import iter_chunks, map_batches
from eventweir.llm.ordering import add_block_offsets, sort_by_id
from eventweir.llm.tokens import DocumentEncoder

_INT_COLUMNS = ("sequence_id", "doc_id", "start", "doc_tokens", "block", "length")
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INT_COLUMNS), ("ids", pa.binary())]
)
_ROW_GROUP_BYTES = 32 * 2**20


def pack_documents(
    docs_df: DataFrame,
    output_dir: str,
    encoder: DocumentEncoder,
    max_length: int = 2048,
) -> DataFrame:
    """Pack documents into sequences, write them to a new `output_dir` partitioned by `length`, and return them.

    `ids` holds a sequence's token ids as little-endian uint32 values, from offset `start` in document `doc_id`, which
    has `doc_tokens` tokens. The returned `sequence_id` is zero-based, contiguous and ordered by length then document,
    regardless of partitioning. In the written files, it is local to each length and `block`.

    Null text is treated as empty and produces one sequence containing only the end token. Null document ids sort
    first, ties are broken by text hash, and duplicate rows are packed separately. Empty input produces no sequences.
    Other columns are ignored.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    spark = docs_df.sparkSession
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    schema = from_arrow_schema(_PIECE_SCHEMA)
    sequences_df = map_batches(
        sort_by_id(docs_df),
        lambda batches: _encode_and_split(batches, broadcast_encoder.value, max_length),
        schema,
    )
    writer = sequences_df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
    writer.parquet(output_dir, partitionBy="length", compression="zstd")
    written_df = spark.read.schema(schema).parquet(output_dir)
    return add_block_offsets(
        written_df, ["length", "block"], sequence_id=F.count("*")
    ).drop("block")


def piece_lengths(num_tokens: int, max_length: int) -> list[int]:
    """Decompose `num_tokens` into the fewest powers of two up to `max_length`, in descending order."""
    num_full, remainder = divmod(num_tokens, max_length)
    return [max_length] * num_full + [
        1 << bit
        for bit in reversed(range(remainder.bit_length()))
        if remainder >> bit & 1
    ]


def _encode_and_split(
    batches: Iterator[pa.RecordBatch], encoder: DocumentEncoder, max_length: int
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    bucket_counts = Counter()
    for chunk in (chunk for batch in batches for chunk in iter_chunks(batch, "text")):
        flat_ids, counts = encoder.encode(chunk["text"])
        sequences = []
        for doc_id, token_ids in zip(
            chunk["doc_id"].to_pylist(),
            np.split(flat_ids.astype("<u4"), np.cumsum(counts)[:-1]),
        ):
            start = 0
            for length in piece_lengths(len(token_ids), max_length):
                token_bytes = token_ids[start : start + length].tobytes()
                sequences.append(
                    (
                        bucket_counts[length],
                        doc_id,
                        start,
                        len(token_ids),
                        partition_id,
                        length,
                        token_bytes,
                    )
                )
                bucket_counts[length] += 1
                start += length
        yield pa.record_batch(list(zip(*sequences)), _PIECE_SCHEMA)
