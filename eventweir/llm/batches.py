"""Helpers for running vectorized code on Arrow batches in size-bounded chunks."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise
from typing import Iterator, Tuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHUNK_BYTES = 2**20
_BYTES_PER_ROW = 256
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def chunk_ranges(
    sizes: np.ndarray, target_size: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Split items into contiguous index ranges, each totaling less than `target_size` excluding its last item."""
    chunk_ids = (np.cumsum(sizes) - sizes) // target_size
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    )


def lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list, with 0 for nulls."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy().astype(np.int64)


def iter_chunks(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Slice `batch` into chunks with about 1 MB of `column` data each. Values are never split."""
    return (batch[start:end] for start, end in chunk_ranges(_byte_sizes(batch[column])))


def chunked_udf(
    kernel: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `kernel` on chunks containing about 1 MB of its first argument.

    Python worker memory then scales with the largest row rather than the session's batch size.
    """

    def run(batches: Iterator[Tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for start, end in chunk_ranges(_byte_sizes(columns[0])):
                yield kernel(*(column[start:end] for column in columns))
        _release_freed_memory()

    _set_default_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(run, return_type)


def map_batches(
    df: DataFrame,
    map_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `DataFrame.mapInArrow` with a small default batch size, releasing unused memory after each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map_fn(batches)
        _release_freed_memory()

    _set_default_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(run, schema)


def to_list_array(
    values: np.ndarray | pa.Array, list_lengths: np.ndarray
) -> pa.ListArray:
    """Split `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(list_lengths)), pa.int32()), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size limit unless the session has already configured one.

    Spark's default allows string batches of up to 64 MB, and each task holds several copies off-heap.
    The setting is not restored, because plans are evaluated lazily after being returned to the caller.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 * CHUNK_BYTES)


def _release_freed_memory() -> None:
    """Release unused Arrow pool memory. Workers are reused across tasks and would otherwise retain it while idle."""
    pa.default_memory_pool().release_unused()


def _byte_sizes(values: pa.Array) -> np.ndarray:
    value_lengths = lengths(values)
    return (
        value_lengths * max(values.nbytes // max(value_lengths.sum(), 1), 1)
        + _BYTES_PER_ROW
    )
