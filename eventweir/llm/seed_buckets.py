"""Group seed occurrences by bucket, packing each into a few bytes to avoid shuffling one row per occurrence."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from eventweir.llm.batches import iter_chunks, map_batches
from eventweir.session import get_shuffle_partitions

_BUCKETS_PER_TASK = 8
_PACKED_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "base_id": pa.int64(),
        "used": pa.int64(),
        "planes": pa.binary(),
    }
)


def bucket_count(spark: SparkSession) -> int:
    return _BUCKETS_PER_TASK * get_shuffle_partitions(spark)


def reduce_buckets(
    df: DataFrame,
    column: str,
    map_fn: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    dtype: np.dtype,
    reduce_fn: Callable[[int, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Map chunks of `column` to bucket ids and records, then reduce each bucket. Records must have a `doc_id`."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pack_records(*map_fn(chunk))
            for batch in batches
            for chunk in iter_chunks(batch, column)
        )

    def reduce_bucket(bucket: pa.Table) -> pa.Table:
        return reduce_fn(bucket["bucket"][0].as_py(), unpack_records(bucket, dtype))

    buckets = map_batches(
        df, map_partition, "bucket long, base_id long, used long, planes binary"
    ).groupBy("bucket")
    return buckets.applyInArrow(reduce_bucket, schema)


def pack_records(buckets: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
    """Pack records into one row per bucket as byte planes: all first bytes, then all second bytes, and so on.

    Ids are offsets from the minimum id. All-zero planes after the first are omitted; `used` is a bitmask of the rest.
    """
    if not len(records):
        return pa.RecordBatch.from_pylist([], _PACKED_SCHEMA)
    sizes = np.bincount(buckets)
    base_id = records["doc_id"].min()
    ordered = records.take(
        np.argsort(buckets.astype(np.min_scalar_type(len(sizes))), kind="stable")
    )
    ordered["doc_id"] -= base_id
    set_bits = np.array(
        [tuple(np.bitwise_or.reduce(ordered[name]) for name in ordered.dtype.names)],
        ordered.dtype,
    )
    plane_ids = np.union1d(np.flatnonzero(set_bits.view(np.uint8)), 0)
    nonempty = np.flatnonzero(sizes)
    matrix = np.ascontiguousarray(
        ordered.view(np.uint8, np.ndarray).reshape(len(ordered), -1).T[plane_ids]
    )
    planes = [
        matrix[:, low:high].copy().tobytes()
        for low, high in pairwise([0, *np.cumsum(sizes[nonempty]).tolist()])
    ]
    constant_cols = (
        np.full(len(nonempty), value) for value in (base_id, (1 << plane_ids).sum())
    )
    return pa.record_batch([nonempty, *constant_cols, planes], _PACKED_SCHEMA)


def unpack_records(table: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Decode rows produced by `pack_records` into a structured array."""

    def unpack_group(mask: int) -> np.ndarray:
        group = table.filter(pc.equal(table["used"], mask))
        plane_ids = np.flatnonzero(mask >> np.arange(dtype.itemsize) & 1)
        parts = [
            np.frombuffer(planes, np.uint8).reshape(len(plane_ids), -1)
            for planes in group["planes"].to_pylist()
        ]
        sizes = [part.shape[1] for part in parts]
        records = np.zeros(sum(sizes), dtype)
        for byte_offset, plane in zip(plane_ids, np.concatenate(parts, axis=1)):
            records.view(np.uint8)[byte_offset :: dtype.itemsize] = plane
        records["doc_id"] += np.repeat(group["base_id"].to_numpy(), sizes)
        return records.view(np.uint8)

    return np.concatenate(
        [unpack_group(mask) for mask in table["used"].unique().to_pylist()]
    ).view(dtype)
