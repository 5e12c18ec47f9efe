"""Read and write token ids as length-delimited binary records, with a separate offset index for random access.

A dataset is a directory of `part-NNNNNN.records` files and a Parquet table named `index`. All numbers are
little-endian. The record layout is:

    uint64  length of the payload          payload:  int64  doc_id
    uint32  masked CRC of the length                 bool   whether doc_id is non-null
    bytes   payload                                  uint8  bytes per token id, 2 or 4
    uint32  masked CRC of the payload                       token ids

This is TFRecord framing, but with zlib's CRC-32 as the checksum. Tasks access the directory through PyArrow,
so it must be on a file system that PyArrow supports: a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain, groupby
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.errors import EventweirError
from eventweir.llm.batches import chunk_ranges, iter_chunks, map_batches
from eventweir.llm.ordering import add_block_offsets, sort_by_id
from eventweir.llm.tokens import DocumentEncoder
from eventweir.sources.files import exists, qualify_path
from eventweir.sources.scratch import ScratchSpace

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_DOCUMENT = struct.Struct("<q?B")
# Added to the rotated CRC when masking, so that checksums of data with embedded CRCs stay well distributed.
_MASK_DELTA = 0xA282EAD8
_INDEX_SCHEMA = "record long, doc_id long, part long, offset long, length long, start long, n_tokens long"


class CorruptRecord(EventweirError):
    """Raised when a record is truncated or fails checksum validation."""


def write_records(docs: DataFrame, path: str, encoder: DocumentEncoder) -> DataFrame:
    """Write one record per row of `docs` to a new directory at `path`, by ascending `doc_id`, and return the index.

    Null text is treated as empty, so its record contains only the end token. Null ids sort first, ties are broken by
    text hash, and duplicate rows are preserved. Empty input produces an empty index and no part files. Other columns
    are ignored. Part files are renamed into place only when complete, and task retries write identical bytes.
    The index is written last, so a dataset without an index is incomplete.
    """
    spark = docs.sparkSession
    if exists(spark, path):
        raise FileExistsError(path)
    uri = qualify_path(spark, path)
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    entries = map_batches(
        sort_by_id(docs),
        lambda batches: _write_part(batches, uri, broadcast_encoder.value),
        _INDEX_SCHEMA,
    )
    with ScratchSpace(spark) as scratch:
        index = add_block_offsets(
            scratch.keep(entries).rows,
            ["part"],
            record=F.count("*"),
            start=F.sum("n_tokens"),
        )
        index.write.parquet(f"{path}/index")
    return read_index(spark, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index: `record`, `doc_id`, `part`, `offset` and `length` (bytes), `start` and `n_tokens` (tokens)."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")


def shuffle_index(index: DataFrame, seed: int) -> DataFrame:
    """Permute the index deterministically by `seed`. Reading records in this order does not shuffle token data."""
    return index.orderBy(F.xxhash64("record", F.lit(seed)), "record")


def read_records(index: DataFrame, path: str) -> DataFrame:
    """Read `record`, `start`, `doc_id` and `ids` (packed uint32) for the given index rows, preserving their order.

    Both checksums of each record are verified.
    """
    uri = qualify_path(index.sparkSession, path)
    locations = index.select("record", "start", "part", "offset", "length")
    return map_batches(
        locations,
        lambda batches: _read_record_batches(batches, uri),
        "record long, start long, doc_id long, ids binary",
    )


def frame_record(payload: bytes) -> bytes:
    length = _LENGTH.pack(len(payload))
    return b"".join(
        (length, _masked_checksum(length), payload, _masked_checksum(payload))
    )


def unframe_record(record: bytes) -> bytes:
    payload = record[_LENGTH.size + _CHECKSUM.size : -_CHECKSUM.size]
    if frame_record(payload) != record:
        raise CorruptRecord("a record does not agree with its length or its checksums")
    return payload


def _masked_checksum(data: bytes) -> bytes:
    checksum = zlib.crc32(data)
    return _CHECKSUM.pack(
        ((checksum >> 15 | checksum << 17) + _MASK_DELTA) & 0xFFFFFFFF
    )


def _serialize(doc_id: int | None, ids: np.ndarray) -> bytes:
    bytes_per_id = 2 if ids.max() < 2**16 else 4
    return (
        _DOCUMENT.pack(doc_id or 0, doc_id is not None, bytes_per_id)
        + ids.astype(f"<u{bytes_per_id}").tobytes()
    )


def _deserialize(payload: bytes) -> tuple[int | None, bytes]:
    doc_id, has_id, bytes_per_id = _DOCUMENT.unpack_from(payload)
    ids = np.frombuffer(payload, f"<u{bytes_per_id}", offset=_DOCUMENT.size)
    return doc_id if has_id else None, ids.astype("<u4").tobytes()


def _write_part(
    batches: Iterator[pa.RecordBatch], uri: str, encoder: DocumentEncoder
) -> Iterator[pa.RecordBatch]:
    """Write a partition to one part file and yield its index entries, with positions relative to that file."""
    chunks = (chunk for batch in batches for chunk in iter_chunks(batch, "text"))
    if (first_chunk := next(chunks, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    file_system, base_dir = _resolve_filesystem(uri)
    file_system.create_dir(base_dir)
    temp_path = f"{base_dir}/.attempt-{uuid.uuid4().hex}"
    record_count = 0
    token_count = 0
    with file_system.open_output_stream(temp_path) as stream:
        for chunk in chain([first_chunk], chunks):
            ids, counts = encoder.encode(chunk["text"])
            sequences = zip(
                chunk["doc_id"].to_pylist(), np.split(ids, np.cumsum(counts)[:-1])
            )
            frames = [frame_record(_serialize(*sequence)) for sequence in sequences]
            sizes = np.fromiter(map(len, frames), np.int64)
            yield pa.record_batch(
                {
                    "record": record_count + np.arange(len(chunk)),
                    "doc_id": chunk["doc_id"],
                    "part": np.full(len(chunk), partition_id),
                    "offset": stream.tell() + np.cumsum(sizes) - sizes,
                    "length": sizes,
                    "start": token_count + np.cumsum(counts) - counts,
                    "n_tokens": counts,
                }
            )
            stream.write(b"".join(frames))
            record_count, token_count = record_count + len(chunk), token_count + len(
                ids
            )
    file_system.move(temp_path, _part_path(base_dir, partition_id))


def _read_record_batches(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    file_system, base_dir = _resolve_filesystem(uri)
    for batch in batches:
        for start, end in chunk_ranges(batch["length"].to_numpy()):
            chunk = batch[start:end]
            parts, offsets, sizes = (
                chunk[name].to_pylist() for name in ("part", "offset", "length")
            )
            doc_ids = [None] * len(chunk)
            ids = [None] * len(chunk)
            for part, row_indices in groupby(
                np.lexsort((offsets, parts)).tolist(), parts.__getitem__
            ):
                with file_system.open_input_file(_part_path(base_dir, part)) as file:
                    for i in row_indices:
                        doc_ids[i], ids[i] = _deserialize(
                            unframe_record(file.read_at(sizes[i], offsets[i]))
                        )
            decoded_cols = {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "ids": pa.array(ids, pa.binary()),
            }
            yield pa.record_batch(
                {"record": chunk["record"], "start": chunk["start"], **decoded_cols}
            )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


def _part_path(base_dir: str, part: int) -> str:
    return f"{base_dir}/part-{part:06d}.records"
