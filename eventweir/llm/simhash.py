"""Near-duplicate detection using SimHash fingerprints and multi-index hashing (Norouzi et al., 2012).

Two fingerprints within a small Hamming distance are even closer in at least one segment. Each segment is therefore
indexed in its own table, each fingerprint probes a small Hamming ball around its segment value, and candidates are
verified against the full distance. The search runs on distinct fingerprints, so any number of exact duplicates
costs a single entry.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations, pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.functions.expressions import constant
from eventweir.llm.batches import chunked_udf, lengths
from eventweir.llm.components import connected_components
from eventweir.llm.documents import document_key, text_or_empty, join_findings
from eventweir.llm.words import WORD_PATTERN
from eventweir.operators.skew import lookup_join
from eventweir.sources.files import materialize
from eventweir.sources.scratch import ScratchSpace

_BITS = 64


@dataclass(frozen=True)
class SimHash:
    """SimHash settings. Fingerprints of `shingle_words`-word shingles match within Hamming distance `max_distance`.

    The other two settings affect only performance, never the result. `segments` is the number of index tables.
    `crowded_bucket` is the size above which a bucket is searched with exact lookups instead of being scanned. It
    defaults to the number of those lookups, which caps the cost of any probe.
    """

    shingle_words: int = 3
    max_distance: int = 2
    segments: int = 2
    crowded_bucket: int | None = None


def near_duplicate_groups(docs: DataFrame, settings: SimHash = SimHash()) -> DataFrame:
    """Return `doc_id`, `fingerprint` (a signed long), `component_id` and `group_size` for each row of `docs`.

    A group is a connected component of matching rows, and `component_id` is its smallest id. Null, empty and blank
    texts have fingerprint 0, which is matched like any other. Rows with a null or duplicate id are grouped by their
    own text, and a group with only null ids has a null `component_id`. Other columns are ignored.
    """
    members_df, groups_df = _group_by_component(docs, settings)
    return lookup_join(members_df, groups_df, ["root"]).selectExpr(
        "key.doc_id",
        "fingerprint",
        "coalesce(keeper, key).doc_id AS component_id",
        "coalesce(group_size, 1) AS group_size",
    )


def drop_near_duplicates(docs: DataFrame, settings: SimHash = SimHash()) -> DataFrame:
    """Deduplicate `docs` to exactly one row per near-duplicate group, leaving all columns unchanged.

    The row with the smallest id is kept, with null ids ordered last. Ties are broken by a hash of the text and
    then by a hash of the whole row.
    """
    members_df, groups_df = _group_by_component(docs, settings)
    duplicates_df = lookup_join(members_df, groups_df, ["root"], "inner")
    keep_flags_df = duplicates_df.groupBy("key").agg(
        F.expr("any(key = keeper) AS stays"), F.count("*").alias("n")
    )
    flagged_df = join_findings(
        docs, keep_flags_df.filter("NOT stays OR n > 1"), document_key()
    )
    deduplicated_df = (
        flagged_df.filter("stays")
        .groupBy("key")
        .agg(F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row"))
    )
    return (
        flagged_df.filter(F.col("stays").isNull())
        .select("row.*")
        .union(deduplicated_df.select("row.*"))
    )


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SimHash.shingle_words
) -> DataFrame:
    """Return each row's `key` and `fingerprint`, the bits set in over half of its shingles' XXH64 hashes (seed 42).

    Only ASCII letters are lowercased. The words of a shingle are joined with spaces, and every occurrence of a
    shingle counts. A text with fewer than `shingle_words` words is treated as a single shingle.
    """

    def hash_shingles(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - shingle_words + 1, F.lit(1))
        )
        hashes = F.transform(
            starts,
            lambda start: F.xxhash64(
                F.array_join(F.slice(words, start, shingle_words), " ")
            ),
        )
        return F.when(F.size(words) > 0, hashes)

    words = F.regexp_extract_all(
        F.translate(text_or_empty(), ascii_uppercase, ascii_lowercase),
        F.lit(WORD_PATTERN),
        0,
    )
    # Pass the words as a lambda argument so that the text is tokenized once rather than once per shingle.
    hashed_df = docs.select(
        document_key(),
        F.explode(F.transform(F.array(words), hash_shingles)).alias("hashes"),
    )
    return hashed_df.select(
        "key", chunked_udf(_majority_bits, "long")("hashes").alias("fingerprint")
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame, settings: SimHash, scratch: ScratchSpace
) -> DataFrame:
    """Return all matching (`fingerprint`, `other`) pairs among distinct fingerprints. Pairs may be duplicated."""
    segments = _segments(settings)
    fingerprint_col = F.col("fingerprint")
    index_df = fingerprints.select(
        fingerprint_col,
        F.posexplode(_mask_array(mask for mask, _ in segments)).alias(
            "segment", "mask"
        ),
    )
    index_df = index_df.select(
        "segment",
        fingerprint_col.bitwiseAND(F.col("mask")).alias("value"),
        fingerprint_col.alias("other"),
    )
    bucket_keys = ["segment", "value"]
    remaining_bits = _BITS - _BITS // settings.segments
    max_bucket_size = settings.crowded_bucket or sum(
        math.comb(remaining_bits, num_flips)
        for num_flips in range(settings.max_distance + 1)
    )
    hot_buckets = scratch.keep(
        index_df.groupBy(bucket_keys)
        .count()
        .filter(F.col("count") > max_bucket_size)
        .select(bucket_keys)
    )

    probe_masks = [
        {"segment": segment_id, "mask": _to_signed(mask), "flips": _to_signed(flips)}
        for segment_id, (mask, radius) in enumerate(segments)
        for flips in _hamming_ball(mask, radius)
    ]
    probes_df = fingerprints.select(
        fingerprint_col,
        F.inline(
            constant(probe_masks, "array<struct<segment int, mask long, flips long>>")
        ),
    )
    # Probe only from the higher bucket to the lower one to avoid comparing two buckets in both directions.
    probes_df = probes_df.selectExpr(
        "*", "(fingerprint ^ flips) & mask AS value"
    ).filter("value <= fingerprint & mask")

    candidates_df = probes_df.drop("mask").join(
        index_df.join(hot_buckets.rows, bucket_keys, "left_anti"), bucket_keys
    )
    pairs_df = candidates_df.filter(
        F.bit_count(fingerprint_col.bitwiseXOR(F.col("other"))) <= settings.max_distance
    )
    if hot_buckets.count:
        hot_candidates_df = _enumerate_candidates(
            probes_df.join(hot_buckets.rows, bucket_keys, "left_semi"),
            segments,
            settings.max_distance,
        )
        hot_pairs_df = hot_candidates_df.join(
            fingerprints.select(fingerprint_col.alias("other")), "other", "left_semi"
        )
        pairs_df = pairs_df.unionByName(hot_pairs_df, allowMissingColumns=True)
    return pairs_df.filter("flips != 0 OR other < fingerprint").select(
        "fingerprint", "other"
    )


def _enumerate_candidates(
    probes_df: DataFrame, segments: list[tuple[int, int]], max_distance: int
) -> DataFrame:
    """Enumerate every possible match in each probe's bucket. The candidate count is independent of bucket size."""
    flip_table = [
        [
            [
                _to_signed(flips)
                for flips in _hamming_ball(~mask, max_distance - segment_distance)
            ]
            for segment_distance in range(radius + 1)
        ]
        for mask, radius in segments
    ]
    remaining_flips = constant(flip_table, "array<array<array<long>>>")[
        F.col("segment")
    ][F.bit_count("flips")]
    exploded_df = probes_df.select(
        "fingerprint", "flips", F.explode(remaining_flips).alias("rest")
    )
    return exploded_df.selectExpr(
        "fingerprint", "flips", "fingerprint ^ flips ^ rest AS other"
    )


def _group_by_component(
    docs: DataFrame, settings: SimHash
) -> tuple[DataFrame, DataFrame]:
    """Return `key`, `fingerprint` and `root` per row, and `keeper` and `group_size` per multi-row component."""
    with ScratchSpace(docs.sparkSession) as scratch:
        fingerprints_df = scratch.keep(
            compute_fingerprints(docs, settings.shingle_words)
        ).rows
        distinct_df = scratch.keep(
            fingerprints_df.select("fingerprint").distinct()
        ).rows
        components_df = connected_components(
            find_near_duplicate_pairs(distinct_df, settings, scratch), scratch
        )
        joined_df = lookup_join(
            fingerprints_df,
            components_df.withColumnRenamed("node", "fingerprint"),
            ["fingerprint"],
        )
        members_df = materialize(
            joined_df.withColumn("root", F.coalesce("root", "fingerprint"))
        )
    canonical_key = F.min(F.struct(F.col("key.doc_id").isNull(), "key"))["key"]
    groups_df = members_df.groupBy("root").agg(
        canonical_key.alias("keeper"), F.count("*").alias("group_size")
    )
    return members_df, materialize(groups_df.filter("group_size > 1"))


def _segments(settings: SimHash) -> list[tuple[int, int]]:
    """Return each table's bit mask and search radius, such that the `radius + 1` values sum to `max_distance + 1`."""
    radius, remainder = divmod(settings.max_distance, settings.segments)
    bounds = pairwise(
        _BITS * i // settings.segments for i in range(settings.segments + 1)
    )
    tables = (
        ((1 << high) - (1 << low), radius - (i > remainder))
        for i, (low, high) in enumerate(bounds)
    )
    return [(mask, radius) for mask, radius in tables if radius >= 0]


def _hamming_ball(mask: int, radius: int) -> Iterator[int]:
    """Generate every XOR mask that flips at most `radius` of the bits in `mask`."""
    bits = [1 << bit for bit in range(_BITS) if mask >> bit & 1]
    return (
        sum(subset) for size in range(radius + 1) for subset in combinations(bits, size)
    )


def _mask_array(values: Iterable[int]) -> Column:
    return constant([_to_signed(value) for value in values], "array<long>")


def _to_signed(bits: int) -> int:
    return bits - (bits >> (_BITS - 1) << _BITS)


def _majority_bits(hashes: pa.Array) -> pa.Array:
    counts = lengths(hashes)
    hash_bytes = (
        hashes.flatten()
        .to_numpy()
        .astype("<i8", copy=False)
        .view(np.uint8)
        .reshape(-1, 8)
    )
    bin_offsets = np.repeat(np.arange(len(counts)) * 256, counts)
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    histograms = (
        np.bincount(bin_offsets + byte, minlength=256 * len(counts)).reshape(-1, 256)
        for byte in hash_bytes.T
    )
    bit_counts = np.hstack([histogram @ byte_to_bits for histogram in histograms])
    return pa.array(
        np.packbits(2 * bit_counts > counts[:, None], axis=1).view("<i8").ravel()
    )
