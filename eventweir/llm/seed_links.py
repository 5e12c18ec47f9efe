"""Build links: pairs of seeds in a document that are about one passage length apart.

Seeds that occur in nearly the same documents, such as those from one line, form a family. A link is keyed by the
families of its two endpoints, so two shared lines produce a single link rather than one per pair of seeds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa

from eventweir.llm.batches import (
    to_list_array,
    to_struct_array,
    chunk_ranges,
    iter_chunks,
    lengths,
    mix64,
)
from eventweir.llm.passage_search import PassageSearch

LINK_SCHEMA = """link long, doc_id long, content long, part int, uncut boolean,
    ends struct<heads array<int>, tails array<int>>, hashes struct<heads array<int>, tails array<int>>"""
# Seed states: deep inside a cut (removed span), inside one but within link distance of its edge, or outside all cuts.
DEEP, EDGE, UNCUT = range(3)
_LINKS_PER_BATCH = 2**14
_TILE_WORDS = 512


def links_of(
    batches: Iterator[pa.RecordBatch], search: PassageSearch
) -> Iterator[pa.RecordBatch]:
    """Yield the links between each document's `seeds` that have a `common` endpoint and a `wanted` endpoint.

    A link has one row per tile (a few hundred words) in which it starts, and `part` distinguishes a document's rows.
    `ends` holds the sorted start positions of its seeds, and `hashes` holds their hashes. `uncut` is true if two of
    the seeds are `link_words` apart and at least one is outside all removed spans.
    """
    for chunk in (chunk for batch in batches for chunk in iter_chunks(batch, "seeds")):
        yield from _build_chunk_links(chunk, search)


def linked_seeds(*columns: pa.Array, search: PassageSearch) -> pa.Array:
    """For a shared link, match the seeds of uncut pairs in the later document to their first positions in the source.

    `columns` are the later document's `heads`, `tails` and `hashes`, the same for the source, and the later one's cuts.
    """

    def match(
        starts: list, hashes: list, mask: np.ndarray, src_starts: list, src_hashes: list
    ) -> list[tuple[int, int]]:
        first_pos = dict(zip(reversed(src_hashes), reversed(src_starts)))
        return [
            (start, first_pos[seed])
            for start, seed in compress(zip(starts, hashes), mask)
            if seed in first_pos
        ]

    def match_link_seeds(
        heads: list,
        tails: list,
        hashes: dict,
        src_heads: list,
        src_tails: list,
        src_hashes: dict,
        cuts: list | None,
    ) -> list[tuple[int, int]]:
        starts = np.array(heads + tails)
        uncut = np.ones(len(heads) + len(tails), bool)
        for cut in cuts or []:
            uncut &= (starts < cut["start"]) | (starts > cut["end"] - search.seed_words)
        distances = starts[len(heads) :] - starts[: len(heads), None]
        is_linked = (distances >= search.link_words.start) & (
            distances < search.link_words.stop
        )
        is_linked &= uncut[len(heads) :] | uncut[: len(heads), None]
        head_matches = match(
            heads,
            hashes["heads"],
            is_linked.any(axis=1),
            src_heads,
            src_hashes["heads"],
        )
        return head_matches + match(
            tails,
            hashes["tails"],
            is_linked.any(axis=0),
            src_tails,
            src_hashes["tails"],
        )

    match_type = pa.struct({"start": pa.int32(), "source_start": pa.int32()})
    return pa.array(
        list(map(match_link_seeds, *(column.to_pylist() for column in columns))),
        pa.list_(match_type),
    )


def _build_chunk_links(
    chunk: pa.RecordBatch, search: PassageSearch
) -> Iterator[pa.RecordBatch]:
    """Group consecutive seeds with identical attributes into runs, then pair the runs to build links."""
    seeds = chunk["seeds"].flatten()
    doc_indices = np.repeat(np.arange(len(chunk)), lengths(chunk["seeds"]))
    positions, order = np.unique(
        (doc_indices << 32) + seeds.field("start").to_numpy(), return_index=True
    )
    starts = positions.astype(np.int32)
    hashes = seeds.field("seed").to_numpy()[order].astype(np.int32)
    fields = (seeds.field(name) for name in ("family", "state", "common", "wanted"))
    attributes = [
        positions // _TILE_WORDS,
        *(field.to_numpy(zero_copy_only=False)[order] for field in fields),
    ]
    is_run_start = _change_mask(positions - np.arange(len(positions)), *attributes)
    run_starts = positions[is_run_start]
    run_ends = positions[np.roll(is_run_start, -1)]
    tiles, families, states, common, wanted = (
        attribute[is_run_start] for attribute in attributes
    )

    # A copy may contain inserted words, so links in the source can be shorter than those used for lookup.
    min_gap = max(int(search.min_words * search.min_similarity) - search.seed_words, 1)
    max_gap = search.link_words[-1]
    first_tails = np.searchsorted(run_ends, run_starts + min_gap)
    tail_counts = np.searchsorted(run_starts, run_ends + max_gap, "right") - first_tails
    tile_bounds = np.append(np.flatnonzero(_change_mask(tiles)), len(tiles))
    for low, high in chunk_ranges(
        np.add.reduceat(tail_counts, tile_bounds[:-1]), _LINKS_PER_BATCH
    ):
        runs = np.arange(tile_bounds[low], tile_bounds[high])
        heads = np.repeat(runs, tail_counts[runs])
        tails = index_ranges(first_tails[runs], tail_counts[runs])
        link_keys = mix64(
            mix64(families[heads].astype(np.uint64)) + families[tails].astype(np.uint64)
        ).view(np.int64)
        valid_pairs = np.flatnonzero(
            (common[heads] | common[tails]) & (wanted[heads] | wanted[tails])
        )
        if not len(valid_pairs):
            continue
        valid_pairs = valid_pairs[
            np.lexsort([link_keys[valid_pairs], tiles[heads[valid_pairs]]])
        ]
        heads = heads[valid_pairs]
        tails = tails[valid_pairs]
        link_keys = link_keys[valid_pairs]
        is_new_row = _change_mask(tiles[heads], link_keys)
        row_ids = np.cumsum(is_new_row) - 1
        tile = tiles[heads[is_new_row]]
        doc_idx = run_starts[heads[is_new_row]] >> 32

        in_lookup_range = run_ends[tails] - run_starts[heads] >= search.link_words.start
        uncut = (
            np.bincount(
                row_ids,
                in_lookup_range & (np.maximum(states[heads], states[tails]) == UNCUT),
            )
            > 0
        )
        sides = {}
        for side, side_runs, paired_runs, offset_range in (
            ("heads", heads, tails, (-max_gap, -min_gap)),
            ("tails", tails, heads, (min_gap, max_gap)),
        ):
            range_starts = np.maximum(
                run_starts[side_runs], run_starts[paired_runs] + offset_range[0]
            )
            sizes = (
                np.minimum(run_ends[side_runs], run_ends[paired_runs] + offset_range[1])
                - range_starts
                + 1
            )
            sides[side] = _sets(
                row_ids, np.searchsorted(positions, range_starts), sizes
            )
        yield pa.record_batch(
            {
                "link": link_keys[is_new_row],
                "doc_id": chunk["doc_id"].take(doc_idx),
                "content": chunk["content"].take(doc_idx),
                "part": (
                    (tile << 15) + np.arange(len(tile)) - np.searchsorted(tile, tile)
                ).astype(np.int32),
                "uncut": uncut,
                "ends": to_struct_array(
                    **{
                        side: to_list_array(starts[idx], sizes)
                        for side, (idx, sizes) in sides.items()
                    }
                ),
                "hashes": to_struct_array(
                    **{
                        side: to_list_array(hashes[idx], sizes)
                        for side, (idx, sizes) in sides.items()
                    }
                ),
            }
        )


def _change_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    return np.append(
        True, np.any([column[1:] != column[:-1] for column in columns], axis=0)
    )


def index_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _sets(
    row_ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct indices covered by each row's ranges, and their count per row."""
    sorted_keys = np.sort(index_ranges((row_ids << 32) + starts, sizes))
    distinct_keys = sorted_keys[_change_mask(sorted_keys)]
    return distinct_keys.astype(np.int32), np.bincount(distinct_keys >> 32)
