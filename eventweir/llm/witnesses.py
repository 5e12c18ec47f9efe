"""Candidate generation for texts that share a link, using pigeonhole filtering to avoid an all-pairs comparison.

An edit affects at most one of a set of non-overlapping phrases. Each text therefore selects rare phrases around its
link, called witnesses, until every passage spanning the link has more witnesses than its edit budget. A matching
source must then contain at least one witness unchanged. All phrases go into an inverted index, and a text is compared
only with texts that contain one of its witnesses. The rarity estimates affect the number of false positives, but
never cause false negatives.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa

from eventweir.llm.batches import lengths, mix64
from eventweir.llm.chaining import cost_of_edit, max_score_drop
from eventweir.llm.passage_search import PassageSearch
from eventweir.llm.shared_words import ROUNDING, flatten_words

PHRASE_DTYPE = np.dtype(
    [("hash", "<u4"), ("doc_id", "<i8"), ("part", "<i4"), ("witness", "?")]
)
POSTING_SCHEMA = "phrase long, doc_id long, part int, witness boolean, rank long"
_PHRASE_WORDS = 3
# Limits on how many rows of a chunk may contain a witness phrase, tried in ascending order.
_RARITY_THRESHOLDS = (1, 4, 16, 64, 256)


def dealt_phrases(
    chunk: pa.RecordBatch, search: PassageSearch, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return bucket ids and records for the phrases in the `words` around each link. Phrase hashes include the link.

    Every row also emits the empty phrase, which is the fallback witness for a text with too few rare phrases.
    """
    (words, rows), links = flatten_words(chunk["words"]), chunk["link"].to_numpy().view(
        np.uint64
    )
    pending = chunk["uncut"].to_numpy(zero_copy_only=False).copy()
    hashes = links[rows]
    phrases_by_size = {}
    for size in range(1, _PHRASE_WORDS + 1):
        hashes = mix64(hashes + np.roll(words, 1 - size))
        phrases_by_size[size] = _Phrases(hashes, rows, buckets)
    empty_phrases = _Phrases(links, np.arange(len(chunk)), buckets)

    word_counts = np.bincount(rows)
    offsets = np.cumsum(word_counts) - word_counts - chunk["offset"].to_numpy()
    gap_ids = _label_gaps(chunk, rows, offsets, search)
    min_lengths = _min_passage_lengths(chunk, rows, offsets, search)
    is_interior = (gap_ids == 0) | ~np.isin(
        gap_ids,
        gap_ids[
            np.append(np.cumsum(word_counts) - word_counts, np.cumsum(word_counts) - 1)
        ],
    )
    for max_frequency, size in product(_RARITY_THRESHOLDS, reversed(phrases_by_size)):
        positions, phrases = (
            np.flatnonzero(pending[rows] & is_interior),
            phrases_by_size[size],
        )
        if not len(positions):
            break
        selected = (
            (phrases.holders[positions] <= max_frequency)
            & (positions % size == 0)
            & (positions + size <= np.cumsum(word_counts)[rows[positions]])
        )
        candidate_counts = np.bincount(
            rows[positions[selected]], phrases.others[positions[selected]], len(chunk)
        )
        resolved = pending & (candidate_counts <= empty_phrases.holders)
        resolved[
            _rows_within_edit_budget(
                rows[positions],
                gap_ids[positions],
                min_lengths[positions],
                selected,
                size,
                search,
            )
        ] = False
        phrases.make_witnesses(positions[selected & resolved[rows[positions]]])
        pending &= ~resolved
    empty_phrases.make_witnesses(pending)

    fields = (
        (phrases.hashes, phrases.rows, phrases.witness)
        for phrases in (empty_phrases, *phrases_by_size.values())
    )
    hashes, rows, is_witness = map(np.concatenate, zip(*fields))
    ids = (chunk[name].to_numpy()[rows] for name in ("doc_id", "part"))
    return hashes >> 32, np.rec.fromarrays(
        [hashes.astype(np.uint32), *ids, is_witness], PHRASE_DTYPE
    )


def holders_in_bucket(bucket: int, records: np.ndarray) -> pa.Table:
    """Build the posting lists for a bucket's phrases, ranked by document id.

    A phrase is included only if it is a `witness` in a document other than its first. Its posting list is truncated
    after the last such document.
    """
    hashes = records["hash"].copy()
    witness_bitmap = np.zeros(2**22, bool)
    witness_bitmap[hashes[records["witness"]] % len(witness_bitmap)] = True
    records = records[witness_bitmap[hashes % len(witness_bitmap)]]
    records = records[
        np.lexsort([records[name] for name in ("part", "doc_id", "hash")])
    ]
    _, group_starts, counts = np.unique(
        records["hash"], return_index=True, return_counts=True
    )
    doc_ids = records["doc_id"]
    first_indices = np.repeat(group_starts, counts)
    max_witness_ids = np.repeat(
        np.maximum.reduceat(
            np.where(records["witness"], doc_ids, doc_ids[first_indices]), group_starts
        ),
        counts,
    )
    columns = {"phrase": (bucket << 32) + records["hash"].astype(np.int64)}
    columns |= {name: records[name].copy() for name in PHRASE_DTYPE.names[1:]} | {
        "rank": np.arange(len(records)) - first_indices
    }
    return pa.table(columns).filter(
        (doc_ids[first_indices] < max_witness_ids) & (doc_ids <= max_witness_ids)
    )


class _Phrases:
    """Distinct (phrase hash, row) pairs, stored in `hashes` and `rows`, each with a `witness` flag.

    For each word position, `holders` is the number of rows containing its phrase. `others` is the number of other
    such rows, divided evenly among the phrase's occurrences in this row.
    """

    def __init__(self, hashes: np.ndarray, rows: np.ndarray, buckets: int) -> None:
        row_bits = int(rows[-1]).bit_length()
        keys = ((hashes % np.uint64(buckets << 32)).view(np.int64) << row_bits) + rows
        keys, self._codes, counts = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        self.hashes = keys >> row_bits
        self.rows = keys & ((1 << row_bits) - 1)
        self.witness = np.zeros(len(keys), bool)
        phrase_ids = np.cumsum(np.diff(self.hashes, prepend=-1) > 0)
        self.holders = np.bincount(phrase_ids)[phrase_ids][self._codes]
        self.others = (self.holders - 1) / counts[self._codes]

    def make_witnesses(self, positions: np.ndarray) -> None:
        self.witness[self._codes[positions]] = True


def _rows_within_edit_budget(
    rows: np.ndarray,
    gap_ids: np.ndarray,
    min_lengths: np.ndarray,
    selected: np.ndarray,
    size: int,
    search: PassageSearch,
) -> np.ndarray:
    """Return the rows where a passage spanning the link could match with every `selected` `size`-word phrase edited.

    Alignment extension stops in a gap with too many edits. Such a gap can only be bridged, at one edit per word.
    """
    edit_cost = cost_of_edit(search.min_similarity)
    gap_lengths = np.bincount(gap_ids)
    end_gap_ids = np.roll(gap_ids, 1 - size)
    required_edits = np.bincount(
        gap_ids[selected & (gap_ids == end_gap_ids)], minlength=len(gap_lengths)
    )
    is_bridged = (
        edit_cost * (required_edits - 1) - gap_lengths
        > max_score_drop(edit_cost) + ROUNDING
    )
    is_bridged[0] = False
    cumulative_edits = np.append(
        0, np.cumsum(is_bridged[gap_ids] | (selected & ~is_bridged[end_gap_ids]))
    )

    # Offset each row below all preceding ones so that a running minimum from another row fails the budget check.
    edit_budget = (1 - search.min_similarity) * np.arange(
        len(rows)
    ) - rows * 2.0 * np.bincount(rows).max()
    is_endpoint = (gap_ids == 0) & ~(selected & (size == 1))
    running_min = np.minimum.accumulate(
        np.where(is_endpoint, edit_budget - cumulative_edits[:-1], np.inf)
    )
    ends = np.flatnonzero(is_endpoint & (min_lengths > 0))
    slack = (
        edit_budget[ends]
        + 1
        - search.min_similarity
        - cumulative_edits[np.maximum(ends + 2 - size, 0)]
    )
    return rows[ends[slack - running_min[ends + 1 - min_lengths[ends]] > -ROUNDING]]


def _label_gaps(
    chunk: pa.RecordBatch, rows: np.ndarray, offsets: np.ndarray, search: PassageSearch
) -> np.ndarray:
    """Return each word's gap id, or 0 outside gaps. A gap has no shared seed and is too long to fit within a run.

    No alignment starts or ends in a gap, provided that an edit costs at least as much as a seed scores.
    """
    if cost_of_edit(search.min_similarity) < search.seed_words:
        return np.zeros(len(rows), np.int64)
    is_seed_start = _start_mask(chunk["nearby"], rows, offsets)
    is_shared = _max_cut_ends(chunk, rows, offsets) > np.arange(len(rows))
    for shift in range(search.seed_words):
        is_shared |= np.roll(is_seed_start, shift)
    span_ids = np.cumsum(np.diff(2 * rows + is_shared, prepend=-1) != 0)
    return span_ids * (
        ~is_shared
        & (np.bincount(span_ids)[span_ids] + search.seed_words > search.max_step)
    )


def _min_passage_lengths(
    chunk: pa.RecordBatch, rows: np.ndarray, offsets: np.ndarray, search: PassageSearch
) -> np.ndarray:
    """Return the minimum length of a passage that ends at each word and has an uncut link occurrence, or 0 if none."""
    positions = np.arange(len(rows))

    def find_last_true(mask: np.ndarray, limits: np.ndarray) -> np.ndarray:
        return np.append(-1, np.maximum.accumulate(np.where(mask, positions, -1)))[
            np.maximum(limits + 1, 0)
        ]

    is_head, is_tail = (
        _start_mask(endpoint, rows, offsets) for endpoint in chunk["ends"].flatten()
    )
    is_uncut = _max_cut_ends(chunk, rows, offsets) < positions + search.seed_words
    seed_starts = positions + 1 - search.seed_words
    mask_pairs = (is_head & is_uncut, is_tail), (is_head, is_tail & is_uncut)
    starts = np.maximum(
        *(
            find_last_true(
                head, find_last_true(tail, seed_starts) - search.link_words.start
            )
            for head, tail in mask_pairs
        )
    )
    return np.where((starts >= 0) & (rows[starts] == rows), positions + 1 - starts, 0)


def _start_mask(starts: pa.Array, rows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the words listed in their row's `starts`, which are relative to the start of the document."""
    start_rows = np.repeat(np.arange(len(starts)), lengths(starts))
    mask = np.zeros(len(rows), bool)
    positions = starts.flatten().to_numpy() + offsets[start_rows]
    mask[
        positions[
            (positions >= 0)
            & (positions < len(rows))
            & (rows[positions % len(rows)] == start_rows)
        ]
    ] = True
    return mask


def _max_cut_ends(
    chunk: pa.RecordBatch, rows: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the maximum end position of the cuts that start at or before each word."""
    cut_rows = np.repeat(np.arange(len(chunk)), lengths(chunk["cuts"]))
    ends_by_start = np.zeros(len(rows), np.int64)
    row_bounds = np.searchsorted(rows, cut_rows), np.searchsorted(
        rows, cut_rows, "right"
    )
    starts, ends = (
        np.clip(bound.to_numpy() + offsets[cut_rows], *row_bounds)
        for bound in chunk["cuts"].flatten().flatten()
    )
    np.maximum.at(ends_by_start, starts[starts < ends], ends[starts < ends])
    return np.maximum.accumulate(ends_by_start)
