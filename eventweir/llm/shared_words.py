"""Word overlap prefilters for alignment candidates. Excerpts are encoded as one 4-byte hash per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from eventweir.llm.batches import lengths

ROUNDING = 0.01
_LENGTHS_PER_BATCH = 4


def may_align(
    texts: pa.Array,
    sources: pa.Array,
    offsets: pa.Array,
    cuts: pa.Array,
    min_words: int,
    min_similarity: float,
) -> pa.Array:
    """Return a mask of the texts that may contain a passage aligning with their source.

    A text is rejected only if no span of at least `min_words` words has `min_similarity` overlap with its source.
    Each word that is missing from the source, or occurs there less often, costs one edit, so a rejected text cannot
    contain a matching passage. Spans that lie within one of the document's `cuts` may be ignored. `offsets` gives the
    start of each text in its document.
    """
    is_candidate = _check_set_overlap(
        texts,
        sources,
        _covering_cut_starts(texts, offsets, cuts),
        min_words,
        float(min_similarity),
    )
    if is_candidate.any():
        is_candidate[is_candidate.copy()] = _check_multiset_overlap(
            texts.filter(is_candidate),
            sources.filter(is_candidate),
            min_words,
            min_similarity,
        )
    return pa.array(is_candidate)


def _covering_cut_starts(
    texts: pa.Array, offsets: pa.Array, cuts: pa.Array
) -> np.ndarray:
    """Return the earliest start of a cut covering each flattened word, or a position after the word if none does."""
    word_counts = lengths(texts) // 4
    row_ids = np.repeat(np.arange(len(texts)), lengths(cuts))
    row_starts = (np.cumsum(word_counts) - word_counts)[row_ids]
    doc_offsets = offsets.to_numpy()[row_ids]
    starts, ends = (
        row_starts + np.clip(bound.to_numpy() - doc_offsets, 0, word_counts[row_ids])
        for bound in cuts.flatten().flatten()
    )
    starts_by_last_word = np.full(word_counts.sum(), word_counts.sum())
    np.minimum.at(starts_by_last_word, ends[starts < ends] - 1, starts[starts < ends])
    return np.minimum.accumulate(starts_by_last_word[::-1])[::-1]


def _check_set_overlap(
    texts: pa.Array,
    sources: pa.Array,
    cut_starts: np.ndarray,
    min_words: int,
    min_overlap: float,
) -> np.ndarray:
    """Run the fast overlap check, in which a source word can match any number of times.

    Hash collisions can only cause false positives. Like an alignment, a span must start and end with a shared word.
    """
    (words, row_ids), (source_words, source_row_ids) = flatten_words(
        texts
    ), flatten_words(sources)
    source_bitmap = np.zeros(1 << (8 * len(source_words)).bit_length(), bool)
    source_bitmap[(source_words + source_row_ids) & (len(source_bitmap) - 1)] = True
    is_shared = source_bitmap[(words + row_ids) & (len(source_bitmap) - 1)]
    scores = is_shared - min_overlap
    # Offset each text below all preceding ones so that the running minimum resets at text boundaries.
    prefix_sums = np.cumsum(scores) - row_ids * float(lengths(texts).max())
    running_min = np.minimum.accumulate(
        np.where(is_shared, prefix_sums - scores, np.inf)
    )
    ends = np.flatnonzero(is_shared)
    max_starts = np.minimum(ends - (min_words - 1), cut_starts[ends] - 1)
    has_start = max_starts >= ends[np.searchsorted(row_ids[ends], row_ids[ends])]
    ends = ends[has_start]
    max_starts = max_starts[has_start]
    return (
        np.bincount(
            row_ids[ends[prefix_sums[ends] - running_min[max_starts] > -ROUNDING]],
            minlength=len(texts),
        )
        > 0
    )


def _check_multiset_overlap(
    texts: pa.Array, sources: pa.Array, min_words: int, min_overlap: float
) -> np.ndarray:
    """Run the stricter overlap check, in which each occurrence of a source word can match only once.

    Spans of `2 * min_words` or more need no check, since they contain a shorter span that is at least as similar.
    """
    (words, row_ids), (source_words, source_row_ids) = flatten_words(
        texts
    ), flatten_words(sources)
    keys = (row_ids << 32) + words
    source_keys = np.sort((source_row_ids << 32) + source_words)
    order = np.argsort(keys, kind="stable")
    positions = np.arange(len(keys))
    keys = keys[order]
    lookback = positions - (
        np.searchsorted(source_keys, keys, "right") - np.searchsorted(source_keys, keys)
    )
    # A word matches only in spans that start late enough that its earlier occurrences don't exhaust the source's.
    min_starts = np.searchsorted(row_ids, row_ids)
    is_exhausted = (lookback >= 0) & (keys[np.maximum(lookback, 0)] == keys)
    min_starts[order[is_exhausted]] = order[lookback[is_exhausted]] + 1
    meets_threshold = np.zeros(len(keys), bool)
    for min_length in range(min_words, 2 * min_words, _LENGTHS_PER_BATCH):
        starts = np.maximum(
            min_starts, positions - (min_length + _LENGTHS_PER_BATCH - 2)
        )
        match_counts = (
            np.cumsum(np.bincount(starts, minlength=len(keys))[: len(keys)]) - positions
        )
        meets_threshold |= match_counts > min_overlap * min_length - ROUNDING
    return np.bincount(row_ids[meets_threshold], minlength=len(texts)) > 0


def flatten_words(excerpts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened word hashes and the excerpt index of each word."""
    row_ids = np.repeat(np.arange(len(excerpts)), lengths(excerpts) // 4)
    return np.frombuffer(b"".join(excerpts.to_pylist()), "<u4"), row_ids
