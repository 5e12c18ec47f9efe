"""Find shared passages between two texts by chaining their matching seeds and aligning along the chains.

Positions are zero-based word offsets, and end offsets are exclusive. These helpers process one text pair at a time.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

_MAX_CONSECUTIVE_EDITS = 6


class Run(NamedTuple):
    """Merged seed matches spanning `length` words, from `start` in the text and `source_start` in the source."""

    start: int
    source_start: int
    length: int


class Alignment(NamedTuple):
    """Aligned word ranges in the text and source. `edits` is an upper bound on their word-level edit distance."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    @property
    def similarity(self) -> float:
        return (self.end - self.start - self.edits) / max(self.end - self.start, 1)


class FenwickMax:
    """Fenwick tree over `size` positions with O(log n) updates and prefix-maximum queries."""

    def __init__(self, size: int, min_value: tuple) -> None:
        self._cells = [min_value] * (size + 1)

    def place(self, index: int, value: tuple) -> None:
        """Update the tree with `value` at the one-based `index`."""
        while index < len(self._cells):
            self._cells[index] = max(self._cells[index], value)
            index += index & -index

    def greatest(self, prefix_length: int) -> tuple:
        max_value = self._cells[0]
        while prefix_length:
            max_value = max(max_value, self._cells[prefix_length])
            prefix_length -= prefix_length & -prefix_length
        return max_value


def merge_seeds(
    seeds: Iterable[tuple[int, int]], seed_words: int, max_step: int
) -> list[Run]:
    """Merge `(start, source_start)` seeds on the same diagonal and at most `max_step` words apart into runs."""
    spans: list[list[int]] = []
    for diagonal, start in sorted(
        (source_start - start, start) for start, source_start in seeds
    ):
        if spans and spans[-1][0] == diagonal and start - spans[-1][2] <= max_step:
            spans[-1][2] = start
        else:
            spans.append([diagonal, start, start])
    return sorted(
        Run(first, first + diagonal, last - first + seed_words)
        for diagonal, first, last in spans
    )


def find_seeds_near_chain(
    text: Sequence[int], source: Sequence[int], chain: Sequence[Run], seed_words: int
) -> list[tuple[int, int]]:
    """Return sorted position pairs of shared k-mers. Repeated k-mers use the match closest to the chain."""
    kmers, source_kmers = (
        zip(*(words[offset:] for offset in range(seed_words)))
        for words in (text, source)
    )
    kmer_positions: dict[tuple, list[int]] = {}
    for source_start, kmer in enumerate(source_kmers):
        kmer_positions.setdefault(kmer, []).append(source_start)
    nearest: dict[int, tuple[int, int]] = {}
    boundaries = [run.start for run in chain[1:]]
    diagonals = [run.source_start - run.start for run in chain]
    for start, positions in enumerate(map(kmer_positions.get, kmers)):
        if positions:
            expected = start + diagonals[bisect_right(boundaries, start)]
            index = bisect_right(positions, expected)
            if index == len(positions) or (
                index and expected - positions[index - 1] <= positions[index] - expected
            ):
                index -= 1
            source_start = positions[index]
            distance = abs(source_start - expected)
            if source_start not in nearest or distance < nearest[source_start][0]:
                nearest[source_start] = distance, start
    return sorted((start, source_start) for source_start, (_, start) in nearest.items())


def build_chains(runs: Sequence[Run], gap_cost: float) -> Iterator[list[Run]]:
    """Group sorted runs into collinear chains, yielding the highest-scoring chain first.

    A chain's score is its total run length minus `gap_cost` per gap word in either text. The gap penalty separates
    into one term per adjacent run, so finding the best predecessor is a prefix-maximum query. Once the sweep passes
    a run's end in the text, the run is inserted into a Fenwick tree at the rank of its end in the source.
    """
    source_ends = sorted(run.source_start + run.length for run in runs)
    pending = sorted(
        ((run.start + run.length, index) for index, run in enumerate(runs)),
        reverse=True,
    )
    tree = FenwickMax(len(runs), (-math.inf, -1))
    scores, predecessors = [], []
    for run in runs:
        while pending[-1][0] <= run.start:
            end, index = pending.pop()
            source_end = runs[index].source_start + runs[index].length
            tree.place(
                bisect_right(source_ends, source_end),
                (scores[index] + gap_cost * (end + source_end), index),
            )
        prefix_max, predecessor = tree.greatest(
            bisect_right(source_ends, run.source_start)
        )
        gain = prefix_max - gap_cost * (run.start + run.source_start)
        scores.append(run.length + max(gain, 0))
        predecessors.append(predecessor if gain > 0 else -1)

    visited = {-1}
    for index in sorted(range(len(runs)), key=lambda index: -scores[index]):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(runs[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def align(
    text: Sequence[int],
    source: Sequence[int],
    chain: Iterable[Run],
    min_similarity: float,
) -> list[Alignment]:
    """Align two sequences of word hashes along a chain, extending past its ends while they still match.

    Each unaligned part of the chain is extended in both directions. It is merged with the previous alignment if
    the result meets `min_similarity`, counting the whole gap between them as edits.
    """
    edit_cost = cost_of_edit(min_similarity)
    alignments: list[Alignment] = []
    end = source_end = 0
    for run in chain:
        diagonal = run.source_start - run.start
        stop = min(run.start + run.length, len(text), len(source) - diagonal)
        pos = run.start
        while (pos := max(pos, end, source_end - diagonal)) < stop:
            source_pos = pos + diagonal
            if text[pos] == source[source_pos]:
                left_ranges = range(pos - 1, end - 1, -1), range(
                    source_pos - 1, source_end - 1, -1
                )
                left, source_left, left_edits = _extend(
                    text, source, *left_ranges, edit_cost
                )
                right_ranges = range(pos, len(text)), range(source_pos, len(source))
                right, source_right, right_edits = _extend(
                    text, source, *right_ranges, edit_cost
                )
                end = pos + right
                source_end = source_pos + source_right
                segment = Alignment(
                    pos - left,
                    end,
                    source_pos - source_left,
                    source_end,
                    left_edits + right_edits,
                )
                if (
                    alignments
                    and (
                        merged := _merge_alignments(alignments[-1], segment)
                    ).similarity
                    >= min_similarity
                ):
                    alignments[-1] = merged
                else:
                    alignments.append(segment)
            pos += 1
    return alignments


def cost_of_edit(min_similarity: float) -> float:
    """Return the score penalty per edit in an extension, where each word scores one point."""
    return 1 / max(1 - min_similarity, 1e-9)


def max_score_drop(edit_cost: float) -> float:
    """Return the X-drop threshold: how far an extension's score may fall below the best score so far."""
    return (edit_cost - 1) * _MAX_CONSECUTIVE_EDITS


def _merge_alignments(first: Alignment, second: Alignment) -> Alignment:
    gap = max(second.start - first.end, second.source_start - first.source_end)
    return Alignment(
        first.start,
        second.end,
        first.source_start,
        second.source_end,
        first.edits + gap + second.edits,
    )


def _extend(
    text: Sequence[int],
    source: Sequence[int],
    text_range: range,
    source_range: range,
    edit_cost: float,
) -> tuple[int, int, int]:
    """Return the text word count, source word count and edit count of the best gapped extension.

    For each successive edit count, the wavefront holds the furthest offset on each diagonal (Zhang et al., 2000).
    A diagonal is pruned once its score trails the best score by the X-drop threshold.
    """
    best_score = 0.0
    best_extension = (0, 0, 0)
    max_drop = max_score_drop(edit_cost)
    wavefront, edits = {0: 0}, 0
    while wavefront:
        next_wavefront: dict[int, int] = {}
        for diagonal, offset in wavefront.items():
            limit = min(len(text_range), len(source_range) - diagonal)
            if offset > limit:
                continue
            while (
                offset < limit
                and text[text_range[offset]] == source[source_range[offset + diagonal]]
            ):
                offset += 1
            score = offset - edit_cost * edits
            if score > best_score:
                best_score = score
                best_extension = (offset, offset + diagonal, edits)
            if score > best_score - max_drop:
                for shift, step in ((0, 1), (-1, 1), (1, 0)):
                    next_wavefront[diagonal + shift] = max(
                        next_wavefront.get(diagonal + shift, 0), offset + step
                    )
        wavefront, edits = next_wavefront, edits + 1
    return best_extension
