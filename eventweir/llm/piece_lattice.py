"""Exact sampling from the lattice of all SentencePiece segmentations of a text (Kudo, 2018).

A path's weight is the product of its pieces' probabilities, each raised to the power `alpha`. The forward pass sums
the weights of all paths up to each byte. The backward pass starts at the end and samples one piece at a time in
proportion to those sums, so each complete path is sampled with probability equal to its normalized weight.

Every path has a boundary between two bytes that are not adjacent in any piece. This splits a text into segments,
mostly words, so the forward pass runs only once per distinct segment in a batch.

Both passes take one step per byte of the longest segment. Segments longer than `MAX_SEGMENT_BYTES`, such as a very
long run of one letter, are therefore split at fixed intervals of that size. The whole segment is still encoded.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from eventweir.llm.batches import chunk_ranges, lengths, mix64

MAX_SEGMENT_BYTES = 2**13
# Low enough that byte fallback is almost never sampled when regular pieces cover the same character.
_BYTE_LOG_WEIGHT = -200.0
_SEGMENT_BYTES_PER_BATCH = 2**19
_POSITION_STEP = np.uint64(0x9E3779B97F4A7C15)


class PieceLattice:
    """A byte-level trie of pieces. Node 0 is the dead state, node 1 is the root, and every byte maps to a piece."""

    def __init__(
        self, pieces: Sequence[tuple[int, bytes, float]], byte_ids: Sequence[int]
    ) -> None:
        """Build the trie from (id, bytes, log-weight) `pieces` and `byte_ids`, the fallback id of each byte value."""
        vocab = {
            bytes([value]): (piece_id, _BYTE_LOG_WEIGHT)
            for value, piece_id in enumerate(byte_ids)
        }
        vocab |= {
            content: (piece_id, log_weight) for piece_id, content, log_weight in pieces
        }
        prefixes = sorted(
            {content[:end] for content in vocab for end in range(len(content) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes, start=1)}
        self._next = np.zeros((len(nodes) + 1, 256), np.min_scalar_type(len(nodes)))
        self._ids = np.zeros(len(nodes) + 1, np.int32)
        self._log_weights = np.full(len(nodes) + 1, -np.inf)
        self._neighbours = np.zeros((256, 256), bool)
        for prefix in prefixes[1:]:
            self._next[nodes[prefix[:-1]], prefix[-1]] = node = nodes[prefix]
            if len(prefix) > 1:
                self._neighbours[prefix[-2], prefix[-1]] = True
            if prefix in vocab:
                self._ids[node], self._log_weights[node] = vocab[prefix]

    def sample(
        self, texts: pa.Array, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample a segmentation of each binary text, returning the concatenated piece ids and the count per text.

        Each random draw depends only on the text's seed and the position in that text, not on the rest of the batch.
        """
        content = _to_byte_array(texts)
        sizes = lengths(texts)
        text_starts = np.cumsum(sizes) - sizes
        bounds = self._segment_bounds(content, text_starts)
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(content)]
        segments = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
        segments_per_text = np.diff(
            np.searchsorted(bounds, np.append(text_starts, len(content)))
        )
        stream_seeds = np.repeat(
            seeds - text_starts.astype(np.uint64) * _POSITION_STEP, segments_per_text
        )

        ids_by_end = np.full(len(content) + 1, -1, np.int32)
        for start, stop in chunk_ranges(np.diff(bounds), _SEGMENT_BYTES_PER_BATCH):
            for ends, ids in self._sample_backward(
                segments[start:stop],
                bounds[start + 1 : stop + 1],
                stream_seeds[start:stop],
            ):
                ids_by_end[ends] = ids
        ends = np.flatnonzero(ids_by_end >= 0)
        return ids_by_end[ends], np.diff(
            np.searchsorted(ends, np.cumsum(sizes), side="right"), prepend=0
        )

    def _segment_bounds(
        self, content: np.ndarray, text_starts: np.ndarray
    ) -> np.ndarray:
        is_boundary = np.ones(len(content) + 1, bool)
        is_boundary[1:-1] = ~self._neighbours[content[:-1], content[1:]]
        is_boundary[text_starts] = True
        bounds = np.flatnonzero(is_boundary)
        for oversized_index in np.flatnonzero(np.diff(bounds) > MAX_SEGMENT_BYTES):
            start, end = bounds[oversized_index : oversized_index + 2]
            char_starts = np.flatnonzero(content[start:end] & 0xC0 != 0x80)
            is_boundary[
                start
                + char_starts[np.diff(char_starts // MAX_SEGMENT_BYTES, prepend=0) > 0]
            ] = True
        return np.flatnonzero(is_boundary)

    def _sample_backward(
        self, segments: pa.Array, ends: np.ndarray, stream_seeds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Sample the pieces of every segment from last to first, yielding their end offsets and ids at each step."""
        encoded, remaining = segments.dictionary_encode(), lengths(segments)
        nodes, cdf, last_states = self._filter_forward(encoded.dictionary)
        states = last_states[encoded.indices.to_numpy()]
        while len(states):
            draws = (
                mix64(stream_seeds + ends.astype(np.uint64) * _POSITION_STEP) >> 40
            ).astype(np.float32) / 2**24
            sizes = (cdf.take(states, axis=0) > draws[:, None]).argmax(axis=1) + 1
            yield ends, self._ids[nodes[sizes - 1, states]]
            active = np.flatnonzero(remaining > sizes)
            states, ends, remaining = (
                (values - sizes)[active] for values in (states, ends, remaining)
            )
            stream_seeds = stream_seeds[active]

    def _filter_forward(
        self, segments: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build the lattices of `segments`, where state `n` is byte offset `n` in their concatenation.

        Returns the trie node of each piece, indexed by length and end state; the cumulative distribution of piece
        lengths, indexed by end state and length; and the last state of each segment.
        """
        content = _to_byte_array(segments)
        sizes = lengths(segments)
        last_states = np.cumsum(sizes)
        nodes = []
        segment_ends = np.repeat(last_states, sizes)
        positions = np.arange(len(content))
        node = np.ones(len(content), self._next.dtype)
        while len(positions):
            node = self._next[node, content[positions]]
            nodes.append(np.zeros(len(content) + 1, node.dtype))
            nodes[-1][positions + 1] = node
            active = np.flatnonzero(
                (node > 0) & (positions + 1 < segment_ends[positions])
            )
            positions = positions[active] + 1
            node = node[active]
        nodes = np.stack(nodes)

        cdf = np.ones((len(content) + 1, len(nodes)), np.float32)
        longest_first = np.argsort(-sizes, kind="stable")
        first_states = (last_states - sizes)[longest_first]
        recent_log_sums = np.zeros((1, len(sizes)))
        for depth, count in enumerate(
            len(sizes) - np.cumsum(np.bincount(sizes))[:-1], start=1
        ):
            states = first_states[:count] + depth
            prev_log_sums = recent_log_sums[: len(nodes), :count]
            log_scores = (
                prev_log_sums + self._log_weights[nodes[: len(prev_log_sums), states]]
            )
            max_score = log_scores.max(axis=0)
            cum_weights = np.cumsum(
                np.exp((log_scores - max_score).astype(np.float32)), axis=0
            )
            cdf[states, : len(prev_log_sums)] = (cum_weights / cum_weights[-1]).T
            recent_log_sums = np.vstack(
                [max_score + np.log(cum_weights[-1]), prev_log_sums]
            )
        return nodes, cdf, last_states


def _to_byte_array(values: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(values.to_numpy(zero_copy_only=False)), np.uint8)
