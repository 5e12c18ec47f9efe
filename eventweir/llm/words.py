"""Tokenize a batch of texts into flat arrays of words, splitting on ASCII whitespace."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from eventweir.llm.batches import lengths, mix64

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ROLLING_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts, in their original order.

    For each word, `codes` holds its index in the `distinct` vocabulary and `owners` holds the index of its text.
    `counts` holds the number of words per text.
    """

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Tokenize `texts`. A null text yields no words."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        non_empty = lengths(tokens) > 0
        text_ids = np.repeat(np.arange(len(texts)), lengths(token_lists))[non_empty]
        encoded = tokens.filter(non_empty).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            text_ids,
            np.bincount(text_ids, minlength=len(texts)),
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return string_hashes(self.distinct)[self.codes]

    def stem_hashes(self, prefix_length: int) -> np.ndarray:
        """Hash each word's prefix, salted so that it differs from the hash of an identical whole word."""
        stems = pc.utf8_slice_codeunits(self.distinct, 0, prefix_length)
        return mix64(string_hashes(stems) + np.uint64(prefix_length))[self.codes]

    def starts(self, size: int) -> np.ndarray:
        """Return the start positions of the n-grams of `size` words that do not cross a text boundary."""
        end_text_ids = self.owners[size - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_ids)] == end_text_ids)

    def ngrams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and start position of every n-gram of `size` words within a text."""
        starts = self.starts(size)
        return window_hashes(self.hashes, size)[starts], starts

    def total(
        self, positions: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Count the `positions` in each text, or sum their `weights` if given."""
        return np.bincount(self.owners[positions], weights, minlength=len(self.counts))

    def in_repeats(self, size: int) -> np.ndarray:
        """Count the words in each text covered by an n-gram of `size` words that repeats within that text."""
        hashes, starts = self.ngrams(size)
        codes = (
            pa.array(hashes + self.owners[starts].astype(np.uint64))
            .dictionary_encode()
            .indices.to_numpy()
        )
        duplicate_starts = starts[np.bincount(codes)[codes] > 1]
        covered = np.zeros(len(self.hashes), bool)
        for offset in range(size):
            covered[duplicate_starts + offset] = True
        return self.total(np.flatnonzero(covered))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Compute an order-sensitive hash for each sliding window of `size` elements in `hashes`."""
    num_windows = max(len(hashes) - size + 1, 0)
    combined = np.full(num_windows, size, np.uint64)
    for offset in range(size):
        combined = combined * _ROLLING_FACTOR + hashes[offset : offset + num_windows]
    return mix64(combined)


def string_hashes(strings: pa.Array) -> np.ndarray:
    byte_strings = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )
