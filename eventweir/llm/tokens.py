"""Document tokenization using a tokenizer file from the `tokenizers` library."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from eventweir.llm.batches import to_list_array, chunk_ranges, lengths
from eventweir.llm.words import string_hashes

_MAX_CACHE_BYTES = 96 * 2**20
_CACHE_SLOTS = 2**23
_BYTES_PER_CALL = 2**12


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of `name` in `directory`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class DocumentEncoder:
    """Encodes each text without special tokens and appends `eos_token_id`. Only the driver needs the tokenizer file.

    A tokenizer that uses an end-of-word suffix and discards whitespace encodes each word independently of context.
    For such tokenizers, each worker caches token ids per word, which gives the same output several times faster.
    """

    def __init__(self, path: str, eos_token_id: int) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._end_id = eos_token_id
        self._known: _WordCache | None = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text. `texts` must not contain nulls."""
        if self._encodes_words_apart:
            words = pc.ascii_split_whitespace(texts)
            dict_array = words.flatten().dictionary_encode()
            token_ids = self._word_ids(dict_array.dictionary).take(dict_array.indices)
            ends = np.append(0, np.cumsum(lengths(token_ids)))[
                np.cumsum(lengths(words))
            ]
        else:
            token_ids = self._encode_each(texts)
            ends = np.cumsum(lengths(token_ids))
        return (
            np.insert(token_ids.flatten().to_numpy(), ends, self._end_id),
            np.diff(ends, prepend=0) + 1,
        )

    def _word_ids(self, words: pa.Array) -> pa.Array:
        if self._known is None or self._known.size > _MAX_CACHE_BYTES:
            self._known = _WordCache()
        return self._known.ids_of(words, self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode many words as one string and split the tokens by offset, which is far cheaper than a call per word."""
        ids, token_counts = [], [np.zeros(0, np.int64)]
        widths = pc.utf8_length(words).to_numpy() + 1
        for low, high in chunk_ranges(widths, _BYTES_PER_CALL):
            text = " ".join(words[low:high].to_numpy(zero_copy_only=False))
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            token_starts = [start for start, _ in encoding.offsets]
            token_counts.append(
                np.diff(
                    np.searchsorted(token_starts, np.cumsum(widths[low:high])),
                    prepend=0,
                )
            )
            ids += encoding.ids
        return to_list_array(np.array(ids, np.uint32), np.concatenate(token_counts))

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        ids = [
            encoding.ids
            for low, high in chunk_ranges(lengths(texts) + 1, _BYTES_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[low:high].to_pylist(), add_special_tokens=False
            )
        ]
        return to_list_array(
            np.fromiter(chain.from_iterable(ids), np.uint32),
            np.fromiter(map(len, ids), np.int64),
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _encodes_words_apart(self) -> bool:
        text_tokens, *word_tokens = self._encode_each(
            pa.array([" One,\t2 \n\x0b\x0c\rthree ", "One,", "2", "three"])
        ).to_pylist()
        has_word_suffix = bool(
            getattr(self._tokenizer.model, "end_of_word_suffix", None)
        )
        return has_word_suffix and text_tokens == list(chain.from_iterable(word_tokens))


class _WordCache:
    """Hash cache of token ids per word, backed by growable buffers. Lookups compare the word to detect collisions."""

    def __init__(self) -> None:
        self._places = np.zeros(_CACHE_SLOTS, np.int32)
        # Every unused slot points to entry 0, which holds the empty string.
        self._spellings = bytearray()
        self._spelling_bounds = array("i", [0, 0])
        self._ids = array("I")
        self._id_bounds = array("i", [0, 0])

    @property
    def size(self) -> int:
        """Size of the cached entries in bytes."""
        return len(self._spellings) + 4 * (len(self._ids) + 2 * len(self._id_bounds))

    def ids_of(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        slots = string_hashes(words) % _CACHE_SLOTS
        entry_indices = self._places[slots]
        misses = np.flatnonzero(pc.not_equal(self._words().take(entry_indices), words))
        self._places[slots[misses]] = entry_indices[misses] = (
            len(self._id_bounds) - 1 + np.arange(len(misses))
        )
        self._add(words.take(misses), encode(words.take(misses)))
        offsets = np.frombuffer(self._id_bounds, np.int32)
        ids = np.frombuffer(self._ids, np.uint32)
        return pa.ListArray.from_arrays(offsets, ids).take(entry_indices)

    def _words(self) -> pa.Array:
        buffers = map(pa.py_buffer, (self._spelling_bounds, self._spellings))
        return pa.StringArray.from_buffers(len(self._spelling_bounds) - 1, *buffers)

    def _add(self, words: pa.Array, ids: pa.Array) -> None:
        self._spelling_bounds.extend(
            (len(self._spellings) + np.cumsum(lengths(words))).tolist()
        )
        self._spellings += "".join(words.to_numpy(zero_copy_only=False)).encode()
        self._id_bounds.extend((len(self._ids) + np.cumsum(lengths(ids))).tolist())
        self._ids.frombytes(ids.flatten().to_numpy().tobytes())
