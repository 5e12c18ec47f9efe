"""SentencePiece encoding with sampled segmentations, for subword regularisation, and lossless decoding."""

from __future__ import annotations

import base64
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from eventweir.functions.expressions import constant
from eventweir.llm.batches import to_list_array, chunked_udf
from eventweir.llm.documents import text_or_empty
from eventweir.llm.piece_lattice import PieceLattice

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


class PieceModel:
    """The vocabulary of a SentencePiece model with byte fallback. The model file is only needed on the driver.

    Unigram models provide piece probabilities. BPE models only provide merge ranks, so their probabilities are
    derived from those ranks using Zipf's law. `alpha=0` samples segmentations uniformly, and higher values favour
    more likely ones. Text is not normalised, because normalisation is irreversible.
    """

    def __init__(self, path: str, alpha: float = 0.5) -> None:
        model = SentencePieceProcessor(model_proto=Path(path).read_bytes())
        self._byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        if not all(map(model.is_byte, self._byte_ids)):
            raise ValueError("a model without byte fallback cannot encode every text")
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = np.array(model.get_score(ids))
        if np.array_equal(scores, np.round(scores)):
            frequencies = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(frequencies / frequencies.sum())
        piece_bytes = (
            piece.replace(_SPACE_MARK, " ").encode() for piece in model.id_to_piece(ids)
        )
        self.pieces = list(zip(ids, piece_bytes, (alpha * scores).tolist()))
        self.prefix = (
            " " if model.encode("a", out_type=str)[0].startswith(_SPACE_MARK) else ""
        )
        self._size = len(model)

    def spellings(self) -> list[bytes]:
        """Return the bytes of each piece, indexed by token id. Control ids map to empty bytes."""
        bytes_by_id = {
            piece_id: bytes([value]) for value, piece_id in enumerate(self._byte_ids)
        }
        bytes_by_id |= {
            piece_id: piece_bytes for piece_id, piece_bytes, _ in self.pieces
        }
        return [bytes_by_id.get(piece_id, b"") for piece_id in range(self._size)]

    @cached_property
    def lattice(self) -> PieceLattice:
        return PieceLattice(self.pieces, self._byte_ids)


def encode_sampled(
    df: DataFrame,
    model: PieceModel,
    seed: int = 0,
    *,
    key: str = "doc_id",
    text: str = "text",
    output_col: str = "ids",
) -> DataFrame:
    """Add `output_col` with the token ids of one segmentation of `text`, sampled from all possible segmentations.

    Sampling depends only on `seed`, `key` and the text, so it is deterministic across partitionings and retries. Use
    a new seed for each epoch. Null keys are valid, and duplicate rows get identical ids. Null text gives null, and
    empty text gives an empty array. Input columns are preserved, except that an existing `output_col` is overwritten.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    def sample_ids(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        return to_list_array(
            *broadcast_model.value.lattice.sample(
                texts, seeds.to_numpy().view(np.uint64)
            )
        )

    content = text_or_empty(text)
    prefixed = (
        F.when(content != "", F.concat(F.lit(model.prefix), content))
        .otherwise("")
        .cast("binary")
    )
    ids = chunked_udf(sample_ids, "array<int>")(
        prefixed, F.xxhash64(F.lit(seed), F.col(key))
    )
    return df.withColumn(output_col, F.when(F.col(text).isNotNull(), ids))


def decode(ids: Column, model: PieceModel) -> Column:
    """Decode token ids to text. Ids from `encode_sampled` round-trip to exactly the original text.

    Null input gives null. Null, unknown and control ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    vocab = constant(
        [base64.b64encode(piece_bytes).decode() for piece_bytes in model.spellings()],
        "array<binary>",
    )
    decoded = F.array_join(
        F.transform(ids, lambda piece_id: F.get(vocab, piece_id).cast("string")), ""
    )
    return F.regexp_replace(F.make_valid_utf8(decoded), rf"\A{model.prefix}", "")
