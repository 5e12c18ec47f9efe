from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from eventweir.llm import queries
from eventweir.llm.batches import mix64
from eventweir.llm.piece_lattice import PieceLattice
from eventweir.llm.piece_sampling import PieceModel, decode, encode_sampled
from eventweir.llm.tokens import tokenizer_file
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df, sort_rows


@pytest.fixture(scope="module")
def model():
    return PieceModel(tokenizer_file(queries.PIECE_MODEL))


def sample_segmentations(lattice, texts, seeds):
    ids, counts = lattice.sample(
        pa.array(texts, pa.binary()), mix64(np.array(seeds, np.uint64))
    )
    return [
        tuple(segmentation.tolist())
        for segmentation in np.split(ids, np.cumsum(counts)[:-1])
    ]


def enumerate_segmentations(text, pieces):
    if not text:
        yield (), 1.0
    for piece_id, piece_bytes, log_weight in pieces:
        if text.startswith(piece_bytes):
            for suffix_ids, weight in enumerate_segmentations(
                text[len(piece_bytes) :], pieces
            ):
                yield (piece_id, *suffix_ids), weight * math.exp(log_weight)


def test_samples_paths_in_proportion_to_weights():
    weights = {
        b"a": 0.3,
        b"b": 0.2,
        b"ab": 0.15,
        b"ba": 0.1,
        b"aba": 0.02,
        b" ": 0.4,
        b" a": 0.25,
    }
    pieces = [
        (300 + i, piece_bytes, math.log(weight))
        for i, (piece_bytes, weight) in enumerate(weights.items())
    ]
    path_weights = dict(enumerate_segmentations(b"abab ab", pieces))
    trials = 60_000
    sample_counts = Counter(
        sample_segmentations(
            PieceLattice(pieces, range(256)), [b"abab ab"] * trials, range(trials)
        )
    )
    assert set(sample_counts) == set(path_weights)
    for path, weight in path_weights.items():
        expected = trials * weight / sum(path_weights.values())
        assert abs(sample_counts[path] - expected) < 4.5 * math.sqrt(expected)


def test_sampling_is_lossless_and_independent_of_batching():
    model = PieceModel(tokenizer_file(queries.PIECE_MODEL))
    bytes_by_id = model.spellings()

    @settings(deadline=None, max_examples=200, database=None)
    @given(
        st.lists(
            (st.text() | st.text("the r▁\n")).map(str.encode), min_size=1, max_size=5
        )
    )
    def check(texts):
        batch_ids = sample_segmentations(model.lattice, texts, range(len(texts)))
        assert [
            b"".join(bytes_by_id[piece_id] for piece_id in ids) for ids in batch_ids
        ] == texts
        assert batch_ids == [
            sample_segmentations(model.lattice, [text], [seed])[0]
            for seed, text in enumerate(texts)
        ]

    check()


def test_encodes_very_long_word_without_truncation_or_byte_fallback():
    text = "é".encode() * 500_000
    (ids,) = sample_segmentations(
        PieceLattice([(301, text[:2], -1.0), (302, text[:4], -1.0)], range(256)),
        [text],
        [0],
    )
    assert set(ids) == {301, 302} and sum(piece_id - 300 for piece_id in ids) == 500_000


def test_edge_case_documents_round_trip_through_decode_and_sentencepiece(spark, model):
    docs_df = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    encoded_df = encode_sampled(docs_df, model)
    assert encoded_df.columns == [*docs_df.columns, "ids"]
    rows = encoded_df.select(
        "text", "ids", decode(F.col("ids"), model).alias("decoded")
    ).collect()
    processor = SentencePieceProcessor(model_file=tokenizer_file(queries.PIECE_MODEL))
    assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    for text, ids, decoded in rows:
        assert decoded == text and (
            ids is None if text is None else (processor.decode(ids) or "") == text
        )


def test_sampling_depends_on_key_and_seed_but_not_partitioning(spark, model):
    def collect_token_ids(num_partitions, seed):
        docs_df = make_documents_df(
            spark,
            [row for row in EDGE_CASE_DOCUMENTS if row[1] == EDGE_CASE_DOCUMENTS[8][1]],
            num_partitions,
        )
        return [
            ids
            for _, ids in sorted(
                encode_sampled(docs_df, model, seed).select("doc_id", "ids").collect()
            )
        ]

    first_ids, same_key_ids, other_key_ids = collect_token_ids(1, seed=0)
    assert first_ids == same_key_ids != other_key_ids
    assert (
        collect_token_ids(3, seed=0) == [first_ids, same_key_ids, other_key_ids]
        and collect_token_ids(1, seed=1)[0] != first_ids
    )


def test_handles_invalid_token_ids_and_empty_input(spark, model):
    invalid_byte_id = 3 + 0xFF
    letter_a_id = 3 + ord("a")
    ids = F.lit([1, None, -5, 10**6, letter_a_id, invalid_byte_id, 2])
    assert spark.range(1).select(decode(ids, model)).first()[0] == "a�"
    assert encode_sampled(make_documents_df(spark, []), model).collect() == []


def test_query_is_lossless(spark, data_root):
    rows = (
        queries.sampled_pieces(spark, str(data_root / "sf0.001"))
        .select("doc_id", "lossless")
        .collect()
    )
    expected = (
        spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet"))
        .select("doc_id", F.lit(True))
        .collect()
    )
    assert sort_rows(rows) == sort_rows(expected)
