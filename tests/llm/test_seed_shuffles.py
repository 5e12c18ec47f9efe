"""What the passage search sends through its shuffles. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from eventweir.llm import passages
from eventweir.llm.chaining import Run, align
from eventweir.llm.seed_buckets import pack_records, unpack_records
from eventweir.llm.shared_words import may_align
from eventweir.sources.scratch import ScratchSpace
from eventweir.thresholds import DOCUMENTS_PER_BATCH
from tests.llm.test_passages import (
    run_deduplication,
    make_numbered_words,
    corrupt_passage,
)

RECORD_DTYPE = np.dtype([("hash", "<u4"), ("doc_id", "<i8")])


def capture_row_counts(monkeypatch, column):
    """Return a list that records the row count of each intermediate table written with `column`."""
    row_counts, original_keep = [], ScratchSpace.keep

    def keep_spy(scratch, df):
        materialized = original_keep(scratch, df)
        if column in df.columns:
            row_counts.append(materialized.count)
        return materialized

    monkeypatch.setattr(ScratchSpace, "keep", keep_spy)
    return row_counts


def run_alignment_prefilter(texts, sources, removed_spans=None, offset=0):
    encoded = (
        pa.array([np.array(words, "<u4").tobytes() for words in side])
        for side in (texts, sources)
    )
    removed_spans = pa.array(
        removed_spans or [None] * len(texts),
        pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    )
    return may_align(
        *encoded, pa.array([offset] * len(texts)), removed_spans, 50, 0.8
    ).to_pylist()


def test_packed_records_round_trip_with_extreme_ids():
    records = np.array([(1, 2**63 - 1), (2, -(2**63)), (2**32 - 1, 0)], RECORD_DTYPE)
    packed = pa.table(pack_records(np.array([300, 2, 300]), records))
    assert packed["bucket"].to_pylist() == [2, 300]
    assert unpack_records(packed, RECORD_DTYPE).tolist() == records[[1, 0, 2]].tolist()


def test_link_repeated_within_document_is_not_stored_per_occurrence(spark, monkeypatch):
    link_counts = capture_row_counts(monkeypatch, "ends")
    texts = {
        doc_id: ["la"] * 30 + make_numbered_words(f"own{doc_id}_", 30) + ["da"] * 30
        for doc_id in range(5)
    }
    assert not any(row.passages for row in run_deduplication(spark, texts).values())
    assert 0 < sum(link_counts) <= 8 * len(texts)


def test_batches_links_and_pairs_without_losing_matches(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set(DOCUMENTS_PER_BATCH.setting, 0)
    monkeypatch.setattr(passages, "_PAIRS_PER_DOCUMENT", 7)
    link_counts = capture_row_counts(monkeypatch, "ends")
    chain_counts = capture_row_counts(monkeypatch, "runs")
    texts, expected = {}, {}
    for base_id in range(0, 600, 100):
        passage = make_numbered_words(f"p{base_id}_", 60)
        texts |= {
            base_id + i: corrupt_passage(passage, range(22, 38), f"own{i}")
            for i in range(20)
        }
        texts |= {
            base_id + 50: passage,
            base_id + 51: corrupt_passage(passage, range(23, 38, 4)),
        }
        expected[base_id + 51] = [(0, 60, base_id + 50, 0, 56 / 60)]
    results = run_deduplication(session, texts)
    assert {
        doc_id: list(map(tuple, row.passages))
        for doc_id, row in results.items()
        if row.passages
    } == expected
    assert len(link_counts) > 1 and len(chain_counts) == 3


def test_shared_header_and_footer_do_not_trigger_all_pairs_alignment(
    spark, monkeypatch
):
    chain_counts = capture_row_counts(monkeypatch, "runs")
    texts = {
        doc_id: make_numbered_words("head", 8)
        + make_numbered_words(f"own{doc_id}_", 50)
        + make_numbered_words("foot", 8)
        for doc_id in range(60)
    }
    assert not any(row.passages for row in run_deduplication(spark, texts).values())
    assert sum(chain_counts) <= len(texts)


def test_shared_word_prefilter_has_no_false_negatives():
    rng, texts, sources = random.Random(0), [], []
    for _ in range(600):
        source = [rng.getrandbits(32) for _ in range(rng.randint(1, 90))]
        weights = [rng.choice([3, 12, 20]), 1, 1, 1]
        texts.append(
            [
                word
                for original in source
                for word in rng.choices([[original], [], [1], [original, 2]], weights)[
                    0
                ]
            ]
        )
        sources.append(source)
    sources.append([rng.getrandbits(32) for _ in range(50)])
    texts.append(sources[-1][:20] + [1] * 10 + sources[-1][30:])
    alignments = [
        align(text, source, [Run(0, 0, 90)], 0.8)
        for text, source in zip(texts, sources)
    ]
    has_match = np.array(
        [any(span.end - span.start >= 50 for span in spans) for spans in alignments]
    )
    is_candidate = np.array(run_alignment_prefilter(texts, sources))
    assert (
        has_match[-1]
        and is_candidate[has_match].all()
        and 50 < has_match.sum() <= is_candidate.sum() < len(texts) / 2
    )


def test_prefilter_rejects_matches_contained_in_a_single_removed_span():
    texts = [[7] * 10 + [1] * 60 + [8] * 10] * 6
    sources = [[1] * 70] * 6
    removed_spans = [
        [(110, 170)],
        [(111, 170)],
        [(0, 900)],
        [(110, 169)],
        [(0, 140), (140, 200)],
        [(0, 90), (500, 600)],
    ]
    assert run_alignment_prefilter(texts, sources, removed_spans, offset=100) == [
        False,
        True,
        False,
        True,
        True,
        True,
    ]
