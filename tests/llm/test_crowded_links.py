"""Passage search among many texts with the same boilerplate. All texts and their edits are made up for the tests."""

from __future__ import annotations

import random
from itertools import product

from eventweir.llm import passages
from eventweir.llm.chaining import align, build_chains, merge_seeds
from eventweir.thresholds import DOCUMENTS_PER_BATCH
from tests.llm.test_passages import (
    run_deduplication,
    make_numbered_words,
    corrupt_passage,
)
from tests.llm.test_seed_shuffles import capture_row_counts


def test_link_and_pair_counts_stay_linear_with_shared_boilerplate(spark, monkeypatch):
    link_counts = capture_row_counts(monkeypatch, "ends")
    pair_counts = capture_row_counts(monkeypatch, "seeds")
    texts = {}
    for i in range(150):
        texts[i] = (
            make_numbered_words("head", 13)
            + make_numbered_words(f"a{i}_", 40)
            + make_numbered_words("foot", 13)
        )
        texts[1000 + i] = (
            make_numbered_words("notice", 100)
            + make_numbered_words(f"b{i}_", 35)
            + make_numbered_words("line", 9)
        )
        texts[2000 + i] = ["la"] * 20 + [f"c{i}"] * 30 + ["la"] * 20
    removed_counts = {
        doc_id: row.removed_words
        for doc_id, row in run_deduplication(spark, texts).items()
        if row.passages
    }
    assert removed_counts == dict.fromkeys(range(1001, 1150), 100)
    assert 0 < max(link_counts) <= 2 * len(texts) and 0 < max(pair_counts) <= 2 * len(
        texts
    )


def test_removes_all_pairwise_alignment_matches_among_many_similar_documents(spark):
    texts, expected, rng = {}, {}, random.Random(1)
    for case, (num_words, edit_rate, _) in enumerate(
        product((55, 90), (0.1, 0.15, 0.2), range(15))
    ):
        passage, base_id = make_numbered_words(f"p{case}_", num_words), 1000 * case
        edited = list(passage)
        for position in sorted(
            rng.sample(range(8, num_words - 8), round(edit_rate * num_words)),
            reverse=True,
        ):
            edited[position : position + 1] = rng.choice(
                [[], ["changed"], [passage[position], "added"]]
            )
        texts |= enumerate(
            [passage[start : start + 20] for start in range(0, num_words, 15)] * 17,
            base_id,
        )
        texts |= {
            base_id
            + 200
            + i: corrupt_passage(passage, range(8, num_words - 8), f"own{i}")
            for i in range(20)
        }
        texts |= {base_id + 300: passage, base_id + 301: edited}
        seeds = [
            (a, b)
            for a in range(len(edited) - 4)
            for b in range(num_words)
            if edited[a : a + 5] == passage[b : b + 5]
        ]
        alignments = [
            span
            for runs in build_chains(merge_seeds(seeds, 5, 16), 0.1)
            for span in align(edited, passage, runs, 0.8)
        ]
        expected[base_id + 301] = {
            i
            for start, end, *_ in alignments
            if end - start >= 50
            for i in range(start, end)
        }
    results = run_deduplication(spark, texts)
    removed_positions = {
        doc_id: {i for span in results[doc_id].passages for i in range(*span[:2])}
        for doc_id in expected
    }
    assert sum(map(bool, expected.values())) > len(expected) / 2
    assert [
        doc_id for doc_id in expected if expected[doc_id] - removed_positions[doc_id]
    ] == []


def test_batched_search_finds_source_when_many_earlier_documents_share_its_ngrams(
    spark, monkeypatch
):
    session = spark.newSession()
    session.conf.set(DOCUMENTS_PER_BATCH.setting, 0)
    monkeypatch.setattr(passages, "_LINKS_PER_DOCUMENT", 2)
    monkeypatch.setattr(passages, "_PAIRS_PER_DOCUMENT", 0.5)
    link_counts = capture_row_counts(monkeypatch, "last")
    pair_counts = capture_row_counts(monkeypatch, "runs")
    passage = make_numbered_words("p", 60)
    reordered = passage[:8] + passage[30:52] + passage[8:30] + passage[52:]
    texts = {
        doc_id: passage[:40] if doc_id % 2 else passage[20:] for doc_id in range(40)
    }
    texts |= {
        doc_id: [*passage[20:], "between", *reordered, "between", *passage[:40]]
        for doc_id in range(100, 200)
    }
    results = run_deduplication(
        session, texts | {300: passage, 301: corrupt_passage(passage, [30])}
    )
    assert not results[300].passages and list(map(tuple, results[301].passages)) == [
        (0, 60, 300, 0, 59 / 60)
    ]
    assert len(link_counts) > 1 and len(pair_counts) > 4
