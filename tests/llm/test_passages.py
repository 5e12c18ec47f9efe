from __future__ import annotations

import random
from itertools import combinations, pairwise, product

import pytest

from eventweir.llm import queries
from eventweir.llm.chaining import FenwickMax, Run, align, build_chains, merge_seeds
from eventweir.llm.passages import PassageSearch, cut_repeated_passages, dedup_passages
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    run_sql,
    sort_rows,
    split_words,
)


def make_numbered_words(prefix, count):
    return [f"{prefix}{i}" for i in range(count)]


def edit_distance(first, second):
    row = list(range(len(second) + 1))
    for word in first:
        prev_row, row = row, [row[0] + 1]
        for j, other_word in enumerate(second):
            row.append(
                min(
                    prev_row[j] + (word != other_word), prev_row[j + 1] + 1, row[-1] + 1
                )
            )
    return row[-1]


def chain_score(chain, gap_cost):
    gaps = [
        (b.start - a.start - a.length, b.source_start - a.source_start - a.length)
        for a, b in pairwise(chain)
    ]
    collinear = min(map(min, gaps), default=0) >= 0
    return (
        sum(run.length for run in chain) - gap_cost * sum(map(sum, gaps))
        if collinear
        else 0
    )


def run_deduplication(spark, texts):
    rows = dedup_passages(
        make_documents_df(
            spark, [(doc_id, " ".join(words)) for doc_id, words in texts.items()]
        )
    ).collect()
    return {row.doc_id: row for row in rows}


def corrupt_passage(passage, positions, prefix="changed"):
    """The passages and their corrupted copies are made up for the tests."""
    return [
        f"{prefix}_{word}" if pos in positions else word
        for pos, word in enumerate(passage)
    ]


def test_fenwick_tree_returns_prefix_maxima():
    rng = random.Random(0)
    tree = FenwickMax(37, (0,))
    slots = [(0,)] * 38
    for _ in range(300):
        slot = rng.randint(1, 37)
        value = (rng.random(),)
        prefix_end = rng.randint(0, 37)
        tree.place(slot, value)
        slots[slot] = max(slots[slot], value)
        assert tree.greatest(prefix_end) == max(slots[: prefix_end + 1])


def test_build_chains_yields_best_chain_first_and_uses_each_run_once():
    rng = random.Random(0)
    for _ in range(100):
        runs = sorted(
            {
                Run(rng.randrange(60), rng.randrange(60), rng.randint(2, 9))
                for _ in range(8)
            }
        )
        chains = list(build_chains(runs, 0.2))
        best_score = max(
            chain_score(subset, 0.2)
            for size in range(1, 9)
            for subset in combinations(runs, size)
        )
        assert chain_score(chains[0], 0.2) == pytest.approx(best_score)
        assert sorted(run for chain in chains for run in chain) == runs


def test_merges_nearby_seeds_on_same_diagonal():
    assert merge_seeds([(4, 14), (0, 10), (30, 40), (5, 16)], 5, 16) == [
        (0, 10, 9),
        (5, 16, 5),
        (30, 40, 5),
    ]


def test_alignment_never_underestimates_edit_distance():
    rng = random.Random(0)
    for _ in range(150):
        source = [rng.randrange(30) for _ in range(80)]
        text = [
            word
            for original in source
            for word in rng.choices(
                [[original], [], [99], [original, 98]], [30, 1, 1, 1]
            )[0]
        ]
        seeds = [
            (a, b)
            for a in range(len(text) - 3)
            for b in range(77)
            if text[a : a + 4] == source[b : b + 4]
        ]
        for alignment in align(
            text, source, next(build_chains(merge_seeds(seeds[::3], 4, 10), 0.1)), 0.8
        ):
            min_edits = edit_distance(
                text[alignment.start : alignment.end],
                source[alignment.source_start : alignment.source_end],
            )
            assert min_edits <= alignment.edits and alignment.similarity >= 0.8


def test_removes_exact_and_near_duplicate_spans_and_keeps_short_matches(spark):
    passage = make_numbered_words("p", 100)
    edited = [
        *passage[:20],
        "changed",
        *passage[21:45],
        *passage[47:70],
        "put",
        "in",
        *passage[70:],
    ]
    texts = {
        1: make_numbered_words("a", 30) + passage + make_numbered_words("b", 30),
        2: make_numbered_words("c", 7) + passage + make_numbered_words("d", 9),
        3: make_numbered_words("e", 7) + edited + make_numbered_words("f", 9),
        4: make_numbered_words("g", 7) + passage[10:60] + make_numbered_words("h", 9),
        5: make_numbered_words("i", 7) + passage[10:59] + make_numbered_words("j", 9),
        6: [word.upper() for word in passage[50:]]
        + make_numbered_words("k", 200)
        + passage[:50],
        7: [word if pos % 3 else "other" for pos, word in enumerate(passage)],
    }
    results = run_deduplication(spark, texts)
    assert {
        doc_id: [tuple(passage) for passage in row.passages]
        for doc_id, row in results.items()
    } == {
        1: [],
        2: [(7, 107, 1, 30, 1.0)],
        3: [(7, 107, 1, 30, 0.95)],
        4: [(7, 57, 1, 40, 1.0)],
        5: [],
        6: [(0, 50, 1, 80, 1.0), (250, 300, 1, 30, 1.0)],
        7: [],
    }
    assert results[3].text == " ".join(
        make_numbered_words("e", 7) + make_numbered_words("f", 9)
    )
    assert (results[6].text, results[6].removed_words) == (
        " ".join(make_numbered_words("k", 200)),
        100,
    )
    assert all(results[doc_id].text == " ".join(texts[doc_id]) for doc_id in (1, 5, 7))


def test_detects_duplicate_when_all_seeds_first_occur_in_other_documents(spark):
    passage = make_numbered_words("p", 60)
    texts = {
        start: make_numbered_words(f"x{start}_", 20) + passage[start : start + 20]
        for start in range(0, 45, 4)
    }
    texts |= {
        100: make_numbered_words("a", 5) + passage,
        101: make_numbered_words("b", 9) + passage + make_numbered_words("c", 3),
    }
    modified_docs = {
        doc_id: row
        for doc_id, row in run_deduplication(spark, texts).items()
        if row.passages
    }
    assert list(modified_docs) == [101] and [
        tuple(passage) for passage in modified_docs[101].passages
    ] == [(9, 69, 100, 5, 1.0)]


def test_detects_near_duplicates_when_all_seeds_first_occur_in_other_documents(spark):
    texts, rng = {}, random.Random(0)
    for base_id in range(0, 40_000, 1000):
        passage = make_numbered_words(f"p{base_id}_", 90)
        texts |= {
            base_id + start: passage[start : start + 16] for start in range(0, 80, 4)
        }
        edited = list(passage)
        for pos in sorted(rng.sample(range(10, 80, 3), 4), reverse=True):
            edited[pos : pos + 1] = rng.choice(
                [[], ["changed"], [passage[pos], "added"]]
            )
        texts[base_id + 100] = make_numbered_words(f"a{base_id}_", 5) + passage
        texts[base_id + 101] = (
            make_numbered_words(f"b{base_id}_", 9)
            + edited
            + make_numbered_words(f"c{base_id}_", 3)
        )
    modified_docs = {
        doc_id: row
        for doc_id, row in run_deduplication(spark, texts).items()
        if row.passages
    }
    assert sorted(modified_docs) == list(range(101, 40_000, 1000))
    assert all(
        passage.source_id == doc_id - 1
        for doc_id, row in modified_docs.items()
        for passage in row.passages
    )
    assert all(
        row.removed_words >= 70 and len(split_words(row.text)) >= 12
        for row in modified_docs.values()
    )


@pytest.mark.parametrize("quotes", [1, 2, 40])
def test_matches_first_complete_source_despite_earlier_fragments(spark, quotes):
    texts, expected = {}, {}
    for size in range(30, 50):
        base_id, passage = 1000 * size, make_numbered_words(f"p{size}_", 55)
        texts |= {
            base_id + i: passage[-size:] if i % 2 else passage[:size]
            for i in range(quotes)
        }
        texts |= {base_id + 100: passage, base_id + 101: corrupt_passage(passage, [27])}
        expected[base_id + 101] = [(0, 55, base_id + 100, 0, 54 / 55)]
    results = run_deduplication(spark, texts)
    assert {
        doc_id: list(map(tuple, row.passages))
        for doc_id, row in results.items()
        if row.passages
    } == expected


def test_detects_passage_with_frequent_seeds_despite_earlier_prefix_and_suffix_matches(
    spark,
):
    passage = make_numbered_words("p", 55)
    texts = {
        doc_id: corrupt_passage(passage, range(12, 43), f"own{doc_id}")
        for doc_id in range(20)
    }
    texts |= {doc_id: passage[5:50] for doc_id in range(20, 40)}
    results = run_deduplication(
        spark, texts | {100: passage, 101: corrupt_passage(passage, [27])}
    )
    assert {
        doc_id: row.removed_words for doc_id, row in results.items() if row.passages
    } == {101: 55}


@pytest.mark.parametrize("quotes", [1, 20])
def test_extends_partial_match_using_complete_source(spark, quotes):
    passage = make_numbered_words("p", 80)
    texts = {doc_id: passage[60:] for doc_id in range(quotes)}
    results = run_deduplication(
        spark,
        texts | {99: passage[:72], 100: passage, 101: corrupt_passage(passage, [40])},
    )
    assert {
        doc_id: row.removed_words for doc_id, row in results.items() if row.passages
    } == {100: 72, 101: 80}


def test_detects_all_passages_with_evenly_spaced_edits(spark):
    texts = {}
    cases = list(product((60, 100), range(6, 11), range(20)))
    for case, (size, step, trial) in enumerate(cases):
        passage = make_numbered_words(f"p{case}_", size)
        texts |= {
            2 * case: passage,
            2 * case + 1: corrupt_passage(passage, range(trial % step, size, step)),
        }
    results = run_deduplication(spark, texts)
    assert [
        case
        for case, (size, _, _) in enumerate(cases)
        if results[2 * case + 1].removed_words < size - 10
    ] == []
    assert not any(results[2 * case].passages for case in range(len(cases)))


@pytest.mark.parametrize("quotes", [0, 20])
def test_removes_all_pairwise_alignment_matches_at_80_to_90_percent_similarity(
    spark, quotes
):
    texts, expected, rng = {}, {}, random.Random(0)
    for case, (size, edit_rate, _) in enumerate(
        product((60, 100), (0.1, 0.15, 0.2), range(25))
    ):
        passage, base_id = make_numbered_words(f"p{case}_", size), 1000 * case
        edited = list(passage)
        for pos in sorted(
            rng.sample(range(size), round(edit_rate * size)), reverse=True
        ):
            edited[pos : pos + 1] = rng.choice(
                [[], ["changed"], [passage[pos], "added"]]
            )
        texts |= enumerate(
            [passage[start : start + 30] for start in range(0, size, 25)] * quotes,
            base_id,
        )
        texts |= {base_id + 100: passage, base_id + 101: edited}
        seeds = [
            (a, b)
            for a in range(len(edited) - 4)
            for b in range(size)
            if edited[a : a + 5] == passage[b : b + 5]
        ]
        alignments = [
            span
            for runs in build_chains(merge_seeds(seeds, 5, 16), 0.1)
            for span in align(edited, passage, runs, 0.8)
        ]
        expected[base_id + 101] = {
            pos
            for start, end, *_ in alignments
            if end - start >= 50
            for pos in range(start, end)
        }
    results = run_deduplication(spark, texts)
    removed_positions = {
        doc_id: {pos for span in results[doc_id].passages for pos in range(*span[:2])}
        for doc_id in expected
    }
    assert sum(map(bool, expected.values())) > len(expected) / 2
    assert [
        doc_id for doc_id in expected if expected[doc_id] - removed_positions[doc_id]
    ] == []


def test_keeps_frequent_passage_only_in_first_document(splitting_spark):
    texts = {
        doc_id: make_numbered_words(f"own{doc_id}_", doc_id % 13 + 1)
        + make_numbered_words("p", 55)
        for doc_id in range(300)
    }
    results = run_deduplication(splitting_spark, texts)
    assert [results[doc_id].removed_words for doc_id in texts] == [0] + [55] * 299


def test_handles_edge_case_documents(spark):
    extended_copy = EDGE_CASE_DOCUMENTS[7][1] + " and\tmore\n"
    extra_rows = [
        (30, extended_copy),
        (None, generate_text(9, 120)),
        (40, generate_text(11, 70)),
        (50, "echo " * 60),
    ]
    docs_df = make_documents_df(spark, [*EDGE_CASE_DOCUMENTS, *extra_rows])
    modified_texts = {10: "", 30: "and\tmore\n", 2**63 - 1: ""}
    expected = [
        (doc_id, modified_texts.get(doc_id, text))
        for doc_id, text in [*EDGE_CASE_DOCUMENTS, *extra_rows]
    ]
    assert sort_rows(
        dedup_passages(docs_df).select("doc_id", "text").collect()
    ) == sort_rows(expected)
    deduplicated_df = cut_repeated_passages(docs_df)
    assert deduplicated_df.schema.simpleString() == docs_df.schema.simpleString()
    expected_retained = (row for row in expected if modified_texts.get(row[0]) != "")
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == sort_rows(
        expected_retained
    )


def test_empty_input_returns_no_rows_and_too_small_min_words_raises(spark):
    assert dedup_passages(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        PassageSearch(min_words=10)


def test_query_leaves_no_duplicate_windows_and_removes_only_source_matches(
    spark, data_root
):
    _, rows = run_sql(
        "SELECT doc_id, text FROM documents", data_root / "sf0.01", "documents"
    )
    words_by_doc = {
        doc_id: [word.encode().lower() for word in split_words(text)]
        for doc_id, text in rows
    }
    doc_id_by_window = {}
    for row in queries.repeated_passages(spark, str(data_root / "sf0.01")).collect():
        doc_words = words_by_doc[row.doc_id]
        removed_positions = {
            pos for passage in row.passages for pos in range(passage.start, passage.end)
        }
        assert (
            len(split_words(row.text))
            == len(doc_words) - len(removed_positions)
            == len(doc_words) - row.removed_words
        )
        for start in range(len(doc_words) - 49):
            if not removed_positions.issuperset(range(start, start + 50)):
                assert (
                    doc_id_by_window.setdefault(
                        hash(tuple(doc_words[start : start + 50])), row.doc_id
                    )
                    == row.doc_id
                )
        for passage in row.passages:
            source_words = set(words_by_doc[passage.source_id])
            shared_count = sum(
                word in source_words for word in doc_words[passage.start : passage.end]
            )
            assert (
                passage.source_id < row.doc_id
                and shared_count >= 0.8 * (passage.end - passage.start) >= 40
            )
