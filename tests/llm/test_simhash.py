from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash

from eventweir.llm import queries
from eventweir.llm.components import connected_components
from eventweir.llm.simhash import (
    SimHash,
    find_near_duplicate_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
)
from eventweir.session import create_local_df
from eventweir.sources.scratch import ScratchSpace
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    run_sql,
    sort_rows,
    split_words,
)


def reference_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hash_bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            str(int(2 * column.count("1") > len(hash_bits)))
            for column in zip(*hash_bits)
        ),
        2,
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_duplicate_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = reference_connected_components(
        fingerprints,
        (
            pair
            for pair in combinations(set(fingerprints), 2)
            if (pair[0] ^ pair[1]).bit_count() <= 2
        ),
    )
    members = {root: [] for root in roots.values()}
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        members[roots[fingerprint]].append(doc_id)
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        member_ids = members[roots[fingerprint]]
        yield doc_id, fingerprint, min(
            (member for member in member_ids if member is not None), default=None
        ), len(member_ids)


def make_near_duplicate_chain(count):
    words = generate_text(1, 900).split()
    for i in range(count):
        words[i * 7] = f"edit{i}"
        yield 100 + i, " ".join(words)


def test_groups_match_brute_force_for_edge_cases_and_chained_near_duplicates(
    splitting_spark,
):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *make_near_duplicate_chain(40),
        *((200 + i, "The Same text") for i in range(50)),
    ]
    actual = near_duplicate_groups(make_documents_df(splitting_spark, rows)).collect()
    assert sort_rows(
        (row[0], row[1] % 2**64, *row[2:]) for row in actual
    ) == sort_rows(reference_duplicate_groups(rows))


@pytest.mark.parametrize(
    "settings",
    [
        SimHash(),
        SimHash(crowded_bucket=2),
        SimHash(max_distance=0),
        SimHash(max_distance=3, segments=3, crowded_bucket=30),
        SimHash(max_distance=6, segments=4),
    ],
    ids=repr,
)
def test_index_finds_exactly_the_pairs_within_max_hamming_distance(spark, settings):
    rng = random.Random(0)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    noisy_bits = [0, 1, 20, 21, 22, 31, 32, 42, 43, 62, 63]
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(noisy_bits, rng.randint(0, 4)))
        for centre in centres * 80
    }
    fingerprints_df = create_local_df(
        spark,
        ({"fingerprint": bits - (bits >> 63 << 64)} for bits in fingerprints),
        "fingerprint long",
    )
    with ScratchSpace(spark) as scratch:
        actual_pairs = {
            frozenset(bits % 2**64 for bits in pair)
            for pair in find_near_duplicate_pairs(
                fingerprints_df, settings, scratch
            ).collect()
        }
    expected_pairs = (
        pair
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= settings.max_distance
    )
    assert actual_pairs == set(map(frozenset, expected_pairs))


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(-100, 100), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (7000, 7000),
    ]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(150)
    ] * 2
    with ScratchSpace(spark) as scratch:
        edges_df = create_local_df(
            spark, (dict(zip("ab", edge)) for edge in edges), "a long, b long"
        )
        components_df = connected_components(edges_df, scratch)
        roots = reference_connected_components(
            {node for edge in edges for node in edge}, edges
        )
        assert sort_rows(components_df.collect()) == sort_rows(
            pair for pair in roots.items() if pair[0] != pair[1]
        )


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    docs_df = make_documents_df(
        spark,
        [
            *EDGE_CASE_DOCUMENTS,
            (None, generate_text(11, 70)),
            (20, generate_text(90, 80).upper().replace("Ü", "ü")),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.schema.simpleString() == docs_df.schema.simpleString()
    expected_dropped = {
        (2, ""),
        EDGE_CASE_DOCUMENTS[2],
        (None, None),
        (10, generate_text(9, 120)),
    }
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == sort_rows(
        set(EDGE_CASE_DOCUMENTS) - expected_dropped
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        near_duplicate_groups(docs_df).collect()
        == drop_near_duplicates(docs_df).collect()
        == []
    )


def test_query_matches_brute_force(spark, data_root):
    _, rows = run_sql(
        "SELECT doc_id, text FROM documents", data_root / "sf0.01", "documents"
    )
    expected = (
        (doc_id, f"{fingerprint:016x}", *rest)
        for doc_id, fingerprint, *rest in reference_duplicate_groups(rows)
    )
    assert sort_rows(
        queries.simhash_components(spark, str(data_root / "sf0.01")).collect()
    ) == sort_rows(expected)
