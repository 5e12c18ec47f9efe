from __future__ import annotations

import math
from itertools import islice

import numpy as np
import pytest

from eventweir.llm import queries, queries_sql
from eventweir.llm.forest import Forest
from eventweir.llm.neighbours import ForestIndex, ForestSettings
from eventweir.session import create_local_df
from tests.llm.corpus import run_sql


def make_vectors_df(spark, rows):
    records = (
        {"vec_id": vec_id, "embedding": vector, "leaves": "own", "vector": 1}
        for vec_id, vector in rows
    )
    return create_local_df(
        spark,
        records,
        "vec_id long, embedding array<double>, leaves string, vector int",
    )


def make_clustered_vectors(num_vectors):
    rng = np.random.default_rng(0)
    points = rng.standard_normal((40, 24))[
        rng.integers(40, size=num_vectors)
    ] + 0.3 * rng.standard_normal((num_vectors, 24))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_nearest_leaves_starts_with_query_leaves_and_visits_every_leaf():
    points = make_clustered_vectors(256)
    forest = Forest.fit(points, trees=5, leaf_rows=8, seed=0)
    assert set(np.bincount(forest.leaves(points).ravel())) == {8}
    visited = list(forest.nearest_leaves(points[3]))
    assert visited[:5] == forest.leaves(points[3:4])[0].tolist() and sorted(
        visited
    ) == list(range(5 * 32))


def test_clustered_data_needs_few_candidates():
    points = make_clustered_vectors(8000)
    forest = Forest.fit(points, trees=32, leaf_rows=8, seed=0)
    calibration_samples = [
        (query, forest.leaves(points[np.argsort(-points @ query)[1:6]]))
        for query in points[:50]
    ]
    probed_leaves = list(
        islice(
            forest.nearest_leaves(points[-1]),
            forest.leaves_for_recall(calibration_samples, 0.98),
        )
    )
    assert np.isin(forest.leaves(points), probed_leaves).any(axis=1).mean() < 0.15


def test_search_finds_unsampled_rows_and_is_independent_of_block_size(spark):
    points = make_clustered_vectors(4000)
    vectors_df = make_vectors_df(
        spark, enumerate((points * np.arange(1, 4001)[:, None]).tolist())
    )
    results, small_block_results = (
        sorted(
            ForestIndex.build(vectors_df, settings)
            .search(vectors_df.filter("vec_id % 50 = 0"), 5)
            .collect()
        )
        for settings in (
            ForestSettings(sample_rows=500),
            ForestSettings(sample_rows=500, block_values=6000),
        )
    )
    assert results == small_block_results and len(results) == 400
    assert all(
        row.score == pytest.approx(points[row.query_id] @ points[row.vec_id], abs=1e-12)
        for row in results
    )
    assert (
        np.mean(
            [
                row.vec_id in np.argsort(-points @ points[row.query_id])[1:6]
                for row in results
            ]
        )
        >= 0.95
    )


def test_out_of_distribution_queries_visit_more_leaves_and_meet_recall_target(spark):
    points = make_clustered_vectors(3000)
    query_points = np.random.default_rng(1).standard_normal((400, 24))
    vectors_df = make_vectors_df(spark, enumerate(points.tolist()))
    queries_df = make_vectors_df(spark, enumerate(query_points.tolist(), 5000))
    index = ForestIndex.build(vectors_df, ForestSettings(trees=8))
    assert index.leaves_to_visit(queries_df, 5) > 2 * index.leaves_to_visit(
        vectors_df, 5
    )
    exact_neighbours = np.argsort(-query_points @ points.T)[:, :5]
    results = index.search(queries_df, 5).collect()
    assert (
        sum(row.vec_id in exact_neighbours[row.query_id - 5000] for row in results)
        >= 0.95 * exact_neighbours.size
    )


def test_search_handles_edge_case_vectors_ties_and_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (7, [3e300, 4e300]),
        (3, [3.0, 4.0]),
        (3, [3.0, 4.0]),
        (3, [-1.0, 0.0]),
    ]
    rows += [
        (5, [2.0]),
        (9, [0.0, 0.0, 1e-300]),
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, start=10),
        (4, [6.0, 8.0]),
    ]
    vectors_df = make_vectors_df(spark, rows)
    results = sorted(
        ForestIndex.build(vectors_df)
        .search(vectors_df.filter("vec_id = 0 OR vec_id >= 10"), 9)
        .collect()
    )
    assert [row[:2] for row in results] == [(0, rank) for rank in range(1, 6)]
    assert {row.vec_id: row.score for row in results} == pytest.approx(
        {5: 1.0, 3: 0.6, 4: 0.6, 7: 0.6, 9: 0.0}
    )
    assert [row.vec_id for row in results if row.vec_id != 7] == [5, 3, 4, 9]


def test_ties_between_duplicate_vectors_are_broken_by_lowest_id(spark):
    points = make_clustered_vectors(900)
    points[::3] = points[0]
    vectors_df = make_vectors_df(spark, enumerate(points.tolist()))
    results = sorted(
        ForestIndex.build(vectors_df)
        .search(vectors_df.filter("vec_id = 6"), 5)
        .collect()
    )
    assert [row.vec_id for row in results] == [0, 3, 9, 12, 15]


def test_search_returns_no_rows_for_empty_inputs_or_self_match(spark):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(0, [1.0, 2.0])])
    for vectors_df, queries_df in (
        (empty_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert ForestIndex.build(vectors_df).search(queries_df, 5).collect() == []


def test_nearest_embeddings_meets_recall_target_with_exact_scores(spark, data_root):
    _, exact_neighbours = run_sql(
        queries_sql.EXACT_NEIGHBOURS, data_root / "sf0.1", "embeddings"
    )
    results = queries.nearest_embeddings(spark, str(data_root / "sf0.1")).collect()
    expected_scores = {
        (query_id, vec_id): score for query_id, _, vec_id, score in exact_neighbours
    }
    hits = [row for row in results if (row.query_id, row.vec_id) in expected_scores]
    errors = [
        abs(row.score - expected_scores[row.query_id, row.vec_id]) for row in hits
    ]
    assert (
        len(results) == len(exact_neighbours)
        and len(errors) >= 0.9 * len(exact_neighbours)
        and max(errors) < 1e-12
    )
