from __future__ import annotations

import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventweir.llm import queries, sharding
from eventweir.llm.sharding import file_bounds, hilbert_index, write_shards
from eventweir.session import create_local_df
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df, run_sql, sort_rows


def assert_contiguous_curve_ranges(rows):
    sorted_rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    shard_sizes = Counter(row.shard for row in sorted_rows)
    assert [row.slot for row in sorted_rows] == [
        slot for size in shard_sizes.values() for slot in range(size)
    ]
    assert [row.curve for row in sorted_rows] == sorted(row.curve for row in rows)
    return shard_sizes


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 1), (2, 5), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    points = np.array(list(product(range(2**bits), repeat=dimensions)))
    indexes = hilbert_index(points, bits)
    assert sorted(indexes) == list(range(len(points)))
    assert (np.abs(np.diff(points[np.argsort(indexes)], axis=0)).sum(axis=1) == 1).all()


def test_file_pruning_works_on_every_dimension_despite_skew(spark, tmp_path):
    columns = (
        "id AS doc_id",
        "pow(1.5, id % 64) AS x",
        "format_string('%02d', id div 64) AS y",
    )
    grid_df = spark.range(64 * 64).selectExpr(*columns)
    sharded_df = write_shards(grid_df, str(tmp_path / "out"), ["x", "y"], 16)
    assert set(assert_contiguous_curve_ranges(sharded_df.collect()).values()) == {256}
    bounds_df = file_bounds(sharded_df, ["x", "y"])
    assert bounds_df.count() == len(sharded_df.inputFiles())
    for condition in ("1.5 BETWEEN x.min AND x.max", "'40' BETWEEN y.min AND y.max"):
        assert bounds_df.filter(condition).select("shard").distinct().count() == 4


def test_sharding_preserves_edge_case_rows_and_is_independent_of_partitioning(
    spark, tmp_path
):
    results = []
    for num_partitions in (1, 5):
        docs_df = make_documents_df(spark, EDGE_CASE_DOCUMENTS, num_partitions)
        docs_df = docs_df.withColumns({"size": F.length("text"), "shard": F.lit("old")})
        sharded_df = write_shards(
            docs_df, str(tmp_path / str(num_partitions)), ["size", "slice"], 5
        )
        expected_df = docs_df.drop("shard")
        assert sort_rows(
            sharded_df.drop("curve", "slot", "shard", "run").collect()
        ) == sort_rows(expected_df.collect())
        assert sorted(
            assert_contiguous_curve_ranges(sharded_df.collect()).values()
        ) == [3, 3, 3, 3, 4]
        results.append(sort_rows(sharded_df.drop("run").collect()))
    assert results[0] == results[1]


def test_balances_shard_weights_and_splits_hot_cell(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sharding, "_MIN_ROWS_PER_RUN", 50)
    rng = random.Random(0)
    rows = [
        {"doc_id": n, "x": rng.choice([0, 0, n]), "bytes": rng.randint(1, 100)}
        for n in range(900)
    ]
    df = create_local_df(spark, rows, "doc_id long, x long, bytes long")
    sharded_rows = write_shards(
        df, str(tmp_path / "out"), ["x"], 7, weight=F.col("bytes")
    ).collect()
    assert (
        len(assert_contiguous_curve_ranges(sharded_rows)) == 7
        and len({row.run for row in sharded_rows if row.x == 0}) > 5
    )
    target_bytes = sum(row.bytes for row in sharded_rows) / 7
    assert all(
        abs(sum(row.bytes for row in sharded_rows if row.shard == shard) - target_bytes)
        <= 100
        for shard in range(7)
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "a"), (2, "b")]], ids=len)
def test_fewer_rows_than_shards(spark, tmp_path, rows):
    sharded_rows = write_shards(
        make_documents_df(spark, rows), str(tmp_path / "out"), ["text", "doc_id"], 8
    ).collect()
    assert list(assert_contiguous_curve_ranges(sharded_rows).values()) == [1] * len(
        rows
    )


def test_query_writes_each_document_once_to_equal_sized_shards(spark, data_root):
    _, rows = run_sql(
        "SELECT doc_id, encode(text) FROM documents", data_root / "sf0.01", "documents"
    )
    sharded_rows = queries.hilbert_shards(spark, str(data_root / "sf0.01")).collect()
    expected = (
        (doc_id, len(content) + 1, zlib.crc32(content), "rows")
        for doc_id, content in rows
    )
    assert sort_rows(row[:4] for row in sharded_rows) == sort_rows(expected)
    assert assert_contiguous_curve_ranges(sharded_rows) == dict.fromkeys(
        range(8), len(rows) // 8
    )
