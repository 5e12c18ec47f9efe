"""Approximate nearest neighbour search by cosine similarity, using a random-projection forest and exact reranking.

The forest is fitted on a bounded sample, and every row is indexed by its leaf in each tree. Each query selects leaves
to probe using one priority queue across all trees. Query blocks are then cogrouped with index blocks, and the rows in
the probed leaves are scored exactly. Rows are hash-partitioned into blocks, so a leaf with many duplicate vectors
does not cause task skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventweir.llm.batches import (
    to_list_array,
    chunked_udf,
    iter_chunks,
    lengths,
    map_batches,
)
from eventweir.llm.forest import Forest
from eventweir.operators.skew import repartition_small_scan
from eventweir.sources.files import WriteResult, materialize_with_count

_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_MATMUL_BATCH_ROWS = 512


@dataclass(frozen=True)
class ForestSettings:
    """Settings for building and searching a forest index.

    The forest is fitted on at most `sample_rows` distinct vectors, with at least `leaf_rows` per leaf. Each search
    calibrates its probe count so that `recall_trials` of its queries reach `recall` against a brute-force scan of the
    whole index. The probe count therefore adapts to both index density and query difficulty. Each task holds about
    `block_values` values from the index and as many from the queries; this setting does not affect results.
    """

    trees: int = 64
    leaf_rows: int = 8
    sample_rows: int = 8192
    recall: float = 0.98
    recall_trials: int = 100
    seed: int = 0
    block_values: int = 2**22


@dataclass(frozen=True)
class ForestIndex:
    """Approximate nearest neighbour index. Inputs need `vec_id` and `embedding`; other columns are ignored.

    Rows are skipped if the id is null, or the vector is null, empty, all zeros or has a null or non-finite component.
    Shorter vectors are zero-padded.
    """

    settings: ForestSettings
    forest: Forest
    entries: WriteResult

    @classmethod
    def build(
        cls, vectors_df: DataFrame, settings: ForestSettings = ForestSettings()
    ) -> ForestIndex:
        valid_df = _filter_valid_vectors(vectors_df)
        sample_table = (
            valid_df.select("vector")
            .distinct()
            .orderBy(F.xxhash64("vector"))
            .limit(settings.sample_rows)
            .toArrow()
        )
        sample = _l2_normalize(
            _to_scaled_matrix(sample_table["vector"].combine_chunks())
        )
        forest = Forest.fit(sample, settings.trees, settings.leaf_rows, settings.seed)

        def assign_leaves(batch: pa.Array) -> pa.Array:
            return to_list_array(
                forest.leaves(_to_forest_input(forest, batch)).ravel(),
                np.full(len(batch), settings.trees),
            )

        entries_df = valid_df.withColumn(
            "leaves", chunked_udf(assign_leaves, "array<int>")("vector")
        )
        return cls(settings, forest, materialize_with_count(entries_df))

    def search(self, queries_df: DataFrame, k: int) -> DataFrame:
        """Return `query_id`, one-based `rank`, `vec_id` and `score` for each query's top `k`, excluding its own id.

        The score is the double-precision cosine similarity of the original vectors, with ties broken by smaller id.
        Duplicate id pairs are deduplicated, keeping the highest score. An empty index or query set returns no rows.
        """
        settings, forest = self.settings, self.forest
        num_probes = self.leaves_to_visit(queries_df, k)

        def select_leaves(batch: pa.Array) -> pa.Array:
            leaf_ids = [
                list(islice(forest.nearest_leaves(query), num_probes))
                for query in _to_forest_input(forest, batch)
            ]
            return pa.array(leaf_ids, pa.list_(pa.int32()))

        probes = repartition_small_scan(_filter_valid_vectors(queries_df)).withColumn(
            "leaves", chunked_udf(select_leaves, "array<int>")("vector")
        )
        probes = materialize_with_count(probes)
        dim = forest.directions.shape[2]
        num_query_blocks = max(
            math.ceil(probes.count * (dim + num_probes) / settings.block_values), 1
        )
        num_row_blocks = max(
            math.ceil(
                self.entries.count * (dim + settings.trees) / settings.block_values
            ),
            math.ceil(
                queries_df.sparkSession.sparkContext.defaultParallelism
                / num_query_blocks
            ),
        )
        block_cols = "query_block", "row_block"
        probes_df = probes.rows.withColumns(
            dict(
                zip(
                    block_cols,
                    (
                        _hash_block_id(num_query_blocks),
                        _explode_block_ids(num_row_blocks),
                    ),
                )
            )
        )
        index_df = self.entries.rows.withColumns(
            dict(
                zip(
                    block_cols,
                    (
                        _explode_block_ids(num_query_blocks),
                        _hash_block_id(num_row_blocks),
                    ),
                )
            )
        )
        candidates_df = (
            probes_df.groupBy(*block_cols)
            .cogroup(index_df.groupBy(*block_cols))
            .applyInArrow(
                lambda queries, rows: _rerank(queries, rows, forest.splits.size, k),
                "query_id long, vec_id long, score double",
            )
        )
        deduplicated_df = candidates_df.groupBy("query_id", "vec_id").agg(
            F.max("score").alias("score")
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return deduplicated_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(F.col("rank") <= k)

    def leaves_to_visit(self, queries_df: DataFrame, k: int) -> int:
        """Return the probe count at which sampled queries reach the target recall. Requires one full index scan."""
        distinct_df = (
            _filter_valid_vectors(queries_df)
            .groupBy("vector")
            .agg(F.min("vec_id").alias("vec_id"))
        )
        trials = (
            distinct_df.orderBy(F.xxhash64("vector"))
            .limit(self.settings.recall_trials)
            .toArrow()
        )
        schema = "trial long, vec_id long, score double, leaves array<int>"
        scored_df = map_batches(
            self.entries.rows, lambda batches: _brute_force(batches, trials, k), schema
        )
        rank = F.row_number().over(
            Window.partitionBy("trial").orderBy(F.desc("score"), "vec_id")
        )
        top_k_df = scored_df.withColumn("rank", rank).filter(F.col("rank") <= k)
        neighbours = top_k_df.groupBy("trial").agg(F.collect_list("leaves")).collect()
        trial_vectors = _to_forest_input(self.forest, trials["vector"].combine_chunks())
        return self.forest.leaves_for_recall(
            ((trial_vectors[trial], leaves) for trial, leaves in neighbours),
            self.settings.recall,
        )


def _brute_force(
    batches: Iterator[pa.RecordBatch], trials: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each trial query's exact `k` nearest neighbours per index chunk, excluding its own id."""
    trial_vectors = trials["vector"].combine_chunks()
    for rows in (chunk for batch in batches for chunk in iter_chunks(batch, "vector")):
        dim = max(
            lengths(vectors).max(initial=1)
            for vectors in (trial_vectors, rows["vector"])
        )
        scores = (
            _l2_normalize(_to_scaled_matrix(trial_vectors, dim))
            @ _l2_normalize(_to_scaled_matrix(rows["vector"], dim)).T
        )
        scores[trials["vec_id"].to_numpy()[:, None] == rows["vec_id"].to_numpy()] = (
            -np.inf
        )
        count = min(k, len(rows))
        top_indices = np.argpartition(-scores, count - 1, axis=1)[:, :count].ravel()
        trial_indices = np.repeat(np.arange(len(trials)), count)
        top_scores = scores[trial_indices, top_indices]
        top_rows = rows.take(top_indices)
        columns = {
            "trial": trial_indices,
            "vec_id": top_rows["vec_id"],
            "score": top_scores,
            "leaves": top_rows["leaves"],
        }
        yield pa.record_batch(columns).filter(np.isfinite(top_scores))


def _rerank(queries: pa.Table, rows: pa.Table, leaf_count: int, k: int) -> pa.Table:
    """Score the rows of one index block in each query's probed leaves, and return the top `k` ids per query."""
    if not len(queries) or not len(rows):
        return _NEIGHBOUR_SCHEMA.empty_table()
    dim = max(
        lengths(table["vector"].combine_chunks()).max() for table in (queries, rows)
    )
    query_vectors, vectors = (
        _to_scaled_matrix(table["vector"].combine_chunks(), dim)
        for table in (queries, rows)
    )
    ids = rows["vec_id"].to_numpy()
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    row_leaves = rows["leaves"].combine_chunks().flatten().to_numpy()
    row_indices = (np.argsort(row_leaves) // (len(row_leaves) // len(rows))).astype(
        np.int32
    )
    rows_by_leaf = to_list_array(
        row_indices, np.bincount(row_leaves, minlength=leaf_count)
    )

    results = []
    for query_id, query, leaves in zip(
        queries["vec_id"].to_pylist(), query_vectors, queries["leaves"]
    ):
        is_probed = np.zeros(len(rows), bool)
        is_probed[rows_by_leaf.take(leaves.values).flatten().to_numpy()] = True
        candidates = np.flatnonzero(is_probed & (ids != query_id))
        # Row-wise sums give identical vectors bit-identical scores, which a matrix product does not guarantee.
        batches = np.array_split(candidates, len(candidates) // _MATMUL_BATCH_ROWS + 1)
        dot_products = np.concatenate(
            [(vectors[batch] * query).sum(axis=1) for batch in batches]
        )
        scores = dot_products / (norms[candidates] * np.sqrt((query * query).sum()))
        top_k: dict[int, float] = {}
        for index in np.lexsort((ids[candidates], -scores)):
            top_k.setdefault(ids[candidates[index]], scores[index])
            if len(top_k) == k:
                break
        results += [
            {"query_id": query_id, "vec_id": vec_id, "score": score}
            for vec_id, score in top_k.items()
        ]
    return pa.Table.from_pylist(results, _NEIGHBOUR_SCHEMA)


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    df = vectors_df.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector")
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    return df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )


def _hash_block_id(num_blocks: int) -> Column:
    return F.pmod(F.hash("vec_id", "vector"), num_blocks)


def _explode_block_ids(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))


def _to_scaled_matrix(vectors: pa.Array, min_dim: int = 1) -> np.ndarray:
    """Convert vectors to a zero-padded matrix of doubles.

    Each row is scaled by a power of two, which keeps cosines exact and avoids overflow and underflow when squaring.
    """
    sizes = lengths(vectors)
    matrix = np.zeros((len(sizes), sizes.max(initial=min_dim)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _to_forest_input(forest: Forest, vectors: pa.Array) -> np.ndarray:
    dim = forest.directions.shape[2]
    return _l2_normalize(_to_scaled_matrix(vectors, dim))[:, :dim]
