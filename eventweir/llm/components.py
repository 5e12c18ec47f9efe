"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step computes the minimum neighbour per node and joins it back to the edges. Adjacency lists are never
collected, the edge count never grows, and the number of steps is logarithmic in practice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.operators.skew import lookup_join
from eventweir.sources.scratch import ScratchSpace


def connected_components(edges_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    `edges_df` must have two non-null columns of the same orderable type. Edges are undirected and may be duplicated.
    The result is stored in `scratch`, where each step's output replaces the previous one.
    """
    endpoint_cols = edges_df.columns
    stars = edges_df.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    ).filter("node != root")
    stars = scratch.keep(stars).rows
    while not _has_converged(stars):
        for step in (_large_star, _small_star):
            stars, previous_stars = scratch.keep(step(stars).distinct()).rows, stars
            scratch.release(previous_stars)
    return stars


def _large_star(stars: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbour_df = stars.groupBy(F.col("node").alias("center")).agg(
        F.min("root").alias("least")
    )
    joined_df = lookup_join(
        stars.withColumnRenamed("root", "center"), min_neighbour_df, ["center"]
    )
    return joined_df.select("node", F.coalesce("least", "center").alias("root"))


def _small_star(stars: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = lookup_join(
        stars, stars.groupBy("node").agg(F.min("root").alias("least")), ["node"]
    )
    return joined_df.selectExpr("IF(root = least, node, root) AS node", "least AS root")


def _has_converged(stars: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints_df = stars.selectExpr(
        "inline(array(struct(node, true AS has_root), struct(root AS node, false AS has_root)))"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.count("*").alias("links"), F.bool_or("has_root").alias("has_root")
    )
    return degrees_df.filter("has_root AND links > 1").count() == 0
