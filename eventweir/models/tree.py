"""The registry's decision tree representation and its evaluation as a Spark expression."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventweir.errors import ModelUnavailable
from eventweir.functions.expressions import constant
from eventweir.functions.features import FEATURE_NAMES


@dataclass(frozen=True)
class Node:
    """A tree node. Inputs with `feature` <= `threshold` go to the left child. Leaves have no feature."""

    node_id: int
    n_rows: int
    n_positive: int
    feature: str | None = None
    threshold: float | None = None
    left_id: int | None = None
    right_id: int | None = None

    @property
    def probability(self) -> float:
        return self.n_positive / self.n_rows

    @property
    def child_ids(self) -> tuple[int, ...]:
        return () if self.feature is None else (self.left_id, self.right_id)


class Tree:
    """A decision tree holding the nodes reachable from the root (node 0), in breadth-first order."""

    def __init__(self, nodes: Iterable[Node]) -> None:
        unvisited = {node.node_id: node for node in nodes}
        self.levels: list[list[Node]] = []
        frontier = [0]
        while frontier:
            try:
                self.levels.append([unvisited.pop(node_id) for node_id in frontier])
            except KeyError as error:
                raise ModelUnavailable(
                    f"node {error} of the tree is missing or has two parents"
                ) from None
            frontier = [
                child_id for node in self.levels[-1] for child_id in node.child_ids
            ]
        self.nodes = [node for level in self.levels for node in level]
        if unknown := {node.feature for node in self.nodes} - {None, *FEATURE_NAMES}:
            raise ModelUnavailable(
                f"the tree tests {', '.join(sorted(unknown))}, which the feature view lacks"
            )

    @classmethod
    def from_records(cls, records: Iterable[Mapping[str, Any]]) -> Tree:
        return cls(Node(**record) for record in records)

    def to_records(self) -> list[dict[str, Any]]:
        return [asdict(node) for node in self.nodes]

    @property
    def depth(self) -> int:
        return len(self.levels) - 1

    @property
    def n_leaves(self) -> int:
        return sum(node.feature is None for node in self.nodes)

    @property
    def shape(self) -> dict[str, int]:
        return {"tree_depth": self.depth, "n_leaves": self.n_leaves}

    def cut_to(self, max_depth: int) -> Tree:
        """Prune the tree to `max_depth`. Gini trees grow greedily, so this equals refitting with that depth limit."""
        if max_depth >= self.depth:
            return self
        upper_nodes = [node for level in self.levels[:max_depth] for node in level]
        leaves = [
            Node(node.node_id, node.n_rows, node.n_positive)
            for node in self.levels[max_depth]
        ]
        return Tree(upper_nodes + leaves)

    def importances(self) -> dict[str, float]:
        """Return feature importances (normalized decrease in row-weighted Gini impurity) in descending order."""
        nodes_by_id = {node.node_id: node for node in self.nodes}
        impurity_decrease = dict.fromkeys(FEATURE_NAMES, 0.0)
        for node in self.nodes:
            if node.feature is not None:
                left = nodes_by_id[node.left_id]
                right = nodes_by_id[node.right_id]
                weight = 2 * left.n_rows * right.n_rows / node.n_rows
                impurity_decrease[node.feature] += (
                    weight * (left.probability - right.probability) ** 2
                )
        total = sum(impurity_decrease.values()) or 1.0
        normalized = {name: value / total for name, value in impurity_decrease.items()}
        return dict(sorted(normalized.items(), key=lambda item: (-item[1], item[0])))

    def leaf(self, vector: Column) -> Column:
        """Return the predicted leaf's `leaf_id` and `probability` for a complete vector of 32-bit features."""
        return predict_leaf([self], F.lit(0), vector)

    def probability(self, vector: Column) -> Column:
        """Return the predicted probability of the positive class (target 1)."""
        return self.leaf(vector)["probability"]


def predict_leaf(trees: Sequence[Tree], tree_index: Column, vector: Column) -> Column:
    """Like `Tree.leaf`, but evaluate each row against the tree selected by `tree_index`.

    Nodes are stored in an array literal that each row traverses for a fixed number of steps; leaves point to
    themselves. Unlike nested CASE WHEN clauses, the expression stays the same size regardless of tree size.
    """
    nodes = [
        (tree_id, node) for tree_id, tree in enumerate(trees) for node in tree.nodes
    ]
    positions = {
        (tree_id, node.node_id): position
        for position, (tree_id, node) in enumerate(nodes)
    }
    splits = [
        {
            "feature": FEATURE_NAMES.index(node.feature or FEATURE_NAMES[0]),
            "threshold": node.threshold,
            "next": [
                positions[tree_id, node_id]
                for node_id in node.child_ids or (node.node_id, node.node_id)
            ],
        }
        for tree_id, node in nodes
    ]
    splits_array = constant(
        splits, "array<struct<feature int, threshold double, next array<int>>>"
    )

    def descend(position: Column, _: Column) -> Column:
        split = splits_array[position]
        return split["next"][
            F.when(vector[split["feature"]] <= split["threshold"], 0).otherwise(1)
        ]

    root = constant(
        [positions[tree_id, 0] for tree_id in range(len(trees))], "array<int>"
    )[tree_index]
    leaf_position = F.aggregate(
        F.array_repeat(F.lit(0), max((tree.depth for tree in trees), default=0)),
        root,
        descend,
    )
    predictions = [
        {"leaf_id": node.node_id, "probability": node.probability} for _, node in nodes
    ]
    return constant(predictions, "array<struct<leaf_id bigint, probability double>>")[
        leaf_position
    ]
