"""Additive tree models in the node format of the ``model_bundles`` table.

Models are small relative to the order data, so they are shipped to the executors and evaluated on whole Arrow
batches. As a SQL expression, even sixty shallow trees generate a method too large for the JVM to compile.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from duecast.operators.tasks import to_list_array, to_matrix

# Up to this depth, a row's decision path (one bit per level) fits in one byte.
MAX_PACKED_DEPTH = 8


class Node(NamedTuple):
    """A leaf or split node. Values <= ``cut`` go left; ``cover`` is the total weight of the node's training rows."""

    tree_no: int
    node_no: int
    feature: str | None = None
    cut: float | None = None
    left_no: int | None = None
    right_no: int | None = None
    leaf_value: float | None = None
    cover: float | None = None

    @property
    def is_leaf(self) -> bool:
        """Whether all split fields are None."""
        return (self.feature, self.cut, self.left_no, self.right_no) == (None,) * 4


@dataclass(frozen=True)
class Tree:
    """A decision tree stored as arrays, with the root first and each right child directly after its left sibling.

    A leaf is its own left child and has an infinite threshold, so further traversal steps stay on that leaf.
    """

    nodes: tuple[Node, ...]
    columns: np.ndarray
    cuts: np.ndarray
    lefts: np.ndarray
    values: np.ndarray
    depth: int

    @classmethod
    def from_nodes(cls, nodes: Sequence[Node], features: Sequence[str]) -> Tree:
        """Build a tree breadth-first, raising ValueError if a node is missing, incomplete or used twice."""
        unvisited = {node.node_no: node for node in nodes}
        if len(unvisited) < len(nodes):
            raise ValueError(f"tree {nodes[0].tree_no} repeats a node number")
        queue, ordered_nodes, layout = [(0, 0)], [], []
        for position, (node_no, depth) in enumerate(queue):
            if (node := unvisited.pop(node_no, None)) is None:
                raise ValueError(
                    f"tree {nodes[0].tree_no} lacks node {node_no} or reaches it twice"
                )
            if not (
                is_number(node.leaf_value)
                if node.is_leaf
                else is_number(node.cut) and node.feature in features
            ):
                raise ValueError(f"node {node_no} of tree {node.tree_no} is incomplete")
            ordered_nodes.append(node)
            if node.is_leaf:
                layout.append((0, math.inf, position, node.leaf_value))
            else:
                layout.append((features.index(node.feature), node.cut, len(queue), 0.0))
                queue += [(node.left_no, depth + 1), (node.right_no, depth + 1)]
        return cls(
            tuple(ordered_nodes), *map(np.array, zip(*layout)), depth=queue[-1][1]
        )

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row of the feature matrix."""
        return self.values[self.walk(matrix)]

    def walk(self, matrix: np.ndarray) -> np.ndarray:
        """Traverse the tree and return the leaf index for each row of the feature matrix."""
        flat_values = matrix.ravel()
        row_offsets = np.arange(len(matrix)) * matrix.shape[1]
        node_idx = np.zeros(len(matrix), np.intp)
        for _ in range(self.depth):
            node_idx = self.lefts[node_idx] + (
                flat_values[row_offsets + self.columns[node_idx]] > self.cuts[node_idx]
            )
        return node_idx


class LeafFinder:
    """Computes leaf indices across many trees for a batch of rows.

    Trees share split conditions, so each distinct one is evaluated once and stored as one bit per row. The rows at a
    node then form a bitmask, split 64 rows at a time. Deep trees have too many nodes for this and use ``Tree.walk``.
    """

    def __init__(self, trees: Sequence[Tree]) -> None:
        self._tests: dict[tuple[int, float], int] = {}
        self._trees = [replace(tree, nodes=()) for tree in trees]
        self._layouts = [
            self._lay_out(tree) if 0 < tree.depth <= MAX_PACKED_DEPTH else None
            for tree in trees
        ]

    def positions(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, for each tree, the leaf index of every row of the feature matrix."""
        columns = np.ascontiguousarray(
            np.pad(matrix, ((0, -len(matrix) % 64), (0, 0))).T
        )
        split_masks = np.array(
            [
                np.packbits(columns[column] > threshold).view(np.uint64)
                for column, threshold in self._tests
            ]
        )
        for tree, layout in zip(self._trees, self._layouts):
            if layout is None:
                yield tree.walk(matrix)
                continue
            *levels, leaves = layout
            node_masks = ~np.zeros_like(split_masks[:1])
            path_bits = np.zeros(len(matrix), np.uint8)
            for level, split_ids in enumerate(levels):
                right_masks = node_masks & split_masks[split_ids]
                path_bits += (
                    np.unpackbits(
                        np.bitwise_or.reduce(right_masks).view(np.uint8),
                        count=len(matrix),
                    )
                    * 2**level
                )
                node_masks = np.concatenate([node_masks ^ right_masks, right_masks])
            yield leaves.take(path_bits)

    def _lay_out(self, tree: Tree) -> list[np.ndarray]:
        """Return split IDs per level, then leaf indices, padded to a perfect binary tree. Index bit ``n`` is the branch at level ``n``."""
        splits = zip(tree.columns.tolist(), tree.cuts.tolist())
        split_ids = np.array(
            [self._tests.setdefault(split, len(self._tests)) for split in splits]
        )
        node_idx, levels = np.zeros(1, np.intp), []
        for _ in range(tree.depth):
            levels.append(split_ids[node_idx])
            left_idx = tree.lefts[node_idx]
            node_idx = np.concatenate([left_idx, left_idx + (left_idx != node_idx)])
        return [*levels, node_idx]


@dataclass(frozen=True)
class TreeEnsemble:
    """An ensemble whose margin is ``intercept`` plus one leaf value per tree. Inputs must be in ``features`` order."""

    features: tuple[str, ...]
    trees: tuple[Tree, ...]
    intercept: float = 0.0

    @classmethod
    def from_nodes(
        cls, nodes: Iterable[Node], features: Sequence[str], intercept: float = 0.0
    ) -> TreeEnsemble:
        """Build an ensemble from nodes in any order, raising ValueError if they do not form valid trees."""
        nodes = list(nodes)
        if any(node.tree_no is None or node.node_no is None for node in nodes):
            raise ValueError("a node has no number")
        by_tree = groupby(
            sorted(nodes, key=lambda node: node.tree_no), key=lambda node: node.tree_no
        )
        return cls(
            tuple(features),
            tuple(
                Tree.from_nodes(list(tree_nodes), features) for _, tree_nodes in by_tree
            ),
            intercept,
        )

    @property
    def nodes(self) -> list[Node]:
        """The nodes of all trees."""
        return [node for tree in self.trees for node in tree.nodes]

    def first(self, n_trees: int) -> TreeEnsemble:
        """Return the ensemble truncated to the first ``n_trees`` boosting rounds."""
        return TreeEnsemble(self.features, self.trees[:n_trees], self.intercept)

    def margin(self, features_col: Column | str) -> Column:
        """Return the margin for each feature array."""
        return self.margins_after([len(self.trees)], features_col)[0]

    def margins_after(
        self, rounds: Sequence[int], features_col: Column | str
    ) -> Column:
        """Return the staged margins at each tree count in ``rounds`` (ascending), in one pass over the ensemble."""
        finder = LeafFinder(self.trees)
        leaf_values = [tree.values for tree in self.trees]
        intercept = self.intercept

        def staged_margins(matrix: np.ndarray) -> Iterator[np.ndarray]:
            margin = np.full(len(matrix), intercept)
            yield margin
            for tree_values, leaf_idx in zip(leaf_values, finder.positions(matrix)):
                margin = margin + tree_values.take(leaf_idx)
                yield margin

        @arrow_udf("array<double>")
        def compute_margins(batch: pa.Array) -> pa.Array:
            stages = enumerate(staged_margins(to_matrix(batch)))
            return to_list_array(
                np.column_stack(
                    [margin for n_trees, margin in stages if n_trees in rounds]
                )
            )

        return compute_margins(features_col)

    def summed(
        self, node_values: Sequence[np.ndarray], features_col: Column | str
    ) -> Column:
        """Sum ``node_values`` (one array per tree, one row per node) over the leaves each feature array reaches.

        As in MLlib, NaN goes right at every split.
        """
        finder = LeafFinder(self.trees)

        @arrow_udf("array<double>")
        def sum_leaf_values(batch: pa.Array) -> pa.Array:
            matrix = to_matrix(batch)
            positions = finder.positions(np.where(np.isnan(matrix), np.inf, matrix))
            return to_list_array(
                sum(
                    values.take(leaf_idx, axis=0)
                    for values, leaf_idx in zip(node_values, positions)
                )
            )

        return sum_leaf_values(features_col)


def is_number(value: float | None) -> bool:
    """Return whether the value is neither None nor NaN."""
    return value is not None and not math.isnan(value)
