"""Tests comparing vectorised tree ensemble scoring with per-row, per-tree scoring."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame

from duecast.models.fitted import MIN_BATCHED_TREES, MllibModel
from duecast.models.learners import GradientBoostingLearner, RandomForestLearner
from duecast.models.trees import LeafFinder, Node, Tree, TreeEnsemble
from duecast.operators.frames import create_local_df

FEATURES = ("a", "b", "c")


def make_random_tree(tree_no: int, depth: int) -> list[Node]:
    """Build a random unbalanced tree of exactly `depth`, with split thresholds that occur in the test rows."""
    rng = np.random.default_rng(tree_no)
    nodes = []
    queue = [(0, True)]
    for node_no, (level, on_rightmost_path) in enumerate(queue):
        if level < depth and (on_rightmost_path or rng.random() < 0.7):
            feature = FEATURES[rng.integers(3)]
            threshold = float(rng.integers(-3, 4))
            nodes.append(
                Node(tree_no, node_no, feature, threshold, len(queue), len(queue) + 1)
            )
            queue += [(level + 1, False), (level + 1, on_rightmost_path)]
        else:
            nodes.append(Node(tree_no, node_no, leaf_value=rng.normal()))
    return nodes


def make_random_model(depths: range) -> TreeEnsemble:
    return TreeEnsemble.from_nodes(
        (node for depth in depths for node in make_random_tree(depth, depth)), FEATURES
    )


def make_random_rows(n_rows: int) -> np.ndarray:
    return np.random.default_rng(5).choice(
        [*range(-4, 5), np.inf, -np.inf, np.nan], (n_rows, len(FEATURES))
    )


def score_with_model_and_mllib(
    model: MllibModel, orders_df: DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Return the model's scores and MLlib's native scores for the orders plus one row of all-NaN features."""
    all_nan_df = orders_df.limit(1).selectExpr(
        "transform(features, value -> double('NaN')) AS features"
    )
    scored_df = model.score(orders_df.select("features").union(all_nan_df))
    assert (
        "ArrowEvalPython" in scored_df._jdf.queryExecution().executedPlan().toString()
    )
    comparison_df = model.inner.transform(
        scored_df.withColumn("_vector", array_to_vector("features"))
    )
    return tuple(
        np.array(
            comparison_df.select("score", vector_to_array("_classes")[1]).collect()
        ).T
    )


@pytest.mark.parametrize("n_rows", [0, 1, 64, 333])
def test_leaf_finder_matches_tree_traversal(n_rows):
    trees = make_random_model(range(12)).trees
    rows = make_random_rows(n_rows)
    for tree, leaf_positions in zip(
        trees, LeafFinder(trees).positions(rows), strict=True
    ):
        np.testing.assert_array_equal(leaf_positions, tree.walk(rows))


def test_batched_forest_scores_match_mllib_exactly(toy, toy_train):
    np.testing.assert_array_equal(
        *score_with_model_and_mllib(
            RandomForestLearner(n_trees=MIN_BATCHED_TREES).fit(toy_train), toy.rows
        )
    )


def test_batched_boosting_scores_match_mllib(toy, toy_train):
    model = GradientBoostingLearner(
        n_trees=MIN_BATCHED_TREES, max_leaves=2, row_share=0.7
    ).fit(toy_train)
    np.testing.assert_allclose(
        *score_with_model_and_mllib(model, toy.rows), rtol=0, atol=1e-14
    )


def test_staged_margins_do_not_require_tree_traversal(spark, monkeypatch):
    model = make_random_model(range(1, 9))
    rows = make_random_rows(100)
    expected = np.cumsum([tree.predict(rows) for tree in model.trees], axis=0).T[
        :, [2, 7]
    ]
    monkeypatch.setattr(Tree, "walk", None)
    orders_df = create_local_df(
        spark, enumerate(rows.tolist()), "id int, features array<double>"
    )
    margin_rows = sorted(
        orders_df.select("id", model.margins_after([3, 8], "features")).collect()
    )
    np.testing.assert_array_equal([margins for _, margins in margin_rows], expected)
