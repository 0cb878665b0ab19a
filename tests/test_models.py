"""Tests for learners, early stopping, validation and persistence.

Boosted models use few trees because each tree takes several Spark jobs.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest

from duecast.config import LABEL_COL
from duecast.models import queries
from duecast.models.bundle import Bundle
from duecast.models.data import TrainingSet
from duecast.models.fitted import Lineup, TreeModel
from duecast.models.learners import (
    SPARSE_LOGISTIC,
    STANDARD_LEARNERS,
    GradientBoostingLearner,
    RandomForestLearner,
    LogisticLearner,
)
from duecast.models.measuring import compute_aucs
from duecast.operators.concurrency import map_concurrently
from tests import brute_force
from tests.comparing import assert_same_table

SMALL_BOOSTING = GradientBoostingLearner(
    n_trees=4, max_leaves=8, min_leaf_rows=5, row_share=0.7, feature_share=0.7
)


@pytest.fixture(scope="module")
def lineup(spark, toy_train) -> Lineup:
    learners = {
        "linear": LogisticLearner(),
        "forest": RandomForestLearner(n_trees=5, max_depth=3),
        "boosted": SMALL_BOOSTING,
    }
    models = map_concurrently(
        spark, lambda learner: learner.fit(toy_train), learners.values()
    )
    return Lineup(
        dict(zip(learners, models)), {"vote": {"linear": 1.0, "boosted": 3.0}}
    )


def build_reference_logistic_objective(
    learner: LogisticLearner, vectors: np.ndarray, labels: np.ndarray
):
    """Return the regularised logistic objective and its minimiser, found by accelerated proximal gradient descent.

    Coefficient vectors have the intercept as their last element.
    """
    design_matrix = np.column_stack([vectors, np.ones(len(labels))])
    weights = learner.c * len(labels) / (2 * np.bincount(labels)[labels])
    is_penalised = np.append(np.ones(vectors.shape[1]), 0)
    is_l1 = learner.penalty == "l1"

    def objective(beta: np.ndarray) -> float:
        loss = weights @ (
            np.logaddexp(0, design_matrix @ beta) - labels * (design_matrix @ beta)
        )
        return loss + is_penalised @ (np.abs(beta) if is_l1 else beta**2 / 2)

    step_size = 1 / (
        np.linalg.norm(design_matrix.T * weights @ design_matrix, 2) / 4 + 1
    )
    beta = lookahead = np.zeros(design_matrix.shape[1])
    for iteration in range(6000):
        gradient = design_matrix.T @ (
            weights * (1 / (1 + np.exp(-design_matrix @ lookahead)) - labels)
        )
        next_beta = lookahead - step_size * gradient
        shrinkage = step_size * is_penalised
        next_beta = (
            np.sign(next_beta) * np.maximum(np.abs(next_beta) - shrinkage, 0)
            if is_l1
            else next_beta / (1 + shrinkage)
        )
        beta, lookahead = next_beta, next_beta + iteration / (iteration + 3) * (
            next_beta - beta
        )
    return objective, beta


@pytest.mark.parametrize(
    "learner", [STANDARD_LEARNERS["logreg"], SPARSE_LOGISTIC], ids=["l2", "l1"]
)
def test_logistic_regression_converges_to_reference_optimum(groundwork, learner):
    train = groundwork.data.whole_train()
    objective, minimiser = build_reference_logistic_objective(
        learner, *brute_force.matrix(train.rows, "row_id")
    )
    mllib_model = learner.fit(train).inner
    assert objective(
        np.append(mllib_model.coefficients.toArray(), mllib_model.intercept)
    ) < 1.0002 * objective(minimiser)


def test_standard_learners_exceed_minimum_validation_auc(spark, groundwork):
    train = groundwork.data.balanced_train()
    val_df = groundwork.data.split("val")
    learners = [
        (
            learner
            if isinstance(learner, LogisticLearner)
            else replace(learner, n_trees=12)
        )
        for learner in STANDARD_LEARNERS.values()
    ]
    for model in map_concurrently(spark, lambda learner: learner.fit(train), learners):
        labels, scores = zip(*model.score(val_df).select(LABEL_COL, "score").collect())
        assert 0 <= min(scores) and max(scores) <= 1
        assert brute_force.auc(labels, scores) > 0.65


def test_fit_is_independent_of_partitioning(toy, toy_train, lineup):
    refitted_model = SMALL_BOOSTING.fit(
        replace(toy_train, rows=toy_train.rows.repartition(7))
    )
    assert_same_table(
        refitted_model.score(toy.rows), lineup.models["boosted"].score(toy.rows)
    )


@pytest.mark.parametrize(
    "learner",
    [
        LogisticLearner(c=0),
        LogisticLearner(penalty="l3"),
        GradientBoostingLearner(learning_rate=0),
        GradientBoostingLearner(max_leaves=1),
        GradientBoostingLearner(n_trees=0),
    ],
)
def test_fit_rejects_invalid_hyperparameters(toy_train, learner):
    with pytest.raises(ValueError):
        learner.fit(toy_train)


def test_training_without_late_orders_gives_zero_scores(toy, toy_train):
    on_time_train = TrainingSet.store(
        toy_train.rows.where(f"{LABEL_COL} = 0"), toy_train.features
    )
    assert {
        row.score
        for row in RandomForestLearner(n_trees=2)
        .fit(on_time_train)
        .score(toy.rows)
        .collect()
    } == {0}


def test_importances_rank_signal_above_noise_and_are_zero_for_constant_feature(lineup):
    for model in lineup.models.values():
        importances = model.importances()
        max_noise_importance = max(
            importances["freight_ratio"], importances["bin_hora"]
        )
        assert (
            min(importances["total_price"], importances["risk_score"])
            > max_noise_importance
            >= importances["payment_methods"]
            == 0
        )


def test_compute_aucs_matches_brute_force(toy, lineup):
    scored_dfs = {
        name: model.score(toy.split("val")) for name, model in lineup.models.items()
    }
    expected = {
        name: brute_force.compute_table_auc(df) for name, df in scored_dfs.items()
    }
    single_class_df = scored_dfs["linear"].where(f"{LABEL_COL} = 1")
    assert compute_aucs({**scored_dfs, "one class": single_class_df}) == pytest.approx(
        {**expected, "one class": None}
    )


def test_extracted_trees_match_model_scores(spark, toy, lineup):
    boosted_model = lineup.models["boosted"]
    assert_same_table(
        TreeModel(boosted_model.trees(spark)).score(toy.rows),
        boosted_model.score(toy.rows),
    )


def test_voting_ensemble_returns_weighted_average_after_reload(
    spark, toy, lineup, tmp_path
):
    lineup.save(spark, str(tmp_path))
    scores = Lineup.load(spark, str(tmp_path)).score(toy.rows).toArrow()
    assert_same_table(scores, lineup.score(toy.rows))
    pivoted_pdf = scores.to_pandas().pivot(
        index="order_id", columns="model_name", values="score"
    )
    np.testing.assert_allclose(
        pivoted_pdf.vote, (pivoted_pdf.linear + 3 * pivoted_pdf.boosted) / 4, atol=1e-9
    )


def test_fit_does_not_leak_cached_rdds(spark, toy_train):
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    initial_rdd_ids = set(get_cached_rdds())
    replace(SMALL_BOOSTING, n_trees=12, max_leaves=2).fit(toy_train)
    assert set(get_cached_rdds()) <= initial_rdd_ids


def test_published_bundle_reproduces_scores_and_requires_all_files(
    spark, odd, tmp_path
):
    rows = queries.model_reload_check(spark, odd.folder, str(tmp_path)).collect()
    split_sizes = {
        row["split"]: row["n_orders"]
        for row in odd["split_summary"].to_pylist()
        if row["split"] != "train"
    }
    assert {row.split: row.n_orders for row in rows} == split_sizes
    assert all(
        row.max_difference <= 1e-9 and row.stored_auc == row.reloaded_auc
        for row in rows
    )
    with pytest.raises(RuntimeError, match="was published"):
        Bundle.load(spark, f"{tmp_path}/bundle").verify(
            {"val": rows[0].stored_auc - 0.01}
        )

    next(tmp_path.glob("bundle/*/preparation/transforms.json")).unlink()
    with pytest.raises(FileNotFoundError, match="transforms.json"):
        Bundle.load(spark, f"{tmp_path}/bundle")


@pytest.mark.parametrize(
    "learner",
    [
        RandomForestLearner(n_trees=20),
        GradientBoostingLearner(n_trees=3, row_share=0.5),
    ],
)
def test_fit_is_independent_of_default_parallelism(spark, toy, toy_train, learner):
    spark_conf = spark.sparkContext._jsc.sc().conf()
    score_tables = []
    try:
        for n_cores in (1, 4):
            spark_conf.set("spark.default.parallelism", str(n_cores))
            assert spark.sparkContext.defaultParallelism == n_cores
            score_tables.append(
                learner.fit(replace(toy_train)).score(toy.rows).toArrow()
            )
    finally:
        spark_conf.remove("spark.default.parallelism")
    assert_same_table(*score_tables)
