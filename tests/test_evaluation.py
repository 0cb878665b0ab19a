"""Tests for evaluation metrics and threshold selection on small worked examples."""

from __future__ import annotations

import numpy as np
import pytest

from duecast.config import LABEL_COL
from duecast.evaluation import metrics
from duecast.evaluation.approximate import approximate_ranking_metrics
from duecast.evaluation.calibration import calibrate
from duecast.evaluation.champion import ChampionConfig
from duecast.evaluation.impact import compute_business_impact
from duecast.evaluation.significance import paired_auc_tests
from duecast.evaluation.thresholds import STRATEGIES, get_thresholds_by_strategy
from duecast.operators.frames import create_local_df

SCORED_SCHEMA = f"model_name string, score double, {LABEL_COL} int"
EXAMPLE_SCORE_LABEL_PAIRS = [
    (0.9, 1),
    (0.8, 0),
    (0.8, 1),
    (0.6, 1),
    (0.4, 0),
    (0.3, 0),
    (0.3, 1),
    (0.1, 0),
]


def make_score_counts_df(spark, pairs):
    return metrics.counts_by_score(
        create_local_df(spark, [("m", *pair) for pair in pairs], SCORED_SCHEMA),
        ["model_name"],
    )


def test_ranking_metrics_count_ties_as_half_and_do_not_interpolate(spark):
    (row,) = metrics.ranking_metrics(
        make_score_counts_df(spark, EXAMPLE_SCORE_LABEL_PAIRS), ["model_name"]
    ).collect()
    assert (row.auc, row.gini, row.average_precision, row.ks) == pytest.approx(
        (0.75, 0.5, 0.747024, 0.5), abs=1e-6
    )


def test_selects_lowest_threshold_on_tie(spark):
    thresholds = get_thresholds_by_strategy(
        make_score_counts_df(spark, EXAMPLE_SCORE_LABEL_PAIRS), STRATEGIES
    )
    assert thresholds == {"best_f1": 0.41, "best_f1_tuning": 0.41, "max_recall": 0.10}


def test_threshold_falls_back_to_default_without_true_positives(spark):
    assert set(
        get_thresholds_by_strategy(
            make_score_counts_df(spark, [(0.05, 1), (0.7, 0)]), STRATEGIES
        ).values()
    ) == {0.5}


def test_champion_selection_breaks_rounded_auc_ties_by_candidate_order(spark):
    aucs = [
        ("logreg", 0.9),
        ("boost_leaf", 0.70004),
        ("soft_vote", 0.70001),
        ("forest", None),
    ]
    leaderboard_df = create_local_df(spark, aucs, "model_name string, auc double")
    assert ChampionConfig().winner(leaderboard_df) == "soft_vote"
    assert ChampionConfig(auc_places=None).winner(leaderboard_df) == "boost_leaf"


def test_false_positive_costs_can_make_net_saving_negative(spark):
    counts_df = create_local_df(
        spark,
        [(0.9, 29, 253), (0.1, 211, 5350)],
        "score double, late bigint, on_time bigint",
    )
    (row,) = compute_business_impact(counts_df, []).collect()
    assert (row.gross_saving, row.net_saving, row.annual_saving) == pytest.approx(
        (913.5, -1342.5, -35442)
    )


def test_approximate_metrics_stay_within_error_bounds_for_tied_and_clustered_scores(
    spark,
):
    stack_args = "'spread', signal, 'tied', round(signal, 1), 'crowded', 0.5 + signal * 1e-12, 'constant', 0.5D"
    signal_expr = f"0.7 * rand(1) + 0.3 * rand(2) * {LABEL_COL}"
    orders_df = spark.range(30_000).selectExpr(
        f"int(id % 8 = 0) AS {LABEL_COL}", f"{signal_expr} AS signal"
    )
    scored_df = orders_df.checkpoint().selectExpr(
        LABEL_COL, f"stack(4, {stack_args}) AS (model_name, score)"
    )
    exact_rows = metrics.ranking_metrics(
        metrics.counts_by_score(scored_df, ["model_name"]), ["model_name"]
    ).collect()
    approx_rows = approximate_ranking_metrics(scored_df, ["model_name"]).collect()
    for approx_row, exact_row in zip(
        sorted(approx_rows), sorted(exact_rows), strict=True
    ):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row.auc == pytest.approx(exact_row.auc, abs=0.0012)
        assert approx_row.ks == pytest.approx(exact_row.ks, abs=0.0023)


def test_calibration_paginates_over_models(spark):
    rows = [
        (name, *pair, "val")
        for name in "abc"
        for pair in ((0.2, 0), (0.4, 1), (0.6, int(name > "a")))
    ]
    rows += [(name, 0.3, 0, "live") for name in "abcd"]
    calibrated_df = calibrate(
        create_local_df(spark, rows, f"{SCORED_SCHEMA}, split string").coalesce(1),
        page_size=2,
    )
    live_scores = dict(
        calibrated_df.where("split = 'live'")
        .select("model_name", "calibrated_score")
        .collect()
    )
    assert calibrated_df.count() == len(rows) and live_scores == pytest.approx(
        {"a": 0.25, "b": 0.5, "c": 0.5, "d": None}
    )


def test_paired_auc_tests_match_brute_force_pairwise_comparison(spark):
    rng = np.random.default_rng(3)
    is_late = rng.random(200) < 0.3
    scores_by_model = {
        "fair": (is_late / 3 + rng.random(200)).round(1),
        "flat": np.full(200, 0.5),
        "perfect": is_late / 3,
    }
    rows = [
        (name, scores[n], int(is_late[n]), n, "val")
        for name, scores in scores_by_model.items()
        for n in range(200)
    ]
    rows += [
        (name, 0.1 * n, n % 2, 200 + n, "live" if n else "train")
        for name in ("flat", "fair")
        for n in range(4)
    ]
    scored_df = create_local_df(
        spark, rows, f"{SCORED_SCHEMA}, order_id bigint, split string"
    ).coalesce(2)
    results = {row[:3]: row[3:] for row in paired_auc_tests(scored_df).collect()}

    concordance = (
        np.sign(
            scores_by_model["fair"][is_late, None] - scores_by_model["fair"][~is_late]
        )
        + 1
    ) / 2
    std_error = np.sqrt(
        concordance.mean(axis=1).var(ddof=1) / is_late.sum()
        + concordance.mean(axis=0).var(ddof=1) / (~is_late).sum()
    )
    assert results["val", "fair", "flat"][2:] == pytest.approx(
        (concordance.mean(), 0.5, std_error, "fair")
    )
    assert results["val", "flat", "perfect"][2:] == (0.5, 1.0, 0.0, "perfect")
    assert results["live", "fair", "flat"] == (2, 1, 0.5, 0.5, None, None)
    assert results["train", "fair", "flat"] == (0, 1, None, None, None, None)
