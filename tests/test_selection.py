"""Tests for feature statistics and the five feature selection steps."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from duecast.config import LABEL_COL
from duecast.models import data
from duecast.models.learners import RandomForestLearner
from duecast.selection.bins import FeatureBins
from duecast.selection.correlation import Correlations
from duecast.selection.rules import SelectionRules
from duecast.selection.statistical import run_statistical_selection

FAST_SELECTION_RULES = SelectionRules(
    ranking_forest=RandomForestLearner(n_trees=30, max_depth=6),
    scoring_forest=RandomForestLearner(n_trees=15, max_depth=4),
)


@pytest.fixture(scope="module")
def selection(groundwork):
    return run_statistical_selection(groundwork.master.rows)


def test_psi_includes_empty_bins(spark):
    baseline_df, drifted_df = (
        spark.range(start, start + 100).selectExpr("id AS x", f"0 AS {LABEL_COL}")
        for start in (1, 21)
    )
    assert FeatureBins.fit(baseline_df, ["x"]).stability(drifted_df).collect()[
        0
    ].psi == pytest.approx(1.599892, abs=1e-6)


def test_rare_flag_has_nonzero_iv_only_with_flag_bins(spark):
    baseline_df = spark.range(100).selectExpr(
        "int(id < 5) AS flag", f"int(id < 4 OR id > 95) AS {LABEL_COL}"
    )
    bins = FeatureBins.fit(baseline_df, ["flag"])
    assert bins.information_values().collect()[0].iv == 0
    expected = sum(
        (late_share - on_time_share) * np.log(late_share / on_time_share)
        for late_share, on_time_share in [(0.5, 1 / 92), (0.5, 91 / 92)]
    )
    assert bins.with_flags(["flag"]).information_values().collect()[
        0
    ].iv == pytest.approx(expected)


def test_psi_detects_drift_in_flag_with_constant_baseline(spark):
    baseline_df, drifted_df = (
        spark.range(100).selectExpr(
            f"int(id < {n}) AS flag", f"int(id % 2) AS {LABEL_COL}"
        )
        for n in (0, 50)
    )
    bins = FeatureBins(baseline_df, {}).with_flags(["flag"])
    expected = (1 - 0.5) * np.log(1 / 0.5) + (0.0001 - 0.5) * np.log(0.0001 / 0.5)
    assert (
        bins.stability(drifted_df).first().psi
        == pytest.approx(expected)
        == pytest.approx(4.604, abs=0.001)
    )
    assert bins.information_values().first().iv == 0


def test_redundant_feature_still_eliminates_weaker_correlated_features():
    corr_matrix = np.array(
        [[1, 0.3, 0.1, 0.2], [0.3, 1, 0, 0.95], [0.1, 0, 1, 0.95], [0.2, 0.95, 0.95, 1]]
    )
    features = ("strong", "weak", "middling")
    assert Correlations((LABEL_COL, *features), corr_matrix).redundant(
        features, 0.9
    ) == {"weak", "middling"}


def test_label_correlation_tie_marks_earlier_feature_redundant():
    corr_matrix = np.array([[1, 0.2 + 1e-13, 0.2], [0.2 + 1e-13, 1, 1], [0.2, 1, 1]])
    assert Correlations((LABEL_COL, "first", "second"), corr_matrix).redundant(
        ["first", "second"], 0.9
    ) == {"first"}
