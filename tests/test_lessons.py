"""Tests for hyperparameter effects and trial budget curves, using synthetic studies that can be verified by hand."""

from __future__ import annotations

import math

import pytest

from duecast.operators.frames import create_local_df, union_by_name
from duecast.sources.schemas import SCHEMAS
from duecast.tuning.lessons import (
    compute_budget_curve,
    parse_duration_seconds,
    compute_hyperparameter_effects,
)


def trial_log(spark, rows, extra_column_ddl: str):
    schema = f"model_family string, study_id bigint, trial_number int, trial_value double, {extra_column_ddl}"
    trials_df = create_local_df(spark, [("logistic", *row) for row in rows], schema)
    return union_by_name([create_local_df(spark, [], SCHEMAS["trial_log"]), trials_df])


def test_hyperparameter_effects_control_for_study_difficulty(spark):
    hard_trials = [(1, 0, 0.5, 0.5), (1, 1, 0.625, 1.0), (1, 2, 0.75, 2.0)]
    easy_trials = [
        (2, 0, 0.875, 0.5),
        (2, 1, 0.875, 0.5),
        (2, 2, 0.875, None),
        (2, 3, 0.875, math.nan),
    ]
    failed_trials = [
        (1, 3 + i, value, 0.5) for i, value in enumerate((None, math.nan, math.inf))
    ]
    effects_df = compute_hyperparameter_effects(
        trial_log(spark, hard_trials + easy_trials + failed_trials, "params_c double"),
        {"c": [1]},
    )
    low_range, high_range = (
        row[2:] for row in effects_df.orderBy("range_no").collect()
    )
    assert low_range == pytest.approx((0, None, 1.0, 3, 2, -0.125 / 3, 5 / 12))
    assert high_range == pytest.approx((1, 1.0, None, 2, 1, 0.125 / 2, 5 / 12))


def test_importance_is_null_when_trial_values_are_constant(spark):
    trials_df = trial_log(
        spark, [(1, i, 0.7, 10.0**-i) for i in range(3)], "params_c double"
    )
    assert [
        row.importance for row in compute_hyperparameter_effects(trials_df).collect()
    ] == [None] * 3


def test_budget_curve_only_includes_studies_exceeding_budget(spark):
    values_by_study = {
        1: [0.5, 0.75, 0.625, 0.875],
        2: [None, math.nan, 0.5],
        3: [0.75, 0.25],
    }
    rows = [
        (study_id, i, value, "0 days 00:30:00")
        for study_id, values in values_by_study.items()
        for i, value in enumerate(values)
    ]
    curve_df = compute_budget_curve(
        trial_log(spark, rows, "duration string"), budgets=(4, 2, 1, 2), tolerance=0.125
    )
    assert [row[1:] for row in curve_df.orderBy("budget").collect()] == [
        (1, 3, 2, 1, 0.1875, 0.375, 6, 3.0),
        (2, 2, 1, 1, 0.125, 0.125, 3, 1.5),
    ]


def test_parse_duration_returns_seconds_or_null_if_invalid(spark):
    expected = {
        "0 days 00:00:03.250000": 3.25,
        "1 day 01:01:01": 90_061,
        "00:00:03": None,
        "": None,
        None: None,
    }
    durations_df = create_local_df(
        spark, [(text,) for text in expected], "duration string"
    )
    assert (
        dict(
            durations_df.select(
                "duration", parse_duration_seconds("duration")
            ).collect()
        )
        == expected
    )
