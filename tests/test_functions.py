"""Edge case tests for the shared column expressions."""

from __future__ import annotations

import math
from datetime import datetime
from operator import le, lt

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, corr, lit

from duecast.functions import dates
from duecast.functions.draws import random_fraction
from duecast.functions.expressions import (
    band,
    clip,
    flag,
    round_half_even,
    nan_as_null,
    search_sorted,
    safe_divide,
)
from duecast.functions.sums import reproducible_sum
from duecast.operators.frames import create_local_df

STEPS = [(0.2, 1), (0.5, 2)]
EDGE_CASES = {
    "clip": (lambda x: clip(x, 0.0, 20.0), {-1.0: 0, 7.0: 7, 25.0: 20, None: None}),
    "flag": (
        lambda x: flag(nan_as_null(x) > 1),
        {2.0: 1, 1.0: 0, math.nan: 0, None: 0},
    ),
    "closed band": (
        lambda x: band(x, le, STEPS, otherwise=3),
        {0.2: 1, 0.5: 2, 0.6: 3, None: None},
    ),
    "open band": (lambda x: band(x, lt, STEPS, otherwise=3), {0.1: 1, 0.2: 2, 0.5: 3}),
    "divisor": (
        lambda x: safe_divide(lit(1.0), x),
        {2.0: 0.5, 0.0: 0, -1.0: 0, None: 0},
    ),
    "dividend": (lambda x: safe_divide(x, lit(2.0)), {None: None}),
    "half even": (lambda x: round_half_even(x, 2), {0.125: 0.12, 0.375: 0.38}),
    "position": (
        lambda x: search_sorted(lit([1.0, 2.0, 2.0, 5.0]), x, 4),
        {0.0: 0, 2.0: 3, 4.0: 3, 9.0: 4},
    ),
}


@pytest.mark.parametrize("case", EDGE_CASES)
def test_expression_edge_cases(spark, case):
    expression, expected = EDGE_CASES[case]
    df = create_local_df(spark, [(value,) for value in expected], "x double")
    assert [result for (result,) in df.select(expression(col("x"))).collect()] == list(
        expected.values()
    )


def test_days_are_rounded_down_and_ignore_daylight_saving(spark):
    # In the session time zone, daylight saving moved the clock from 00:00 to 01:00 on 2017-10-15.
    timestamps = {
        "before": datetime(2017, 10, 14, 23),
        "skipped": datetime(2017, 10, 15, 0, 30),
    }
    df = spark.range(1).withColumns(
        {name: dates.moment(timestamp) for name, timestamp in timestamps.items()}
    )
    diffs = [
        diff_fn(*col_names)
        for diff_fn in (dates.hours_between, dates.days_between)
        for col_names in (timestamps, reversed(timestamps))
    ]
    assert df.select(*diffs, dates.year_month("skipped")).collect() == [
        (1.5, -1.5, 0, -1, "2017-10")
    ]


def test_random_fractions_are_uniform_and_independent(spark):
    fraction_a, fraction_b = (
        random_fraction("id", salt, 42) for salt in ("one", "other")
    )
    stats_df = spark.range(50_000).agg(
        F.min(fraction_a),
        F.max(fraction_a),
        avg(fraction_a),
        corr(fraction_a, fraction_b),
    )
    minimum, maximum, mean, correlation = stats_df.collect()[0]
    assert 0 <= minimum and maximum < 1
    assert mean == pytest.approx(0.5, abs=0.01)
    assert correlation == pytest.approx(0, abs=0.02)


def test_reproducible_sum_is_correctly_rounded_for_any_partitioning(spark):
    values = np.random.default_rng(6).uniform(-1, 1, 5000).tolist()
    df = create_local_df(spark, [(value,) for value in values], "x double")
    total = reproducible_sum(col("x"), 1.0, len(values))
    assert {df.repartition(n).agg(total).collect()[0][0] for n in (1, 7)} == {
        math.fsum(values)
    }
