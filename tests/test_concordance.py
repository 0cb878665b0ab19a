"""Tests that compare the single-pass AUC with brute-force and full ROC curve results."""

from __future__ import annotations

import math
import sys

import numpy as np
import pytest
from pyspark.sql.functions import col, posexplode

from duecast.config import LABEL_COL
from duecast.evaluation.concordance import (
    WIDE_BAND_BITS,
    auc_by_group,
    auc_by_position,
    fine_band_id,
    build_packed_bands,
)
from duecast.evaluation.metrics import counts_by_score, ranking_metrics
from duecast.operators.frames import create_local_df
from tests import brute_force

SCORED_SCHEMA = f"model_name string, score double, {LABEL_COL} int"
EXTREME_SCORES = [
    0.0,
    5e-324,
    1e-323,
    sys.float_info.min,
    0.5,
    1.0,
    sys.float_info.max,
    math.inf,
]


def test_auc_is_exact_for_tied_and_clustered_scores(spark):
    rng, n = np.random.default_rng(0), 1500
    labels = (rng.random(n) < 0.3).astype(int)
    margins = rng.normal(size=n) + labels
    scores_by_model = {
        "margins": margins,
        "probabilities": 1 / (1 + np.exp(-margins)),
        "ties": margins.round(1),
        "neighbouring doubles": 0.5 + margins * 1e-14,
        "neighbouring bands": 0.5 + margins * 1e-9,
        "all octaves": np.sign(margins) * 10.0 ** rng.uniform(-320, 300, n),
        None: np.zeros(n),
    }
    rows = [
        (name, *pair)
        for name, scores in scores_by_model.items()
        for pair in zip(scores.tolist(), labels.tolist())
    ]
    result_rows = auc_by_group(
        create_local_df(spark, rows, SCORED_SCHEMA), ["model_name"]
    ).collect()
    expected = {
        name: brute_force.auc(labels, scores)
        for name, scores in scores_by_model.items()
    }
    assert {row.model_name: row.auc for row in result_rows} == pytest.approx(
        expected, abs=1e-12
    )
    assert {(row.n_orders, row.n_late) for row in result_rows} == {(n, labels.sum())}


def test_auc_matches_roc_curve_for_null_nan_and_extreme_scores(spark):
    rng = np.random.default_rng(1)
    values = [None, math.nan, *EXTREME_SCORES, *(-value for value in EXTREME_SCORES)]
    rows = [("odd", value, int(rng.random() < 0.4)) for value in values * 7] + [
        ("all late", 0.3, 1)
    ]
    scored_df = create_local_df(spark, rows, SCORED_SCHEMA)
    group_cols = ["model_name"]
    auc_df = auc_by_group(scored_df, group_cols)
    assert set(auc_df.collect()) == set(
        ranking_metrics(counts_by_score(scored_df, group_cols), group_cols)[
            auc_df.columns
        ].collect()
    )
    assert auc_by_group(scored_df.limit(0), group_cols).isEmpty()


def test_bands_are_monotonic_and_bounded_in_size_and_count(spark):
    # Offset the bit patterns to get the doubles about two million ULPs below and above each base value.
    bit_patterns = np.array([1e-300, 0.5, 0.999, 1.0, 1.999, 1e300]).view(np.int64)
    spaced_values = sorted(
        (bit_patterns[:, None] + [-(2**21), 0, 2**21]).ravel().view(float).tolist()
    )
    values = sorted(
        {
            sign * value
            for value in (*spaced_values, *EXTREME_SCORES)
            for sign in (-1, 1)
        }
    )
    df = create_local_df(spark, [(value,) for value in values], "value double")
    bands = dict(df.select("value", fine_band_id(col("value"))).collect())
    assert [bands[value] for value in values] == sorted(bands.values())
    assert len({bands[value] for value in spaced_values}) == len(spaced_values)
    assert (bands[math.inf] - bands[-math.inf]) >> WIDE_BAND_BITS < 4_400_000


def make_score_arrays(spark, n_orders: int):
    """Return synthetic labels, a score matrix and a DataFrame holding both.

    The four score columns are distinct, constant, half tied and extreme, respectively.
    """
    rng = np.random.default_rng(7)
    labels = rng.integers(0, 2, n_orders)
    distinct_scores = rng.normal(size=n_orders) + labels
    extreme_scores = rng.choice(EXTREME_SCORES, n_orders) * rng.choice(
        [-1, 1], n_orders
    )
    scores = np.column_stack(
        [
            distinct_scores,
            np.ones(n_orders),
            np.maximum(distinct_scores, 0.5),
            extreme_scores,
        ]
    )
    df = create_local_df(
        spark,
        zip(labels.tolist(), scores.tolist()),
        f"{LABEL_COL} int, scores array<double>",
    )
    return labels, scores, df.repartition(3)


def test_packed_and_exploded_scores_give_identical_auc(spark):
    labels, _, df = make_score_arrays(spark, 3000)
    exploded_auc_df = auc_by_group(
        df.select(LABEL_COL, posexplode("scores").alias("position", "score")),
        ["position"],
    )
    packed_auc_df = auc_by_position(df, col("scores"), len(labels), band_rows=200)
    assert sorted(packed_auc_df.collect()) == sorted(exploded_auc_df.collect())
    assert auc_by_position(df.limit(0), col("scores"), 0).isEmpty()


def test_scores_are_packed_into_few_blocks_without_band_skew(spark):
    labels, scores, df = make_score_arrays(spark, 3000)
    blocks = (
        build_packed_bands(df, col("scores"), len(labels), band_rows=200)
        .toArrow()
        .to_pandas()
    )
    assert len(blocks) < scores.size / 50
    n_entries = blocks.block.map(lambda block: len(np.frombuffer(block)) // 3)
    assert n_entries.groupby([blocks.position, blocks.band]).sum().max() < 3 * 200
