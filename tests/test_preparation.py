"""Tests for splits and fitted transforms, including leakage from later orders and save/load round trips."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from duecast.config import CALENDAR, LABEL_COL, PURCHASE_TS_COL
from duecast.features.master import build_master, select_modelling_inputs
from duecast.operators.frames import create_local_df
from duecast.orders.outcomes import label_closed_orders, with_split
from duecast.preparation import categories
from duecast.preparation.categories import CategoryEncoding
from duecast.preparation.fitted import FeaturePreprocessor
from duecast.preparation.numbers import fit_imputation_and_clipping, fit_scaling
from duecast.preparation.queries import approximate_feature_quantiles
from duecast.preparation.splits import build_splits, filter_candidate_features
from duecast.sources.tables import Tables
from tests.comparing import assert_same_table


def test_whole_days_includes_entire_end_date_in_split(spark):
    timestamps = [
        (datetime(2018, 1, 31),),
        (datetime(2018, 1, 31, 0, 0, 1),),
        (datetime(2018, 2, 1),),
    ]
    orders_df = create_local_df(spark, timestamps, f"{PURCHASE_TS_COL} timestamp_ntz")
    assert [row.split for row in with_split(orders_df).collect()] == [
        "train",
        None,
        "val",
    ]
    whole_day_calendar = replace(CALENDAR, whole_days=True)
    assert [
        row.split for row in with_split(orders_df, whole_day_calendar).collect()
    ] == ["train", "train", "val"]


def test_orders_without_status_column_are_treated_as_delivered(spark, odd):
    orders_df = Tables(spark, odd.folder)["shop_orders"].where(
        "order_status = 'Delivered' AND order_id < 0"
    )
    assert (
        label_closed_orders(orders_df).count(),
        label_closed_orders(orders_df.drop("order_status")).count(),
    ) == (0, 1)


def test_later_orders_do_not_leak_into_earlier_features_with_fixed_baselines(
    spark, medium_dir, groundwork
):
    is_before_cutoff = CALENDAR.until_end_of("train")
    closed_orders_df = select_modelling_inputs(Tables(spark, medium_dir))
    truncated_master = build_master(
        closed_orders_df.where(is_before_cutoff), baselines=groundwork.master.baselines
    )
    assert_same_table(
        truncated_master.rows.select(*groundwork.master.rows.columns),
        groundwork.master.rows.where(is_before_cutoff),
    )


def test_later_splits_do_not_leak_into_train_preprocessing(groundwork):
    is_train = CALENDAR.within("train")
    overrides = {"total_price": 1e9, "customer_state": "XX", LABEL_COL: 1}
    perturbed_cols = {
        name: when(is_train, col(name)).otherwise(value)
        for name, value in overrides.items()
    }
    perturbed_splits = build_splits(groundwork.master.rows.withColumns(perturbed_cols))
    assert_same_table(
        perturbed_splits.rows.where("split = 'train'"),
        groundwork.splits.rows.where("split = 'train'"),
    )


def test_fitted_statistics_are_independent_of_partitioning(groundwork):
    repartitioned_df = (
        groundwork.master.rows.where(CALENDAR.within("train"))
        .repartition(7)
        .checkpoint()
    )
    assert (
        FeaturePreprocessor.fit(repartitioned_df).numbers
        == groundwork.splits.preparation.numbers
    )


def test_reloaded_preprocessor_matches_original(spark, groundwork, tmp_path):
    preprocessor = groundwork.splits.preparation
    master_df = groundwork.master.rows
    preprocessor.save(str(tmp_path))
    reloaded = FeaturePreprocessor.load(spark, str(tmp_path))
    assert_same_table(
        reloaded.transform(master_df, "order_id"),
        preprocessor.transform(master_df, "order_id"),
    )
    with pytest.raises(ValueError, match="Missing columns: risk_score"):
        reloaded.transform(master_df.drop("risk_score"))


def test_candidate_feature_filter_prevents_target_leakage(groundwork):
    requested_features = [
        "risk_score",
        LABEL_COL,
        "order_id",
        "delay_days",
        "split",
        "unheard_of",
        "total_price",
    ]
    assert filter_candidate_features(groundwork.splits.rows, requested_features) == (
        "risk_score",
        "total_price",
    )


@pytest.mark.parametrize("n_nulls", [0, 3, 500])
def test_clipping_and_scaling_are_fitted_on_imputed_values(spark, n_nulls):
    values = [1.0, 2.0, 3.0, 40.0]
    train_df = create_local_df(
        spark,
        [(value, 7.0) for value in values + [None] * n_nulls],
        "x double, constant double",
    )
    transforms = fit_scaling(
        train_df, fit_imputation_and_clipping(train_df, train_df.columns, clipped=["x"])
    )
    imputed = np.array(values + [2.5] * n_nulls)
    clip_bounds = np.quantile(imputed, [0.01, 0.99])
    clipped = imputed.clip(*clip_bounds)
    x_transform = transforms["x"]
    assert (x_transform.fill, x_transform.low, x_transform.high) == pytest.approx(
        (2.5, *clip_bounds)
    )
    assert (x_transform.center, x_transform.spread) == pytest.approx(
        (clipped.mean(), clipped.std() or 1), rel=1e-14
    )
    assert (transforms["constant"].center, transforms["constant"].spread) == (7, 1)


@pytest.mark.parametrize("max_inline", [0, 512])
def test_category_weights_match_for_inline_and_join_lookups(
    spark, monkeypatch, max_inline
):
    monkeypatch.setattr(categories, "MAX_INLINE_CATEGORIES", max_inline)
    labels_by_category = {"A": (1, 1, 1, 0), "B": (1, 0, 0, 0), "C": (0, 0)}
    rows = [
        (category, label)
        for category, labels in labels_by_category.items()
        for label in labels
    ]
    encoding = CategoryEncoding.fit(
        create_local_df(spark, rows, f"state string, {LABEL_COL} int"), ["state"]
    )
    test_df = create_local_df(
        spark, enumerate(["A", "B", "C", "unseen", None]), "id int, state string"
    )
    weights = [row.state for row in sorted(encoding.transform(test_df).collect())]
    assert weights == pytest.approx(
        [1.504077, -0.693147, -12.716898, 0, 1.504077], abs=1e-6
    )
