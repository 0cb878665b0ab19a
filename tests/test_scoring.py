"""Tests for loading and applying saved models, using synthetic models, some deliberately malformed."""

from __future__ import annotations

import math
from datetime import date

import pandas as pd
import pytest

from duecast.operators.frames import create_local_df
from duecast.scoring.queries import (
    open_order_alerts,
    presale_advice_backtest,
    quote_scoring,
)
from duecast.scoring.saved import (
    load_saved_model,
    paginate_saved_models,
    score_with_models,
    write_scores,
)
from duecast.sources.schemas import SCHEMAS
from tests import brute_force
from tests.comparing import assert_same_table
from tests.samples import write_modified_tables

ROOT_NODE = {
    "tree_no": 0,
    "node_no": 0,
    "feature": "x",
    "cut": 0.0,
    "left_no": 7,
    "right_no": 3,
}
LEFT = {"tree_no": 0, "node_no": 7, "leaf_value": -1.0}
RIGHT = {"tree_no": 0, "node_no": 3, "leaf_value": 2.0}
LINEAR_TERM = {"feature": "x", "center": 1.0, "spread": 2.0, "weight": 4.0}


def make_model_bundles_df(spark, kind: str, terms=(), nodes=()):
    row = ("9.9.9", kind, date(2018, 1, 1), 0.5, 0.5, list(terms), list(nodes))
    return create_local_df(spark, [row], SCHEMAS["model_bundles"])


def margins(spark, bundles_df, feature_values) -> list[float]:
    orders_df = create_local_df(spark, enumerate(feature_values), "id int, x double")
    scores = sorted(
        score_with_models(
            next(paginate_saved_models(bundles_df)), orders_df, "id"
        ).collect()
    )
    return [math.log(row.probability / (1 - row.probability)) for row in scores]


def test_linear_model_ignores_null_and_unknown_features(spark):
    bundles_df = make_model_bundles_df(
        spark, "linear", terms=[LINEAR_TERM, {**LINEAR_TERM, "feature": "unknown"}]
    )
    assert margins(spark, bundles_df, [2.0, None]) == pytest.approx([2.5, 0.5])


def test_tree_routes_threshold_ties_and_nulls_left_regardless_of_node_order(spark):
    bundles_df = make_model_bundles_df(spark, "trees", nodes=[RIGHT, LEFT, ROOT_NODE])
    assert margins(spark, bundles_df, [0.0, 1e-9, None]) == pytest.approx(
        [-0.5, 2.5, -0.5]
    )


@pytest.mark.parametrize("kind", ["linear", "trees"])
def test_model_without_terms_or_nodes_returns_intercept(spark, kind):
    assert margins(spark, make_model_bundles_df(spark, kind), [1.0]) == pytest.approx(
        [0.5]
    )


@pytest.mark.parametrize(
    ("kind", "parts"),
    [
        ("forest", {}),
        ("linear", {"terms": [{**LINEAR_TERM, "spread": 0.0}]}),
        ("linear", {"terms": [{**LINEAR_TERM, "weight": None}]}),
        ("linear", {"terms": [{**LINEAR_TERM, "center": math.nan}]}),
        ("linear", {"terms": [None]}),
        ("trees", {"nodes": [ROOT_NODE, LEFT]}),
        ("trees", {"nodes": [LEFT, RIGHT]}),
        ("trees", {"nodes": [ROOT_NODE, LEFT, RIGHT, RIGHT]}),
        ("trees", {"nodes": [{**ROOT_NODE, "right_no": 0}, LEFT]}),
        ("trees", {"nodes": [{**ROOT_NODE, "cut": None}, LEFT, RIGHT]}),
        ("trees", {"nodes": [ROOT_NODE, LEFT, {**RIGHT, "leaf_value": None}]}),
    ],
)
def test_malformed_model_is_rejected(spark, kind, parts):
    with pytest.raises(ValueError, match="9.9.9 is malformed"):
        list(paginate_saved_models(make_model_bundles_df(spark, kind, **parts)))


def test_scoring_paginates_over_many_models(spark, tmp_path):
    rows = [
        (f"1.{i}", "linear", date(2018, 1, 1), 0.5, i / 100, [LINEAR_TERM], [])
        for i in range(300)
    ]
    bundles_df = create_local_df(spark, rows, SCHEMAS["model_bundles"])
    assert [len(page) for page in paginate_saved_models(bundles_df, 100)] == [100] * 3
    orders_df = create_local_df(spark, [(1, 0.0), (2, 1.0)], "id int, x double")
    scores = write_scores(
        paginate_saved_models(bundles_df), orders_df, str(tmp_path / "scores"), "id"
    ).collect()
    expected = {
        (f"1.{i}", x + 1): 1 / (1 + math.exp(2 - 2 * x - i / 100))
        for i in range(300)
        for x in (0, 1)
    }
    assert len(scores) == 600 and {
        row[:2]: row.probability for row in scores
    } == pytest.approx(expected)


def test_missing_model_version_raises_lookup_error(spark):
    with pytest.raises(LookupError, match="3.0.0"):
        load_saved_model(make_model_bundles_df(spark, "linear"), "3.0.0")


def test_invalid_quotes_are_quarantined_with_failed_fields(spark, odd, tmp_path):
    quote_scoring(spark, odd.folder, str(tmp_path))
    invalid_df = (
        spark.createDataFrame(odd["quote_validation"])
        .where("NOT is_valid")
        .drop("is_valid")
    )
    assert (-4, "customer_state,max_dim_cm,total_freight") in invalid_df.collect()
    assert_same_table(spark.read.parquet(f"{tmp_path}/rejected_quotes"), invalid_df)


def test_open_order_alerts_require_closed_orders(spark, small_dir, tmp_path):
    data_dir = write_modified_tables(
        small_dir, tmp_path, "DELETE FROM shop_orders WHERE order_status = 'delivered'"
    )
    with pytest.raises(ValueError, match="without any closed"):
        open_order_alerts(spark, data_dir)


def test_presale_advice_backtest_reports_match_row_level_results(spark, odd, tmp_path):
    def read_report(name: str) -> pd.DataFrame:
        return pd.concat(map(pd.read_csv, (tmp_path / f"{name}.csv").glob("part-*")))

    backtest_pdf = (
        presale_advice_backtest(spark, odd.folder, str(tmp_path)).toArrow().to_pandas()
    )
    valid_pdf = backtest_pdf[backtest_pdf.failed_fields == ""]
    tier_report = read_report("advice_by_tier")
    auc_report = read_report("auc_by_split")
    assert 0 < len(valid_pdf) == tier_report.n_orders.sum() < len(backtest_pdf) and set(
        auc_report.split
    ) == set(valid_pdf.split)
    assert (valid_pdf.is_late_advised <= valid_pdf.is_late_delivery).all()
    for row in tier_report.itertuples():
        group_pdf = valid_pdf[
            (valid_pdf.split == row.split) & (valid_pdf.tier == row.tier)
        ]
        late_rates = 100 * group_pdf[["is_late_delivery", "is_late_advised"]].mean()
        assert row[3:] == pytest.approx(
            (
                len(group_pdf),
                group_pdf.buffer_days.sum() * (row.tier != "low"),
                *late_rates,
            )
        )
    for row in auc_report.dropna().itertuples():
        group_pdf = valid_pdf[valid_pdf.split == row.split]
        expected = [
            brute_force.auc(
                group_pdf.is_late_delivery, group_pdf[f"{feature_source}_probability"]
            )
            for feature_source in ("form", "master")
        ]
        assert [row.form_auc, row.master_auc] == pytest.approx(expected)
    with pytest.raises(LookupError):
        presale_advice_backtest(spark, odd.folder, version="0.0.0")
