"""Tests comparing folds, undersampling and oversampling with brute-force results."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from duecast.config import LABEL_COL
from duecast.preparation.splits import undersampling_condition
from duecast.resampling import queries
from tests import brute_force
from tests.comparing import assert_same_table

NOMINAL_FEATURES = ("is_boleto", "bin_hora")


@pytest.fixture(scope="module")
def late(toy_train):
    """Return the row IDs and feature matrix of the late orders in the toy training set, sorted by row ID."""
    late_pdf = (
        toy_train.rows.where(f"{LABEL_COL} = 1")
        .toArrow()
        .to_pandas()
        .sort_values("row_id")
    )
    return late_pdf.row_id.tolist(), np.stack(late_pdf.features)


def get_train_labels(medium) -> dict[int, int]:
    return {
        row["order_id"]: row[LABEL_COL]
        for row in medium["closed_orders"].to_pylist()
        if row["split"] == "train"
    }


def test_undersampling_matches_balanced_training_set(spark, medium, groundwork):
    sampled_df = (
        queries.undersample_train(spark, medium.folder)
        .where("is_kept")
        .select("order_id", LABEL_COL)
    )
    assert_same_table(
        sampled_df,
        groundwork.splits.rows.where("in_balanced_train").select("order_id", LABEL_COL),
    )


def test_undersampling_fails_with_too_few_on_time_orders(spark):
    with pytest.raises(
        ValueError,
        match="needs 9 on-time train orders for 3 late ones, but there are only 7",
    ):
        undersampling_condition(
            spark.range(10).selectExpr("id AS order_id", f"int(id < 3) AS {LABEL_COL}")
        )


def neighbors_share_label(pdf) -> np.ndarray:
    """Return a boolean mask of the rows whose three nearest neighbors all share the row's label."""
    labels = pdf[LABEL_COL].to_numpy()
    neighbor_indices = brute_force.find_nearest_neighbors(
        brute_force.distance_matrix(np.stack(pdf.features)), 3
    )
    return (labels[neighbor_indices] == labels[:, None]).all(axis=1)
