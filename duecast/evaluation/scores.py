"""Deduplicate the prediction log to the latest score per order and model, and compute ensemble scores."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, try_divide, when, zeroifnull

from duecast.config import CALENDAR, LABEL_COL, PURCHASE_TS_COL, SplitCalendar
from duecast.functions.expressions import flag
from duecast.operators.frames import union_by_name
from duecast.orders.outcomes import label_closed_orders, filter_to_splits

ENSEMBLE_MODEL_NAME = "soft_vote"
ENSEMBLE_WEIGHTS = {
    "logreg": 1.0,
    "forest": 1.5,
    "boost_shallow": 2.0,
    "boost_leaf": 2.0,
}
ENSEMBLE_THRESHOLD = 0.5
ENSEMBLE_DECIMALS = 9

SCORED_COLUMNS = ("order_id", "model_name", "split", LABEL_COL, "score")


def get_latest_scores(prediction_log: DataFrame) -> DataFrame:
    """Return the latest score in [0, 1] for each order and model, breaking timestamp ties by highest score.

    The aggregate is a max, so duplicate and out-of-order records do not affect the result.
    """
    return (
        prediction_log.where(col("score").between(0.0, 1.0))
        .groupBy("order_id", "model_name")
        .agg(F.max(struct("scored_at", "score")).alias("latest"))
        .select("order_id", "model_name", "latest.*")
    )


def build_scored_orders(
    prediction_log: DataFrame, orders: DataFrame, calendar: SplitCalendar = CALENDAR
) -> DataFrame:
    """Join the latest scores to closed orders that belong to a split, adding label, split and purchase timestamp."""
    labeled_orders = filter_to_splits(label_closed_orders(orders), calendar)
    return (
        get_latest_scores(prediction_log)
        .join(labeled_orders, "order_id")
        .select(*SCORED_COLUMNS, PURCHASE_TS_COL)
    )


def weighted_mean_score(
    scores: Mapping[str, Column], weights: Mapping[str, float]
) -> Column:
    """Return the weighted mean of the ensemble members' non-null scores."""
    weighted_sum = sum(
        zeroifnull(weight * scores[model_name])
        for model_name, weight in weights.items()
    )
    total_weight = sum(
        weight * flag(scores[model_name].isNotNull())
        for model_name, weight in weights.items()
    )
    return F.round(try_divide(weighted_sum, total_weight), ENSEMBLE_DECIMALS)


def soft_vote(
    scored_orders: DataFrame, weights: Mapping[str, float] = ENSEMBLE_WEIGHTS
) -> DataFrame:
    """Compute one ensemble score per order from the available member scores."""
    # Pivot to one column per model to fix the summation order, so floating-point rounding does not depend on the shuffle.
    scores = {
        model_name: F.max(when(col("model_name") == model_name, col("score")))
        for model_name in weights
    }
    return (
        scored_orders.where(col("model_name").isin(*weights))
        .groupBy("order_id", "split", LABEL_COL)
        .agg(
            count("*").cast("int").alias("n_members"),
            weighted_mean_score(scores, weights).alias("score"),
        )
        .withColumn("is_alert", col("score") >= ENSEMBLE_THRESHOLD)
    )


def with_ensemble_scores(
    scored_orders: DataFrame, weights: Mapping[str, float] = ENSEMBLE_WEIGHTS
) -> DataFrame:
    """Append the ensemble scores as an additional model, replacing any logged scores with the same model name."""
    ensemble_scores = soft_vote(scored_orders, weights).withColumn(
        "model_name", lit(ENSEMBLE_MODEL_NAME)
    )
    return union_by_name(
        [scored_orders.where(col("model_name") != ENSEMBLE_MODEL_NAME), ensemble_scores]
    ).select(*SCORED_COLUMNS)
