"""Backtesting of the pre-sale form's advice by replaying historical orders as quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    make_dt_interval,
    month,
    struct,
)

from duecast.config import (
    DELIVERED_TS_COL,
    LABEL_COL,
    ESTIMATED_DELIVERY_COL,
    PURCHASE_TS_COL,
)
from duecast.evaluation.metrics import counts_by_score, ranking_metrics
from duecast.functions.expressions import sum_if
from duecast.operators.frames import union_by_name
from duecast.scoring import decisions, form
from duecast.scoring.saved import SavedModel
from duecast.sources.storage import materialize

# Risk tiers for which the operator is advised to extend the promised delivery date.
ADVISED_TIERS = ("high", "medium")
PROBABILITY_COLUMNS = ("form_probability", "master_probability")


def replay_as_quotes(orders_df: DataFrame, model: SavedModel) -> DataFrame:
    """Score master rows that have a ``split`` as quotes, and return each decision alongside the actual outcome.

    ``is_late_advised`` indicates whether the order would still have been late with the advised delivery date, and
    ``master_probability`` is the same model's prediction from the order's full features. Orders that fail form
    validation are retained, with their ``failed_fields`` and null decision columns.
    """
    derived_exprs = {
        "max_dim_cm": col("max_dimension_cm"),
        "purchase_month": month(PURCHASE_TS_COL),
    }
    # Nest the columns unavailable at quote time in a struct so they cannot leak into the model's features.
    actuals = struct(
        "split",
        LABEL_COL,
        ESTIMATED_DELIVERY_COL,
        DELIVERED_TS_COL,
        model.probability(orders_df).alias("master_probability"),
    )
    quotes_df = orders_df.withColumns(derived_exprs).select(
        col("order_id").alias("quote_id"), *form.FIELDS, actuals.alias("facts")
    )
    quotes_df = materialize(
        quotes_df.withColumn("failed_fields", form.failed_fields()), "replayed-quotes"
    )

    passthrough_cols = ("facts", "failed_fields")
    decisions_df = decisions.build_decisions(
        decisions.assess(quotes_df, model, *passthrough_cols),
        model.threshold,
        *passthrough_cols,
    )
    days_added = col("buffer_days") * col("tier").isin(*ADVISED_TIERS).cast("int")
    advised_delivery = col(f"facts.{ESTIMATED_DELIVERY_COL}") + make_dt_interval(
        days_added
    )
    return union_by_name(
        [
            decisions_df,
            quotes_df.where("failed_fields != ''").select(
                "quote_id", *passthrough_cols
            ),
        ]
    ).select(
        col("quote_id").alias("order_id"),
        "facts.split",
        f"facts.{LABEL_COL}",
        "failed_fields",
        col("probability").alias("form_probability"),
        "tier",
        "buffer_days",
        (col(f"facts.{DELIVERED_TS_COL}") > advised_delivery)
        .cast("int")
        .alias("is_late_advised"),
        "facts.master_probability",
    )


def advice_by_tier(replayed_df: DataFrame) -> DataFrame:
    """Aggregate valid quotes by split and tier: buffer days added, and the late rate with and without the advice."""
    return (
        replayed_df.where(isnotnull("tier"))
        .groupBy("split", "tier")
        .agg(
            count("*").alias("n_orders"),
            sum_if(col("tier").isin(*ADVISED_TIERS), col("buffer_days")).alias(
                "days_added"
            ),
            (100 * avg(LABEL_COL)).alias("late_pct"),
            (100 * avg("is_late_advised")).alias("late_pct_advised"),
        )
    )


def auc_by_split(replayed_df: DataFrame) -> DataFrame:
    """Compute the AUC per split on valid quotes, for both the form features and the full master features."""
    scores_df = replayed_df.where(isnotnull("tier")).unpivot(
        ["split", LABEL_COL], list(PROBABILITY_COLUMNS), "source", "score"
    )
    metrics_df = ranking_metrics(
        counts_by_score(scores_df, ["split", "source"]), ["split", "source"]
    )
    pivoted_df = (
        metrics_df.groupBy("split")
        .pivot("source", list(PROBABILITY_COLUMNS))
        .max("auc")
    )
    return pivoted_df.toDF("split", "form_auc", "master_auc")
