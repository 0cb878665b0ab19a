"""Exact classification metrics, computed for any number of groups at once.

Metrics take *counts*: rows with a ``score`` and the number of ``late`` and ``on_time`` orders at that score. Ranking
metrics require one row per distinct score (``counts_by_score``), which also collapses tied scores before the sort.
The other metrics also accept one row per order (``to_unit_counts``) and need no sort.
"""

from __future__ import annotations

from collections.abc import Sequence
from operator import lt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, greatest, lit, try_divide, when

from duecast.config import DEFAULT_COST_MODEL, LABEL_COL, CostModel
from duecast.functions.expressions import band, alias_columns, safe_divide, sum_if
from duecast.operators.running import with_running_sums
from duecast.sources.storage import reliable_checkpoint

DEFAULT_THRESHOLD = 0.40
MIN_LIFT_SHARE = 0.001
# Exclusive upper bounds on the train-to-validation AUC gap; anything else is labelled "overfit".
OVERFIT_GAP_BANDS = ((0.10, "ok"), (0.20, "moderate"))

RANKING_COLUMNS = ("auc", "gini", "average_precision", "ks")
CONFUSION_COLUMNS = ("tp", "fp", "tn", "fn")
RATE_COLUMNS = ("alert_precision", "recall", "f1", "accuracy")


def to_unit_counts(scored_df: DataFrame) -> DataFrame:
    """Add 0/1 ``late`` and ``on_time`` count columns to each scored order."""
    return scored_df.withColumns(
        {"late": col(LABEL_COL), "on_time": 1 - col(LABEL_COL)}
    )


def merge_counts(counts_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum the ``late`` and ``on_time`` counts by key."""
    return counts_df.groupBy(*keys).agg(
        F.sum("late").alias("late"), F.sum("on_time").alias("on_time")
    )


def counts_by_score(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count late and on-time orders per group and distinct score, and checkpoint the result."""
    return reliable_checkpoint(
        merge_counts(to_unit_counts(scored_df), *group_cols, "score")
    )


def ranking_metrics(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute AUC, Gini, step-wise average precision and one-sided KS per group.

    Ties count as half in AUC. The metrics are null if either class is absent.
    """
    return (
        _with_cumulative_counts(counts_df, group_cols)
        .groupBy(*group_cols)
        .agg(*ranking_agg_exprs())
    )


def ranking_agg_exprs() -> list[Column]:
    """Return the aggregate expressions for the ranking metrics.

    The input counts must include ``caught``, ``false_alarms``, ``all_late`` and ``all_on_time``.
    """
    late = col("late")
    on_time = col("on_time")
    cumulative_tp = col("caught")
    n_late, n_on_time = F.sum(late), F.sum(on_time)
    auc = safe_divide(
        F.sum(on_time * (cumulative_tp - late / 2)),
        n_late.cast("double") * n_on_time,
        otherwise=None,
    )
    precision = cumulative_tp / (cumulative_tp + col("false_alarms"))
    return [
        (n_late + n_on_time).alias("n_orders"),
        n_late.alias("n_late"),
        auc.alias("auc"),
        (2 * auc - 1).alias("gini"),
        when(auc.isNotNull(), F.sum(late * precision) / n_late).alias(
            "average_precision"
        ),
        F.max(
            try_divide(cumulative_tp, "all_late")
            - try_divide("false_alarms", "all_on_time")
        ).alias("ks"),
    ]


def confusion_agg_exprs(is_alerted: Column) -> dict[str, Column]:
    """Return the aggregate expressions for the four confusion matrix counts."""
    late, on_time = col("late"), col("on_time")
    return {
        "tp": sum_if(is_alerted, late),
        "fp": sum_if(is_alerted, on_time),
        "tn": sum_if(~is_alerted, on_time),
        "fn": sum_if(~is_alerted, late),
    }


def rate_exprs() -> dict[str, Column]:
    """Return precision, recall, F1 and accuracy expressions over the confusion counts; 0 if the denominator is 0."""
    tp, fp, tn, fn = map(col, CONFUSION_COLUMNS)
    return {
        "alert_precision": safe_divide(tp, tp + fp),
        "recall": safe_divide(tp, tp + fn),
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
        "accuracy": safe_divide(tp + tn, tp + fp + tn + fn),
    }


def confusion_metrics(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    threshold: float = DEFAULT_THRESHOLD,
    cost_model: CostModel = DEFAULT_COST_MODEL,
) -> DataFrame:
    """Compute the confusion matrix, rates and gross saving per group, alerting when ``score >= threshold``."""
    confusion_df = counts_df.groupBy(*group_cols).agg(
        *alias_columns(confusion_agg_exprs(col("score") >= threshold))
    )
    return confusion_df.withColumns(rate_exprs() | _savings_exprs(cost_model))


def build_evaluation_report(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    cost_model: CostModel = DEFAULT_COST_MODEL,
) -> DataFrame:
    """Compute ranking and confusion metrics in one aggregation. ``counts_df`` must have each group's ``threshold``."""
    return (
        _with_cumulative_counts(counts_df, group_cols)
        .groupBy(*group_cols, "threshold")
        .agg(
            *ranking_agg_exprs(),
            *alias_columns(confusion_agg_exprs(col("score") >= col("threshold"))),
        )
        .withColumns(rate_exprs() | _savings_exprs(cost_model))
    )


def roc_pr_curve(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the ROC and precision-recall curves, using each distinct score as a threshold."""
    tp, fp = col("caught"), col("false_alarms")
    return _with_cumulative_counts(counts_df, group_cols).select(
        *group_cols,
        col("score").alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        try_divide(tp, "all_late").alias("tpr"),
        try_divide(fp, "all_on_time").alias("fpr"),
        (tp / (tp + fp)).alias("alert_precision"),
    )


def gain_lift_curve(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute cumulative gain and lift over orders ranked by descending score. ``scored_df`` must be materialized."""
    ranked_df = with_running_sums(
        scored_df,
        group_cols,
        order=[-col("score"), "order_id"],
        sums={"rank_no": lit(1), "caught": col(LABEL_COL)},
        totals={"n_orders": lit(1), "n_late": col(LABEL_COL)},
    )
    population_share = col("rank_no") / col("n_orders")
    gain = try_divide("caught", "n_late")
    metric_exprs = {
        "population_share": population_share,
        "gain": gain,
        "lift": gain / greatest(population_share, lit(MIN_LIFT_SHARE)),
    }
    return ranked_df.select(
        *group_cols, "order_id", "rank_no", *alias_columns(metric_exprs)
    )


def overfit_gaps(report_df: DataFrame) -> DataFrame:
    """Compute each model's train-to-validation AUC gap from a report with one row per model and split."""
    auc_train, auc_val = (
        F.max(when(col("split") == split, col("auc"))) for split in ("train", "val")
    )
    return (
        report_df.groupBy("model_name")
        .agg(
            auc_train.alias("auc_train"),
            auc_val.alias("auc_val"),
            (auc_train - auc_val).alias("gap"),
        )
        .withColumn(
            "band", band(col("gap"), lt, OVERFIT_GAP_BANDS, otherwise="overfit")
        )
    )


def _with_cumulative_counts(
    counts_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add cumulative late and on-time counts at or above each row's score, plus the group totals."""
    late, on_time = col("late"), col("on_time")
    sums = {"caught": late, "false_alarms": on_time}
    totals = {"all_late": late, "all_on_time": on_time}
    return with_running_sums(counts_df, group_cols, [-col("score")], sums, totals)


def _savings_exprs(cost_model: CostModel) -> dict[str, Column]:
    return {
        "claims_avoided": bround(col("tp") * cost_model.avoidable_share).cast("bigint"),
        "saving": bround(col("tp") * cost_model.saving_per_catch).cast("bigint"),
    }
