"""Paired DeLong test for the difference in AUC between two models on the same orders (DeLong et al., 1988).

An order's placement value is the fraction of the opposite class that a model ranks it correctly against. AUC is the
mean placement value, so the variance of the paired placement differences gives the standard error of the AUC difference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    least,
    lit,
    posexplode,
    sqrt,
    struct,
    try_divide,
    when,
)

from duecast.config import LABEL_COL
from duecast.evaluation.metrics import to_unit_counts, merge_counts
from duecast.operators.running import with_running_sums
from duecast.sources.storage import materialize

# Critical z-value for a two-sided test at the 5% significance level.
Z_95 = 1.96
# AUC differences and standard errors below this tolerance are treated as floating-point noise.
EPSILON = 1e-9

_MODEL_PAIR_KEYS = ["split", "model_a", "model_b"]


def paired_auc_tests(scored_orders: DataFrame, z: float = Z_95) -> DataFrame:
    """Return both AUCs, ``std_error`` and ``better_model`` per split and model pair, using orders scored by both.

    ``scored_orders`` is scanned twice. The AUCs are null if a class is absent, and the standard error is null if a
    class has fewer than two orders. A model is better if its AUC is higher by more than ``z`` standard errors.
    Orders with tied scores are aggregated before any sort.
    """
    scores_a = scored_orders.select(
        "order_id",
        "split",
        LABEL_COL,
        col("model_name").alias("model_a"),
        col("score").alias("score_a"),
    )
    scores_b = scored_orders.select(
        "order_id", col("model_name").alias("model_b"), col("score").alias("score_b")
    )
    paired_scores = scores_a.join(scores_b, "order_id")
    pair_counts = merge_counts(
        to_unit_counts(paired_scores.where("model_a < model_b")),
        *_MODEL_PAIR_KEYS,
        "score_a",
        "score_b",
    )
    pair_counts = materialize(pair_counts, "score-pairs")
    placements = materialize(_compute_placements(pair_counts), "placements")
    for side_index, side in enumerate("ab"):
        side_placements = placements.where(col("side_no") == side_index).drop("side_no")
        pair_counts = pair_counts.join(
            side_placements.toDF(*_MODEL_PAIR_KEYS, f"score_{side}", side),
            [*_MODEL_PAIR_KEYS, f"score_{side}"],
        )

    n_late = F.sum("late")
    std_error = sqrt(_variance_of_mean("late") + _variance_of_mean("on_time"))
    auc_stats = pair_counts.groupBy(*_MODEL_PAIR_KEYS).agg(
        n_late.alias("n_late"),
        F.sum("on_time").alias("n_on_time"),
        *(
            try_divide(F.sum(col("late") * col(f"{side}.late")), n_late).alias(
                f"auc_{side}"
            )
            for side in "ab"
        ),
        when(std_error < EPSILON, 0.0).otherwise(std_error).alias("std_error"),
    )
    auc_diff = col("auc_a") - col("auc_b")
    is_significant = (F.abs(auc_diff) > z * col("std_error")) & (
        F.abs(auc_diff) > EPSILON
    )
    higher_auc_model = when(auc_diff > 0, col("model_a")).otherwise(col("model_b"))
    return auc_stats.withColumn("better_model", when(is_significant, higher_auc_model))


def _compute_placements(pair_counts: DataFrame) -> DataFrame:
    """Compute the late and on-time placement values for each model pair, side and distinct score."""
    group_cols = [*_MODEL_PAIR_KEYS, "side_no"]
    class_counts = {name: col(name) for name in ("late", "on_time")}
    exploded_scores = pair_counts.select(
        "*", posexplode(array("score_a", "score_b")).alias("side_no", "score")
    )
    cumulative_counts = with_running_sums(
        materialize(
            merge_counts(exploded_scores, *group_cols, "score"), "score-counts"
        ),
        group_cols,
        ["score"],
        {f"{name}_so_far": count for name, count in class_counts.items()},
        {f"all_{name}": count for name, count in class_counts.items()},
    )

    def fraction_below(class_name: str) -> Column:
        return try_divide(
            col(f"{class_name}_so_far") - class_counts[class_name] / 2,
            f"all_{class_name}",
        )

    placement = struct(
        fraction_below("on_time").alias("late"),
        (1 - fraction_below("late")).alias("on_time"),
    )
    return cumulative_counts.select(*group_cols, "score", placement.alias("placement"))


def _variance_of_mean(class_name: str) -> Column:
    """Return an aggregate expression for the sample variance of a class's placement differences, divided by its size."""
    weight = col(class_name).cast("double")
    difference = col(f"a.{class_name}") - col(f"b.{class_name}")
    n = F.sum(weight)
    observed_diff = when(weight > 0, difference)
    sum_of_squares = (
        F.sum(weight * difference * difference)
        - F.pow(F.sum(weight * difference), 2) / n
    )
    # Clamp so that floating-point error cannot make the variance negative or larger than the observed range allows.
    sum_of_squares = least(
        greatest(sum_of_squares, lit(0.0)),
        n * F.pow((F.max(observed_diff) - F.min(observed_diff)) / 2, 2),
    )
    return when(n > 1, sum_of_squares / (n - 1) / n)
