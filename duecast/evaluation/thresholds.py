"""Decision threshold selection for late-order alerts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    max_by,
    rint,
    sequence,
    struct,
    when,
)

from duecast.evaluation.metrics import confusion_agg_exprs, rate_exprs, merge_counts
from duecast.functions.expressions import flag, alias_columns

FALLBACK_THRESHOLD = 0.5


@dataclass(frozen=True)
class ThresholdStrategy:
    """Maximises ``objective`` (``f1`` or ``recall``) over thresholds in 1% steps, subject to ``min_precision``.

    Ties go to the lowest threshold. The fallback threshold is used if no eligible one has a positive objective value.
    """

    name: str
    objective: str
    first_percent: int = 10
    last_percent: int = 79
    min_precision: float = 0.0

    def choice(self) -> Column:
        """Return an aggregate that selects the best sweep row. The fallback ranks below eligible rows and above the rest."""
        objective_value = col(self.objective)
        is_eligible = (
            col("percent").between(self.first_percent, self.last_percent)
            & (col("alert_precision") >= self.min_precision)
            & (objective_value > 0)
        )
        ranking_score = (
            when(is_eligible, objective_value)
            .when(col("threshold") == FALLBACK_THRESHOLD, 0.0)
            .otherwise(-1.0)
        )
        row = struct(
            lit(self.name).alias("strategy"),
            "threshold",
            "alert_precision",
            "recall",
            "f1",
        )
        return max_by(row, struct(ranking_score, -col("percent")))


BEST_F1 = ThresholdStrategy("best_f1", "f1", last_percent=89)
BEST_F1_TUNING = ThresholdStrategy("best_f1_tuning", "f1")
MAX_RECALL = ThresholdStrategy("max_recall", "recall", min_precision=0.08)
STRATEGIES = (BEST_F1, BEST_F1_TUNING, MAX_RECALL)


def sweep_thresholds(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute confusion counts and rates for thresholds in 1% steps, from a histogram of at most 101 bins per group."""
    # Compare against the nearest threshold directly to avoid the floating-point error of floor(100 * score).
    nearest_percent = rint(100 * col("score")).cast("int")
    score_bin = nearest_percent - flag(col("score") < nearest_percent / 100)
    return (
        merge_counts(counts, *group_cols, score_bin.alias("reached"))
        .withColumn("percent", explode(sequence(lit(1), lit(99))))
        .groupBy(*group_cols, "percent")
        .agg(*alias_columns(confusion_agg_exprs(col("reached") >= col("percent"))))
        .withColumns({"threshold": col("percent") / 100, **rate_exprs()})
    )


def choose_thresholds(
    counts: DataFrame,
    group_cols: Sequence[str],
    strategies: Sequence[ThresholdStrategy] = STRATEGIES,
) -> DataFrame:
    """Return the selected ``threshold`` with its precision, recall and F1 for each group and ``strategy``."""
    choices = array(*(strategy.choice() for strategy in strategies)).alias("choices")
    return (
        sweep_thresholds(counts, group_cols)
        .groupBy(*group_cols)
        .agg(choices)
        .select(*group_cols, inline("choices"))
    )


def get_thresholds_by_strategy(
    counts: DataFrame, strategies: Sequence[ThresholdStrategy]
) -> dict[str, float]:
    """Map each strategy name to its selected threshold, given the counts for a single model and split."""
    thresholds = {
        row.strategy: row.threshold
        for row in choose_thresholds(counts, [], strategies).collect()
    }
    return {
        strategy.name: thresholds.get(strategy.name, FALLBACK_THRESHOLD)
        for strategy in strategies
    }
