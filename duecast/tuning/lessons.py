"""Analyze past tuning studies to estimate hyperparameter importance and choose a trial budget.

Studies differ in their data and objective, so trials are only compared within the same study. Null and non-finite
objective values are treated as missing.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    isnotnull,
    lit,
    regexp_extract,
    struct,
    var_pop,
    when,
    zeroifnull,
)

from duecast.functions.expressions import flag, nan_as_null, safe_divide, sum_if
from duecast.sources.storage import materialize
from duecast.tuning.history import LOGGED_AS

# Boundaries between consecutive bins of each hyperparameter.
HYPERPARAMETER_BIN_EDGES = {
    "c": (0.001, 0.01, 0.1, 1),
    "is_l1": (1,),
    "n_trees": (200, 400, 600, 800),
    "max_leaves": (20, 40, 60, 80),
    "learning_rate": (0.01, 0.02, 0.04, 0.07),
    "min_leaf_rows": (50, 100, 200, 300),
    "feature_share": (0.6, 0.7, 0.8, 0.9),
    "row_share": (0.6, 0.7, 0.8, 0.9),
}
TRIAL_BUDGETS = (2, 5, 10, 20, 50, 100, 150)
REGRET_TOLERANCE = 0.002

_STUDY_KEY = ["model_family", "study_id"]
_DURATION_PATTERN = r"^(\d{1,9}) days? (\d\d):(\d\d):(\d\d(?:\.\d+)?)\z"
# Variance below this threshold is floating-point noise.
_MIN_VARIANCE = 1e-18


def compute_hyperparameter_effects(
    trial_log: DataFrame,
    bin_edges: Mapping[str, Sequence[float]] = HYPERPARAMETER_BIN_EDGES,
) -> DataFrame:
    """Return trial statistics per model family, hyperparameter and bin ``[at_least, below)``.

    A trial's advantage is its objective value minus its study's mean. ``n_best`` counts the trials that reached their
    study's best value. ``importance`` is the fraction of the variance in advantage explained by the hyperparameter's
    bins, or null if there is no variance. Trials are excluded from any hyperparameter they did not log.
    """
    value = _finite_trial_value()
    advantage = col("advantage")
    n_trials = col("n_trials")
    trials_df = trial_log.where(value.isNotNull())
    # Materialize first: Spark can split a skewed key in a join with a stored table, but not with an aggregation.
    study_stats_df = materialize(
        trials_df.groupBy(_STUDY_KEY).agg(
            avg(value).alias("mean"), F.max(value).alias("best")
        ),
        "studies",
    )
    binned_df = trials_df.join(study_stats_df, _STUDY_KEY, "left").select(
        "model_family",
        (value - col("mean")).alias("advantage"),
        (value == col("best")).alias("is_best"),
        inline(
            array(
                *(_bin_hyperparameter(name, edges) for name, edges in bin_edges.items())
            )
        ),
    )
    bin_stats_df = (
        binned_df.where(isnotnull("range_no"))
        .groupBy("model_family", "setting", "range_no", "at_least", "below")
        .agg(
            count("*").alias("n_trials"),
            count_if("is_best").alias("n_best"),
            avg(advantage).alias("mean_advantage"),
            var_pop(advantage).alias("variance"),
        )
    )
    param_window = Window.partitionBy("model_family", "setting")

    def weighted_mean(metric: Column) -> Column:
        return F.sum(n_trials * metric).over(param_window) / F.sum(n_trials).over(
            param_window
        )

    effects_df = bin_stats_df.withColumn(
        "effect", col("mean_advantage") - weighted_mean(col("mean_advantage"))
    )
    explained_variance = weighted_mean(col("effect") ** 2)
    total_variance = explained_variance + weighted_mean(col("variance"))
    importance = when(
        total_variance > _MIN_VARIANCE, explained_variance / total_variance
    )
    return effects_df.withColumn("importance", importance).drop("variance", "effect")


def compute_budget_curve(
    trial_log: DataFrame,
    budgets: Sequence[int] = TRIAL_BUDGETS,
    tolerance: float = REGRET_TOLERANCE,
) -> DataFrame:
    """Return the regret and savings from stopping longer studies at each trial ``budget``, per model family.

    A study's regret is its best value minus its best value within the budget. Failed trials count toward the budget.
    Regret statistics cover the ``n_with_result`` studies that had a value within the budget, and ``n_close_enough``
    counts those within ``tolerance``. Unparseable durations count as zero. Studies are reduced with map-side
    aggregation, without a sort.
    """
    value = _finite_trial_value()
    regret = col("regret")

    def aggregate_at_budget(budget: int) -> Column:
        is_over_budget = col("trial_number") >= budget
        return struct(
            lit(budget).alias("budget"),
            (F.max(value) - F.max(when(~is_over_budget, value))).alias("regret"),
            count_if(is_over_budget).alias("n_beyond"),
            sum_if(is_over_budget, col("seconds")).alias("seconds_beyond"),
        )

    trials_df = trial_log.withColumn(
        "seconds", zeroifnull(parse_duration_seconds("duration"))
    )
    study_stats_df = trials_df.groupBy(_STUDY_KEY).agg(
        array(*map(aggregate_at_budget, sorted(set(budgets)))).alias("stops")
    )
    return (
        study_stats_df.select("model_family", inline("stops"))
        .where("n_beyond > 0")
        .groupBy("model_family", "budget")
        .agg(
            count("*").alias("n_studies"),
            count(regret).alias("n_with_result"),
            count_if(regret <= tolerance).alias("n_close_enough"),
            avg(regret).alias("mean_regret"),
            F.max(regret).alias("max_regret"),
            F.sum("n_beyond").alias("trials_saved"),
            (F.sum("seconds_beyond") / 3600).alias("hours_saved"),
        )
    )


def parse_duration_seconds(duration: Column | str) -> Column:
    """Parse a duration such as ``0 days 00:00:03.25`` into seconds, returning null for any other format."""
    units = enumerate((86_400, 3600, 60, 1), 1)
    return sum(
        regexp_extract(duration, _DURATION_PATTERN, group).try_cast("double") * seconds
        for group, seconds in units
    )


def _finite_trial_value() -> Column:
    return when(F.abs("trial_value") < math.inf, col("trial_value"))


def _bin_hyperparameter(name: str, edges: Sequence[float]) -> Column:
    if name == "is_l1":
        raw_value = coalesce("params_penalty_saga", "params_penalty_ll") == "l1"
    else:
        raw_value = col((LOGGED_AS["logistic"] | LOGGED_AS["boosted"])[name])
    value = nan_as_null(raw_value.cast("double"))
    sorted_edges = lit(sorted(map(float, edges)))
    bin_index = when(value.isNotNull(), sum(flag(value >= edge) for edge in edges))
    return struct(
        lit(name).alias("setting"),
        bin_index.alias("range_no"),
        get(sorted_edges, bin_index - 1).alias("at_least"),
        get(sorted_edges, bin_index).alias("below"),
    )
