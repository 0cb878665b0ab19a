"""Approximate AUC and KS with bounded error, computed in two scans without sorting or shuffling the scores.

Bin edges are quantiles of each group's positive-class (late) scores. Each edge is also its own bin, so tied scores
are counted exactly. Regardless of skew, at most a fraction ``s = 1 / n_bins + 2 / accuracy`` of the late orders
falls between two edges. Only the ordering within a bin is lost, which bounds the error at ``s / 2`` for AUC
and ``s`` for KS: 0.0012 and 0.0023 with the defaults.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, get, lit, percentile_approx

from duecast.evaluation.metrics import to_unit_counts, ranking_agg_exprs, merge_counts
from duecast.functions.expressions import flag, search_sorted
from duecast.orders.outcomes import is_late
from duecast.sources.storage import materialize


def approximate_ranking_metrics(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    n_bins: int = 512,
    accuracy: int = 8192,
) -> DataFrame:
    """Compute exact ``n_orders`` and ``n_late`` and approximate ``auc`` and ``ks`` per group.

    ``scored_df`` must be materialized and have non-null group keys.
    """
    quantiles = percentile_approx("score", lit(np.arange(1, n_bins) / n_bins), accuracy)
    edges_df = materialize(
        scored_df.where(is_late()).groupBy(*group_cols).agg(quantiles.alias("edges")),
        "score-edges",
    )
    score, edge_idx = col("score"), col("passed")
    with_edges_df = scored_df.join(edges_df, list(group_cols), "left")
    indexed_df = with_edges_df.withColumn(
        "passed", search_sorted(col("edges"), score, n_bins - 1)
    )
    bin_id = 2 * edge_idx - flag(get("edges", edge_idx - 1) == score)
    counts_df = merge_counts(
        to_unit_counts(indexed_df), *group_cols, bin_id.alias("bin")
    )

    # Each group has fewer than 2 * n_bins rows here, so a plain window is safe.
    group_window = Window.partitionBy(*group_cols)
    cumulative_window = group_window.orderBy(desc("bin"))
    curve_df = counts_df.select(
        "*",
        F.sum("late").over(cumulative_window).alias("caught"),
        F.sum("on_time").over(cumulative_window).alias("false_alarms"),
        F.sum("late").over(group_window).alias("all_late"),
        F.sum("on_time").over(group_window).alias("all_on_time"),
    )
    return (
        curve_df.groupBy(*group_cols)
        .agg(*ranking_agg_exprs())
        .drop("gini", "average_precision")
    )
