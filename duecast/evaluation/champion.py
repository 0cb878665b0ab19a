"""Champion model selection on the validation split, and performance tracking over later periods."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    struct,
)

from duecast.config import PURCHASE_TS_COL
from duecast.evaluation import metrics
from duecast.evaluation.scores import ENSEMBLE_MODEL_NAME
from duecast.evaluation.thresholds import (
    BEST_F1,
    FALLBACK_THRESHOLD,
    ThresholdStrategy,
    choose_thresholds,
    get_thresholds_by_strategy,
)
from duecast.functions.dates import year_month
from duecast.orders.outcomes import late_pct
from duecast.sources.storage import materialize, reliable_checkpoint

MODEL_SPLIT_KEYS = ("model_name", "split")
LEADERBOARD_METRICS = (
    *metrics.RANKING_COLUMNS,
    *metrics.CONFUSION_COLUMNS,
    *metrics.RATE_COLUMNS,
)
BACKTEST_METRICS = (*LEADERBOARD_METRICS, "claims_avoided", "saving")


@dataclass(frozen=True)
class ChampionConfig:
    """Candidate models and threshold strategies for champion selection.

    The champion is the candidate with the highest validation AUC, rounded to ``auc_places`` decimals; ties go to
    the first listed. Its threshold comes from the first of ``strategies``, and all other models use the default.
    """

    candidates: tuple[str, ...] = (
        "forest",
        ENSEMBLE_MODEL_NAME,
        "boost_shallow",
        "boost_leaf",
    )
    auc_places: int | None = 4
    strategies: tuple[ThresholdStrategy, ...] = (BEST_F1,)
    default_threshold: float = metrics.DEFAULT_THRESHOLD

    def winner(self, leaderboard_df: DataFrame) -> str | None:
        """Return the champion's name from ``model_name`` and ``auc`` rows, or None if no candidate has an AUC."""
        candidates_df = leaderboard_df.where(
            col("auc").isNotNull() & col("model_name").isin(*self.candidates)
        )
        auc_by_model = dict(candidates_df.select("model_name", "auc").collect())
        if self.auc_places is not None:
            auc_by_model = {
                name: round(auc, self.auc_places) for name, auc in auc_by_model.items()
            }
        return max(
            (name for name in self.candidates if name in auc_by_model),
            key=auc_by_model.get,
            default=None,
        )


@dataclass(frozen=True)
class Champion:
    """The selected model, its threshold per strategy, and the active threshold."""

    name: str | None
    thresholds: Mapping[str, float]
    threshold: float

    def matches(self) -> Column:
        """Return a null-safe predicate for rows whose ``model_name`` is the champion's."""
        return col("model_name").eqNullSafe(self.name)


def build_leaderboard(
    val_counts_df: DataFrame, rule: ChampionConfig = ChampionConfig()
) -> DataFrame:
    """Compute each model's validation metrics at the default threshold and flag the champion."""
    with_threshold_df = val_counts_df.withColumn(
        "threshold", lit(rule.default_threshold)
    )
    leaderboard_df = reliable_checkpoint(
        metrics.build_evaluation_report(with_threshold_df, ["model_name"]).select(
            "model_name", *LEADERBOARD_METRICS
        )
    )
    return leaderboard_df.withColumn(
        "is_champion", col("model_name").eqNullSafe(rule.winner(leaderboard_df))
    )


def choose_champion(
    counts_df: DataFrame, rule: ChampionConfig = ChampionConfig()
) -> Champion:
    """Select the champion and its thresholds from counts by model and split, using only the validation split."""
    val_df = counts_df.where(
        (col("split") == "val") & col("model_name").isin(*rule.candidates)
    )
    name = rule.winner(metrics.ranking_metrics(val_df, ["model_name"]))
    thresholds = get_thresholds_by_strategy(
        val_df.where(col("model_name") == name), rule.strategies
    )
    return Champion(name, thresholds, thresholds[rule.strategies[0].name])


def backtest(counts_df: DataFrame, champion: Champion) -> DataFrame:
    """Compute the champion's metrics for each split in ``counts_df`` at the threshold selected on validation."""
    champion_df = counts_df.where(champion.matches()).withColumn(
        "threshold", lit(champion.threshold)
    )
    return metrics.build_evaluation_report(champion_df, MODEL_SPLIT_KEYS).select(
        "split", "model_name", "threshold", *BACKTEST_METRICS
    )


def publish_summary(report_df: DataFrame, path: str) -> DataFrame:
    """Write a backtest report as one JSON record with metrics nested by split, then read it back and flatten it."""
    metrics_by_split = map_from_entries(
        collect_list(struct("split", struct(*BACKTEST_METRICS)))
    )
    summary_df = (
        report_df.coalesce(1)
        .groupBy("model_name", "threshold")
        .agg(metrics_by_split.alias("metrics"))
    )
    summary_df.write.json(path, mode="overwrite", ignoreNullFields=False)
    stored_df = report_df.sparkSession.read.json(
        path, summary_df.schema, mode="FAILFAST"
    )
    exploded_df = stored_df.select(
        "model_name", "threshold", explode("metrics").alias("split", "figures")
    )
    return exploded_df.select("split", "model_name", "threshold", "figures.*")


def unpivot_report(report_df: DataFrame, metric_cols: Sequence[str]) -> DataFrame:
    """Unpivot a backtest report to one row per split and metric for charting. Null values are retained."""
    return report_df.unpivot("split", list(metric_cols), "metric", "metric_value")


def compute_monthly_stability(
    scored_df: DataFrame, strategy: ThresholdStrategy = BEST_F1
) -> DataFrame:
    """Compute each model's AUC, recall and F1 per purchase month, at its threshold selected on validation."""
    monthly_df = reliable_checkpoint(
        scored_df.withColumn("year_month", year_month(PURCHASE_TS_COL)).drop(
            "order_id", PURCHASE_TS_COL
        )
    )
    selected_df = choose_thresholds(
        metrics.to_unit_counts(monthly_df.where("split = 'val'")),
        ["model_name"],
        [strategy],
    )
    thresholds_df = materialize(
        selected_df.select("model_name", "threshold"), "thresholds"
    )
    group_cols = ("model_name", "year_month")
    counts_df = metrics.counts_by_score(monthly_df, group_cols).join(
        thresholds_df, "model_name", "left"
    )
    report_df = metrics.build_evaluation_report(
        counts_df.fillna({"threshold": FALLBACK_THRESHOLD}), group_cols
    )
    return report_df.select(
        *group_cols, "n_orders", late_pct(), "auc", "threshold", "recall", "f1"
    )
