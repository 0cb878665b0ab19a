"""Queries that evaluate the models in a data directory's prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duecast.config import CALENDAR
from duecast.evaluation import (
    approximate,
    calibration,
    champion,
    impact,
    metrics,
    scores,
    significance,
    thresholds,
)
from duecast.evaluation.champion import MODEL_SPLIT_KEYS
from duecast.orders.views import filter_by_purchase_date
from duecast.sources.csv_files import write_report
from duecast.sources.storage import (
    materialize,
    resolve_output_folder,
    reliable_checkpoint,
)
from duecast.sources.tables import Tables

DASHBOARD_METRICS = ("auc", "gini", "recall", "f1", "alert_precision")


def scored_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's latest score joined with the order's label and split. This is the input to all evaluation."""
    return _load_scored_orders(spark, data_dir).select(*scores.SCORED_COLUMNS)


def soft_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the four models' scores into one soft-voting ensemble score per order, without refitting."""
    return scores.soft_vote(scored_orders(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each model's scores to probabilities that match its observed late rates on validation."""
    sorted_df = scored_orders(spark, data_dir).sortWithinPartitions("model_name")
    return calibration.calibrate(materialize(sorted_df, "scores"))


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion metrics per model and split at the default threshold."""
    return metrics.confusion_metrics(
        metrics.to_unit_counts(scored_orders(spark, data_dir)), MODEL_SPLIT_KEYS
    )


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact AUC, Gini, average precision and KS per model and split."""
    counts_df = metrics.counts_by_score(
        scored_orders(spark, data_dir), MODEL_SPLIT_KEYS
    )
    return metrics.ranking_metrics(counts_df, MODEL_SPLIT_KEYS)


def paired_auc_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the significance of the AUC difference for each split and model pair, on orders scored by both models."""
    return significance.paired_auc_tests(
        materialize(scored_orders(spark, data_dir), "scores")
    )


def approximate_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate AUC and KS per model and split to about three decimal places, without sorting the scores."""
    scored_df = reliable_checkpoint(scored_orders(spark, data_dir).drop("order_id"))
    return approximate.approximate_ranking_metrics(scored_df, MODEL_SPLIT_KEYS)


def roc_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC and precision-recall curves on validation."""
    counts_df = metrics.counts_by_score(
        _load_validation_scores(spark, data_dir), ["model_name"]
    )
    return metrics.roc_pr_curve(counts_df, ["model_name"])


def gain_lift_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's cumulative gain and lift curves on validation."""
    return metrics.gain_lift_curve(
        reliable_checkpoint(_load_validation_scores(spark, data_dir)), ["model_name"]
    )


def threshold_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best-F1 and highest-recall alert thresholds per model and split."""
    return thresholds.choose_thresholds(
        metrics.to_unit_counts(scored_orders(spark, data_dir)), MODEL_SPLIT_KEYS
    )


def overfit_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's train-to-validation AUC gap and its severity band."""
    return metrics.overfit_gaps(ranking_metrics(spark, data_dir))


def business_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net saving from alerts per model and split, with monthly and annual projections."""
    return impact.compute_business_impact(
        metrics.to_unit_counts(scored_orders(spark, data_dir)), MODEL_SPLIT_KEYS
    )


def monthly_model_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's monthly metrics alongside the late rate, to detect performance degradation."""
    return champion.compute_monthly_stability(_load_scored_orders(spark, data_dir))


def model_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the logged models and their ensemble on validation, flag the champion and write ``leaderboard.csv``."""
    all_scores_df = scores.with_ensemble_scores(
        reliable_checkpoint(_load_validation_scores(spark, data_dir))
    )
    leaderboard_df = champion.build_leaderboard(
        metrics.counts_by_score(all_scores_df, ["model_name"])
    )
    return write_report(
        leaderboard_df, f"{resolve_output_folder(spark, output_dir)}/leaderboard.csv"
    )


def champion_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the champion on validation and later splits, and write ``backtest.csv`` and ``champion_summary.json``."""
    report_dir = resolve_output_folder(spark, output_dir)
    return champion.publish_summary(
        _write_backtest_report(spark, data_dir, report_dir),
        f"{report_dir}/champion_summary.json",
    )


def backtest_report_long(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the backtest report and return it in long format (one row per split and metric) for the dashboard."""
    return champion.unpivot_report(
        _write_backtest_report(
            spark, data_dir, resolve_output_folder(spark, output_dir)
        ),
        DASHBOARD_METRICS,
    )


def _load_scored_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return scores.build_scored_orders(tables["model_scores"], tables["shop_orders"])


def _load_validation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    scored_df = scores.build_scored_orders(
        tables["model_scores"],
        filter_by_purchase_date(tables["shop_orders"], *CALENDAR.val),
    )
    return scored_df.where("split = 'val'").select(*scores.SCORED_COLUMNS)


def _write_backtest_report(
    spark: SparkSession, data_dir: str, report_dir: str
) -> DataFrame:
    all_scores_df = scores.with_ensemble_scores(
        reliable_checkpoint(scored_orders(spark, data_dir).where("split != 'train'"))
    )
    counts_df = metrics.counts_by_score(all_scores_df, MODEL_SPLIT_KEYS)
    return write_report(
        champion.backtest(counts_df, champion.choose_champion(counts_df)),
        f"{report_dir}/backtest.csv",
    )
