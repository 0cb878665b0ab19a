"""Comparison of newly trained models on the same orders."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import when
from pyspark.sql.types import StructType

from duecast.evaluation.champion import (
    BACKTEST_METRICS,
    MODEL_SPLIT_KEYS,
    Champion,
    ChampionConfig,
    choose_champion,
)
from duecast.evaluation.metrics import (
    CONFUSION_COLUMNS,
    counts_by_score,
    build_evaluation_report,
    gain_lift_curve,
    overfit_gaps,
    roc_pr_curve,
)
from duecast.models.data import ModelData
from duecast.models.fitted import Lineup
from duecast.operators.concurrency import run_concurrently
from duecast.operators.frames import create_local_df
from duecast.sources.storage import reliable_checkpoint, write_table

COMPARISON_REPORT_SCHEMA = (
    "model_name string, split string, is_champion boolean, threshold double, n_orders bigint, n_late bigint, "
    "auc double, gini double, average_precision double, ks double, tp bigint, fp bigint, tn bigint, fn bigint, "
    "alert_precision double, recall double, f1 double, accuracy double, claims_avoided bigint, saving bigint"
)
# The report columns returned by a training job.
COMPARISON_COLUMNS = (
    *MODEL_SPLIT_KEYS,
    "is_champion",
    "threshold",
    "n_orders",
    "n_late",
    "auc",
    "average_precision",
    "ks",
    *CONFUSION_COLUMNS,
    "recall",
    "f1",
)


@dataclass(frozen=True)
class ModelComparison:
    """Candidate models, the champion and its ``metrics`` by split, and a ``comparison`` report by model and split."""

    lineup: Lineup
    champion: Champion
    metrics: Mapping[str, Mapping[str, float | None]]
    comparison: DataFrame

    @classmethod
    def judge(
        cls, models: Lineup, data: ModelData, rule: ChampionConfig
    ) -> ModelComparison:
        """Select the champion on validation data, then evaluate it at its own threshold and the rest at the default."""
        counts_df = counts_by_score(models.score(data.rows), MODEL_SPLIT_KEYS)
        champion = choose_champion(counts_df, rule)
        if champion.name is None:
            raise ValueError(
                "No champion can be chosen without both late and on-time validation orders"
            )
        threshold = when(champion.matches(), champion.threshold).otherwise(
            rule.default_threshold
        )
        report_df = (
            build_evaluation_report(
                counts_df.withColumn("threshold", threshold), MODEL_SPLIT_KEYS
            )
            .withColumn("is_champion", champion.matches())
            .select(*StructType.fromDDL(COMPARISON_REPORT_SCHEMA).names)
        )
        rows = sorted(report_df.collect(), key=lambda row: (row.model_name, row.split))
        metric_names = ("n_orders", "n_late", *BACKTEST_METRICS)
        metrics = {
            row.split: {name: row[name] for name in metric_names}
            for row in rows
            if row.is_champion
        }
        return cls(
            models,
            champion,
            metrics,
            create_local_df(counts_df.sparkSession, rows, COMPARISON_REPORT_SCHEMA),
        )

    def reports(self) -> dict[str, DataFrame]:
        """Return the comparison report, the champion's backtest and each model's overfit gap."""
        return {
            "comparison": self.comparison,
            "backtest": self.comparison.where("is_champion AND split != 'train'").drop(
                "is_champion"
            ),
            "overfit_gaps": overfit_gaps(self.comparison),
        }


def write_curves(models: Lineup, val_df: DataFrame, output_dir: str) -> None:
    """Write each model's ROC, precision-recall, gain and lift curve points to two Parquet tables."""
    scored_df = reliable_checkpoint(models.score(val_df))
    group_cols = ["model_name"]
    run_concurrently(
        val_df.sparkSession,
        lambda: write_table(
            roc_pr_curve(counts_by_score(scored_df, group_cols), group_cols),
            f"{output_dir}/roc_pr_curve",
        ),
        lambda: write_table(
            gain_lift_curve(scored_df, group_cols), f"{output_dir}/gain_lift_curve"
        ),
    )
