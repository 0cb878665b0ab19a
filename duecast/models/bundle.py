"""Published model bundles: the artifacts needed to score raw master rows, plus training-time metrics."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from duecast.config import HELD_OUT_SPLITS, LABEL_COL
from duecast.evaluation.champion import Champion
from duecast.features.master import Baselines
from duecast.models.fitted import Lineup
from duecast.models.measuring import compute_aucs_by
from duecast.operators.concurrency import run_concurrently
from duecast.operators.frames import create_local_df
from duecast.orders.outcomes import filter_to_splits
from duecast.preparation.fitted import FeaturePreprocessor
from duecast.preparation.splits import assemble_features
from duecast.sources.storage import reliable_checkpoint, read_json, write_json

AUC_TOLERANCE = 0.001


@dataclass(frozen=True)
class Bundle:
    """A publishable model. ``metrics`` holds champion metrics by split, and ``settings`` records how it was chosen."""

    version: str
    champion: Champion
    features: tuple[str, ...]
    baselines: Baselines
    preparation: FeaturePreprocessor
    lineup: Lineup
    metrics: Mapping[str, Mapping[str, float | None]]
    settings: Mapping[str, Any]
    trained_on: date = field(default_factory=date.today)

    @property
    def threshold(self) -> float:
        """The minimum probability at which the champion raises an alert."""
        return self.champion.threshold

    def score(self, master_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Score raw master rows with the champion, returning ``passthrough_cols``, ``probability`` and ``is_alert``."""
        features_df = assemble_features(
            self.preparation.transform(master_df, *passthrough_cols),
            self.features,
            *passthrough_cols,
        )
        scored_df = self.lineup.score(features_df, self.champion.name)
        is_alert = col("score") >= self.threshold
        return scored_df.select(
            *passthrough_cols,
            col("score").alias("probability"),
            is_alert.alias("is_alert"),
        )

    def verify(self, measured_aucs: Mapping[str, float | None]) -> None:
        """Fails unless each split's AUC, measured anew, is the one that was published."""
        for split, measured in measured_aucs.items():
            published = self.metrics[split]["auc"]
            if measured != published and (
                None in (measured, published)
                or abs(measured - published) >= AUC_TOLERANCE
            ):
                raise RuntimeError(
                    f"The reloaded model has AUC {measured} on {split}, but {published} was published"
                )

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the bundle.

        Models and transforms are written to a new directory, and ``summary.json``, which points to it, is written
        last. Until then, readers continue to see the complete previous bundle.
        """
        artifact_dir = f"{self.trained_on}-{uuid4().hex[:12]}"
        run_concurrently(
            spark,
            lambda: self.preparation.save(f"{path}/{artifact_dir}/preparation"),
            lambda: self.lineup.save(spark, f"{path}/{artifact_dir}/models"),
        )
        summary = {
            "version": self.version,
            "trained_on": self.trained_on.isoformat(),
            "folder": artifact_dir,
            "champion": asdict(self.champion),
            "metrics": self.metrics,
            "features": self.features,
            "baselines": asdict(self.baselines),
            "settings": self.settings,
        }
        write_json(spark, f"{path}/summary.json", summary)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Bundle:
        """Load a bundle entirely from storage, raising if any artifact is missing."""
        summary = read_json(spark, f"{path}/summary.json")
        preprocessor, models = run_concurrently(
            spark,
            lambda: FeaturePreprocessor.load(
                spark, f"{path}/{summary['folder']}/preparation"
            ),
            lambda: Lineup.load(spark, f"{path}/{summary['folder']}/models"),
        )
        return cls(
            version=summary["version"],
            champion=Champion(**summary["champion"]),
            features=tuple(summary["features"]),
            baselines=Baselines(**summary["baselines"]),
            preparation=preprocessor,
            lineup=models,
            metrics=summary["metrics"],
            settings=summary["settings"],
            trained_on=date.fromisoformat(summary["trained_on"]),
        )


def compare_reloaded_scores(
    bundle: Bundle, master_df: DataFrame, original_scores_df: DataFrame
) -> DataFrame:
    """Rescore raw master rows with a reloaded bundle and report AUC and max score difference per held-out split."""
    rescored_df = bundle.score(
        filter_to_splits(master_df).where("split != 'train'"), "order_id"
    )
    joined_df = original_scores_df.where("split != 'train'").join(
        rescored_df, "order_id"
    )
    original_score = col("score")
    reloaded_score = col("probability")
    diff_df = reliable_checkpoint(
        joined_df.select(
            "split",
            LABEL_COL,
            F.abs(reloaded_score - original_score).alias("change"),
            reloaded_score.alias("score"),
        )
    )
    reloaded_aucs, diff_stats = run_concurrently(
        master_df.sparkSession,
        lambda: compute_aucs_by(diff_df, "split"),
        diff_df.groupBy("split").agg(count("*"), F.max("change")).collect,
    )
    bundle.verify(reloaded_aucs)
    stats_by_split = dict.fromkeys(HELD_OUT_SPLITS, (0, None)) | {
        split: stats for split, *stats in diff_stats
    }
    rows = [
        (
            split,
            n_orders,
            bundle.threshold,
            bundle.metrics.get(split, {}).get("auc"),
            reloaded_aucs.get(split),
            max_diff,
        )
        for split, (n_orders, max_diff) in stats_by_split.items()
    ]
    schema = "split string, n_orders bigint, threshold double, stored_auc double, reloaded_auc double"
    return create_local_df(
        master_df.sparkSession, rows, f"{schema}, max_difference double"
    )
