"""Shared modelling inputs: the master table, the preprocessed splits and the feature list."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from duecast.features.master import MasterTable, build_modelling_master
from duecast.models.bundle import Bundle
from duecast.models.contest import ModelComparison
from duecast.models.data import ModelData
from duecast.models.fitted import MllibModel
from duecast.operators.concurrency import run_concurrently
from duecast.operators.frames import create_local_df
from duecast.preparation.splits import ModelSplits, build_splits
from duecast.selection.statistical import (
    StatisticalSelection,
    run_statistical_selection,
)
from duecast.sources.tables import Tables


def prepare_and_select(
    master_df: DataFrame,
) -> tuple[ModelSplits, StatisticalSelection]:
    """Build the splits and run feature selection concurrently on the materialised master table."""
    splits, selection = run_concurrently(
        master_df.sparkSession,
        lambda: build_splits(master_df),
        lambda: run_statistical_selection(master_df),
    )
    return splits, selection


@dataclass(frozen=True)
class TrainingContext:
    """Shared training inputs. ``features`` lists the model inputs, and ``psi`` holds every candidate's drift score."""

    master: MasterTable
    splits: ModelSplits
    features: Sequence[str]
    psi: Mapping[str, float]

    @classmethod
    def lay(cls, spark: SparkSession, data_dir: str) -> TrainingContext:
        """Build the context in scratch storage from the raw tables, using the statistically selected features."""
        master = build_modelling_master(Tables(spark, data_dir)).stored()
        splits, selection = prepare_and_select(master.rows)
        return cls(master, splits, selection.kept, selection.psi)

    @cached_property
    def data(self) -> ModelData:
        """The splits with the features assembled into one array column."""
        return ModelData.of(self.splits.rows, self.features)

    def bundle(
        self, comparison: ModelComparison, version: str, settings: Mapping[str, Any]
    ) -> Bundle:
        """Bundle the compared models and the champion with the fitted state needed to turn raw rows into features."""
        return Bundle(
            version=version,
            champion=comparison.champion,
            features=self.data.features,
            baselines=self.master.baselines,
            preparation=self.splits.preparation,
            lineup=comparison.lineup,
            metrics=comparison.metrics,
            settings=settings,
        )

    def importance_report(self, model: MllibModel) -> DataFrame:
        """Rank the model's features by descending importance, with their PSI. Drift matters most in the top features."""
        ranked = sorted(
            model.importances().items(), key=lambda item: (-item[1], item[0])
        )
        rows = [
            (name, importance, rank_no, self.psi[name])
            for rank_no, (name, importance) in enumerate(ranked, 1)
        ]
        schema = "feature string, importance double, rank_no int, psi double"
        return create_local_df(self.master.rows.sparkSession, rows, schema)
