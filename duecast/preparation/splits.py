"""Preprocessed dataset splits and feature vector assembly for model training."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when, zeroifnull

from duecast.config import CALENDAR, LABEL_COL, SEED, SplitCalendar
from duecast.functions.expressions import double_array
from duecast.operators.concurrency import run_concurrently
from duecast.operators.sampling import exact_sample_condition
from duecast.orders.outcomes import is_late, filter_to_splits
from duecast.preparation.fitted import FeaturePreprocessor
from duecast.preparation.roles import ROLES, ColumnRoles

ON_TIME_PER_LATE = 3


class ClassCounts(NamedTuple):
    """Row counts per class."""

    n_late: int
    n_on_time: int

    @classmethod
    def of(cls, labelled_df: DataFrame) -> ClassCounts:
        """Count both classes in a single scan."""
        return cls(
            *labelled_df.agg(count_if(is_late()), count_if(~is_late())).collect()[0]
        )

    @property
    def n_rows(self) -> int:
        """Total row count across both classes."""
        return self.n_late + self.n_on_time

    def balancing_weight(self) -> Column:
        """Return a sample weight column that gives each class half of the total weight."""
        late_weight, on_time_weight = (self.n_rows / (2 * max(n, 1)) for n in self)
        return when(is_late(), late_weight).otherwise(on_time_weight)


def undersampling_condition(
    train_df: DataFrame, on_time_per_late: int = ON_TIME_PER_LATE, seed: int = SEED
) -> Column:
    """Return a predicate selecting all late training orders and exactly ``on_time_per_late`` on-time orders for each."""
    counts = ClassCounts.of(train_df)
    sample_size = on_time_per_late * counts.n_late
    if sample_size > counts.n_on_time:
        raise ValueError(
            f"Undersampling needs {sample_size} on-time train orders for {counts.n_late} late ones,"
            f" but there are only {counts.n_on_time}"
        )
    return is_late() | exact_sample_condition(
        train_df.where(~is_late()), "order_id", sample_size, "undersample", seed
    )


@dataclass(frozen=True)
class ModelSplits:
    """All four splits in one DataFrame, with the fitted preprocessor that produced it.

    ``rows`` contains ``order_id``, ``split``, the label, ``in_balanced_train`` and the preprocessed candidate features.
    The balanced training set is flagged rather than copied; the other splits keep their original class distribution.
    """

    rows: DataFrame
    preparation: FeaturePreprocessor

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, preprocessor: FeaturePreprocessor
    ) -> ModelSplits:
        """Read the splits from Parquet, which may be partitioned by split."""
        column_types = {
            "order_id": "bigint",
            "split": "string",
            LABEL_COL: "int",
            "in_balanced_train": "boolean",
        }
        column_types |= dict.fromkeys(preprocessor.candidates, "double")
        schema = ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
        return cls(
            spark.read.schema(schema).parquet(path).select(*column_types), preprocessor
        )


def build_splits(
    master_df: DataFrame,
    calendar: SplitCalendar = CALENDAR,
    roles: ColumnRoles = ROLES,
    seed: int = SEED,
) -> ModelSplits:
    """Fit the preprocessor on the full train split of the materialized master table and apply it to every split."""
    train_df = master_df.where(calendar.within("train"))
    preprocessor, is_sampled = run_concurrently(
        master_df.sparkSession,
        lambda: FeaturePreprocessor.fit(train_df, roles),
        lambda: undersampling_condition(train_df, seed=seed),
    )
    flagged_df = filter_to_splits(master_df, calendar).withColumn(
        "in_balanced_train", (col("split") == "train") & is_sampled
    )
    return ModelSplits(
        preprocessor.transform(
            flagged_df, "order_id", "split", LABEL_COL, "in_balanced_train"
        ),
        preprocessor,
    )


def filter_candidate_features(
    prepared_df: DataFrame,
    requested_features: Sequence[str],
    roles: ColumnRoles = ROLES,
) -> tuple[str, ...]:
    """Return the requested features that are candidates, in order, so no label, key or date leaks into a model."""
    candidates = set(roles.candidates(prepared_df))
    return tuple(name for name in requested_features if name in candidates)


def assemble_features(
    prepared_df: DataFrame, features: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Select ``passthrough_cols`` and a ``features`` array of the given columns in order, replacing nulls with 0."""
    return prepared_df.select(
        *passthrough_cols, double_array(map(zeroifnull, features)).alias("features")
    )
