"""Datasets for model training and evaluation."""

from __future__ import annotations

import threading
from collections.abc import Callable, MutableMapping, Sequence
from dataclasses import dataclass, field
from weakref import WeakValueDictionary

from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit

from duecast.config import LABEL_COL
from duecast.functions.expressions import double_array
from duecast.preparation.splits import (
    ClassCounts,
    assemble_features,
    filter_candidate_features,
)
from duecast.sources.storage import reliable_checkpoint

TRAINING_COLUMNS = ("row_id", "is_synthetic", LABEL_COL, "features")


@dataclass(frozen=True, eq=False)
class TrainingSet:
    """Labelled feature arrays that are cheap to re-read, along with the feature names.

    ``row_id`` is the order id, or the index of an oversampled row when ``is_synthetic`` is true.
    """

    rows: DataFrame
    features: tuple[str, ...]
    counts: ClassCounts
    _layouts: dict[int, DataFrame] = field(default_factory=dict, init=False, repr=False)
    _lock: threading.Lock = field(
        default_factory=threading.Lock, init=False, repr=False
    )
    _derived: MutableMapping[str, TrainingSet] = field(
        default_factory=WeakValueDictionary, init=False, repr=False
    )
    _deriving: threading.RLock = field(
        default_factory=threading.RLock, init=False, repr=False
    )

    @classmethod
    def store(cls, df: DataFrame, features: Sequence[str]) -> TrainingSet:
        """Checkpoint the rows so that fits never recompute their lineage, even after executor loss."""
        checkpointed_df = reliable_checkpoint(df.select(*TRAINING_COLUMNS))
        return cls(checkpointed_df, tuple(features), ClassCounts.of(checkpointed_df))

    @classmethod
    def of_orders(cls, orders_df: DataFrame, features: Sequence[str]) -> TrainingSet:
        """Build a checkpointed training set from real orders with a label and a ``features`` array."""
        return cls.store(_as_training_rows(orders_df), features)

    @property
    def spark(self) -> SparkSession:
        """The Spark session of the underlying DataFrame."""
        return self.rows.sparkSession

    def narrowed(self, features: Sequence[str]) -> TrainingSet:
        """Return a view with a subset of the features. It reuses this set's checkpoints and writes none of its own."""
        selected_features = double_array(
            get("features", self.features.index(name)) for name in features
        )
        return _SlicedTrainingSet(
            self.rows.withColumn("features", selected_features),
            tuple(features),
            self.counts,
            self,
        )

    def derived(self, name: str, factory: Callable[[], TrainingSet]) -> TrainingSet:
        """Get or create a derived set with ``factory``. It stays cached by name while any caller holds a reference."""
        with self._deriving:
            if (training_set := self._derived.get(name)) is None:
                training_set = self._derived[name] = factory()
            return training_set

    def vectors(self, n_partitions: int) -> DataFrame:
        """Return each row's label and MLlib vector, checkpointed once per partition count and shared across fits.

        MLlib samples rows by position, so fixed partitioning and sort order keep fits and task retries deterministic.
        """
        with self._lock:
            if n_partitions not in self._layouts:
                partitioned_df = self.rows.repartition(
                    n_partitions, "row_id"
                ).sortWithinPartitions("row_id", "is_synthetic")
                self._layouts[n_partitions] = reliable_checkpoint(
                    partitioned_df.select(
                        LABEL_COL, array_to_vector("features").alias("features")
                    )
                )
            return self._layouts[n_partitions]


@dataclass(frozen=True, eq=False)
class _SlicedTrainingSet(TrainingSet):
    wider: TrainingSet

    def vectors(self, n_partitions: int) -> DataFrame:
        feature_indices = [self.wider.features.index(name) for name in self.features]
        slicer = VectorSlicer(
            inputCol="features", outputCol="chosen", indices=feature_indices
        )
        return slicer.transform(self.wider.vectors(n_partitions)).select(
            LABEL_COL, col("chosen").alias("features")
        )


@dataclass(frozen=True)
class ModelData:
    """The preprocessed splits, assembled for a given feature list."""

    rows: DataFrame
    features: tuple[str, ...]

    @classmethod
    def of(cls, prepared_df: DataFrame, requested_features: Sequence[str]) -> ModelData:
        """Assemble the requested features from ``ModelSplits.rows``, skipping names that are not candidate features."""
        features = filter_candidate_features(prepared_df, requested_features)
        return cls(
            assemble_features(
                prepared_df,
                features,
                "order_id",
                "split",
                LABEL_COL,
                "in_balanced_train",
            ),
            features,
        )

    def split(self, name: str) -> DataFrame:
        """Return the orders in one split, with their original class distribution."""
        return self.rows.where(col("split") == name)

    def stored_val(self) -> DataFrame:
        """Return the validation orders, checkpointed for jobs that score them repeatedly."""
        return reliable_checkpoint(self.split("val"))

    def whole_train(self) -> TrainingSet:
        """Return all training orders. They are a projection of stored rows, so only their vectors are checkpointed."""
        train_df = self.split("train")
        return TrainingSet(
            _as_training_rows(train_df), self.features, ClassCounts.of(train_df)
        )

    def balanced_train(self) -> TrainingSet:
        """Return the late training orders and the on-time orders retained by undersampling."""
        return TrainingSet.of_orders(
            self.rows.where("in_balanced_train"), self.features
        )


def _as_training_rows(orders_df: DataFrame) -> DataFrame:
    return orders_df.withColumns(
        {"row_id": col("order_id"), "is_synthetic": lit(False)}
    ).select(*TRAINING_COLUMNS)
