"""Logistic regression, random forest and gradient boosting learners that fit MLlib models on a training set.

Hyperparameters are plain values, so they can be logged, compared and reused to reproduce a fit.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from typing import ClassVar

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from duecast.config import LABEL_COL, SEED
from duecast.models.data import TrainingSet
from duecast.models.fitted import MllibModel
from duecast.operators.concurrency import get_heavy_job_semaphore, map_concurrently

MAX_ROWS_PER_TASK = 500_000
MAX_DEPTH = 30
SHALLOW_DEPTH = 6

# Declaring the classes saves MLlib a pass to infer them, and ensures a late probability even when no row is late.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True, kw_only=True)
class Learner(ABC):
    """Base class for learners. If ``balanced``, rows are weighted so that both classes have equal total weight."""

    balanced: bool = True

    # Per-pass cost of launching a task and merging its result, expressed as an equivalent number of rows.
    task_overhead_rows: ClassVar[int]

    def fit(self, train: TrainingSet) -> MllibModel:
        """Fit a model on all rows. The result is independent of partitioning, row order and cluster size."""
        _require(
            train.counts.n_rows > 0 and len(train.features) > 0,
            "A fit needs at least one row and one feature",
        )
        estimator = self._estimator(train)
        with get_heavy_job_semaphore(train.spark):
            return MllibModel(estimator.fit(self._instances(train)), train.features)

    @abstractmethod
    def _estimator(self, train: TrainingSet) -> Estimator:
        """Build the MLlib estimator, raising ValueError if the hyperparameters are invalid."""

    def _instances(self, train: TrainingSet) -> DataFrame:
        n_rows = train.counts.n_rows
        # A pass costs rows / tasks + overhead * tasks, which is minimised at sqrt(rows / overhead). MLlib samples
        # per partition, so the partition count must not depend on the number of cores.
        n_tasks = math.ceil(
            max(math.sqrt(n_rows / self.task_overhead_rows), n_rows / MAX_ROWS_PER_TASK)
        )
        return train.vectors(n_tasks).select(
            "features",
            col(LABEL_COL)
            .cast("double")
            .alias("label", metadata=_BINARY_LABEL_METADATA),
            (train.counts.balancing_weight() if self.balanced else lit(1.0)).alias(
                "weight"
            ),
        )


@dataclass(frozen=True, kw_only=True)
class LogisticLearner(Learner):
    """Logistic regression minimising ``c`` * total log loss + penalty (the L1 norm or half the squared L2 norm)."""

    c: float = 1.0
    penalty: str = "l2"
    max_iterations: int = 3000
    tolerance: float = 1e-6

    task_overhead_rows: ClassVar[int] = 20_000

    def _estimator(self, train: TrainingSet) -> Estimator:
        _require(self.c > 0, f"c must be positive, not {self.c}")
        _require(
            self.penalty in ("l1", "l2"),
            f"penalty must be l1 or l2, not {self.penalty!r}",
        )
        return LogisticRegression(
            # MLlib regularises the mean loss, and the row weights sum to the row count.
            regParam=1 / (self.c * train.counts.n_rows),
            elasticNetParam=float(self.penalty == "l1"),
            standardization=False,
            maxIter=self.max_iterations,
            tol=self.tolerance,
            weightCol="weight",
        )


@dataclass(frozen=True, kw_only=True)
class RandomForestLearner(Learner):
    """Random forest with bootstrap sampling and sqrt(n_features) candidate features per split."""

    n_trees: int = 100
    max_depth: int = 8
    min_leaf_rows: int = 1
    seed: int = SEED

    task_overhead_rows: ClassVar[int] = 250

    def _estimator(self, train: TrainingSet) -> Estimator:
        return RandomForestClassifier(
            numTrees=self.n_trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy="sqrt",
            # The cache holds several copies of a node ID per row and tree, and does not speed up shallow trees.
            cacheNodeIds=self.max_depth > SHALLOW_DEPTH,
            seed=self.seed,
            weightCol="weight",
        )


@dataclass(frozen=True, kw_only=True)
class GradientBoostingLearner(Learner):
    """Gradient boosting on log loss. MLlib grows trees level-wise, so ``max_leaves`` rounds up to a power of two."""

    balanced: bool = False
    n_trees: int = 200
    max_leaves: int = 31
    learning_rate: float = 0.1
    min_leaf_rows: int = 20
    feature_share: float = 1.0
    row_share: float = 1.0
    seed: int = SEED

    task_overhead_rows: ClassVar[int] = 10_000

    def _estimator(self, train: TrainingSet) -> Estimator:
        for name in ("learning_rate", "feature_share", "row_share"):
            _require(
                0 < getattr(self, name) <= 1,
                f"{name} must be above 0 and at most 1, not {getattr(self, name)}",
            )
        _require(self.n_trees >= 1, f"n_trees must be positive, not {self.n_trees}")
        _require(
            self.min_leaf_rows >= 0,
            f"min_leaf_rows must not be negative, but is {self.min_leaf_rows}",
        )
        _require(
            2 <= self.max_leaves <= 2**MAX_DEPTH,
            f"No tree can have {self.max_leaves} leaves",
        )
        return GBTClassifier(
            maxIter=self.n_trees,
            maxDepth=math.ceil(math.log2(self.max_leaves)),
            stepSize=self.learning_rate,
            minInstancesPerNode=max(self.min_leaf_rows, 1),
            featureSubsetStrategy=(
                "all" if self.feature_share == 1 else repr(self.feature_share)
            ),
            subsamplingRate=self.row_share,
            seed=self.seed,
            weightCol="weight",
        )


def fit_all(
    learners: Mapping[str, Learner], train: TrainingSet
) -> dict[str, MllibModel]:
    """Fit the learners concurrently and return the models by name."""
    return dict(
        zip(
            learners,
            map_concurrently(
                train.spark, lambda learner: learner.fit(train), learners.values()
            ),
        )
    )


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


# The four regularised candidates for champion selection.
STANDARD_LEARNERS: dict[str, Learner] = {
    "logreg": LogisticLearner(c=0.05),
    "forest": RandomForestLearner(n_trees=300, max_depth=8, min_leaf_rows=20),
    "boost_shallow": GradientBoostingLearner(
        n_trees=200,
        max_leaves=8,
        learning_rate=0.05,
        min_leaf_rows=10,
        feature_share=0.7,
        row_share=0.7,
    ),
    "boost_leaf": GradientBoostingLearner(
        n_trees=300,
        max_leaves=15,
        learning_rate=0.05,
        min_leaf_rows=30,
        feature_share=0.7,
        row_share=0.7,
    ),
}

# The sparse model selected by hyperparameter tuning. The tolerance is tight because its coefficients are reported.
SPARSE_LOGISTIC = LogisticLearner(c=0.1731, penalty="l1", tolerance=1e-7)
