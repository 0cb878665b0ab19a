"""Common interface for fitted models: scoring, feature importances and persistence."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.classification import (
    GBTClassificationModel,
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from duecast.evaluation.scores import weighted_mean_score
from duecast.functions.expressions import sigmoid
from duecast.models.trees import Node, TreeEnsemble
from duecast.operators.concurrency import map_concurrently
from duecast.sources.storage import read_json, scratch_folder, write_json

# Below this many trees, scoring in MLlib is faster than transferring the rows to NumPy.
MIN_BATCHED_TREES = 50

_MLLIB_CLASSES = {
    cls.__name__: cls
    for cls in (
        LogisticRegressionModel,
        RandomForestClassificationModel,
        GBTClassificationModel,
    )
}


class Model(ABC):
    """Base class for models that predict the late-delivery probability from a ``features`` array."""

    @abstractmethod
    def score(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the probability as ``output_col``. This is a projection, so ``df`` may be a streaming DataFrame."""

    @abstractmethod
    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory that ``load_model`` can read."""


@dataclass(frozen=True)
class MllibModel(Model):
    """Wrapper for a fitted MLlib logistic regression, random forest or gradient-boosted tree model."""

    inner: (
        LogisticRegressionModel
        | RandomForestClassificationModel
        | GBTClassificationModel
    )
    features: tuple[str, ...]
    _read: list = field(default_factory=list, init=False, repr=False, compare=False)
    _lock: threading.Lock = field(
        default_factory=threading.Lock, init=False, repr=False, compare=False
    )

    def __post_init__(self) -> None:
        # Compute only the probability column. Set the params once so that threads can share the model.
        self.inner.setFeaturesCol("_vector").setProbabilityCol(
            "_classes"
        ).setRawPredictionCol("").setPredictionCol("")

    def score(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        if self.is_linear or len(self.inner.treeWeights) < MIN_BATCHED_TREES:
            scored_df = self.inner.transform(
                df.withColumn("_vector", array_to_vector("features"))
            )
            return scored_df.withColumn(
                output_col, vector_to_array("_classes")[1]
            ).drop("_vector", "_classes")
        # MLlib scores row by row, which is several times slower than evaluating each tree on a whole batch.
        ensemble, node_values = self._nodes(df.sparkSession)
        sums = col("_sums")
        is_boosted = isinstance(self.inner, GBTClassificationModel)
        probability = (
            1.0 - sigmoid(-sums[0]) if is_boosted else sums[1] / (sums[0] + sums[1])
        )
        return (
            df.withColumn("_sums", ensemble.summed(node_values, "features"))
            .withColumn(output_col, probability)
            .drop("_sums")
        )

    @property
    def is_linear(self) -> bool:
        """Whether the model is linear rather than tree-based."""
        return isinstance(self.inner, LogisticRegressionModel)

    def importances(self) -> dict[str, float]:
        """Return each feature's absolute coefficient or, for tree models, its share of the impurity decrease."""
        values = (
            self.inner.coefficients if self.is_linear else self.inner.featureImportances
        )
        return dict(zip(self.features, abs(values.toArray()).tolist()))

    def trees(self, spark: SparkSession) -> TreeEnsemble:
        """Extract the tree ensemble from the serialized model so that it can be truncated or explained.

        Leaf values sum to the log-odds for boosted trees and to the probability for a forest. Cover is total row weight.
        """
        if self.is_linear:
            raise TypeError("A linear model has no trees")
        return self._nodes(spark)[0]

    def _nodes(self, spark: SparkSession) -> tuple[TreeEnsemble, list[np.ndarray]]:
        """Return the cached ensemble and each node's contribution to the log-odds or to a forest's per-class votes."""
        with self._lock:
            if not self._read:
                self._read.extend(self._read_nodes(spark))
            return tuple(self._read)

    def _read_nodes(self, spark: SparkSession) -> tuple[TreeEnsemble, list[np.ndarray]]:
        with scratch_folder(spark, "trees") as tmp_dir:
            self.inner.save(f"{tmp_dir}/model")
            rows = (
                spark.read.parquet(f"{tmp_dir}/model/data")
                .select("treeID", "nodeData.*")
                .toArrow()
                .to_pylist()
            )
        tree_weights = self.inner.treeWeights
        is_boosted = isinstance(self.inner, GBTClassificationModel)
        node_values: dict[tuple[int, int], list[float]] = {}

        def parse_node(row: dict) -> Node:
            # For boosting, the stats are the weight and two moments, and the trees sum to half the log-odds. For a
            # forest, they are the per-class weights, and a tree with an empty bootstrap sample casts no vote.
            stats = row["impurityStats"]
            node_key = (row["treeID"], row["id"])
            if is_boosted:
                cover, value = (
                    stats[0],
                    2 * tree_weights[row["treeID"]] * row["prediction"],
                )
                node_values[node_key] = [value]
            else:
                cover = sum(stats)
                node_values[node_key] = [
                    class_weight / (cover or 1) for class_weight in stats
                ]
                value = node_values[node_key][1] / len(tree_weights)
            if row["leftChild"] < 0:
                return Node(*node_key, leaf_value=value, cover=cover)
            feature, (threshold,) = (
                self.features[row["split"]["featureIndex"]],
                row["split"]["leftCategoriesOrThreshold"],
            )
            return Node(
                *node_key,
                feature,
                threshold,
                row["leftChild"],
                row["rightChild"],
                cover=cover,
            )

        ensemble = TreeEnsemble.from_nodes(map(parse_node, rows), self.features)
        return ensemble, [
            np.array([node_values[node[:2]] for node in tree.nodes])
            for tree in ensemble.trees
        ]

    def save(self, spark: SparkSession, path: str) -> None:
        self.inner.write().overwrite().save(f"{path}/mllib")
        write_json(
            spark,
            f"{path}/model.json",
            {"kind": type(self.inner).__name__, "features": self.features},
        )


@dataclass(frozen=True)
class TreeModel(Model):
    """A boosted model backed by a ``TreeEnsemble``, such as one truncated by early stopping."""

    ensemble: TreeEnsemble

    def score(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        return df.withColumn(output_col, sigmoid(self.ensemble.margin("features")))

    def save(self, spark: SparkSession, path: str) -> None:
        ensemble = self.ensemble
        payload = {
            "kind": "trees",
            "features": ensemble.features,
            "intercept": ensemble.intercept,
            "nodes": ensemble.nodes,
        }
        write_json(spark, f"{path}/model.json", payload)


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model written by ``Model.save``."""
    payload = read_json(spark, f"{path}/model.json")
    if payload["kind"] == "trees":
        nodes = [Node(*fields) for fields in payload["nodes"]]
        return TreeModel(
            TreeEnsemble.from_nodes(nodes, payload["features"], payload["intercept"])
        )
    return MllibModel(
        _MLLIB_CLASSES[payload["kind"]].load(f"{path}/mllib"),
        tuple(payload["features"]),
    )


@dataclass(frozen=True)
class Lineup:
    """Named models with the same features, plus weighted soft-voting ensembles that combine them without refitting."""

    models: Mapping[str, Model]
    votes: Mapping[str, Mapping[str, float]] = field(default_factory=dict)

    def score(self, df: DataFrame, *names: str) -> DataFrame:
        """Replace ``features`` with ``model_name`` and ``score``, one row per named model or ensemble (default: all).

        The input is scanned once, and each model runs once even if it belongs to several voting ensembles.
        """
        names = names or (*self.models, *self.votes)
        members = dict.fromkeys(
            member for name in names for member in self.votes.get(name, [name])
        )
        wide_df, scores = df, {}
        for i, member in enumerate(members):
            wide_df, scores[member] = self.models[member].score(
                wide_df, f"_score_{i}"
            ), col(f"_score_{i}")
        scores |= {
            name: weighted_mean_score(scores, self.votes[name])
            for name in names
            if name in self.votes
        }
        score_structs = [
            struct(lit(name).alias("model_name"), scores[name].alias("score"))
            for name in names
        ]
        return wide_df.select(
            *(name for name in df.columns if name != "features"),
            inline(array(*score_structs)),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save each model to its own subdirectory."""
        map_concurrently(
            spark,
            lambda name: self.models[name].save(spark, f"{path}/{name}"),
            self.models,
        )
        write_json(
            spark,
            f"{path}/lineup.json",
            {"models": list(self.models), "votes": self.votes},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Lineup:
        """Load a collection written by ``save``."""
        manifest = read_json(spark, f"{path}/lineup.json")
        models = map_concurrently(
            spark, lambda name: load_model(spark, f"{path}/{name}"), manifest["models"]
        )
        return cls(dict(zip(manifest["models"], models)), manifest["votes"])
