"""Shared training utilities for the small models: size-limited sampling of labelled data and gradient descent."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
)

from duecast.config import SEED
from duecast.functions.draws import random_fraction
from duecast.llm.tables import stored

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class SampleLimits:
    """Limits on a training sample's document count and total bytes of text. Texts are never truncated."""

    max_documents: int
    max_bytes: int
    seed: int = SEED


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits, scratch_dir: str
) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``text`` for labelled documents, sampled in hash order up to ``limits``.

    ``labels`` must have ``doc_id`` and ``label`` columns. Labels other than 0 and 1, including nulls, are ignored.
    Rows with the same id are deduplicated by taking the maximum label and minimum text. Null text is treated as empty.
    """
    doc_id = col("doc_id").cast("long").alias("doc_id")
    sample_key = random_fraction("doc_id", "sample", limits.seed)
    texts_df = docs.select(
        doc_id, make_valid_utf8(coalesce("text", lit(""))).alias("text")
    )
    valid_labels_df = labels.select(
        doc_id, col("label").cast("int").alias("label")
    ).where(col("label").isin(0, 1))
    deduped_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.max("label").alias("label")
    )
    matched_labels_df = stored(
        deduped_labels_df.join(texts_df.select("doc_id").distinct(), "doc_id"),
        scratch_dir,
    )
    # Only low keys can be selected, so pre-filter to keep the other rows out of the single task that applies the limit.
    candidates_df = matched_labels_df.where(
        sample_key * matched_labels_df.count() < 2 * limits.max_documents + 100
    )
    selected_df = broadcast(
        candidates_df.orderBy(sample_key).limit(limits.max_documents)
    )
    eligible_df = texts_df.join(selected_df, "doc_id").where(
        octet_length("text") <= limits.max_bytes
    )
    n_partitions = docs.sparkSession.sparkContext.defaultParallelism
    sample_df = stored(
        eligible_df.groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .repartition(n_partitions),
        scratch_dir,
    )

    cumulative_bytes = F.sum("n_bytes").over(Window.orderBy(sample_key))
    sizes_df = sample_df.select(
        "doc_id", octet_length("text").alias("n_bytes")
    ).withColumn("reach", cumulative_bytes)
    cutoff_key = (
        sizes_df.where(col("reach") <= limits.max_bytes)
        .agg(F.max(sample_key))
        .first()[0]
    )
    return sample_df.where(sample_key <= lit(cutoff_key))


def minimize_with_adam(
    weights: Weights,
    gradient_fn: Callable[[Weights], Weights],
    n_steps: int,
    learning_rate: float,
) -> Weights:
    """Optimize weights with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to 0."""
    weights = {name: np.array(value, float) for name, value in weights.items()}
    first_moments, second_moments = (
        {name: np.zeros_like(value) for name, value in weights.items()}
        for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        for name, gradient in gradient_fn(weights).items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.001 * (gradient**2 - second_moments[name])
            direction = (
                first_moments[name]
                / (1 - 0.9**step)
                / (np.sqrt(second_moments[name] / (1 - 0.999**step)) + 1e-8)
            )
            weights[name] -= learning_rate * (1 - (step - 1) / n_steps) * direction
    return weights


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)
