"""Mix sources to target weights by upsampling and downsampling their documents."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    isnull,
    least,
    lit,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from duecast.config import SEED
from duecast.functions.draws import random_fraction
from duecast.llm.tables import attach, stored, unique_column_name
from duecast.llm.text import apply_text_udf
from duecast.operators.running import with_running_sums
from duecast.sources.storage import scratch_folder


@dataclass(frozen=True)
class MixConfig:
    """Target composition and size of the mix.

    Attributes:
        weights: A mapping from source name to weight, where unlisted sources get 0, or a sequence of weights assigned
            round-robin to the sources in code point order, nulls last.
        budget: Size of the mix as a multiple of the corpus size.
        max_repeats: Cap on each source as a multiple of its size. The excess is redistributed to the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (3, 1, 2)
    budget: float = 1.5
    max_repeats: float = 2.0
    seed: int = SEED

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_repeats) < 0:
            raise ValueError(
                "A recipe needs weights, and none of its numbers may be negative"
            )


def mix_sources(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Replicate each row according to ``compute_copy_counts``, with its columns unchanged. Sizes are word counts."""
    rate_col = unique_column_name(docs, "rate")
    copy_col = unique_column_name(docs, "copy_no")
    targets = compute_source_targets(_compute_doc_sizes(docs), config)
    docs_with_rate = attach(
        docs,
        targets.select("source", col("rate").alias(rate_col)),
        ["source"],
        targets.count(),
    )
    copies = array_repeat(
        lit(0), _sample_copy_count(col(rate_col), _sampling_key(), config)
    )
    return docs_with_rate.withColumn(copy_col, explode(copies)).drop(rate_col, copy_col)


def compute_copy_counts(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return ``doc_id``, ``size`` in words, the ``compute_source_targets`` columns and ``copies`` for each input row.

    The copy count is the source's rate with stochastic rounding: the integer part, plus one with probability equal to
    the fractional part. Sampling uses a hash of the document ID, so it is deterministic across reruns and task retries.

    Null text has size 0, and a null source is treated as a separate source. Repeated rows are each counted. Rows with
    the same ID share the same random value, and rows with a null ID are sampled by a hash of their text.
    Texts are never truncated, empty input returns no rows, and other columns are ignored.
    """
    doc_sizes = stored(_compute_doc_sizes(docs))
    targets = compute_source_targets(doc_sizes, config)
    docs_with_rate = attach(doc_sizes, targets, ["source"], targets.count())
    return docs_with_rate.withColumn(
        "copies", _sample_copy_count(col("rate"), col("draw_key"), config)
    ).drop("draw_key")


def compute_source_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Aggregate ``size`` by ``source`` into ``source_size``, ``target`` and their ratio ``rate`` (0 if no words).

    Scales to any number of sources because only aggregates over them are collected to the driver.
    """
    with scratch_folder(doc_sizes.sparkSession, "mix") as scratch_dir:
        source_sizes = doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        sources = stored(
            _with_source_weights(stored(source_sizes, scratch_dir), config.weights),
            scratch_dir,
        )
        cap = col("source_size") * float(config.max_repeats)
        uncapped_target = col("weight") * _solve_size_per_weight(
            sources, cap, config.budget
        )
        target = when(col("weight") > 0, least(uncapped_target, cap)).otherwise(0.0)
        rate = zeroifnull(try_divide(target, "source_size"))
        return stored(
            sources.select(
                "source", "source_size", target.alias("target"), rate.alias("rate")
            )
        )


def _compute_doc_sizes(docs: DataFrame) -> DataFrame:
    n_words = apply_text_udf(
        lambda texts: pa.array(np.diff(texts.words().bounds)),
        "bigint",
        col("text").cast("binary"),
    )
    return docs.select("doc_id", "source", n_words, _sampling_key()).toDF(
        "doc_id", "source", "size", "draw_key"
    )


def _sampling_key() -> Column:
    return coalesce(col("doc_id").cast("long"), xxhash64("text"))


def _with_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = [
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    ranked = with_running_sums(
        sources, [], [isnull("source"), "source"], {"rank": lit(1)}
    )
    return ranked.withColumn(
        "weight", lit([float(w) for w in weights])[(col("rank") - 1) % len(weights)]
    )


def _solve_size_per_weight(sources: DataFrame, cap: Column, budget: float) -> float:
    """Solve for the size per unit weight of uncapped sources by iteratively redistributing the capped sources' excess."""
    size_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = col("weight") * size_per_weight > cap
        n_capped, remaining_budget, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * float(budget)
            - F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if not uncapped_weight:
            return math.inf
        if n_capped <= prev_n_capped:
            return size_per_weight
        size_per_weight = remaining_budget / uncapped_weight
        prev_n_capped = n_capped


def _sample_copy_count(rate: Column, sampling_key: Column, config: MixConfig) -> Column:
    has_extra_copy = random_fraction(sampling_key, "mix", config.seed) < rate - floor(
        rate
    )
    return floor(rate).cast("int") + has_extra_copy.cast("int")
