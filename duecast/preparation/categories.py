"""Weight of evidence (WOE) encoding: the log ratio of a category's share of late orders to its share of on-time ones."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from operator import gt

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    create_map,
    greatest,
    lit,
    ln,
    min_by,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from duecast.config import LABEL_COL
from duecast.functions.expressions import band, sum_if
from duecast.operators.frames import create_local_df
from duecast.orders.outcomes import outcome_counts, outcome_totals
from duecast.sources.storage import reliable_checkpoint

UNKNOWN = "unknown"
MIN_SHARE = 1e-6
MAX_INLINE_CATEGORIES = 512
# Information value thresholds above which a feature is rated strong or medium.
IV_STRENGTH_BANDS = ((0.3, "strong"), (0.1, "medium"))


def with_woe(counts_df: DataFrame) -> DataFrame:
    """Add ``late_share``, ``on_time_share`` and ``woe`` to per-group counts.

    Expects ``n_orders`` and ``n_late``, plus the overall totals ``all_orders`` and ``all_late``. A zero share is
    replaced with ``MIN_SHARE`` so that the logarithm is defined.
    """

    def nonzero_share(count: Column, total: Column) -> Column:
        return when(count == 0, MIN_SHARE).otherwise(count / total)

    all_late = greatest("all_late", lit(1))
    all_on_time = greatest(col("all_orders") - all_late, lit(1))
    late_share = nonzero_share(col("n_late"), all_late)
    on_time_share = nonzero_share(col("n_orders") - col("n_late"), all_on_time)
    return counts_df.withColumns(
        {
            "late_share": late_share,
            "on_time_share": on_time_share,
            "woe": ln(late_share / on_time_share),
        }
    )


def information_value() -> Column:
    """Aggregate ``with_woe`` output to the information value: how well the groups separate late from on-time orders."""
    return zeroifnull(
        F.sum((col("late_share") - col("on_time_share")) * col("woe"))
    ).alias("iv")


@dataclass(frozen=True)
class CategoryEncoding:
    """Fitted mode imputation and WOE weights for the categorical features.

    ``weights`` has one row per ``feature`` and ``category``. It stays a DataFrame because the cardinality of
    a string column is unbounded.
    """

    modes: Mapping[str, str]
    n_missing: Mapping[str, int]
    weights: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame, features: Sequence[str]) -> CategoryEncoding:
        """Fit all features in one pass. Nulls are imputed with the mode, with ties broken by the smallest value."""
        unpivoted_df = train_df.unpivot(
            LABEL_COL, list(features), "feature", "category"
        )
        counts_df = reliable_checkpoint(
            unpivoted_df.groupBy("feature", "category").agg(*outcome_counts())
        )
        is_missing = col("category").isNull()
        n_orders = col("n_orders")
        stats_df = counts_df.groupBy("feature").agg(
            coalesce(
                min_by("category", struct(is_missing, -n_orders, "category")),
                lit(UNKNOWN),
            ).alias("mode"),
            sum_if(is_missing, n_orders).alias("n_missing"),
            F.sum(n_orders).alias("all_orders"),
            F.sum("n_late").alias("all_late"),
        )
        rows = stats_df.collect()
        broadcast_stats_df = broadcast(
            create_local_df(train_df.sparkSession, rows, stats_df.schema.toDDL())
        )
        imputed_df = (
            counts_df.join(broadcast_stats_df, "feature")
            .groupBy(
                "feature",
                coalesce("category", "mode").alias("category"),
                "all_orders",
                "all_late",
            )
            .agg(*outcome_totals())
        )
        return cls(
            modes=dict.fromkeys(features, UNKNOWN)
            | {row.feature: row.mode for row in rows},
            n_missing=dict.fromkeys(features, 0)
            | {row.feature: row.n_missing for row in rows},
            weights=with_woe(imputed_df).drop("all_orders", "all_late"),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each category with its WOE. Categories unseen in training get the neutral value 0.

        A small weights table is inlined into the plan as map literals; a large one is joined.
        """
        df = df.fillna(dict(self.modes))
        if len(self._first_weights) <= MAX_INLINE_CATEGORIES:
            return df.withColumns(
                {name: self._inline_lookup(name) for name in self.modes}
            )
        for name in self.modes:
            lookup_df = self.weights.where(col("feature") == name).select(
                col("category").alias("_category"), "woe"
            )
            joined_df = df.join(lookup_df, col(name) == col("_category"), "left")
            df = joined_df.withColumn(name, zeroifnull("woe")).drop("_category", "woe")
        return df

    def information_values(self) -> DataFrame:
        """Return each feature's information value (``iv``) and strength rating."""
        features_df = create_local_df(
            self.weights.sparkSession,
            [(name,) for name in self.modes],
            "feature string",
        )
        iv_df = features_df.join(
            self.weights.groupBy("feature").agg(information_value()), "feature", "left"
        ).fillna(0.0)
        return iv_df.withColumn(
            "strength", band(col("iv"), gt, IV_STRENGTH_BANDS, otherwise="weak")
        )

    @cached_property
    def _first_weights(self) -> list[Row]:
        return self.weights.select("feature", "category", "woe").take(
            MAX_INLINE_CATEGORIES + 1
        )

    def _inline_lookup(self, feature: str) -> Column:
        feature_rows = [row for row in self._first_weights if row.feature == feature]
        lookup = create_map(
            *(lit(item) for row in feature_rows for item in (row.category, row.woe))
        )
        return zeroifnull(try_element_at(lookup.cast("map<string, double>"), feature))
