"""Statistics over decile bins: population stability index (PSI) and information value (IV).

Bins are fitted once on the base period. Each statistic then takes a single scan for all features, which
produces one row of counts per feature, bin and period.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    get,
    lit,
    ln,
    map_from_entries,
    nullifzero,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from duecast.config import LABEL_COL
from duecast.functions.expressions import round_half_even, nan_as_null, sum_if
from duecast.operators.frames import unpivot_numeric, create_local_df
from duecast.operators.quantiles import SortedColumns
from duecast.orders.outcomes import outcome_counts
from duecast.preparation.categories import information_value, with_woe

N_BINS = 10
MIN_BASE_VALUES = 11
EMPTY_BIN_SHARE = 1e-4
# Values and edges are compared at this precision, so floating-point error cannot move tied values across an edge.
DECIMAL_PLACES = 9

_MISSING_BIN = -1


@dataclass(frozen=True)
class FeatureBins:
    """Ascending bin edges of numeric features. A bin includes its upper edge, and the outer bins are open-ended."""

    base: DataFrame
    edges: Mapping[str, Sequence[float]]

    @classmethod
    def fit(
        cls, base_df: DataFrame, features: Sequence[str], n_bins: int = N_BINS
    ) -> FeatureBins:
        """Fit bin edges at the distinct exact quantiles of the materialized ``base_df``."""
        quantiles = SortedColumns(base_df, features).quantiles(
            [Fraction(i, n_bins) for i in range(n_bins + 1)]
        )
        return cls(
            base_df,
            {
                name: np.unique(np.round(values, DECIMAL_PLACES)).tolist()
                for name, values in quantiles.items()
            },
        )

    def with_flags(self, flag_cols: Sequence[str]) -> FeatureBins:
        """Give each binary flag separate bins for 0 and 1, even if the base period contains only one of the two.

        Quantile binning merges the two values, which hides both the flag's drift and its predictive value.
        """
        return FeatureBins(
            self.base,
            {**self.edges, **dict.fromkeys(flag_cols, (-np.inf, 0.0, np.inf))},
        )

    def information_values(self) -> DataFrame:
        """Return the base-period ``iv`` per ``feature``: how well its bins separate late from on-time orders."""
        return with_woe(self._base_bins).groupBy("feature").agg(information_value())

    def stability(
        self, comparison_df: DataFrame, min_base_values: int = MIN_BASE_VALUES
    ) -> DataFrame:
        """Return ``n_values`` and ``psi`` per ``feature`` in ``comparison_df``. PSI is 0 if the base has too few values."""
        return _compute_psi(
            self._base_bins.join(self._histograms(comparison_df), "column_no", "left"),
            min_base_values,
        )

    def stability_by(self, comparison_df: DataFrame, period_col: str) -> DataFrame:
        """Compute ``stability`` for each value of ``period_col`` in a single scan."""
        bins_df = self._histograms(comparison_df, period_col).join(
            broadcast(self._base_bins), "column_no"
        )
        return _compute_psi(bins_df, MIN_BASE_VALUES, period_col)

    def _binned_counts(self, df: DataFrame, *period_cols: str) -> DataFrame:
        """Count orders and late orders per period, feature and ``bin``."""
        inner_edges = [edges[1:-1] for edges in self.edges.values()]
        width = max([1, *map(len, inner_edges)])
        padded_edges = np.array(
            [[*edges, *[np.inf] * (width - len(edges))] for edges in inner_edges]
        )
        flat_edges = lit(padded_edges.ravel())
        offset = col("column_no") * width
        bin_index = sum(
            (col("value") > get(flat_edges, offset + i)).cast("int")
            for i in range(width)
        )
        return (
            unpivot_numeric(df, list(self.edges), LABEL_COL, *period_cols)
            .withColumn("value", round_half_even(nan_as_null("value"), DECIMAL_PLACES))
            .withColumn("bin", coalesce(bin_index, lit(_MISSING_BIN)))
            .groupBy(*period_cols, "column_no", "bin")
            .agg(*outcome_counts())
        )

    def _histograms(self, comparison_df: DataFrame, *period_cols: str) -> DataFrame:
        return (
            self._binned_counts(comparison_df, *period_cols)
            .groupBy(*period_cols, "column_no")
            .agg(
                sum_if(col("bin") != _MISSING_BIN, col("n_orders")).alias("n_values"),
                map_from_entries(collect_list(struct("bin", "n_orders"))).alias(
                    "histogram"
                ),
            )
        )

    @cached_property
    def _base_bins(self) -> DataFrame:
        """Base-period counts for every bin, including empty ones. A feature without bins gets one row of zeros."""
        counts_by_bin = {
            (col_idx, bin_idx): counts
            for col_idx, bin_idx, *counts in self._binned_counts(self.base).collect()
        }
        rows = []
        for col_idx, (name, edges) in enumerate(self.edges.items()):
            bin_counts = [
                counts_by_bin.get((col_idx, bin_idx), [0, 0])
                for bin_idx in range(len(edges) - 1)
            ] or [[0, 0]]
            totals = [sum(values) for values in zip(*bin_counts)]
            rows += [
                (col_idx, name, bin_idx, *counts, *totals)
                for bin_idx, counts in enumerate(bin_counts)
            ]
        schema = "column_no int, feature string, bin int, n_orders long, n_late long, all_orders long, all_late long"
        return create_local_df(self.base.sparkSession, rows, schema)


def _compute_psi(
    bins_df: DataFrame, min_base_values: int, *period_cols: str
) -> DataFrame:
    """Sum the PSI terms over the base bins. Each input row carries the full comparison ``histogram``."""
    expected = coalesce(
        nullifzero("n_orders") / nullifzero("all_orders"), lit(EMPTY_BIN_SHARE)
    )
    actual = coalesce(
        try_element_at("histogram", "bin") / nullifzero("n_values"),
        lit(EMPTY_BIN_SHARE),
    )
    is_measurable = (count("*") > 1) & (F.sum("n_orders") >= min_base_values)
    return bins_df.groupBy("feature", *period_cols).agg(
        zeroifnull(F.max("n_values")).alias("n_values"),
        when(is_measurable, F.sum((expected - actual) * ln(expected / actual)))
        .otherwise(0.0)
        .alias("psi"),
    )
