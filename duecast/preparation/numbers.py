"""Fit the numeric transforms: median imputation, percentile clipping and standardisation."""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from duecast.functions.expressions import clip, nan_as_null
from duecast.functions.sums import reproducible_sum
from duecast.operators.frames import unpivot_numeric
from duecast.operators.quantiles import SortedColumns, interpolate, bracketing_ranks

CLIP_QUANTILES = (Fraction(1, 100), Fraction(99, 100))


@dataclass(frozen=True)
class NumberTransform:
    """Preprocessing parameters for one numeric feature. A step whose parameters are None is skipped.

    ``n_rows`` is the number of training rows. ``reach`` is their maximum absolute deviation from ``fill`` after
    imputation and clipping.
    """

    n_rows: int = 0
    n_missing: int = 0
    fill: float | None = None
    reach: float | None = None
    low: float | None = None
    high: float | None = None
    center: float | None = None
    spread: float | None = None

    def apply(self, column: str) -> Column:
        """Return an expression that imputes, clips and scales ``column``."""
        value = nan_as_null(col(column).cast("double"))
        if self.fill is not None:
            value = coalesce(value, lit(self.fill))
        if self.low is not None:
            value = clip(value, self.low, self.high)
        if self.center is not None:
            value = (value - self.center) / self.spread
        return value


@dataclass(frozen=True)
class _ImputedColumn:
    """Rank mapping for a sorted column after median imputation.

    Imputation inserts copies of the median in the middle of the sorted values. Ranks after imputation therefore
    map to raw ranks, and one rank selection on the raw values gives both the median and the percentiles.
    """

    n_values: int
    n_rows: int
    is_clipped: bool

    def raw_ranks(self) -> set[int]:
        """Return the ranks of the raw values that ``fit`` needs."""
        return bracketing_ranks([self._middle]) | set(
            map(self._raw_rank, bracketing_ranks(self._ends))
        ) - {None}

    def fit(self, raw_values: Mapping[int, float]) -> NumberTransform:
        """Fit the transform from the raw values at ``raw_ranks``."""
        median = interpolate(raw_values, self._middle)
        imputed_values = {
            rank: raw_values.get(self._raw_rank(rank), median)
            for rank in bracketing_ranks(self._ends)
        }
        low, high = (interpolate(imputed_values, position) for position in self._ends)
        transform = NumberTransform(
            self.n_rows,
            self.n_rows - self.n_values,
            median,
            max(median - low, high - median),
        )
        return replace(transform, low=low, high=high) if self.is_clipped else transform

    @property
    def _middle(self) -> Fraction:
        return Fraction(self.n_values - 1, 2)

    @property
    def _ends(self) -> list[Fraction]:
        return [
            quantile * Fraction(self.n_rows - 1)
            for quantile in (CLIP_QUANTILES if self.is_clipped else (0, 1))
        ]

    def _raw_rank(self, rank: int) -> int | None:
        """Map a rank after imputation to its raw rank, or to None if the value is imputed."""
        n_lower_half = (self.n_values + 1) // 2
        n_imputed = self.n_rows - self.n_values
        if rank < n_lower_half:
            return rank
        return None if rank < n_lower_half + n_imputed else rank - n_imputed


def fit_imputation_and_clipping(
    train_df: DataFrame, features: Sequence[str], clipped: Collection[str] = ()
) -> dict[str, NumberTransform]:
    """Fit every feature's exact median and, for ``clipped`` features, the exact percentiles after imputation."""
    sorted_cols = SortedColumns(train_df, features)
    columns = {
        name: _ImputedColumn(n, sorted_cols.n_rows, name in clipped)
        for name, n in sorted_cols.counts.items()
        if n
    }
    raw_values = sorted_cols.at_ranks(
        {name: column.raw_ranks() for name, column in columns.items()}
    )
    all_null_transform = NumberTransform(
        sorted_cols.n_rows, n_missing=sorted_cols.n_rows
    )
    return {
        name: (
            columns[name].fit(raw_values[name])
            if name in columns
            else all_null_transform
        )
        for name in features
    }


def fit_scaling(
    train_df: DataFrame, transforms: Mapping[str, NumberTransform]
) -> dict[str, NumberTransform]:
    """Add the mean and population standard deviation of the imputed and clipped values to each transform.

    A constant feature gets a spread of 1. Both statistics are bitwise reproducible across runs, and so are the
    samples and trees that depend on them.
    """
    fitted = {
        name: replace(transform, center=transform.fill, spread=1.0)
        for name, transform in transforms.items()
        if transform.reach == 0
    }
    if non_constant := [
        (name, transform) for name, transform in transforms.items() if transform.reach
    ]:
        # Centring on the median and dividing by reach bounds every feature to [-1, 1] and avoids catastrophic cancellation.
        normalised_cols = [
            replace(transform, center=transform.fill, spread=transform.reach).apply(
                name
            )
            for name, transform in non_constant
        ]
        n_rows = non_constant[0][1].n_rows
        value = col("value")
        moments = [
            reproducible_sum(power, 1.0, n_rows) / n_rows
            for power in (value, value * value)
        ]
        for column_no, mean, mean_square in (
            unpivot_numeric(train_df, normalised_cols)
            .groupBy("column_no")
            .agg(*moments)
            .collect()
        ):
            name, transform = non_constant[column_no]
            stddev = math.sqrt(mean_square - mean**2)
            fitted[name] = replace(
                transform,
                center=transform.fill + transform.reach * mean,
                spread=transform.reach * stddev,
            )
    return {**transforms, **fitted}
