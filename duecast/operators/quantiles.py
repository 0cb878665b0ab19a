"""Exact quantiles of many columns without sorting, shuffling or collecting their values.

Spark's ``percentile`` holds every distinct value of a column in one task. Here each pass builds a bounded-size
histogram with map-side aggregation, and the next pass subdivides the buckets that contain a requested rank.
Two passes are enough for a small table, and each additional pass handles a thousand times more rows. A repeated
value, however frequent, is resolved as soon as it is the only distinct value in its bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    floor,
    isnan,
    least,
    lit,
    ln,
    signum,
    when,
)

from duecast.operators.frames import unpivot_numeric, create_local_df

REFINEMENT_FACTOR = 1024
# Logarithms of finite doubles lie within this bound.
_MAX_LOG = 750.0


class _Bucket(NamedTuple):
    """A bucket of ``size`` consecutive sorted values of one column, from ``low`` at ``first_rank`` up to ``high``."""

    column: str
    coarse_cell: int
    first_rank: int
    size: int
    low: float
    high: float

    def value_at(self, rank: int) -> float | None:
        """Return the value at ``rank`` if the bucket's bounds determine it, otherwise None."""
        if rank == self.first_rank or self.low == self.high:
            return self.low
        return self.high if rank == self.first_rank + self.size - 1 else None


class _Histogram:
    """Contiguous buckets of one column, starting at ``first_rank``."""

    def __init__(self, column: str, first_rank: int, buckets: np.ndarray):
        self._column = column
        self._cells = buckets[np.argsort(buckets["low"])]
        self._ends = first_rank + np.cumsum(self._cells["n"])

    def cell_of(self, rank: int) -> _Bucket:
        idx = np.searchsorted(self._ends, rank, side="right")
        coarse_cell, size, low, high = self._cells[idx].tolist()
        return _Bucket(
            self._column, coarse_cell, int(self._ends[idx]) - size, size, low, high
        )


class SortedColumns:
    """Rank-based access to the sorted values of numeric columns, ignoring null and NaN.

    ``df`` is scanned once per pass, so it should be a materialized table or a cheap view of one.
    """

    def __init__(
        self,
        df: DataFrame,
        columns: Sequence[str],
        refinement_factor: int = REFINEMENT_FACTOR,
    ):
        self._frame, self._zoom = df, refinement_factor
        # Add a constant column to get the row count in the same pass.
        buckets = _collect_buckets(self._values([*columns, lit(0)]), "column_no")
        *counts, self.n_rows = (
            int(buckets[i]["n"].sum()) if i in buckets else 0
            for i in range(len(columns) + 1)
        )
        self.counts = dict(zip(columns, counts))
        self._coarse = {
            name: _Histogram(name, 0, buckets[i])
            for i, name in enumerate(columns)
            if i in buckets
        }

    def at_ranks(
        self, ranks: Mapping[str, Iterable[int]]
    ) -> dict[str, dict[int, float]]:
        """Return each column's values at the given zero-based ranks."""
        resolved: dict[str, dict[int, float]] = {name: {} for name in ranks}
        pending = [
            (self._coarse[name].cell_of(rank), rank)
            for name in ranks
            for rank in set(ranks[name])
        ]
        while pending:
            unresolved = []
            for bucket, rank in pending:
                if (value := bucket.value_at(rank)) is None:
                    unresolved.append((bucket, rank))
                else:
                    resolved[bucket.column][rank] = value
            histograms = (
                self._subdivide(sorted({bucket for bucket, _ in unresolved}))
                if unresolved
                else {}
            )
            pending = [
                (histograms[bucket].cell_of(rank), rank) for bucket, rank in unresolved
            ]
        return resolved

    def quantiles(self, probabilities: Sequence[Fraction]) -> dict[str, list[float]]:
        """Return each column's linearly interpolated quantiles, or an empty list for a column with no values."""
        positions_by_col = {
            name: [p * (n - 1) for p in probabilities if n]
            for name, n in self.counts.items()
        }
        values = self.at_ranks(
            {
                name: bracketing_ranks(positions)
                for name, positions in positions_by_col.items()
            }
        )
        return {
            name: [interpolate(values[name], pos) for pos in positions]
            for name, positions in positions_by_col.items()
        }

    def _values(self, columns: Sequence[Column | str]) -> DataFrame:
        """Unpivot the columns and add ``coarse_cell``, an order-preserving log-scale bucket about 1% wide."""
        value = col("value")
        magnitude = least(ln(F.abs(value)), lit(_MAX_LOG)) + _MAX_LOG
        values_df = unpivot_numeric(self._frame, columns).where(
            value.isNotNull() & ~isnan(value)
        )
        return values_df.withColumn(
            "coarse_cell", (signum(value) * magnitude * 100).cast("bigint")
        )

    def _subdivide(self, buckets: Sequence[_Bucket]) -> dict[_Bucket, _Histogram]:
        """Split each bucket into ``_zoom`` equal-width parts in one pass, or by value if it has at most that many rows."""
        columns = sorted({bucket.column for bucket in buckets})
        parents_df = create_local_df(
            self._frame.sparkSession,
            [
                (i, columns.index(b.column), b.coarse_cell, b.size, b.low, b.high)
                for i, b in enumerate(buckets)
            ],
            "parent_no int, column_no int, coarse_cell bigint, n_values bigint, low double, high double",
        )
        joined_df = self._values(columns).join(
            broadcast(parents_df), ["column_no", "coarse_cell"]
        )
        value = col("value")
        low = col("low")
        high = col("high")
        equal_width_bin = floor((value - low) / (high - low) * self._zoom)
        sub_bucket_key = when(col("n_values") <= self._zoom, value).otherwise(
            equal_width_bin
        )
        binned_df = joined_df.where(value.between(low, high)).withColumn(
            "part", sub_bucket_key
        )
        sub_buckets = _collect_buckets(binned_df, "parent_no", "part")
        return {
            bucket: _Histogram(bucket.column, bucket.first_rank, sub_buckets[i])
            for i, bucket in enumerate(buckets)
        }


def _collect_buckets(
    values_df: DataFrame, histogram_col: str, *sub_bucket_cols: str
) -> dict[int, np.ndarray]:
    """Collect each non-empty bucket's count and bounds. The bucket grid, not the data volume, bounds the result size."""
    buckets_pdf = (
        values_df.groupBy(histogram_col, "coarse_cell", *sub_bucket_cols)
        .agg(
            count("*").alias("n"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .toArrow()
        .to_pandas()
    )
    records = np.asarray(
        buckets_pdf[["coarse_cell", "n", "low", "high"]].to_records(index=False)
    )
    return {
        int(key): records[indices]
        for key, indices in buckets_pdf.groupby(histogram_col).indices.items()
    }


def bracketing_ranks(positions: Iterable[Fraction]) -> set[int]:
    """Return the integer ranks needed to interpolate at the given positions."""
    return {
        rank
        for position in positions
        for rank in (math.floor(position), math.ceil(position))
    }


def interpolate(values: Mapping[int, float], position: Fraction) -> float:
    """Linearly interpolate the value at a fractional position from the values at the adjacent ranks."""
    lower = values[math.floor(position)]
    upper = values[math.ceil(position)]
    weight = float(position % 1)
    return lower if lower == upper else lower * (1 - weight) + upper * weight


def exact_median(df: DataFrame, column: str) -> float | None:
    """Return a column's median, averaging the two middle values for an even count, or None if it has no values."""
    return next(
        iter(SortedColumns(df, [column]).quantiles([Fraction(1, 2)])[column]), None
    )
