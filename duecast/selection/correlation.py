"""Feature correlations and pruning of highly correlated features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession

from duecast.config import LABEL_COL
from duecast.operators.frames import create_local_df
from duecast.preparation.splits import assemble_features

NOISE_FLOOR = 1e-9
# Complements such as same_state and interstate_flag have the same label correlation up to floating-point error.
COMPARISON_DECIMALS = 10


@dataclass(frozen=True)
class Correlations:
    """Absolute Pearson correlations among the label and numeric features; NaN where a variable is constant."""

    variables: tuple[str, ...]
    matrix: np.ndarray

    @classmethod
    def fit(cls, base_df: DataFrame, features: Sequence[str]) -> Correlations:
        """Compute correlations on materialized rows, treating nulls as 0.

        Each task aggregates one small matrix, so no rows are shuffled.
        """
        variables = (LABEL_COL, *features)
        if len(base_df.select(LABEL_COL).take(2)) < 2:
            return cls(variables, np.full((len(variables), len(variables)), np.nan))
        vectors_df = assemble_features(base_df, variables).select(
            array_to_vector("features").alias("vector")
        )
        matrix = np.abs(
            Correlation.corr(vectors_df, "vector").collect()[0][0].toArray()
        )
        return cls(
            variables, np.where(matrix < NOISE_FLOOR, 0.0, np.minimum(matrix, 1.0))
        )

    def between(self, col_a: str, col_b: str) -> float | None:
        """Return the absolute correlation of two columns, or None if it is undefined."""
        value = self.matrix[self.variables.index(col_a), self.variables.index(col_b)]
        return None if np.isnan(value) else float(value)

    def pairs(self, spark: SparkSession) -> DataFrame:
        """Return the upper triangle of the matrix as a DataFrame, with names in ascending order."""
        rows = [
            (col_a, col_b, self.between(col_a, col_b))
            for col_a, col_b in combinations(sorted(self.variables), 2)
        ]
        return create_local_df(
            spark, rows, "feature_a string, feature_b string, abs_r double"
        )

    def redundant(self, features: Sequence[str], threshold: float) -> set[str]:
        """Return the features to drop so that no remaining pair correlates above ``threshold``.

        Each feature is compared, in order, with those selected so far. From each pair above the threshold, the
        feature less correlated with the label is dropped. On a tie, the earlier feature is dropped.
        """

        def rounded_corr(col_a: str, col_b: str) -> float:
            return round(self.between(col_a, col_b) or 0.0, COMPARISON_DECIMALS)

        selected: set[str] = set()
        for candidate in features:
            correlated = {
                name for name in selected if rounded_corr(name, candidate) > threshold
            }
            to_drop = {
                name
                for name in correlated
                if rounded_corr(name, LABEL_COL) <= rounded_corr(candidate, LABEL_COL)
            }
            selected -= to_drop
            if to_drop == correlated:
                selected.add(candidate)
        return set(features) - selected
