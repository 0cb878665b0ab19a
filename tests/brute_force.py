"""Brute-force reference implementations for checking the library's distributed computations."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from duecast.config import LABEL_COL


def auc(labels, scores) -> float:
    """Compute ROC AUC as the fraction of (late, on-time) pairs ranked correctly, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1, None] - scores[None, labels == 0]).mean() + 1) / 2
    )


def compute_table_auc(scored_df: DataFrame, score_col: str = "score") -> float:
    """Compute the ROC AUC of a scored DataFrame."""
    return auc(*zip(*scored_df.select(LABEL_COL, score_col).collect()))


def find_best_threshold(labels, scores, metric, percents=range(10, 80)) -> float:
    """Return the lowest threshold that maximizes ``metric(tp, fp, fn)``, or 0.5 if the metric is never positive."""
    labels, scores = np.asarray(labels), np.asarray(scores)

    def evaluate_threshold(percent: int) -> float:
        predictions = scores >= percent / 100
        return metric(
            labels[predictions].sum(),
            (1 - labels[predictions]).sum(),
            labels[~predictions].sum(),
        )

    best_percent = max(percents, key=evaluate_threshold)
    return best_percent / 100 if evaluate_threshold(best_percent) > 0 else 0.5


def find_nearest_neighbors(distances: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's k nearest neighbors, excluding itself and breaking ties by lowest index."""
    masked_distances = distances.round(9) + np.diag(np.full(len(distances), np.inf))
    return np.argsort(masked_distances, axis=1, kind="stable")[
        :, : min(k, len(distances) - 1)
    ]


def distance_matrix(vectors: np.ndarray) -> np.ndarray:
    """Compute pairwise Euclidean distances."""
    return np.sqrt(
        [
            np.einsum("ij,ij->i", diffs, diffs)
            for diffs in (vectors - vector for vector in vectors)
        ]
    )


def matrix(df: DataFrame, *sort_cols: str) -> tuple[np.ndarray, np.ndarray]:
    """Collect the feature matrix and labels as NumPy arrays, ordered by ``sort_cols``."""
    pdf = df.toArrow().to_pandas().sort_values(list(sort_cols))
    return np.stack(pdf["features"]), pdf[LABEL_COL].to_numpy()
