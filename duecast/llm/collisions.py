"""Similarity search over unit vectors using collision-counting LSH on sorted projections (Huang et al., 2015).

Vectors are projected onto random directions, and each projection is sorted. A vector collides with a query in a
projection if it falls in a window centred on the query. For a pair at a given distance the collision count is binomial
regardless of the data, so the count a pair needs to become a candidate for verification follows from the target recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa

from duecast.config import SEED
from duecast.operators.tasks import to_matrix

SIGN_BITS = 32

# Verifying more pairs is cheaper than another pass, so collision counting gets only this share of the false negatives.
_COUNTING_SHARE = 0.01
# Number of queries per batch, small enough that their comparisons across all projections fit in the CPU cache.
_STRIP_QUERIES = 16


@dataclass(frozen=True)
class CosineLSHConfig:
    """Similarity threshold and target recall for cosine LSH.

    Attributes:
        recall: Minimum probability of finding a pair at exactly ``min_cosine``. Closer pairs have higher recall.
        n_projections: Number of random projections. With more, fewer distant pairs reach the collision threshold.
    """

    min_cosine: float = 0.93
    recall: float = 0.999
    n_projections: int = 40
    seed: int = SEED

    def __post_init__(self) -> None:
        if not (
            0 < self.min_cosine < 1
            and 0 < self.recall < 1
            and 0 < self.n_projections < 256
        ):
            raise ValueError(
                "The cosine and the recall must lie between 0 and 1, and the projections number 1 to 255"
            )

    @property
    def angle(self) -> float:
        return math.acos(self.min_cosine)

    @property
    def distance(self) -> float:
        return math.sqrt(2 - 2 * self.min_cosine)

    @property
    def half_window(self) -> float:
        """The half-width that maximises the gap in collision probability between matching and orthogonal pairs."""
        return self.distance * math.sqrt(
            -math.log(1 - self.min_cosine) / self.min_cosine
        )

    def min_collisions(self) -> int:
        """Return the highest collision threshold that a pair at ``min_cosine`` reaches with the required probability."""
        n = self.n_projections
        collision_prob = math.erf(self.half_window / self.distance / math.sqrt(2))
        cdf = accumulate(
            math.comb(n, k) * collision_prob**k * (1 - collision_prob) ** (n - k)
            for k in range(n)
        )
        return sum(
            miss_prob <= _COUNTING_SHARE * (1 - self.recall) for miss_prob in cdf
        )

    def n_passes(self, n_hyperplanes: int) -> int:
        """Return the number of passes needed to reach the target recall when bucketing by random hyperplanes."""
        split_prob = 1 - (1 - self.angle / math.pi) ** n_hyperplanes
        return (
            math.ceil(math.log((1 - _COUNTING_SHARE) * (1 - self.recall), split_prob))
            if n_hyperplanes
            else 1
        )

    def signs(self, vectors: np.ndarray, pass_index: int) -> np.ndarray:
        """Return each vector's sign bits for the hyperplanes of the given pass, packed into one integer."""
        return (
            np.packbits(
                vectors @ self._lines(vectors, SIGN_BITS, pass_index + 1) > 0, axis=1
            )
            .view(np.int32)
            .ravel()
        )

    def collisions(
        self, queries: np.ndarray, candidates: np.ndarray | None = None
    ) -> np.ndarray:
        """Count, for each query and candidate, the projections in which the candidate falls in the query's window.

        Without ``candidates`` the queries are self-joined. Collisions are symmetric, so each pair is then counted once,
        in the upper triangle.
        """
        is_self_join = candidates is None
        ranks, starts, widths = self._windows(
            queries, queries if is_self_join else candidates
        )
        counts = np.zeros((len(queries), ranks.shape[1]), np.uint8)
        for batch_start in range(0, len(queries), _STRIP_QUERIES):
            query_slice = slice(batch_start, batch_start + _STRIP_QUERIES)
            candidate_slice = slice(batch_start if is_self_join else 0, None)
            # Ranks are unsigned, so those before the window wrap around and fail the width check.
            in_window = (
                ranks[:, None, candidate_slice] - starts[:, query_slice, None]
                < widths[:, query_slice, None]
            )
            counts[query_slice, candidate_slice] = in_window.view(np.uint8).sum(
                axis=0, dtype=np.uint8
            )
        return np.triu(counts, 1) if is_self_join else counts

    def _windows(
        self, queries: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return, per projection, each candidate's rank and each query window's start rank and width in ranks."""
        directions = self._lines(queries, self.n_projections, 0).T
        rank_dtype = np.min_scalar_type(2 * len(candidates))
        ranks = np.empty((len(directions), len(candidates)), rank_dtype)
        starts, ends = np.empty((2, len(directions), len(queries)), rank_dtype)
        for i, (query_proj, candidate_proj) in enumerate(
            zip(directions @ queries.T, directions @ candidates.T)
        ):
            candidate_order = np.argsort(candidate_proj)
            query_order = np.argsort(query_proj)
            ranks[i, candidate_order] = np.arange(len(candidates))
            # Binary search is several times faster when the search keys are sorted.
            window_bounds = query_proj[query_order] + [
                [-self.half_window],
                [self.half_window],
            ]
            starts[i, query_order], ends[i, query_order] = np.searchsorted(
                candidate_proj[candidate_order], window_bounds
            )
        return ranks, starts, ends - starts

    def _lines(
        self, vectors: np.ndarray, n_directions: int, stream_id: int
    ) -> np.ndarray:
        return np.random.default_rng([self.seed, stream_id]).standard_normal(
            (vectors.shape[1], n_directions)
        )


def unit_vectors(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each vector size, yield the row indices of the finite, non-zero vectors and their float64 unit vectors."""
    dims = vectors.value_lengths().fill_null(0).to_numpy()
    for dim in np.unique(dims[dims > 0]):
        row_indices = np.flatnonzero(dims == dim)
        matrix = to_matrix(vectors.take(row_indices)).astype(float)
        # Scale by the largest component first so that the squares do not overflow or underflow.
        scales = np.abs(matrix).max(axis=1)
        is_valid = np.isfinite(scales) & (scales > 0)
        if is_valid.any():
            matrix = matrix[is_valid] / scales[is_valid, None]
            yield row_indices[is_valid], matrix / np.linalg.norm(
                matrix, axis=1, keepdims=True
            )
