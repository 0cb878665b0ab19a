"""Exact single-pass AUC, for jobs that evaluate many models and do not need their curves.

A run of adjacent scores is summarized by its late count, on-time count and number of concordant (correctly ranked)
pairs. Runs can be merged in order, because every late order in a higher-scoring run outranks every on-time order in a
lower-scoring one. Distinct scores are therefore merged hierarchically: into fine bands, then wide bands, then one row.
Band boundaries derive from the floating-point format rather than the data, so nothing is sampled, materialized or
broadcast, and no merge handles more than a few million rows, regardless of ties or skew.

When each order has many scores, exploding them to one row each would dominate the cost. They are instead shuffled as
packed binary blocks, in bands of roughly equal size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    least,
    lit,
    log2,
    shiftright,
    when,
    zeroifnull,
)

from duecast.evaluation.metrics import to_unit_counts, merge_counts
from duecast.functions.expressions import flag, safe_divide
from duecast.operators.tasks import to_matrix
from duecast.orders.outcomes import is_late

# An octave (power-of-two interval) contains 2**52 doubles, so a fine band contains about a million.
# All octaves together span 4.3 million wide bands.
BANDS_PER_OCTAVE = 2**32
WIDE_BAND_BITS = 22
# Packed scores are banded by sample quantiles. The sample affects only the partitioning, not the result.
PACKED_BAND_ROWS = 500_000
MIN_PACKED_BANDS = 4
SAMPLES_PER_BAND = 32

# Just outside the binary exponent range of a double.
_LOWEST_OCTAVE, _HIGHEST_OCTAVE = -1075, 1025


def auc_by_group(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``n_orders``, ``n_late`` and ``auc`` per group, matching ``metrics.ranking_metrics`` exactly.

    ``scored_df`` needs a label and a ``score`` of any sign or magnitude, and is scanned once. Ties count as half,
    and AUC is null for groups missing either class.
    """
    runs_df = merge_counts(to_unit_counts(scored_df), *group_cols, "score").select(
        *group_cols,
        (-col("score")).alias("_place"),
        "late",
        "on_time",
        (_pair_count() / 2).alias("_wins"),
    )
    for band_id in (fine_band_id(col("_place")), shiftright("_place", WIDE_BAND_BITS)):
        runs_df = _merge_runs(runs_df, group_cols, band_id)
    return _aggregate_auc(runs_df, group_cols)


def auc_by_position(
    labelled_df: DataFrame,
    scores: Column,
    n_rows: int,
    band_rows: int = PACKED_BAND_ROWS,
) -> DataFrame:
    """Compute the ``auc_by_group`` metrics for each ``position`` in the equal-length ``scores`` arrays.

    ``n_rows`` is the approximate row count of ``labelled_df``.
    """
    grouped_blocks = build_packed_bands(labelled_df, scores, n_rows, band_rows).groupBy(
        "position", "band"
    )
    schema = "position int, _place int, late bigint, on_time bigint, _wins double"
    return _aggregate_auc(
        grouped_blocks.applyInArrow(_merge_blocks, schema), ["position"]
    )


def build_packed_bands(
    labelled_df: DataFrame,
    scores: Column,
    n_rows: int,
    band_rows: int = PACKED_BAND_ROWS,
) -> DataFrame:
    """Pack distinct scores and their class counts into one ``block`` per Arrow batch, ``position`` and ``band``."""
    n_bands = max(math.ceil(n_rows / band_rows), MIN_PACKED_BANDS)
    sample_fraction = min(1.0, n_bands * SAMPLES_PER_BAND / max(n_rows, 1))
    sample = np.sort(
        to_matrix(
            labelled_df.sample(sample_fraction, seed=0).select(scores).toArrow()[0]
        ),
        axis=0,
    )
    band_edges = sample[SAMPLES_PER_BAND::SAMPLES_PER_BAND].T

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            late = batch["late"].to_numpy()
            for position, position_scores in enumerate(to_matrix(batch["scores"]).T):
                score_counts = _count_by_score(position_scores, late, 1 - late)
                blocks = np.split(
                    score_counts,
                    np.searchsorted(
                        score_counts[:, 0],
                        band_edges[position] if band_edges.size else [],
                    ),
                )
                band_ids = [
                    band_id for band_id, block in enumerate(blocks) if len(block)
                ]
                key_arrays = (
                    pa.array(values, pa.int32())
                    for values in ([position] * len(band_ids), band_ids)
                )
                packed_blocks = pa.array(
                    [blocks[band_id].tobytes() for band_id in band_ids], pa.binary()
                )
                yield pa.record_batch(
                    [*key_arrays, packed_blocks], ["position", "band", "block"]
                )

    scored_df = labelled_df.select(
        flag(is_late()).alias("late"), scores.alias("scores")
    )
    return scored_df.mapInArrow(pack_batches, "position int, band int, block binary")


def fine_band_id(value: Column) -> Column:
    """Map a double to a monotonically non-decreasing integer band id, with about a million doubles per band."""
    octaves = least(log2(F.abs(value)), lit(_HIGHEST_OCTAVE)) - _LOWEST_OCTAVE
    magnitude = floor(octaves * BANDS_PER_OCTAVE)
    return when(value < 0, -magnitude).when(value > 0, magnitude).when(value == 0, 0)


def _merge_runs(
    runs_df: DataFrame, group_cols: Sequence[str], band_id: Column
) -> DataFrame:
    """Merge runs into one per band. The aggregation reuses the window's partitioning, so this needs one shuffle."""
    higher_score_window = (
        Window.partitionBy(*group_cols, "_band")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    concordant_pairs = zeroifnull(F.sum("late").over(higher_score_window)).cast(
        "double"
    ) * col("on_time")
    return (
        runs_df.select("*", band_id.alias("_band"))
        .select("*", concordant_pairs.alias("_beaten"))
        .groupBy(*group_cols, col("_band").alias("_place"))
        .agg(
            F.sum("late").alias("late"),
            F.sum("on_time").alias("on_time"),
            F.sum(col("_wins") + col("_beaten")).alias("_wins"),
        )
    )


def _aggregate_auc(runs_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    late = col("late")
    auc = safe_divide(col("_wins"), _pair_count(), otherwise=None)
    totals_df = _merge_runs(runs_df, group_cols, lit(0))
    return totals_df.select(
        *group_cols,
        (late + col("on_time")).alias("n_orders"),
        late.alias("n_late"),
        auc.alias("auc"),
    )


def _pair_count() -> Column:
    return col("late").cast("double") * col("on_time")


def _count_by_score(
    scores: np.ndarray, late: np.ndarray, on_time: np.ndarray
) -> np.ndarray:
    """Return one row per distinct score, in ascending order, with its late and on-time counts."""
    distinct_scores, inverse_idx = np.unique(scores, return_inverse=True)
    return np.column_stack(
        [
            distinct_scores,
            np.bincount(inverse_idx, late),
            np.bincount(inverse_idx, on_time),
        ]
    )


def _merge_blocks(blocks: pa.Table) -> pa.Table:
    """Merge the packed blocks of one band into a single run."""
    _, late, on_time = _count_by_score(
        *np.frombuffer(b"".join(blocks["block"].to_pylist())).reshape(-1, 3).T
    ).T
    return pa.table(
        {
            "position": blocks["position"][:1],
            "_place": pa.array([-blocks["band"][0].as_py()], pa.int32()),
            "late": [int(late.sum())],
            "on_time": [int(on_time.sum())],
            "_wins": [float((late * (np.cumsum(on_time) - on_time / 2)).sum())],
        }
    )
