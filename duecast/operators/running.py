"""Skew-resistant running sums and ranks within groups of any size.

A window partitioned by group puts all rows of a hot key, such as a dominant seller or a model's scores, in one task.
Instead, rows are range-partitioned into slices of roughly equal size. The window runs within each slice, and the
sum of the group's preceding slices is added as an offset through a small broadcast join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    from_json,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from duecast.functions.expressions import search_sorted, integer_divide

MAX_SLICES = 65_536
MIN_SLICE_ROWS = 2048
MAX_SLICE_ROWS = 1_000_000
SLICES_PER_PARTITION = 8
SAMPLES_PER_SLICE = 16


def with_running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    sums: Mapping[str, Column],
    totals: Mapping[str, Column] | None = None,
    min_slice_rows: int = MIN_SLICE_ROWS,
) -> DataFrame:
    """Add per-group running ``sums``, including the current row, and whole-group ``totals``.

    ``order`` lists ascending sort keys; ties are summed in arbitrary order. ``sums`` and ``totals`` map
    output column names to non-null expressions; summing 1 gives a rank. ``df`` is scanned several
    times, so it should be materialized or checkpointed.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced_df, n_slices = _with_balanced_slice(
        df, [*group_cols, *order], n_partitions, min_slice_rows
    )
    return with_sliced_running_sums(
        sliced_df,
        group_cols,
        "_slice",
        order,
        sums,
        totals,
        min(n_slices, n_partitions),
    ).drop("_slice")


def with_sliced_running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    slice_col: str,
    order: Sequence[Column | str],
    sums: Mapping[str, Column],
    totals: Mapping[str, Column] | None = None,
    n_partitions: int | None = None,
) -> DataFrame:
    """Like ``with_running_sums``, for rows whose ``slice_col`` is already non-decreasing in each group's sort order.

    One row is broadcast per slice of each multi-slice group. The caller must keep that count bounded: with range
    boundaries on ``(group_cols, order)`` it is at most twice the number of boundaries. If ``n_partitions`` is set,
    slices are assigned round-robin, since hashing so few slices gives some partitions three times the average load.
    """
    totals, slice_keys = totals or {}, [*group_cols, slice_col]
    group_window = Window.partitionBy(*group_cols)
    slice_window = Window.partitionBy(*slice_keys)
    preceding_window = group_window.orderBy(slice_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_window = slice_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    slice_sums_df = df.groupBy(*slice_keys).agg(
        *(F.sum(value).alias(name) for name, value in {**sums, **totals}.items())
    )
    offsets = struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in sums),
        *((F.sum(name).over(group_window) - col(name)).alias(name) for name in totals),
    )
    offsets_df = slice_sums_df.select(
        struct(*slice_keys).alias("_piece"),
        offsets.alias("_outside"),
        count("*").over(group_window).alias("_n_pieces"),
    ).where("_n_pieces > 1")
    partitioned_df = df.repartitionById(n_partitions, slice_col) if n_partitions else df
    partial_sums_df = partitioned_df.select(
        "*",
        *(
            F.sum(value).over(running_window).alias(name)
            for name, value in sums.items()
        ),
        *(
            F.sum(value).over(slice_window).alias(name)
            for name, value in totals.items()
        ),
    )
    # Struct equality treats null fields as equal, so the join is null-safe on the group keys.
    joined_df = partial_sums_df.join(
        broadcast(offsets_df), struct(*slice_keys) == col("_piece"), "left"
    )
    result_cols = [
        (col(name) + zeroifnull(f"_outside.{name}")).alias(name)
        for name in (*sums, *totals)
    ]
    return joined_df.select(*df.columns, *result_cols)


def with_trailing_mean(
    df: DataFrame,
    group_cols: Sequence[str],
    position_col: str,
    value_col: str,
    window_size: int,
    output_col: str,
    block_rows: int = MIN_SLICE_ROWS,
) -> DataFrame:
    """Add the moving average of ``value_col`` over the last ``window_size`` rows; null until the window is full.

    ``position_col`` is the 1-based row number within each group. Groups are split into blocks, and each block's last
    rows are replicated into the next, so a window partition holds only one block plus that overlap.
    """
    block_rows = max(block_rows, window_size)
    position = col(position_col)
    block_id = integer_divide(position, block_rows)
    trailing_window = (
        Window.partitionBy(*group_cols, "_block")
        .orderBy(position_col)
        .rowsBetween(1 - window_size, Window.currentRow)
    )
    return (
        df.withColumn(
            "_block",
            explode(
                sequence(
                    block_id, integer_divide(position + window_size - 1, block_rows)
                )
            ),
        )
        .withColumn(
            output_col,
            when(position >= window_size, avg(value_col).over(trailing_window)),
        )
        .where(col("_block") == block_id)
        .drop("_block")
    )


def _with_balanced_slice(
    df: DataFrame,
    sort_keys: Sequence[Column | str],
    n_partitions: int,
    min_slice_rows: int,
) -> tuple[DataFrame, int]:
    """Add ``_slice``, each row's index among at most ``MAX_SLICES`` sampled ranges, and also return the slice count.

    The range boundaries become a literal, so the slice is a pure function of the row. Sampling affects only how
    balanced the slices are, never the result, and a retried task cannot assign a row to a different slice.
    """
    n_rows = df.count()
    n_slices = min(
        max(SLICES_PER_PARTITION * n_partitions, n_rows // MAX_SLICE_ROWS), MAX_SLICES
    )
    slice_rows = max(min_slice_rows, n_rows // n_slices)
    stride = min(SAMPLES_PER_SLICE, slice_rows)

    keyed_df = df.withColumn("_key", struct(*sort_keys))
    sample_df = keyed_df.select("_key").sample(stride / slice_rows, seed=0)
    boundary_keys = F.filter(
        sort_array(collect_list("_key")), lambda _, index: (index + 1) % stride == 0
    )
    boundaries_df = sample_df.agg(
        F.slice(boundary_keys, 1, MAX_SLICES - 1).alias("cuts")
    )
    # Serializing to JSON turns any number of struct-valued boundaries into a single constant in the plan.
    n_boundaries, boundaries_json = boundaries_df.select(
        size("cuts"), to_json("cuts")
    ).collect()[0]
    boundaries = sort_array(
        from_json(lit(boundaries_json), ArrayType(sample_df.schema["_key"].dataType))
    )
    slice_id = search_sorted(boundaries, col("_key"), n_boundaries).cast("int")
    return keyed_df.withColumn("_slice", slice_id).drop("_key"), n_boundaries + 1
