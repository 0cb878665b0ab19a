"""Tests comparing the distributed operators with brute-force results on skewed synthetic data."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id
from duecast.operators.concurrency import map_concurrently
from duecast.operators.frames import create_local_df, union_by_name
from duecast.operators.quantiles import SortedColumns
from duecast.operators.running import with_running_sums, with_trailing_mean
from duecast.operators.sampling import exact_sample_condition, with_shuffled_position
from tests.comparing import assert_same_table


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where 50% of rows share a hot key, 10% have a null key and `moment` has many ties."""
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 10 != 1 THEN string(id % 37) END"
    )
    return spark.range(3000).selectExpr(
        "id",
        f"{key_expr} AS key",
        "pmod(hash(id), 20) AS moment",
        "id % 7 - 2 AS amount",
    )


def make_points_df(spark, vectors: np.ndarray):
    rows = [(point_id, 0, vector) for point_id, vector in enumerate(vectors.tolist())]
    return create_local_df(
        spark, rows, "point_id bigint, kind int, features array<double>"
    )


def test_running_sums_match_native_window_functions(skewed):
    running_sums = {"rank": lit(1), "so_far": col("amount")}
    totals = {"total": col("amount")}
    actual_df = with_running_sums(
        skewed, ["key"], ["moment", "id"], running_sums, totals, min_slice_rows=16
    )
    expected_df = skewed.selectExpr(
        "*",
        "sum(1) OVER (PARTITION BY key ORDER BY moment, id) AS rank",
        "sum(amount) OVER (PARTITION BY key ORDER BY moment, id) AS so_far",
        "sum(amount) OVER (PARTITION BY key) AS total",
    )
    assert_same_table(actual_df, expected_df)


def test_running_sums_distribute_hot_key_across_partitions(spark, skewed):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        ranked_df = with_running_sums(
            skewed, ["key"], ["moment", "id"], {"rank": lit(1)}, min_slice_rows=16
        )
        ranked_pdf = (
            ranked_df.withColumn("task", spark_partition_id()).toArrow().to_pandas()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert (
        ranked_pdf[ranked_pdf.key == "hot"].task.value_counts(normalize=True).max()
        < 0.25
    )


def test_trailing_mean_spans_block_boundaries(skewed):
    numbered_df = skewed.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY id) AS position"
    )
    actual_df = with_trailing_mean(
        numbered_df, ["key"], "position", "amount", 10, "mean", block_rows=16
    )
    expected_expr = "if(position >= 10, avg(amount) OVER (PARTITION BY key ORDER BY id ROWS 9 PRECEDING), NULL)"
    assert_same_table(actual_df, numbered_df.withColumn("mean", expr(expected_expr)))


@pytest.mark.parametrize("zoom", [8, 1024])
def test_quantiles_are_exact(spark, zoom):
    rng = np.random.default_rng(1)
    columns = {
        "spread": rng.normal(size=2000) * 10.0 ** rng.integers(-200, 200, 2000),
        "crowded": 1 + rng.random(2000) * 1e-9,
        "repeated": rng.choice([0.0, -0.0, 0.0, 3.5, -1.0], 2000),
        "gappy": np.where(rng.random(2000) < 0.5, np.nan, rng.random(2000)),
    }
    rows = [(*values, None) for values in zip(*columns.values())]
    df = create_local_df(
        spark, rows, ", ".join(f"{name} double" for name in (*columns, "absent"))
    )
    probabilities = [Fraction(percent, 100) for percent in (0, 1, 10, 50, 75, 99, 100)]
    quantiles = SortedColumns(df, df.columns, zoom).quantiles(probabilities)
    assert quantiles["absent"] == []
    for name, values in columns.items():
        np.testing.assert_allclose(
            quantiles[name],
            np.nanquantile(values, np.array(probabilities, float)),
            rtol=1e-12,
        )


def test_shuffled_positions_form_permutation_independent_of_partitioning(skewed):
    stratified_df = skewed.withColumn("stratum", col("id") % 3 == 0)
    input_dfs = stratified_df, stratified_df.repartition(5)
    shuffled_df, repartitioned_df = (
        with_shuffled_position(df, "id", ["stratum"], "test", 1) for df in input_dfs
    )
    assert_same_table(shuffled_df, repartitioned_df)
    for _, stratum_pdf in shuffled_df.toArrow().to_pandas().groupby("stratum"):
        assert sorted(stratum_pdf.position) == list(range(len(stratum_pdf)))
        assert abs(stratum_pdf.position.corr(stratum_pdf.id)) < 0.1


@pytest.mark.parametrize("size", [0, 1, 12_345, 50_000])
def test_exact_sample_has_requested_size(spark, size):
    df = spark.range(50_000)
    assert df.where(exact_sample_condition(df, "id", size, "test", 1)).count() == size


def test_exact_sample_rejects_size_above_row_count(spark):
    with pytest.raises(ValueError, match="Cannot draw 11 rows from 10"):
        exact_sample_condition(spark.range(10), "id", 11, "test", 1)


def test_union_by_name_aligns_columns(spark):
    union_df = union_by_name(
        [spark.sql("SELECT 1 AS a, 2 AS b"), spark.sql("SELECT 4 AS c, 3 AS a")]
    )
    assert sorted(union_df.collect()) == [(1, 2, None), (3, None, 4)]


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert map_concurrently(spark, lambda n: spark.range(n).count(), range(4)) == [
        0,
        1,
        2,
        3,
    ]
    with pytest.raises(ValueError):
        map_concurrently(spark, math.sqrt, [1, -1])
