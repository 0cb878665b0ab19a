from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from duecast.llm import near_vectors, queries
from duecast.llm.collisions import CosineLSHConfig
from duecast.llm.near_vectors import (
    drop_near_duplicate_vectors,
    find_near_duplicate_vector_groups,
)
from duecast.operators.frames import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_row_counts,
    read_stored_rows,
    add_conflicting_columns,
)


def embeddings(spark, rows):
    return create_local_df(
        spark, rows, "vec_id long, embedding array<double>, label int"
    ).coalesce(3)


def units(matrix):
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def rotate_vectors(vectors, cosine, rng):
    """Rotate each unit vector in a random direction to the given cosine similarity with the original."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = units(noise - vectors * (noise * vectors).sum(axis=1, keepdims=True))
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_collisions_are_counted_in_query_centred_windows():
    rng = np.random.default_rng(0)
    config = CosineLSHConfig()
    vectors = units(rng.normal(size=(300, 32)))
    neighbours = rotate_vectors(vectors, 0.93, rng)
    directions = config._lines(vectors, config.n_projections, 0)
    counts = config.collisions(vectors, neighbours)
    assert (
        counts
        == (
            abs((vectors @ directions)[:, None] - neighbours @ directions)
            < config.half_window
        ).sum(axis=2)
    ).all()
    is_candidate = counts >= config.min_collisions()
    assert is_candidate.diagonal().all() and is_candidate.mean() < 0.01


@pytest.mark.parametrize("n", [0, 1, 17, 127, 128, 300])
def test_self_join_collisions_count_each_pair_once(n):
    vectors = units(np.random.default_rng(n).normal(size=(n, 4)))
    config = CosineLSHConfig()
    projections = vectors @ config._lines(vectors, config.n_projections, 0)
    expected = (abs(projections[:, None] - projections) < config.half_window).sum(
        axis=2
    )
    assert np.array_equal(config.collisions(vectors), np.triu(expected, 1))
    assert config.collisions(vectors, vectors[:0]).shape == (
        n,
        0,
    ) and config.collisions(vectors[:0], vectors).shape == (0, n)


def test_recall_at_threshold_is_calibrated_with_no_false_positives(spark):
    rng, n = np.random.default_rng(1), 1500
    originals = units(rng.normal(size=(2 * n, 48)))
    vectors = np.concatenate(
        [
            originals,
            rotate_vectors(originals[:n], 0.930001, rng),
            rotate_vectors(originals[n:], 0.929999, rng),
        ]
    )
    rows = [(vec_id, vector.tolist(), 1) for vec_id, vector in enumerate(vectors)]
    matched_df = find_near_duplicate_vector_groups(
        embeddings(spark, rows), CosineLSHConfig(recall=0.97), cell_rows=512
    ).where("n_links > 0")
    assert set(collect_row_counts(matched_df)) <= set(
        brute_force.group_similar_vectors(rows)
    )
    assert matched_df.count() >= 0.96 * 2 * n


def test_dense_cluster_is_counted_without_self_join(spark, monkeypatch):
    rng = np.random.default_rng(2)
    max_assignments = []
    original_in_tiles = near_vectors._in_tiles
    centre = units(rng.normal(size=(1, 24)))
    boundary_vectors = rotate_vectors(
        centre.repeat(150, axis=0), rng.uniform(0.9, 0.97, (150, 1)), rng
    )
    vectors = [
        *rotate_vectors(centre.repeat(600, axis=0), 0.998, rng),
        *centre.repeat(300, axis=0),
        *boundary_vectors,
    ]
    rows = [
        (5000 - n, vector.tolist(), int(n % 50 == 0))
        for n, vector in enumerate(vectors)
    ]

    def in_tiles_spy(df):
        assignments_df = original_in_tiles(df)
        clustered_df = assignments_df.where("crowd IS NOT NULL")
        max_assignments.append(
            clustered_df.groupBy("row_no", "pass_no")
            .count()
            .agg(F.max("count"))
            .first()
        )
        return assignments_df

    monkeypatch.setattr(near_vectors, "_in_tiles", in_tiles_spy)
    groups_df = find_near_duplicate_vector_groups(
        embeddings(spark, rows), CosineLSHConfig(recall=1 - 1e-6), cell_rows=260
    )
    assert collect_row_counts(groups_df) == Counter(
        brute_force.group_similar_vectors(rows)
    )
    assert set(max_assignments) == {(1,)}


def test_oversized_cells_are_searched_in_blocks_without_missing_matches(
    spark, monkeypatch
):
    monkeypatch.setattr(near_vectors, "MAX_CENTRES", 1)
    rng = np.random.default_rng(3)
    vectors = rotate_vectors(
        units(rng.normal(size=(3, 16))).repeat(20, axis=0), 1 - 1e-7, rng
    )
    rows = [(vec_id, vector.tolist(), 1) for vec_id, vector in enumerate(vectors)]
    groups_df = find_near_duplicate_vector_groups(
        embeddings(spark, rows), CosineLSHConfig(recall=0.9), cell_rows=1
    )
    assert collect_row_counts(groups_df) == Counter(
        brute_force.group_similar_vectors(rows)
    )


def test_edge_case_vectors_match_brute_force(spark):
    chain = [(20 - n, [math.cos(0.3 * n), math.sin(0.3 * n)], 5) for n in range(6)]
    rows = [
        (1, [1.0, 2.0, 3.0], 1),
        (1, [1.0, 2.0, 3.0], 1),
        (2, [1e300, 2e300, 3e300], 1),
        (3, [1.0, 2.0, 3.0], 2),
    ]
    rows += [
        (-(2**63), [1e-300, 2e-300, 3e-300], 1),
        (None, [1.0, 2.0, 3.0], 1),
        (4, [1.0, 2.0, 3.0, 0.0], 1),
    ]
    rows += (
        [(n, [1.0] * 20_000, 1) for n in (5, 6)]
        + [(n, [1.0, 2.0, 3.0], None) for n in (7, 8)]
        + chain
    )
    invalid_vectors = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 3.0],
        [1.0, math.nan, 3.0],
        [1.0, 2.0, math.inf],
    ]
    rows += [(100 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    actual = collect_row_counts(
        find_near_duplicate_vector_groups(
            add_conflicting_columns(
                embeddings(spark, rows), "row_no crowd kept n_links length"
            )
        )
    )
    assert actual == Counter(brute_force.group_similar_vectors(rows))
    assert {
        (2, 3, -(2**63), False),
        (20, 1, 15, False),
        (None, 0, None, True),
    } <= set(actual)


def test_deduplication_keeps_lowest_id_per_group_and_all_columns(spark):
    expected_rows = [
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (3, [0.0, 1.0], 1),
        (4, None, 1),
        (None, [1.0, 0.0], 1),
    ]
    vectors_df = add_conflicting_columns(
        embeddings(spark, expected_rows + [(2, [2.0, 0.1], 1)] * 2), "kept"
    )
    deduped_df = drop_near_duplicate_vectors(vectors_df)
    assert deduped_df.columns == vectors_df.columns
    assert collect_row_counts(deduped_df.select("vec_id", "kept")) == Counter(
        (row[0], "mine") for row in expected_rows
    )
    assert drop_near_duplicate_vectors(embeddings(spark, [])).isEmpty()


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_vector_groups(embeddings(spark, [])).count() == 0


def test_sample_embedding_groups_match_brute_force(spark, large_dir):
    rows = read_stored_rows(
        large_dir, "vec_id", "embedding", "label", table="embeddings"
    )
    assert collect_row_counts(
        queries.near_duplicate_vectors(spark, large_dir)
    ) == Counter(brute_force.group_similar_vectors(rows))
