"""Near-duplicate detection for embeddings: count collisions in sorted projections, then verify the frequent pairs.

A collision window covers a fixed fraction of a projection, so counting over a whole label would take quadratic time.
Random hyperplanes therefore partition each label into cells of about ``CELL_ROWS`` vectors, and collisions are counted
per cell. This is repeated with new hyperplanes until the target recall is reached, a few passes per shuffle. A pair is
evaluated only in the first cell it shares, and each task returns a count and one edge per vector, so pairs are never
materialized as rows.

Hyperplanes cannot split a dense cluster of near duplicates. However, all vectors within half the threshold angle of a
centroid match each other, so those matches are counted directly and only pairs with vectors outside the cluster are
searched. Any cell that is still too large is searched in blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_repeat,
    arrow_udf,
    avg,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from duecast.llm import arrays
from duecast.llm.collisions import SIGN_BITS, CosineLSHConfig, unit_vectors
from duecast.llm.components import connected_components
from duecast.llm.tables import attach, hash_bucket, stored
from duecast.operators.frames import union_by_name
from duecast.operators.tasks import to_matrix
from duecast.sources.storage import scratch_folder

CELL_ROWS = 1024
# Only this many centroids, from the largest dense clusters, are sent to every task. Other clusters use the regular search.
MAX_CENTRES = 1024
PASSES_PER_SHUFFLE = 2

_CELL_KEYS = ["label", "length", "pass_no", "cell"]
_LINK_SCHEMA = "row_no long, vec_id long, n_links long, other_id long"
_MAX_BATCH_ELEMENTS = 2**20
# Well above the floating-point error of a cosine similarity.
_SAFETY_MARGIN = 1e-9


def find_near_duplicate_vector_groups(
    vectors: DataFrame,
    rule: CosineLSHConfig = CosineLSHConfig(),
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Group near-duplicate vectors, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per input row.

    ``vectors`` has an integer ``vec_id``, an array ``embedding`` and a ``label``. Two vectors with the same label and
    dimension match if their double-precision cosine similarity is at least ``rule.min_cosine``. ``n_links`` counts a
    vector's direct matches, ``component_id`` is the smallest id in its connected component, and that vector is the
    one kept. There are no false positives.

    Rows with a null id or label match nothing and are kept, as are rows whose vector is null, empty or zero, or has a
    null or non-finite element. Rows that share an id are counted separately and belong to the same component.
    Vectors may have any dimension, empty input returns no rows, and other columns are ignored.
    """
    with scratch_folder(vectors.sparkSession, "near-vectors") as folder:
        rows = _with_dense_clusters(
            stored(_with_lsh_signatures(vectors, rule, cell_rows, folder), folder),
            rule,
            cell_rows,
            folder,
        )
        links = union_by_name(
            [
                _link_dense_clusters(rows),
                *_find_lsh_links(rows, rule, 2 * cell_rows, folder),
            ]
        )
        components = connected_components(
            links.select(col("vec_id").alias("doc_id"), "other_id"), folder
        )
        link_counts = links.groupBy("row_no").agg(F.sum("n_links").alias("n_links"))
        rows_with_counts = attach(
            rows.select("row_no", "vec_id"), link_counts, ["row_no"]
        )
        groups = attach(rows_with_counts, components, {"doc_id": col("vec_id")}).select(
            "vec_id",
            zeroifnull("n_links").alias("n_links"),
            coalesce("component_id", "vec_id").alias("component_id"),
            isnull("component_id").alias("kept"),
        )
        return stored(groups)


def drop_near_duplicate_vectors(
    vectors: DataFrame, rule: CosineLSHConfig = CosineLSHConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_vector_groups`` marks as kept, with all their columns."""
    duplicate_ids = (
        find_near_duplicate_vector_groups(vectors, rule)
        .where(~col("kept"))
        .select("vec_id")
        .distinct()
    )
    return vectors.join(
        duplicate_ids, vectors["vec_id"] == duplicate_ids["vec_id"], "left_anti"
    )


def _with_lsh_signatures(
    vectors: DataFrame, rule: CosineLSHConfig, cell_rows: int, folder: str
) -> DataFrame:
    """Add a unique ``row_no``, the label's hyperplane count ``n_cuts`` and, for valid rows, the ``signs`` of each pass."""
    passes_by_cuts = np.array(
        [rule.n_passes(n_cuts) for n_cuts in range(SIGN_BITS + 1)]
    )

    def compute_signs(embeddings: pa.Array, n_cuts: pa.Array) -> pa.Array:
        n_passes = passes_by_cuts[n_cuts.to_numpy()]
        matrix = np.zeros((len(n_cuts), n_passes.max(initial=0)), np.int32)
        lengths = np.zeros_like(n_passes)
        for row_indices, normalized in unit_vectors(embeddings):
            matrix[row_indices] = np.column_stack(
                [rule.signs(normalized, pass_no) for pass_no in range(matrix.shape[1])]
            )
            lengths[row_indices] = n_passes[row_indices]
        return arrays.to_list_array(
            matrix[np.arange(matrix.shape[1]) < lengths[:, None]],
            arrays.lengths_to_offsets(lengths),
        )

    rows = vectors.select(
        col("vec_id").cast("long").alias("vec_id"), "label", "embedding"
    )
    n_cuts = least(ceil(log2(ceil(count("*") / cell_rows))), lit(SIGN_BITS))
    cuts_by_label = stored(
        rows.groupBy("label").agg(n_cuts.cast("int").alias("n_cuts")), folder
    )
    eligible_embedding = when(
        isnotnull("vec_id") & isnotnull("label"), col("embedding")
    )
    return attach(rows, cuts_by_label, ["label"], cuts_by_label.count()).select(
        "*",
        monotonically_increasing_id().alias("row_no"),
        size("embedding").alias("length"),
        arrow_udf(compute_signs, "array<int>")(eligible_embedding, "n_cuts").alias(
            "signs"
        ),
    )


def _with_dense_clusters(
    rows: DataFrame, rule: CosineLSHConfig, cell_rows: int, folder: str
) -> DataFrame:
    """Add the dense cluster id ``crowd``: the index of the first centroid within half the threshold angle, or null.

    A centroid is the mean direction of a large bucket of vectors that share the same sign bits in the first pass.
    """
    bucket_keys = {"length": col("length"), "pattern": get("signs", 0)}
    bucket_sizes = (
        rows.groupBy(*(value.alias(name) for name, value in bucket_keys.items()))
        .count()
        .dropna()
    )
    largest_buckets = (
        bucket_sizes.where(4 * col("count") > cell_rows)
        .orderBy(desc("count"), *bucket_keys)
        .limit(MAX_CENTRES)
    )
    if (largest_buckets := stored(largest_buckets, folder)).isEmpty():
        return rows.withColumn("crowd", lit(None).cast("int"))
    values = col("embedding").cast("array<double>")
    members = (
        attach(rows, largest_buckets, bucket_keys, MAX_CENTRES)
        .where(isnotnull("count"))
        .withColumns(bucket_keys)
    )
    scale = greatest(array_max(values), -array_min(values)).alias("scale")
    elements = members.select(
        "count", *bucket_keys, scale, values.alias("values")
    ).select("*", posexplode("values"))
    means = elements.groupBy("count", *bucket_keys, "pos").agg(
        avg(col("col") / col("scale")).alias("mean")
    )
    centroids = means.groupBy("count", *bucket_keys).agg(
        sort_array(collect_list(struct("pos", "mean"))).alias("at")
    )
    centroids = (
        centroids.orderBy(desc("count"), *bucket_keys)
        .select("at.mean")
        .toArrow()["mean"]
        .combine_chunks()
    )
    centroids_by_dim = {
        normalized.shape[1]: (centroid_ids, normalized)
        for centroid_ids, normalized in unit_vectors(centroids)
    }
    min_centroid_cosine = math.cos(rule.angle / 2) + _SAFETY_MARGIN

    def assign_clusters(embeddings: pa.Array) -> pa.Array:
        cluster_ids = np.full(len(embeddings), -1, np.int32)
        for row_indices, normalized in unit_vectors(embeddings):
            if normalized.shape[1] in centroids_by_dim:
                centroid_ids, directions = centroids_by_dim[normalized.shape[1]]
                is_inside = normalized @ directions.T >= min_centroid_cosine
                cluster_ids[row_indices] = np.where(
                    is_inside.any(axis=1), centroid_ids[is_inside.argmax(axis=1)], -1
                )
        return pa.array(cluster_ids, mask=cluster_ids < 0)

    eligible_embedding = when(size("signs") > 0, col("embedding"))
    return stored(
        rows.withColumn("crowd", arrow_udf(assign_clusters, "int")(eligible_embedding)),
        folder,
    )


def _link_dense_clusters(rows: DataFrame) -> DataFrame:
    members = rows.where(isnotnull("crowd")).select(
        "row_no", "vec_id", "label", "crowd"
    )
    cluster_keys = ["label", "crowd"]
    clusters = members.groupBy(*cluster_keys).agg(
        (count("*") - 1).alias("n_links"), F.min("vec_id").alias("other_id")
    )
    return attach(members, clusters, cluster_keys).drop(*cluster_keys)


def _find_lsh_links(
    rows: DataFrame, rule: CosineLSHConfig, block_rows: int, folder: str
) -> list[DataFrame]:
    """Find the matches within the cells of every pass. Each shuffle is released before the next one starts."""
    n_cells = call_function("shiftleft", lit(1).cast("long"), col("n_cuts"))
    with_cells = rows.withColumn(
        "cells", transform("signs", lambda signs: pmod(signs, n_cells))
    )
    n_passes = rows.agg(F.max(size("signs"))).first()[0] or 0
    tile_keys = [*_CELL_KEYS, "low_block", "high_block"]
    oversized_cells = stored(
        _find_oversized_cells(_assign_cells(with_cells, 0, n_passes), block_rows),
        folder,
    )
    n_oversized = oversized_cells.count()
    # Collision counting is CPU-heavy for its input size, so fix the partition count to stop AQE from coalescing tasks.
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    link_dfs = []
    for first_pass in range(0, n_passes, PASSES_PER_SHUFFLE):
        cell_assignments = attach(
            _assign_cells(with_cells, first_pass, PASSES_PER_SHUFFLE),
            oversized_cells,
            _CELL_KEYS,
            n_oversized,
        )
        tiled_rows = _in_tiles(cell_assignments).repartition(n_partitions, *tile_keys)
        link_dfs.append(
            stored(
                tiled_rows.groupBy(*tile_keys).applyInArrow(
                    lambda tile: _search_tile(tile, rule), _LINK_SCHEMA
                ),
                folder,
            )
        )
    return link_dfs


def _assign_cells(rows: DataFrame, first_pass: int, n_passes: int) -> DataFrame:
    """Explode to one row per vector and pass, with ``pass_no`` and ``cell``. Only the requested passes are exploded."""
    exploded = rows.select(
        "*",
        posexplode(F.slice("cells", first_pass + 1, n_passes)).alias("pass_no", "cell"),
    )
    return exploded.withColumn("pass_no", col("pass_no") + first_pass)


def _find_oversized_cells(placed: DataFrame, block_rows: int) -> DataFrame:
    """Return cells larger than a block, with their largest cluster (``main_crowd``) and block counts for it and the rest."""
    cluster_size = when(isnotnull("crowd"), col("count"))
    cells = (
        placed.groupBy(*_CELL_KEYS, "crowd")
        .count()
        .groupBy(*_CELL_KEYS)
        .agg(
            F.max(struct(cluster_size, "crowd"))["crowd"].alias("main_crowd"),
            zeroifnull(F.max(cluster_size)).alias("n_main"),
            F.sum("count").alias("n_rows"),
        )
    )

    def count_blocks(n_rows: Column) -> Column:
        return ceil(n_rows / block_rows).cast("int")

    return cells.where(col("n_rows") > block_rows).select(
        *_CELL_KEYS,
        "main_crowd",
        count_blocks(col("n_main")).alias("n_main_blocks"),
        count_blocks(col("n_rows") - col("n_main")).alias("n_other_blocks"),
    )


def _in_tiles(placed: DataFrame) -> DataFrame:
    """Replicate each vector to every tile of its block. A tile pairs two blocks of a cell, never both from its main cluster."""
    n_main = zeroifnull("n_main_blocks")
    n_other = coalesce("n_other_blocks", lit(1))
    is_main = col("crowd") == col("main_crowd")
    block = when(is_main, n_other + hash_bucket(n_main, "row_no")).otherwise(
        hash_bucket(n_other, "row_no")
    )
    replicas = array_repeat(lit(0), when(is_main, n_other).otherwise(n_other + n_main))
    return placed.select("*", block.alias("block"), posexplode(replicas)).select(
        *_CELL_KEYS,
        least("block", "pos").alias("low_block"),
        greatest("block", "pos").alias("high_block"),
        "block",
        "row_no",
        "vec_id",
        "crowd",
        F.slice("cells", 1, col("pass_no")).alias("earlier_cells"),
        "embedding",
    )


def _search_tile(tile: pa.Table, rule: CosineLSHConfig) -> pa.Table:
    """Return each matched vector with its count of new matches and the smallest id connected to it within the tile."""
    ((_, normalized),) = unit_vectors(tile["embedding"].combine_chunks())
    blocks = tile["block"].to_numpy()
    ids = tile["vec_id"].to_numpy()
    low_block = tile["low_block"][0].as_py()
    high_block = tile["high_block"][0].as_py()
    queries = np.flatnonzero(blocks == low_block)
    candidates = np.flatnonzero(blocks == high_block)
    collisions = rule.collisions(
        normalized[queries], None if low_block == high_block else normalized[candidates]
    )
    left, right = np.unravel_index(
        np.flatnonzero(collisions >= rule.min_collisions()), collisions.shape
    )
    left, right = queries[left], candidates[right]
    # Skip pairs that share a dense cluster or an earlier cell. Unclustered vectors have NaN, which never compares equal.
    for group_ids in (tile["crowd"].to_numpy(), *to_matrix(tile["earlier_cells"]).T):
        is_new = (group_ids[left] != group_ids[right]) & (
            (left < right) | (blocks[left] != blocks[right])
        )
        left, right = left[is_new], right[is_new]

    is_match = np.zeros(len(left), bool)
    batch_size = max(_MAX_BATCH_ELEMENTS // normalized.shape[1], 1)
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(left), batch_size)
    ):
        is_match[batch] = (
            np.einsum("ij,ij->i", normalized[left[batch]], normalized[right[batch]])
            >= rule.min_cosine
        )
    left, right = np.append(left[is_match], right[is_match]), np.append(
        right[is_match], left[is_match]
    )

    min_ids = ids.copy()
    n_links = np.bincount(left, minlength=len(ids))
    while (min_ids[left] != min_ids[right]).any():
        np.minimum.at(min_ids, left, min_ids[right])
    links = pa.table(
        {
            "row_no": tile["row_no"],
            "vec_id": ids,
            "n_links": n_links,
            "other_id": min_ids,
        }
    )
    return links.filter(n_links > 0)
