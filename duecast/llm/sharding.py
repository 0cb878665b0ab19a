"""Sharding by multilevel balanced label propagation.

Labels are first propagated along the links to form clusters that fit in a shard. Clusters are assigned whole, and only
those that exceed a shard's capacity are split. Individual rows are then moved to their neighbours' shards as far as
capacity allows, and unlinked rows fill the remaining capacity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    from_json,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from duecast.config import SEED
from duecast.functions.draws import random_bits
from duecast.functions.expressions import search_sorted
from duecast.llm.propagation import MAX_SHARDS, coarsen, refine
from duecast.llm.tables import attach, salted_join, stored, unique_column_name
from duecast.operators.running import (
    MAX_SLICES,
    SLICES_PER_PARTITION,
    with_running_sums,
    with_sliced_running_sums,
)
from duecast.sources.storage import scratch_folder


@dataclass(frozen=True)
class ShardingConfig:
    """Sharding settings. ``slack`` is the fraction by which a shard may be overfilled to keep linked rows together."""

    n_shards: int = 16
    slack: float = 0.0
    seed: int = SEED

    def __post_init__(self) -> None:
        if not 1 <= self.n_shards <= MAX_SHARDS:
            raise ValueError(f"There must be 1 to {MAX_SHARDS} shards")


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    weight: Column | None = None,
    plan: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's position in its shard: consecutive from 0 and randomised per row.

    ``links`` has ``doc_id`` and ``other_id``; duplicate links count once, and links to unknown ids are ignored.
    Without ``weight`` or slack, shard row counts differ by at most one. With an integer ``weight``, such as a size
    in bytes, each shard's total is within about one row of the mean; a weight that is null or below 1 counts
    as 1. Balance takes priority: a group too large for one shard is split.

    Any number of rows sharing an id are linked to each other, and a row with a null id has no links.
    The result does not depend on the input's partitioning. A very long text is assigned like any other, even if it
    exceeds a shard's capacity. Empty input gives empty output, and other columns are preserved unless an output
    column has the same name.
    """
    weight = lit(1) if weight is None else greatest(weight.cast("long"), lit(1))
    row_no_col = unique_column_name(docs, "row_no")
    # Materialise the row ids so that they distinguish identical rows and stay stable across task retries.
    rows = stored(docs.withColumn(row_no_col, monotonically_increasing_id()))
    content_hash = xxhash64(struct("*").dropFields(row_no_col).cast("string"))
    with scratch_folder(docs.sparkSession, "shards") as folder:
        metadata = rows.select(
            row_no_col, col("doc_id").cast("long"), content_hash, weight
        )
        metadata = stored(
            metadata.toDF("row_no", "doc_id", "content", "weight"), folder
        )
        nodes = stored(
            with_running_sums(
                metadata, [], ["doc_id", "content", "row_no"], {"node": lit(1)}
            ),
            folder,
        )
        assigned = _place(
            nodes.select("row_no", "node", "weight"),
            stored(_build_edges(nodes, links), folder),
            plan,
            folder,
        )
        numbered = _with_cumulative_length(assigned, ["shard"], lit(1), plan)
        assignments = stored(
            numbered.select("row_no", "shard", (col("reach") - 1).alias("slot"))
        )
    return attach(rows, assignments.hint("merge"), {"row_no": col(row_no_col)}).drop(
        row_no_col
    )


def link_documents_by_key(docs: DataFrame, key: Column) -> DataFrame:
    """Link each document to the smallest id with the same key, giving one link per row regardless of group size."""
    keyed = stored(
        docs.select(col("doc_id").alias("doc_id"), key.alias("key")).dropna()
    )
    groups = keyed.groupBy("key").agg(
        F.min("doc_id").alias("other_id"), F.max("doc_id").alias("last_id")
    )
    first_ids = groups.where(col("other_id") < col("last_id")).drop("last_id")
    linked = salted_join(keyed, first_ids, ["key"], col("doc_id"))
    return linked.where(col("doc_id") != col("other_id")).select("doc_id", "other_id")


def link_identical_texts(docs: DataFrame) -> DataFrame:
    """Return links that co-locate identical texts in one shard. A null text is treated as empty."""
    return link_documents_by_key(docs, unhex(sha2(coalesce("text", lit("")), 256)))


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write one Parquet directory per shard, with a sorted slot range per file so no task has to write a whole shard.

    The ranges are ``part=N`` subdirectories. If a column already has that name, ``_`` is appended until it is unique.
    """
    part_col = "part"
    while part_col in map(str.lower, sharded.columns):
        part_col += "_"
    with_part = sharded.withColumn(part_col, floor(col("slot") / rows_per_file))
    sorted_df = with_part.repartition("shard", part_col).sortWithinPartitions(
        "shard", part_col, "slot"
    )
    sorted_df.write.parquet(path, partitionBy=["shard", part_col])


def _build_edges(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Build symmetric edges between the first rows of linked ids, and between each id's first row and its others."""
    first_nodes = (
        nodes.where(isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(F.min("node").alias("other"))
    )
    input_links = links.select(
        col("doc_id").cast("long"), col("other_id").cast("long")
    ).toDF("one_id", "doc_id")
    input_links = attach(input_links, first_nodes.toDF("one_id", "node"), ["one_id"])
    pairs = attach(
        input_links.select("node", "doc_id").union(nodes.select("node", "doc_id")),
        first_nodes,
        ["doc_id"],
    )
    src, dst = col("node"), col("other")
    directed_edges = (
        struct(a.alias("node"), b.alias("other")) for a, b in ((src, dst), (dst, src))
    )
    return pairs.where(src != dst).select(inline(array(*directed_edges))).distinct()


def _place(
    nodes: DataFrame, edges: DataFrame, plan: ShardingConfig, folder: str
) -> DataFrame:
    """Return the nodes with their assigned ``shard``."""
    nodes = stored(
        attach(
            nodes,
            edges.select("node", lit(True).alias("has_links")).distinct(),
            ["node"],
        ),
        folder,
    )
    linked, unlinked = (
        nodes.where(predicate("has_links")).drop("has_links")
        for predicate in (isnotnull, isnull)
    )
    totals = dict(nodes.groupBy("has_links").sum("weight").collect())
    linked_total = totals.get(True, 0)
    unlinked_total = totals.get(None, 0)
    zero_loads = np.zeros(plan.n_shards, np.int64)
    quotas = _allocate_to_least_loaded(zero_loads, linked_total + unlinked_total)
    if not linked_total:
        return stored(_assign_shards(unlinked, quotas, plan), folder)
    capacities = quotas + (quotas * plan.slack).astype(np.int64)

    clustered = coarsen(linked, edges, int(capacities.max()), plan.seed, folder)
    packed = _pack_clusters(
        clustered,
        _allocate_to_least_loaded(zero_loads, linked_total),
        capacities,
        plan,
        folder,
    )
    refined = refine(
        packed,
        edges,
        capacities - _compute_shard_loads(packed, plan),
        plan.seed,
        folder,
    )
    return refined.unionByName(
        stored(
            _assign_shards(
                unlinked,
                _allocate_to_least_loaded(
                    _compute_shard_loads(refined, plan), unlinked_total
                ),
                plan,
            ),
            folder,
        )
    )


def _pack_clusters(
    nodes: DataFrame,
    quotas: np.ndarray,
    capacities: np.ndarray,
    plan: ShardingConfig,
    folder: str,
) -> DataFrame:
    """Assign whole clusters to shards, evicting the lightest clusters from any shard that is over capacity.

    Evicted nodes go to the shards with the most free capacity. They are ordered by lineage, so shard boundaries
    separate few closely related nodes.
    """
    top_level_cluster = col("lineage")[0]
    weight = col("weight")
    clusters = stored(
        nodes.groupBy(top_level_cluster.alias("node")).agg(
            F.sum(weight).alias("weight")
        ),
        folder,
    )
    assigned_clusters = stored(_assign_shards(clusters, quotas, plan), folder)
    cumulative = with_running_sums(
        assigned_clusters, ["shard"], [-weight, "node"], {"reach": weight}
    )
    within_capacity = cumulative.where(
        col("reach") <= lit(capacities.tolist())[col("shard")]
    ).select("node", "shard")
    with_shard = stored(
        attach(nodes, within_capacity, {"node": top_level_cluster}), folder
    )
    retained = with_shard.where(isnotnull("shard")).drop("lineage")
    evicted = with_shard.where(isnull("shard"))
    if evicted.isEmpty():
        return retained
    free_capacity = capacities - _compute_shard_loads(retained, plan)
    fill_order = np.argsort(-free_capacity, kind="stable")
    shard = lit(fill_order.tolist())[_interval_index(free_capacity[fill_order])]
    reassigned = with_running_sums(
        evicted, [], ["lineage"], {"reach": weight}
    ).withColumn("shard", shard)
    return retained.union(stored(reassigned.select(retained.columns), folder))


def _compute_shard_loads(assigned: DataFrame, plan: ShardingConfig) -> np.ndarray:
    weights = dict(assigned.groupBy("shard").sum("weight").collect())
    return np.array([weights.get(shard, 0) for shard in range(plan.n_shards)], np.int64)


def _allocate_to_least_loaded(loads: np.ndarray, amount: int) -> np.ndarray:
    """Return each shard's allocation of ``amount``, always filling the least loaded shards first."""
    order = np.argsort(loads, kind="stable")
    n_filled = int(
        np.sum(
            loads[order] * np.arange(1, len(loads) + 1) - np.cumsum(loads[order])
            <= amount
        )
    )
    filled_shards = np.sort(order[:n_filled])
    allocations = np.zeros_like(loads)
    target_load, remainder = divmod(amount + int(loads[filled_shards].sum()), n_filled)
    allocations[filled_shards] = (
        target_load - loads[filled_shards] + (np.arange(n_filled) < remainder)
    )
    return allocations


def _with_cumulative_length(
    nodes: DataFrame, group_cols: list[str], length: Column, plan: ShardingConfig
) -> DataFrame:
    """Add ``reach``, the inclusive running sum of ``length`` within each group, in seeded random order."""
    n_slices = SLICES_PER_PARTITION * int(
        nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_slices = -(-min(n_slices, MAX_SLICES) // (plan.n_shards if group_cols else 1))
    random_key = random_bits("node", "slot" if group_cols else "deal", plan.seed)
    sliced = nodes.withColumn("slice", floor(random_key * (n_slices / 2.0**64)))
    return with_sliced_running_sums(
        sliced, group_cols, "slice", [random_key], {"reach": length}
    )


def _assign_shards(
    nodes: DataFrame, quotas: np.ndarray, plan: ShardingConfig
) -> DataFrame:
    """Order the nodes randomly and split them by cumulative weight into one range per shard, sized by ``quotas``."""
    return _with_cumulative_length(nodes, [], col("weight"), plan).select(
        *nodes.columns, _interval_index(quotas).alias("shard")
    )


def _interval_index(lengths: np.ndarray) -> Column:
    """Return the index of the interval containing a node's midpoint, given the lengths of consecutive intervals."""
    boundaries = from_json(
        lit(str((2 * np.cumsum(lengths)[:-1]).tolist())), "array<bigint>"
    )
    return search_sorted(
        boundaries, 2 * col("reach") - col("weight"), len(lengths) - 1
    ).cast("int")
