"""Capacity-constrained label propagation on a graph whose ``edges`` list each (``node``, ``other``) pair in both directions.

In ``coarsen``, labels are clusters that may grow to the size of a shard, and each round's clusters become the weighted
nodes of the next (Meyerhenke, Sanders and Schulz, 2014). In ``refine``, labels are shards, and full shards swap nodes
(Ugander and Backstrom, 2013). Both iterate until no node moves.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    ceil,
    coalesce,
    col,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from duecast.functions.draws import random_bits
from duecast.llm.tables import attach, stored
from duecast.operators.running import with_running_sums

MAX_SHARDS = 1024

# Moves are admitted in batches, one per source, target and gain level. This caps the batch totals collected to the driver.
_MAX_PRIORITIES = MAX_SHARDS**2
_MAX_GAIN_LEVELS = 1024


def coarsen(
    nodes: DataFrame, edges: DataFrame, capacity: int, seed: int, folder: str
) -> DataFrame:
    """Add each node's ``lineage``: the clusters that contain it, from the largest down to the node itself."""
    clusters = nodes
    edges = edges.withColumn("strength", lit(1))
    nodes = nodes.withColumn("lineage", array("node"))
    for round_seed in count(seed):
        if (
            edges.isEmpty()
            or (
                merges := _find_cluster_merges(
                    clusters, edges, capacity, round_seed, folder
                )
            ).isEmpty()
        ):
            return nodes
        clusters = (
            _relabel_nodes(clusters, merges, "node")
            .groupBy("node")
            .agg(F.sum("weight").alias("weight"))
        )
        cut_edges = _relabel_nodes(
            _relabel_nodes(edges, merges, "node"), merges, "other"
        ).where("node != other")
        edges = stored(
            cut_edges.groupBy("node", "other").agg(F.sum("strength").alias("strength")),
            folder,
        )
        clusters = stored(clusters, folder)
        root_cluster = col("lineage")[0]
        lineage = array_prepend("lineage", coalesce("label", root_cluster))
        nodes = stored(
            attach(nodes, merges, {"node": root_cluster})
            .withColumn("lineage", lineage)
            .drop("label"),
            folder,
        )


def _relabel_nodes(df: DataFrame, merges: DataFrame, node_col: str) -> DataFrame:
    return (
        attach(df, merges, {"node": col(node_col)})
        .withColumn(node_col, coalesce("label", node_col))
        .drop("label")
    )


def _find_cluster_merges(
    clusters: DataFrame, edges: DataFrame, capacity: int, seed: int, folder: str
) -> DataFrame:
    """Return the clusters to merge, each with the ``label`` of its most strongly connected eligible neighbour.

    A neighbour is eligible if it ranks higher by degree and has spare capacity. A cluster that is itself a merge target
    is deferred, so it moves only after its incoming merges are complete.
    """
    degrees = edges.groupBy("node").agg(F.sum("strength").alias("degree"))
    rank_key = struct(
        "degree", random_bits("node", "adopt", seed).alias("draw"), "node", "weight"
    )
    ranks = stored(
        clusters.join(degrees, "node").select("node", rank_key.alias("own")), folder
    )
    pairs = attach(
        attach(edges, ranks, ["node"]), ranks.toDF("other", "theirs"), ["other"]
    )
    candidates = pairs.where(
        (col("own") < col("theirs"))
        & (col("own.weight") + col("theirs.weight") <= capacity)
    )
    best_candidates = candidates.groupBy("node", col("own.weight")).agg(
        F.max(struct("strength", "theirs")).alias("best")
    )
    label = col("best.theirs.node").alias("label")
    spare_capacity = (capacity - col("best.theirs.weight")).alias("room")
    proposals = stored(
        best_candidates.select(
            "node", "weight", "best.strength", label, spare_capacity
        ),
        folder,
    )
    ready_proposals = stored(
        proposals.join(
            proposals.select(col("label").alias("node")).distinct(), "node", "left_anti"
        ),
        folder,
    )
    with_cumulative_weight = with_running_sums(
        ready_proposals, ["label"], [-col("strength"), "node"], {"reach": col("weight")}
    )
    return stored(
        with_cumulative_weight.where("reach <= room").select("node", "label"), folder
    )


def refine(
    assignments: DataFrame,
    edges: DataFrame,
    spare_capacity: np.ndarray,
    seed: int,
    folder: str,
) -> DataFrame:
    """Move nodes to the ``shard`` with most of their neighbours. Each round reduces the edge cut, so the loop terminates."""
    for round_seed in count(seed):
        if (
            proposals := stored(
                _propose_moves(
                    assignments, edges, np.maximum(spare_capacity, 0), round_seed
                ),
                folder,
            )
        ).isEmpty():
            return assignments
        moves = stored(_drop_conflicting_moves(proposals, edges), folder)
        batches = (
            moves.groupBy("shard", "target", "lot")
            .agg(F.sum("weight").alias("weight"))
            .toArrow()
        )
        last_batch_ids, load_deltas = _admit_moves(
            batches, np.maximum(spare_capacity, 0)
        )
        if (last_batch_ids < 0).all():
            return assignments
        admitted = moves.where(
            col("lot") <= lit(last_batch_ids.tolist())[col("target")]
        ).select("node", "target")
        reassigned = attach(assignments, admitted, ["node"]).withColumn(
            "shard", coalesce("target", "shard")
        )
        assignments = stored(reassigned.drop("target"), folder)
        spare_capacity = spare_capacity - load_deltas


def _propose_moves(
    assignments: DataFrame, edges: DataFrame, spare_capacity: np.ndarray, seed: int
) -> DataFrame:
    """Return nodes with more neighbours in a ``target`` shard than in their own. A lower batch id (``lot``) means a higher gain."""
    neighbours = assignments.select(
        col("node").alias("other"), col("shard").alias("target")
    )
    neighbour_counts = (
        attach(edges, neighbours, ["other"])
        .dropna()
        .groupBy("node", "target")
        .agg(F.count("*").alias("n"))
    )
    best_targets = (
        neighbour_counts.join(assignments, "node")
        .groupBy("node", "weight", "shard")
        .agg(
            F.max(struct("n", xxhash64("node", "target", lit(seed)), "target")).alias(
                "best"
            ),
            F.sum(when(col("target") == col("shard"), col("n")).otherwise(0)).alias(
                "n_own"
            ),
        )
    )
    gain = col("best.n") - col("n_own")
    target = col("best.target")
    tiebreaker = random_bits("node", "move", seed)
    has_capacity = col("weight") <= lit(spare_capacity.tolist())[target]
    n_gain_levels = min(_MAX_GAIN_LEVELS, _MAX_PRIORITIES // len(spare_capacity) ** 2)
    gain_level = ceil(
        n_gain_levels / (gain + pmod(tiebreaker, lit(n_gain_levels)) / n_gain_levels)
    )
    return best_targets.where(gain > 0).select(
        "node",
        "weight",
        "shard",
        target.alias("target"),
        struct(
            has_capacity.alias("fits"), gain.alias("gain"), tiebreaker.alias("draw")
        ).alias("priority"),
        (gain_level * len(spare_capacity) + col("shard")).alias("lot"),
    )


def _drop_conflicting_moves(proposals: DataFrame, edges: DataFrame) -> DataFrame:
    """Drop the lower-priority move when a node targets a shard that its neighbour is leaving.

    This prevents oscillation and guarantees that any subset of the remaining moves reduces the edge cut.
    """
    move = struct("shard", "target", "priority")
    pairs = edges.join(proposals.select("node", move.alias("own")), "node").join(
        proposals.select(col("node").alias("other"), move.alias("theirs")), "other"
    )
    is_conflict = (col("own.target") == col("theirs.shard")) | (
        col("theirs.target") == col("own.shard")
    )
    rejected_nodes = (
        pairs.where(is_conflict & (col("own.priority") < col("theirs.priority")))
        .select("node")
        .distinct()
    )
    return proposals.join(rejected_nodes, "node", "left_anti")


def _admit_moves(
    batches: pa.Table, spare_capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each shard's last admitted batch id (-1 if none) and the net change in its load.

    A shard's quota is its spare capacity plus its admitted outflow, so full shards can still swap documents.
    """
    batches = batches.sort_by([("target", "ascending"), ("lot", "ascending")])
    sources, targets, batch_ids, weights = (
        batches[name].to_numpy() for name in ("shard", "target", "lot", "weight")
    )
    prefix_sums = np.cumsum(weights) - weights
    cumulative_inflows = (
        prefix_sums + weights - prefix_sums[np.searchsorted(targets, targets)]
    )
    admitted = np.arange(len(batches))
    while True:
        quotas = spare_capacity.copy()
        np.add.at(quotas, sources[admitted], weights[admitted])
        is_within_quota = cumulative_inflows[admitted] <= quotas[targets[admitted]]
        if is_within_quota.all():
            break
        admitted = admitted[is_within_quota]
    last_batch_ids = np.full(len(spare_capacity), -1)
    np.maximum.at(last_batch_ids, targets[admitted], batch_ids[admitted])
    load_deltas = spare_capacity - quotas
    np.add.at(load_deltas, targets[admitted], weights[admitted])
    return last_batch_ids, load_deltas
