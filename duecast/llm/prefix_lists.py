"""Exact prefix and positional filtering for dense clusters of similar sets (Xiao et al., 2008).

Shingles are ordered from rarest to most common. The overlap of two sets is bounded by the suffix starting at their first
common shingle, so a set is indexed only by its rarest shingles. Each entry stores its ``reach``: the size of the largest
set that could still match from that position. Shingles unique to a set sort first and reduce its reach, so a loosely
similar document, or a page that only shares boilerplate, is pruned against the whole cluster without any comparison.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    lead,
    lit,
    log,
    row_number,
    size,
    when,
    xxhash64,
)

from duecast.functions.expressions import integer_divide
from duecast.llm.screening import SET_KEY_COLUMNS, PairSide
from duecast.llm.sketches import Resemblance, hamming_distance
from duecast.llm.tables import attach, stored

ENTRY_FIELDS = [*SET_KEY_COLUMNS, "component_id", "size", "reach", "previous"]

# Members of a candidate group differ in size by less than about 1 / _SIZE_PRECISION, in relative terms.
_SIZE_PRECISION = 256
_CANDIDATE_GROUP_KEYS = ["key", "meeting"]


def build_prefix_entries(sets: DataFrame, rule: Resemblance) -> DataFrame:
    """Build the inverted index: one row per set and prefix shingle (``key``), with ``size``, ``reach`` and the ``previous`` shingle."""
    set_shingles = sets.select(
        *SET_KEY_COLUMNS, size("shingles").cast("long").alias("size"), "shingles"
    )
    set_shingles = set_shingles.select(
        *SET_KEY_COLUMNS, "size", explode("shingles").alias("key")
    )
    shared_shingles = (
        set_shingles.groupBy("key")
        .agg(count("*").alias("n_sets"))
        .where(col("n_sets") > 1)
    )
    frequency_window = Window.partitionBy(*SET_KEY_COLUMNS).orderBy(
        desc("n_sets"), "key"
    )
    suffix_length = row_number().over(frequency_window).cast("long")
    entries = (
        attach(set_shingles, shared_shingles, ["key"])
        .dropna()
        .select(
            "key",
            *SET_KEY_COLUMNS,
            "size",
            (
                integer_divide(
                    suffix_length * (100 + rule.min_percent), rule.min_percent
                )
                - col("size")
            ).alias("reach"),
            coalesce(
                lead("key").over(frequency_window), xxhash64(*SET_KEY_COLUMNS)
            ).alias("previous"),
        )
    )
    return entries.where(100 * col("reach") >= rule.min_percent * col("size"))


def assign_candidate_groups(entries: DataFrame, folder: str) -> DataFrame:
    """Assign entries that may match another component to candidate groups, adding ``meeting``, ``is_probe`` and group counts.

    ``entries`` must also have each set's ``component_id`` and its posting list's largest component, ``largest_id``. A list
    has one group (``meeting``) per size bucket, and sets outside the largest component probe the groups within their reach.
    """
    bucketed_entries = entries.withColumn(
        "meeting", floor(_SIZE_PRECISION * log("size"))
    )
    probe_entries = entries.where(col("component_id") != col("largest_id"))
    probes = stored(
        _prune_candidates(
            attach(probe_entries, _summarize_group_side(bucketed_entries), ["key"])
        ),
        folder,
    )
    members = _prune_candidates(
        attach(bucketed_entries, _summarize_group_side(probes), _CANDIDATE_GROUP_KEYS)
    )
    assignments = probes.withColumn("is_probe", lit(True)).union(
        members.withColumn("is_probe", lit(False))
    )
    assignments = stored(assignments, folder)
    is_probe = col("is_probe")
    counts = count_if(is_probe).alias("n_probes"), count_if(~is_probe).alias(
        "n_members"
    )
    return stored(
        attach(
            assignments,
            assignments.groupBy(*_CANDIDATE_GROUP_KEYS).agg(*counts),
            _CANDIDATE_GROUP_KEYS,
        ).where("n_members > 0"),
        folder,
    )


def screen(
    one: PairSide, other: PairSide, rule: Resemblance, max_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of a group's pairs that may match, and a lower bound on each pair's symmetric difference.

    Pairs with the same previous shingle are skipped because that shingle's posting list already covers them.
    """
    is_new = (one["component_id"] != other["component_id"]) & (
        one["previous"] != other["previous"]
    )
    candidate_indices = np.flatnonzero(
        is_new & (one["size"] <= other["reach"]) & (other["size"] <= one["reach"])
    )
    one = one.where(candidate_indices)
    other = other.where(candidate_indices)
    n_differing = hamming_distance(one["parities"], other["parities"])
    is_close = rule.allows(n_differing, one["size"] + other["size"])
    is_close &= hamming_distance(one["sketch"], other["sketch"]) <= max_bits
    return candidate_indices[is_close], n_differing[is_close]


def _summarize_group_side(side: DataFrame) -> DataFrame:
    """Aggregate one side of each group: minimum size, maximum reach, and the component and previous shingle if constant."""
    constant_values = (
        when(F.min(name) == F.max(name), F.min(name)).alias(f"sole_{name}")
        for name in ("component_id", "previous")
    )
    return side.groupBy(*_CANDIDATE_GROUP_KEYS).agg(
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        *constant_values,
    )


def _prune_candidates(entries: DataFrame) -> DataFrame:
    """Drop the entries ruled out by the other side's ``_summarize_group_side`` statistics."""

    def differs_from_other_side(name: str) -> Column:
        return ~col(name).eqNullSafe(col(f"sole_{name}"))

    is_within_reach = (col("least_size") <= col("reach")) & (
        col("size") <= col("most_reach")
    )
    return entries.where(
        is_within_reach
        & differs_from_other_side("component_id")
        & differs_from_other_side("previous")
    ).select(*_CANDIDATE_GROUP_KEYS, *ENTRY_FIELDS)
