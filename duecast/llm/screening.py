"""Generate candidate pairs by comparing the sketches of the sets in each block, in tiles of bounded size.

A block is an LSH band bucket or a shingle's prefix list. It contains one or more comparison groups (the ``meeting``
column), in which probe sets are compared against member sets. Each probe emits only its closest members, so a tile's
output grows with the number of probes rather than the number of pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    least,
    lit,
    sequence,
    transform,
    when,
)

from duecast.llm import arrays
from duecast.llm.tables import hash_bucket
from duecast.llm.text import Texts

# Rows that share an id may have different texts, so a set is keyed by the id and a hash of the text.
SET_KEY_COLUMNS = ["doc_id", "version"]

_PAIR_BATCH_SIZE = 2**15
_CANDIDATE_PAIR_SCHEMA = "key long, doc_id long, version long, other_id long, other_version long, distance long"


class SearchBudget(NamedTuple):
    """Per-round limits: each probe searches up to ``n_tiles`` member tiles and verifies up to ``quota`` matches."""

    tile_rows: int
    n_tiles: int
    quota: int

    def misses_members(self) -> Column:
        """Return whether a comparison group has too many members for every probe to be compared with all of them."""
        return col("n_members") > self.tile_rows * self.n_tiles


class PairSide:
    """One side of a batch of pairs.

    ``side[name]`` returns a field of that side's sets. Binary fields are returned as matrices of 64-bit words.
    """

    def __init__(self, fields: dict[str, np.ndarray], rows: np.ndarray) -> None:
        self.fields, self.rows = fields, rows

    def __getitem__(self, name: str) -> np.ndarray:
        return self.fields[name][self.rows]

    def where(self, selection: np.ndarray) -> PairSide:
        return PairSide(self.fields, self.rows[selection])


# Returns the indices of the pairs that may match, and a distance for each that must depend only on the pair itself.
PairFilter = Callable[[PairSide, PairSide], tuple[np.ndarray, np.ndarray]]


def propose(
    entries_df: DataFrame, pair_filter: PairFilter, budget: SearchBudget
) -> DataFrame:
    """Return each probe's ``quota + 1`` closest candidates per tile. The extra one shows if the quota was exceeded.

    ``entries_df`` has the block ``key``, the comparison group ``meeting``, that group's ``n_probes`` and ``n_members``,
    ``is_probe``, and a ``set`` struct containing the set's key columns and the fields that ``pair_filter`` reads.
    """
    return build_tiles(entries_df, budget).mapInArrow(
        lambda batches: _find_closest_candidates(
            batches, pair_filter, budget.quota + 1
        ),
        _CANDIDATE_PAIR_SCHEMA,
    )


def build_tiles(entries_df: DataFrame, budget: SearchBudget) -> DataFrame:
    """Return one row per tile, with ``probes`` and ``members`` arrays.

    Members are hashed into buckets, and each bucket's probes are split further by a salt.
    """
    n_buckets = ceil(col("n_members") / budget.tile_rows)
    buckets_per_probe = least(n_buckets, lit(budget.n_tiles))
    n_salts = ceil(col("n_probes") * buckets_per_probe / n_buckets / budget.tile_rows)
    hash_columns = ["key", *(f"set.{name}" for name in SET_KEY_COLUMNS)]
    bucket = hash_bucket(n_buckets, *hash_columns)
    salt = hash_bucket(n_salts, lit(0), *hash_columns)
    probe_tiles = transform(
        sequence(lit(0), buckets_per_probe - 1),
        lambda i: (bucket + i) % n_buckets * n_salts + salt,
    )
    member_tiles = sequence(bucket * n_salts, (bucket + 1) * n_salts - 1)
    is_probe = col("is_probe")
    tiled_df = entries_df.select(
        "key",
        "meeting",
        is_probe,
        "set",
        explode(when(is_probe, probe_tiles).otherwise(member_tiles)),
    )
    # Screening is CPU-heavy for its input size, so set the partition count explicitly to prevent AQE coalescing.
    n_partitions = int(entries_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile_keys = ["key", "meeting", "col"]
    return (
        tiled_df.repartition(n_partitions, *tile_keys)
        .groupBy(*tile_keys)
        .agg(
            collect_list(when(is_probe, col("set"))).alias("probes"),
            collect_list(when(~is_probe, col("set"))).alias("members"),
        )
    )


def _unpack_sets(lists: pa.ListArray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Flatten a list column of set structs into one NumPy array per field, plus the list offsets."""

    def to_numpy(column: pa.Array) -> np.ndarray:
        if pa.types.is_integer(column.type):
            return column.to_numpy()
        words = Texts.of(column).data.view(np.uint64)
        return words.reshape(len(column), len(words) // max(len(column), 1))

    sets = lists.flatten()
    fields = dict(zip(sets.type.names, map(to_numpy, sets.flatten())))
    return fields, arrays.lengths_to_offsets(lists.value_lengths().to_numpy())


def _find_closest_candidates(
    batches: Iterator[pa.RecordBatch], pair_filter: PairFilter, top_k: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        (probes, probe_offsets), (members, member_offsets) = _unpack_sets(
            batch["probes"]
        ), _unpack_sets(batch["members"])
        tile_idx = arrays.offsets_to_segment_ids(probe_offsets)
        pairs_per_probe = np.diff(member_offsets)[tile_idx]
        for start, end in arrays.iter_batch_ranges(
            arrays.lengths_to_offsets(pairs_per_probe), _PAIR_BATCH_SIZE
        ):
            probe_side = PairSide(
                probes, np.repeat(np.arange(start, end), pairs_per_probe[start:end])
            )
            member_side = PairSide(
                members,
                arrays.concat_ranges(
                    member_offsets[tile_idx[start:end]], pairs_per_probe[start:end]
                ),
            )
            candidates, distances = pair_filter(probe_side, member_side)
            probe_rows = probe_side.rows[candidates]
            closest = np.lexsort((distances, probe_rows))[
                np.arange(len(probe_rows)) - np.searchsorted(probe_rows, probe_rows)
                < top_k
            ]
            probe_side = probe_side.where(candidates[closest])
            member_side = member_side.where(candidates[closest])
            columns = {
                "key": batch["key"].take(tile_idx[probe_side.rows]),
                "doc_id": probe_side["doc_id"],
                "version": probe_side["version"],
                "other_id": member_side["doc_id"],
                "other_version": member_side["version"],
                "distance": distances[closest].astype(np.int64),
            }
            yield pa.record_batch(columns)
