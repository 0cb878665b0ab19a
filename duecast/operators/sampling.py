"""Deterministic shuffling and exact-size sampling that depend only on the keys and the seed.

Rows are ordered by a hash of their key. The hash is uniform, so its leading bits split that ordering into
evenly sized range buckets without scanning the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, shiftright

from duecast.functions.draws import random_bits
from duecast.operators.running import with_sliced_running_sums

SLICE_BITS = 12


def with_shuffled_position(
    df: DataFrame, key: str, strata: Sequence[str], salt: str, seed: int
) -> DataFrame:
    """Add ``position``, a zero-based row number in random order within each stratum.

    ``key`` must be unique. ``strata`` should have low cardinality, such as a binary label.
    """
    key_hash = random_bits(key, salt, seed)
    hashed_df = df.withColumns(
        {"_bits": key_hash, "_slice": shiftright(key_hash, 64 - SLICE_BITS)}
    )
    ranked_df = with_sliced_running_sums(
        hashed_df, strata, "_slice", ["_bits", key], {"_rank": lit(1)}
    )
    return ranked_df.select(*df.columns, (col("_rank") - 1).alias("position"))


def exact_sample_condition(
    df: DataFrame, key: str, size: int, salt: str, seed: int
) -> Column:
    """Return a predicate on the unique bigint ``key`` that matches exactly ``size`` rows of ``df``.

    The predicate selects the smallest hashes. The cutoff is found by radix selection, with one bounded histogram
    per pass, so the sample is a plain filter and no rows are shuffled.
    """
    if size == 0:
        return lit(False)
    key_hash = random_bits(key, salt, seed)
    candidates_df = df.select(key_hash.alias("bits"))
    n_remaining = size
    for shift in (*range(64 - SLICE_BITS, 0, -SLICE_BITS), 0):
        prefix = shiftright("bits", shift)
        histogram_df = candidates_df.groupBy(prefix).agg(count("*"), F.max("bits"))
        for bucket_prefix, n_rows, max_hash in sorted(histogram_df.collect()):
            if n_rows >= n_remaining:
                break
            n_remaining -= n_rows
        else:
            raise ValueError(
                f"Cannot draw {size} rows from {size - n_remaining} without replacement"
            )
        if n_rows == n_remaining:
            return key_hash <= max_hash
        candidates_df = candidates_df.where(prefix == bucket_prefix)
    raise ValueError(f"Cannot draw an exact sample, because {key} is not unique")
