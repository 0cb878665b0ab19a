"""Deterministic pseudo-random values generated by hashing a row's key.

Unlike ``rand``, the values do not depend on partitioning, row order or task retries.
Different salts produce independent values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64


def random_bits(key: Column | str, salt: str, seed: int) -> Column:
    """Return 64 pseudo-random bits. The hash is a bijection on bigints, so distinct bigint keys never collide."""
    return xxhash64(lit(f"{salt}:{seed}"), key)


def random_below(bound: int, key: Column | str, salt: str, seed: int) -> Column:
    """Return a pseudo-random integer in ``[0, bound)``."""
    return pmod(random_bits(key, salt, seed), lit(bound))


def random_fraction(key: Column | str, salt: str, seed: int) -> Column:
    """Return a pseudo-random double in ``[0, 1)``."""
    return shiftrightunsigned(random_bits(key, salt, seed), 11) / 2.0**53
