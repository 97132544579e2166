"""Deterministic pseudorandom values derived from a seed and a row key.

``rand()`` depends on row order and partitioning, so its output can change with task retries or
cluster size. These functions are hash-based, so their output is reproducible.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def random_key(salt: str, seed: int, *key_cols: Column | str) -> Column:
    """Return a pseudorandom 64-bit hash of the key columns. Different salts give independent values."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *key_cols)


def uniform(salt: str, seed: int, *key_cols: Column | str) -> Column:
    """Sample from the uniform distribution on the open interval (0, 1)."""
    return (F.shiftrightunsigned(random_key(salt, seed, *key_cols), 12) + 0.5) / 2.0**52


def normal(salt: str, seed: int, *key_cols: Column | str) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = F.sqrt(-2 * F.log(uniform(f"{salt} radius", seed, *key_cols)))
    return radius * F.cos(2 * math.pi * uniform(f"{salt} angle", seed, *key_cols))
