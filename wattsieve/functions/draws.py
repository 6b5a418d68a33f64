"""Deterministic pseudorandom values derived from a seed and a row key.

Unlike ``rand()``, they are stable across row reordering and task retries.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import cos, lit, log, shiftrightunsigned, sqrt, xxhash64


def uniform(seed: int, salt: str, *key_columns: Column | str) -> Column:
    """Sample uniformly from [0, 1). Different salts give independent samples."""
    hash_value = xxhash64(lit(seed), lit(salt), *key_columns)
    return shiftrightunsigned(hash_value, 11) / float(2**53)


def normal(seed: int, salt: str, *key_columns: Column | str) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = sqrt(-2 * log(1 - uniform(seed, f"{salt} radius", *key_columns)))
    return radius * cos(2 * math.pi * uniform(seed, f"{salt} angle", *key_columns))
