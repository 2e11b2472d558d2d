"""Pseudo-random values that depend only on a seed and a row's key.

Unlike ``rand``, they are deterministic across runs, partitionings and task retries.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    coalesce,
    concat,
    conv,
    lit,
    md5,
    substring,
    when,
)


def seeded_hash(key: Column | str, salt: str, seed: int) -> Column:
    """Hash a key to an unsigned 32-bit integer. Different salts give independent values."""
    digest = md5(concat(lit(f"{seed}:{salt}:"), key))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint")


def uniform_int(hash_value: Column, upper_bound: int) -> Column:
    """Map a hash to an integer in ``[0, upper_bound)``."""
    return hash_value % upper_bound


def weighted_choice(hash_value: Column, weights: Mapping[int, int]) -> Column:
    """Sample a key from ``weights`` with probability proportional to its integer weight."""
    sample = uniform_int(hash_value, sum(weights.values()))
    choices, cumulative_weight = [], 0
    for value, weight in weights.items():
        cumulative_weight += weight
        choices.append(when(sample < cumulative_weight, value))
    return coalesce(*choices).cast("bigint")


def rounded_amount(hash_value: Column, upper_bound: int) -> Column:
    """Sample a uniform amount and round it to the nearest thousand using half-even rounding."""
    return bround(uniform_int(hash_value, upper_bound), -3)
