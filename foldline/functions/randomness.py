"""Deterministic pseudorandom values derived from a seed and a row key.

Unlike ``rand()``, these do not depend on partitioning or row order, so a retried task produces the same values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldline.functions.columns import ColumnOrName

DEFAULT_SEED = 42


def seeded_hash(seed: int, *keys: ColumnOrName) -> Column:
    """Return a 64-bit hash of the seed and keys. Sorting by it puts rows in pseudorandom order."""
    return F.xxhash64(F.lit(seed), *keys)


def seeded_uniform(seed: int, *keys: ColumnOrName) -> Column:
    """Return a double uniformly distributed in [0, 1)."""
    return F.shiftrightunsigned(seeded_hash(seed, *keys), 11) / float(2**53)


def shuffled_array(names: Sequence[str], seed: Column) -> Column:
    """Return the names as an array, in a pseudorandom order determined by the ``seed`` column."""
    keyed_names = [
        F.struct(F.xxhash64(seed, F.lit(name)).alias("at"), F.lit(name).alias("name"))
        for name in names
    ]
    return F.sort_array(F.array(*keyed_names))["name"]
