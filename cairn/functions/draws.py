"""Seeded, partition-independent random draws.

``rand()`` and ``randomSplit`` depend on how rows are spread over partitions,
so a rerun after an executor loss or a repartition could draw differently.
Hashing the key with the seed gives every row the same draw wherever it lives.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def uniform(seed: int, *keys) -> Column:
    """A draw in [0, 1) fixed by the seed and the key columns."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    bits = F.xxhash64(F.lit(int(seed)).cast("long"), *cols).bitwiseAND(F.lit(_MANTISSA))
    return bits.cast("double") / float(1 << 53)


def hash_key(seed: int, *keys) -> Column:
    """A signed 64-bit hash of the key columns under a seed (for tie-free ordering)."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.xxhash64(F.lit(int(seed)).cast("long"), *cols)
