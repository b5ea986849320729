"""Deterministic pseudorandom values derived from a row's key columns.

``rand`` and ``sample`` depend on partitioning and row order. A seeded hash does not, so results
are reproducible across reruns, file layouts and task retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    conv,
    lit,
    md5,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from tabulyst.functions.columns import ColumnOrName, col


def random_key(*key_cols: ColumnOrName, seed: int) -> Column:
    """Return a uniform 64-bit hash. Distinct values of a single integer column never collide."""
    return xxhash64(lit(seed).cast("bigint"), *map(col, key_cols))


def portable_random_key(key_col: ColumnOrName, seed: int) -> Column:
    """Return a uniform 64-bit hash that sorts like the hex MD5 digest of ``"<seed>:<key_col>"``.

    Slower than :func:`random_key`, but any database or language can reproduce the order.
    """
    digest = md5(concat(lit(f"{seed}:"), col(key_col).cast("string")))
    high, low = (
        conv(digest.substr(start, 8), 16, 10).cast("bigint") for start in (1, 9)
    )
    return shiftleft(high - (1 << 31), 32) + low


def random_fraction(*key_cols: ColumnOrName, seed: int) -> Column:
    """Return a deterministic, uniformly distributed value in ``[0, 1)``."""
    return shiftrightunsigned(random_key(*key_cols, seed=seed), 11) / float(1 << 53)
