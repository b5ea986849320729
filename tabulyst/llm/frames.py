"""DataFrame helpers shared by the operators in this package."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import md5, unhex

from tabulyst.functions.columns import ColumnOrName
from tabulyst.functions.randomness import random_fraction


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def fingerprint(content: Column) -> Column:
    """Return the 16-byte MD5 digest of a text or packed vector, for use as a shuffle key."""
    return unhex(md5(content))


def bounded_sample(
    df: DataFrame, key: ColumnOrName, max_rows: int, seed: int
) -> DataFrame:
    """Sample up to ``max_rows`` rows for model fitting, independent of partitioning and order."""
    random_value = random_fraction(key, seed=seed)
    # Pre-filter to slightly more than max_rows, so that the top-k task does not grow with df.
    fraction = (max_rows + 6 * math.sqrt(max_rows)) / max(df.count(), 1)
    return df.filter(random_value < fraction).orderBy(random_value).limit(max_rows)
