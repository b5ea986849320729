"""Repeatable samples, splits and folds.

Every choice is a function of a seeded hash of the row's id. A split of an exact size is found by
locating the hash at which the size is reached. That reads the ids twice, but the rows themselves
are never sorted or shuffled, and the split is an ordinary column expression afterwards.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    count,
    count_if,
    lit,
    row_number,
    shiftright,
    struct,
    try_divide,
    when,
)

from tabulyst.functions.columns import ColumnOrName, col
from tabulyst.functions.numeric import integer_divide
from tabulyst.functions.randomness import random_fraction, random_key
from tabulyst.operators.ordering import repeat_rows, with_position
from tabulyst.support.batches import extend_schema
from tabulyst.support.parallel import get_shuffle_partitions
from tabulyst.support.small import collect_bounded, small_frame

MAX_BUCKET_BITS = 14
MAX_BUCKET_COUNTS = 1 << 20
MAX_SAMPLE_IN_ONE_TASK = 100_000


class RandomOrder:
    """The rows of each stratum, ranked by a uniform 64-bit key."""

    def __init__(
        self, df: DataFrame, key: Column, stratum: ColumnOrName | None = None
    ) -> None:
        self.key = key
        self.stratum = lit("all") if stratum is None else col(stratum)
        bits = min(
            MAX_BUCKET_BITS, get_shuffle_partitions(df.sparkSession).bit_length() + 3
        )
        self._keys = df.select(
            self.stratum.alias("stratum"),
            shiftright(key, 64 - bits).alias("bucket"),
            key.alias("key"),
        )
        counts = self._keys.groupBy("stratum", "bucket").count()
        found = collect_bounded(counts, MAX_BUCKET_COUNTS, "buckets; use fewer strata")
        self._buckets: dict[Any, dict[int, int]] = defaultdict(dict)
        for name, bucket, rows in sorted(
            found, key=lambda row: (row.stratum is None, *row)
        ):
            self._buckets[name][bucket] = rows
        self.sizes = {
            name: sum(buckets.values()) for name, buckets in self._buckets.items()
        }
        self.total = sum(self.sizes.values())

    def before(self, ranks: Mapping[Any, Sequence[int]]) -> dict[Any, list[Column]]:
        """Per stratum and rank, the condition on the key that exactly so many of its rows meet."""
        places = {
            (name, rank): self._locate(name, rank)
            for name, wanted in ranks.items()
            for rank in wanted
            if rank < self.sizes.get(name, 0)
        }
        keys = self._keys_at(set(places.values())) if places else {}
        return {
            name: [
                (
                    self.key < keys[places[name, rank]]
                    if (name, rank) in places
                    else lit(True)
                )
                for rank in wanted
            ]
            for name, wanted in ranks.items()
        }

    def deal(self, sizes: Mapping[Any, Sequence[int]], parts: Sequence) -> Column:
        """Deal each stratum into ``parts`` of the given sizes; the last part takes the rest."""
        ends = self.before(
            {name: list(accumulate(wanted)) for name, wanted in sizes.items()}
        )
        dealt = when(lit(False), parts[-1])
        for name, conditions in ends.items():
            for condition, part in zip(conditions, parts, strict=False):
                dealt = dealt.when(self.stratum.eqNullSafe(name) & condition, part)
        return dealt.otherwise(parts[-1])

    def _locate(self, stratum: Any, rank: int) -> tuple[Any, int, int]:
        buckets = self._buckets[stratum]
        starts = [0, *accumulate(buckets.values())]
        index = bisect_right(starts, rank) - 1
        return stratum, list(buckets)[index], rank - starts[index]

    def _keys_at(
        self, places: set[tuple[Any, int, int]]
    ) -> dict[tuple[Any, int, int], int]:
        """Sort only the buckets that hold a wanted rank."""
        in_bucket = Window.partitionBy("stratum", "bucket").orderBy("key")
        ranked = self._keys.filter(
            F.col("bucket").isin({bucket for _, bucket, _ in places})
        ).select(
            "stratum",
            "bucket",
            (row_number().over(in_bucket) - 1).alias("offset"),
            "key",
        )
        schema = extend_schema(self._keys.drop("key").schema, "offset int")
        place = struct(*schema.names).alias("place")
        wanted = small_frame(ranked.sparkSession, places, schema).select(place)
        found = ranked.select(place, "key").join(broadcast(wanted), "place")
        return {
            tuple(row.place): row.key
            for row in collect_bounded(found, len(places), "keys")
        }


def exact_fraction_of(rows: int, fraction: float | Fraction) -> Fraction:
    """``rows * fraction`` without rounding error: a tenth of 30 is 3, not slightly more."""
    return rows * Fraction(str(fraction))


def train_test_split(
    df: DataFrame, id_column: str, test_size: float, seed: int
) -> DataFrame:
    """Add ``split``: 'test' for exactly ``ceil(n * test_size)`` random rows, else 'train'."""
    order = RandomOrder(df, random_key(id_column, seed=seed))
    sizes = {
        name: [math.ceil(exact_fraction_of(rows, test_size))]
        for name, rows in order.sizes.items()
    }
    return df.withColumn("split", order.deal(sizes, ["test", "train"]))


def stratified_split(
    df: DataFrame, id_column: str, label: str, test_size: float, seed: int
) -> DataFrame:
    """Like :func:`train_test_split`, with each label within one row of its due share."""
    order = RandomOrder(df, random_key(id_column, seed=seed), label)
    test_rows = math.ceil(exact_fraction_of(order.total, test_size))
    shares = {
        name: Fraction(test_rows * rows, order.total)
        for name, rows in order.sizes.items()
    }
    left_over = test_rows - sum(math.floor(share) for share in shares.values())
    rounded_up = sorted(shares, key=lambda name: -(shares[name] % 1))[:left_over]
    sizes = {
        name: [math.floor(share) + (name in rounded_up)]
        for name, share in shares.items()
    }
    return df.withColumn("split", order.deal(sizes, ["test", "train"]))


def train_validation_test_split(
    df: DataFrame, key: Column, test_size: float, validation_size: float
) -> DataFrame:
    """Add ``split`` in the order of a random ``key``: 'test', 'validation', then 'train'.

    ``validation_size`` is a share of the rows that are not set aside for testing.
    """
    order = RandomOrder(df, key)
    test_rows = math.ceil(exact_fraction_of(order.total, test_size))
    validation_rows = math.ceil(
        exact_fraction_of(order.total - test_rows, validation_size)
    )
    sizes = dict.fromkeys(order.sizes, [test_rows, validation_rows])
    return df.withColumn("split", order.deal(sizes, ["test", "validation", "train"]))


def random_split(
    df: DataFrame, id_column: str, weights: Mapping[str, float], seed: int
) -> DataFrame:
    """Add ``split``, drawn for each row in proportion to ``weights``, without any pass."""
    draw = random_fraction(id_column, seed=seed) * sum(weights.values())
    ends = zip(weights, accumulate(weights.values()), strict=True)
    chosen = (when(draw < end, name) for name, end in ends)
    return df.withColumn("split", coalesce(*chosen, lit(list(weights)[-1])))


def positional_split(df: DataFrame, order_by: str, train_size: Fraction) -> DataFrame:
    """Add ``position`` and ``split``: the first ``floor(n * train_size)`` rows are 'train'."""
    train_rows = integer_divide(
        F.col("total_rows") * train_size.numerator, train_size.denominator
    )
    split = when(F.col("position") < train_rows, "train").otherwise("test")
    return with_position(df, [order_by]).withColumn("split", split).drop("total_rows")


def assign_folds(
    df: DataFrame,
    id_column: str,
    folds: int,
    seed: int,
    label: str | None = None,
    output: str = "fold",
) -> DataFrame:
    """Add a random fold from 0. Sizes differ by at most 1, overall and within each ``label``."""
    order = RandomOrder(df, random_key(lit("fold"), id_column, seed=seed), label)
    sizes, dealt = {}, 0
    for name, rows in order.sizes.items():
        # Each label starts handing out its odd rows where the label before stopped.
        extra = ((fold - dealt) % folds < rows % folds for fold in range(folds - 1))
        sizes[name] = [rows // folds + one_more for one_more in extra]
        dealt += rows
    return df.withColumn(output, order.deal(sizes, range(folds)))


def assign_consecutive_folds(
    df: DataFrame, order_by: str, folds: int, label: str
) -> DataFrame:
    """Add an unshuffled ``fold``: each label's rows are cut into runs along ``order_by``."""
    fold = integer_divide(F.col("position") * folds, F.col("total_rows")).cast("int")
    return with_position(df, [order_by], [label]).select(
        *map(col, df.columns), fold.alias("fold")
    )


def sample_fraction(
    df: DataFrame, fraction: float, seed: int, id_column: str | None = None
) -> DataFrame:
    """Keep each row with probability ``fraction``. With a unique id, this is a plain filter.

    Without one, equal rows are counted and numbered, so that each copy gets a draw of its own.
    """
    if id_column is not None:
        return df.filter(random_fraction(id_column, seed=seed) < fraction)
    names = list(map(col, df.columns))
    copies = repeat_rows(df.groupBy(*names).agg(count("*").alias("_copies")), "_copies")
    # A hash skips nulls, so the pattern of nulls is hashed too.
    nulls = array(*(name.isNull() for name in names))
    return copies.filter(
        random_fraction(*names, nulls, "copy", seed=seed) < fraction
    ).select(*names)


def sample_n(df: DataFrame, id_column: str, n: int, seed: int) -> DataFrame:
    """``n`` random rows with their ``position`` in the draw; a smaller sample is its prefix."""
    key = random_key(id_column, seed=seed)
    if n <= MAX_SAMPLE_IN_ONE_TASK:
        position = row_number().over(Window.orderBy(key)).cast("bigint") - 1
        return df.orderBy(key).limit(n).withColumn("position", position)
    order = RandomOrder(df, key)
    drawn = order.deal(dict.fromkeys(order.sizes, [n]), [True, False])
    return with_position(df.filter(drawn), [key]).drop("total_rows")


def split_sizes(df: DataFrame, split: str = "split") -> DataFrame:
    """The number of ``rows`` in each split."""
    return df.groupBy(split).agg(count("*").alias("rows"))


def class_balance(
    df: DataFrame, label: str, by: Sequence[str] = ("split",)
) -> DataFrame:
    """``rows`` and ``negatives_per_positive`` of a 0/1 label per group; null without positives."""
    ratio = try_divide(count_if(col(label) == 0), count_if(col(label) == 1))
    return df.groupBy(*by).agg(
        count("*").alias("rows"), ratio.alias("negatives_per_positive")
    )
