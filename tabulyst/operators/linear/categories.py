"""Least-squares sufficient statistics for categorical terms, without a Spark expression per level.

The highest-cardinality category is *absorbed* as a fixed effect: instead of one-hot encoding it,
only the row count and the sums of the other terms are kept for each level. Its cost is therefore
linear in the number of levels.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tabulyst.functions.columns import col
from tabulyst.operators.moments import (
    Moments,
    check_width,
    matrix_moments,
    merge_moments,
)
from tabulyst.support.batches import aggregate_batches, to_numpy
from tabulyst.support.vectors import row_slices

Levels = Mapping[str, Sequence]


class Design(NamedTuple):
    """Design matrix layout: indicators for ``levels``, followed by the ``observation`` array.

    ``numbers`` is the length of that array.
    """

    observation: Column
    numbers: int
    levels: Levels

    @property
    def width(self) -> int:
        """The number of matrix columns, excluding the absorbed category."""
        return self.numbers + sum(list(map(len, self.levels.values()))[1:])


class DesignSummary(NamedTuple):
    """The ``moments`` of the non-absorbed columns, with ``counts`` and ``sums`` per absorbed level."""

    moments: Moments
    counts: np.ndarray
    sums: np.ndarray


def order_by_cardinality(levels: Levels) -> Levels:
    """Sort categories by descending cardinality, so that the one to absorb comes first."""
    return dict(sorted(levels.items(), key=lambda entry: -len(entry[1])))


def summarise_designs(df: DataFrame, designs: Sequence[Design]) -> list[DesignSummary]:
    """Summarise all designs in one pass, skipping rows with null, non-finite or unlisted values."""
    check_width(max(design.width for design in designs))
    layouts = [design._replace(observation=None) for design in designs]
    structs = (
        F.struct(design.observation, *map(col, design.levels)) for design in designs
    )
    designs_df = df.select(
        *(struct.alias(f"design_{index}") for index, struct in enumerate(structs))
    )
    merged = aggregate_batches(
        designs_df,
        lambda batch: list(map(_summarise, layouts, batch.columns)),
        lambda left, right: list(map(_merge_summaries, left, right)),
        summary_bytes=sum(
            8 * layout.width**2 + _empty_summary(layout)[1].nbytes for layout in layouts
        ),
    )
    summaries = merged or map(_empty_summary, layouts)
    return [
        DesignSummary(Moments(*moments), sums[:, 0], sums[:, 1:])
        for moments, sums in summaries
    ]


def level_effects(levels: Levels, effects: np.ndarray) -> Column:
    """Sum the effects of each row's categorical levels. Unknown levels contribute 0.

    ``effects`` holds one coefficient per level, concatenated in the order of ``levels``.
    """
    effect_tables = np.split(effects, np.cumsum(list(map(len, levels.values())))[:-1])

    @arrow_udf("double")
    def sum_effects(*columns: pa.Array) -> pa.Array:
        category_codes = map(_encode_levels, columns, levels.values())
        return pa.array(
            sum(
                np.append(table, 0)[codes]
                for table, codes in zip(effect_tables, category_codes)
            )
        )

    return sum_effects(*map(col, levels))


def _encode_levels(values: pa.Array, levels: Sequence) -> np.ndarray:
    return to_numpy(pc.index_in(values, pa.array(levels, values.type)).fill_null(-1))


def _empty_summary(design: Design) -> tuple:
    absorbed_levels = next(iter(design.levels.values()), [])
    empty_matrix = np.zeros((0, design.width))
    return matrix_moments(empty_matrix, design.width), np.zeros(
        (len(absorbed_levels), 1 + design.width)
    )


def _summarise(design: Design, rows: pa.StructArray) -> tuple:
    observations, *categories = rows.filter(rows.field(0).is_valid()).flatten()
    numeric_values = to_numpy(pc.list_flatten(observations)).reshape(
        len(observations), design.numbers
    )
    category_codes = list(map(_encode_levels, categories, design.levels.values()))
    is_valid = np.all(
        [
            np.isfinite(numeric_values).all(axis=1),
            *(codes >= 0 for codes in category_codes),
        ],
        axis=0,
    )
    valid_indices, (empty_moments, sums) = np.flatnonzero(is_valid), _empty_summary(
        design
    )

    def summarise_chunk(chunk: slice) -> tuple:
        one_hot_categories = zip(
            category_codes[1:], list(design.levels.values())[1:], strict=True
        )
        indicators = [
            codes[valid_indices[chunk], None] == np.arange(len(levels))
            for codes, levels in one_hot_categories
        ]
        matrix = np.hstack([*indicators, numeric_values[valid_indices[chunk]]])
        if category_codes:
            np.add.at(
                sums,
                category_codes[0][valid_indices[chunk]],
                np.insert(matrix, 0, 1, axis=1),
            )
        return matrix_moments(matrix, design.width)

    chunks = row_slices(len(valid_indices), design.width)
    return reduce(merge_moments, map(summarise_chunk, chunks), empty_moments), sums


def _merge_summaries(left: tuple, right: tuple) -> tuple:
    return merge_moments(left[0], right[0]), left[1] + right[1]
