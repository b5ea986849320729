"""Save and load fitted models so that all batches of a corpus are scored consistently.

Every model in this package is a dataclass of arrays, numbers and nested dataclasses. It is stored
as a Parquet table with one row per array, on any file system that Spark supports. Nothing is
pickled, so loading a model cannot execute arbitrary code.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import fields, is_dataclass
from io import BytesIO
from typing import TypeVar, get_type_hints

import numpy as np
from pyspark.sql import SparkSession

from tabulyst.support.small import collect_bounded, small_frame

Model = TypeVar("Model")

MAX_ARRAYS = 100
ARRAY_SCHEMA = "name string, content binary"


def save_model(spark: SparkSession, model: object, path: str) -> None:
    """Write the model to ``path``. Fails without overwriting if the path already exists."""
    small_frame(
        spark, _flatten(model, type(model).__name__), ARRAY_SCHEMA
    ).write.parquet(path)


def load_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load a model written by :func:`save_model`. Its type must be ``model_class``."""
    df = spark.read.schema(ARRAY_SCHEMA).parquet(path)
    arrays = dict(collect_bounded(df, MAX_ARRAYS, "arrays in a model"))
    try:
        return _unflatten(model_class, model_class.__name__, arrays)
    except KeyError as missing_key:
        raise ValueError(
            f"{path} holds no {model_class.__name__}: it lacks {missing_key}"
        ) from None


def _flatten(value: object, name: str) -> Iterator[tuple[str, bytes]]:
    if is_dataclass(value):
        for field in fields(value):
            yield from _flatten(getattr(value, field.name), f"{name}.{field.name}")
    else:
        buffer = BytesIO()
        np.save(buffer, value, allow_pickle=False)
        yield name, buffer.getvalue()


def _unflatten(cls: type[Model], name: str, arrays: Mapping[str, bytes]) -> Model:
    if is_dataclass(cls):
        hints = get_type_hints(cls).items()
        return cls(
            **{
                field: _unflatten(hint, f"{name}.{field}", arrays)
                for field, hint in hints
            }
        )
    array = np.load(BytesIO(arrays[name]), allow_pickle=False)
    return array if cls is np.ndarray else array.tolist()
