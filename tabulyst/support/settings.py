"""Temporary overrides of a session's SQL configuration."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_lock = threading.Lock()
_ref_counts = Counter()
_original_values = {}


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a setting within the context. The last thread to exit restores the original."""
    key = (id(spark), name)
    with _lock:
        _original_values.setdefault(key, spark.conf.get(name, None))
        _ref_counts[key] += 1
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _lock:
            _ref_counts[key] -= 1
            if not _ref_counts[key]:
                _restore_conf(spark, name, _original_values.pop(key))


def _restore_conf(spark: SparkSession, name: str, value: str | None) -> None:
    if value is None:
        spark.conf.unset(name)
    else:
        spark.conf.set(name, value)
