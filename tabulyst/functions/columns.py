"""Safely reference columns whose names come from input files or data values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quote(name: str) -> str:
    """Quote a name as a SQL identifier, handling spaces, dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def col(column: ColumnOrName) -> Column:
    """Return the top-level column with this exact name. A ``Column`` is returned unchanged."""
    return F.col(quote(column)) if isinstance(column, str) else column
