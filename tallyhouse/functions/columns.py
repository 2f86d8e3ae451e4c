"""Helpers for referencing columns by name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote an identifier so Spark treats it literally, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column
