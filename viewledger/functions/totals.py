"""Sum and count aggregates shared by most reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(column: str, name: str | None = None) -> Column:
    """Sum a column and alias the result as ``name``, which defaults to the column name."""
    return F.sum(column).alias(name or column)


def row_count(name: str) -> Column:
    """Count rows and alias the result as ``name``."""
    return F.count("*").alias(name)
