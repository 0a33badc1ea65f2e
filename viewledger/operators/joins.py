"""Shared join helpers. None forces a broadcast; Spark chooses the join strategy from the input sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner or left join with null-safe equality, keeping the key columns from ``left``."""
    right_aliases = {column: f"_right_{column}" for column in key}
    conditions = [
        F.col(column).eqNullSafe(F.col(alias))
        for column, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def join_summary(
    df: DataFrame, summary_df: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to an aggregate grouped by the join key.

    Spark splits a skewed join partition only if both sides come directly from a shuffle. The aggregate is already
    partitioned by the key and would not be shuffled again, so it is rebalanced first.
    """
    return df.join(
        summary_df.hint("rebalance"), key if isinstance(key, str) else list(key), how
    )
