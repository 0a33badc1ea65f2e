"""Deterministic surrogate keys, independent of partitioning and task retries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.operators.ordered import running_count, scan


def highest_id(df: DataFrame) -> Column:
    """Return the table's maximum ``id``, or 0 if it is empty, as a scalar subquery."""
    return df.agg(F.zeroifnull(F.max("id"))).scalar()


def assign_ids(
    df: DataFrame,
    last_id: Column | int,
    condition: Column | None = None,
    sample_df: DataFrame | None = None,
) -> DataFrame:
    """Assign consecutive ``id`` values after ``last_id`` in ``seq`` order. Rows not matching ``condition`` get null."""
    numbered_df = scan(
        df, [], ["seq"], {"_number": running_count(condition)}, sample_df
    )
    new_id = F.col("_number") + last_id
    return numbered_df.withColumn(
        "id", new_id if condition is None else F.when(condition, new_id)
    ).drop("_number")


def ids_from_seq(df: DataFrame, last_id: Column | int) -> DataFrame:
    """Set ``id`` to ``seq``, offset only as much as needed to exceed ``last_id``. Leaves gaps but avoids a sort."""
    offset = F.greatest(last_id + 1 - df.agg(F.min("seq")).scalar(), F.lit(0))
    return df.withColumn("id", F.col("seq") + offset)
