"""Split requests that must be replayed in order into blocks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewledger.functions.exact import integer_divide
from viewledger.operators.lineage import materialize
from viewledger.operators.ordered import running_count, scan
from viewledger.session import task_rows

# Hash buckets vary in size, so target a fraction of a task's rows per bucket to keep most within a single block.
_BUNDLES_PER_TASK = 4


def coalesce_groups(df: DataFrame) -> DataFrame:
    """Hash the independent groups of a materialized DataFrame into fewer buckets.

    The overhead of a Python UDF call exceeds the cost of processing a small group.
    """
    num_buckets = 1 + df.count() * _BUNDLES_PER_TASK // task_rows(df.sparkSession)
    return df.withColumn("group", F.pmod(F.xxhash64("group"), num_buckets))


def split_into_blocks(df: DataFrame) -> list[DataFrame]:
    """Split rows into blocks in ``seq`` order, each with about one task's worth of rows per ``group``.

    Rows of a group with the same ``seq`` stay in the same block.
    """
    numbered_df = scan(df, ["group"], ["seq"], {"block": running_count()})
    first_row_number = F.min("block").over(Window.partitionBy("group", "seq"))
    blocks_df = materialize(
        numbered_df.withColumn(
            "block", integer_divide(first_row_number - 1, task_rows(df.sparkSession))
        )
    )
    last_block = blocks_df.agg(F.max("block")).first()[0] or 0
    return [
        blocks_df.filter(F.col("block") == block_id).drop("block")
        for block_id in range(last_block + 1)
    ]
