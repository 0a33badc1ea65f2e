"""Corpus input tables, each a ``<name>.parquet`` file or directory in any location that Spark can read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic) or ``conversations``.

    ``conversations`` has the columns conv_id, turn, role and text. Any additional columns are read too.
    """
    return spark.read.parquet(f"{str(base_path).rstrip('/')}/{name}.parquet")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
