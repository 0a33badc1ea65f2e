"""Lineage truncation that tolerates executor loss."""

from __future__ import annotations

from pyspark.sql import DataFrame

from viewledger.sources.files import ScratchFolder


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write rows to the shared scratch directory as Parquet and read them back.

    Compression defaults to the session's codec. Unlike a checkpoint, Parquet gives downstream steps column pruning,
    cheap counts and accurate size statistics.
    """
    path = ScratchFolder(rows.sparkSession) / "rows"
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
