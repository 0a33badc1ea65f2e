"""Exact pairwise set intersection sizes, computed as a tiled matrix product.

A self-join of the membership table would shuffle one row per member and pair of its sets. Instead, each member
contributes a short list of sets per tile. Each task processes consecutive tiles, or part of a skewed tile, accumulates
the lists into one fixed-size matrix at a time and emits only the totals. The number of matrices emitted is therefore
at most the number of tiles plus the number of tasks. The product is symmetric, so only the upper triangle is computed
and then mirrored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.operators.lineage import materialize
from viewledger.operators.ordered import running_count, scan

# Sets per tile dimension. A square int64 tile of this size takes 32 MB.
TILE_SIZE = 2048
MAX_CELLS_PER_CHUNK = 1 << 20


def set_overlaps(
    membership: DataFrame, min_shared: int = 1, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Find all pairs of different sets that share at least ``min_shared`` members.

    Expects distinct ``(set_id, member)`` rows. Returns ``set_id``, ``size``, ``other_id``, ``other_size`` and
    ``shared``, with each pair in both directions.
    """
    sizes = materialize(
        membership.groupBy("set_id")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= min_shared)
    )
    # Large sets come first, so that most members have all their sets in the same few tiles.
    ranked_sets = scan(
        sizes, [], [-F.col("size"), "set_id"], {"number": running_count()}
    )
    indexed_sets = ranked_sets.withColumn("number", F.col("number") - 1)
    member_offsets = (
        membership.join(indexed_sets, "set_id")
        .groupBy("member", F.floor(F.col("number") / tile_size).alias("band"))
        .agg(
            F.collect_list((F.col("number") % tile_size).cast("short")).alias("places")
        )
    )
    band_pairs = member_offsets.join(
        member_offsets.toDF("member", "other_band", "other_places"), "member"
    ).filter("band <= other_band")
    totals = (
        _multiply_tiles(band_pairs, tile_size)
        .groupBy("low", "high")
        .agg(F.sum("shared").alias("shared"))
    )
    return (
        totals.filter(F.col("shared") >= min_shared)
        .selectExpr(
            "stack(2, low, high, high, low) AS (number, other_number)", "shared"
        )
        .join(indexed_sets, "number")
        .join(
            indexed_sets.toDF("other_id", "other_size", "other_number"), "other_number"
        )
        .select("set_id", "size", "other_id", "other_size", "shared")
    )


def _multiply_tiles(band_pairs: DataFrame, tile_size: int) -> DataFrame:
    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (band, other_band), chunks in groupby(
            chain.from_iterable(map(_split_batch, batches)), _get_tile_key
        ):
            counts = np.zeros((tile_size, tile_size), np.int64)
            for chunk in chunks:
                np.add.at(
                    counts.reshape(-1),
                    _cells(chunk["places"], chunk["other_places"], tile_size),
                    1,
                )
            row_idx, col_idx = (
                np.triu(counts, 1) if band == other_band else counts
            ).nonzero()
            totals = [
                band * tile_size + row_idx,
                other_band * tile_size + col_idx,
                counts[row_idx, col_idx],
            ]
            yield pa.record_batch(totals, ["low", "high", "shared"])

    partitioned = band_pairs.repartitionByRange("band", "other_band", "member").drop(
        "member"
    )
    sorted_by_tile = partitioned.sortWithinPartitions("band", "other_band")
    return sorted_by_tile.mapInArrow(
        accumulate_counts, "low bigint, high bigint, shared bigint"
    )


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into single-tile chunks that exceed ``MAX_CELLS_PER_CHUNK`` by at most one member's cells."""
    chunk_ids = (
        np.cumsum(_lengths(batch["places"]) * _lengths(batch["other_places"]))
        // MAX_CELLS_PER_CHUNK
    )
    chunk_keys = np.stack(
        [batch["band"].to_numpy(), batch["other_band"].to_numpy(), chunk_ids]
    )
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(chunk_keys).any(axis=0)) + 1).tolist(),
        len(batch),
    ]
    return (batch[start:end] for start, end in pairwise(boundaries) if end > start)


def _get_tile_key(piece: pa.RecordBatch) -> tuple[int, int]:
    return piece["band"][0].as_py(), piece["other_band"][0].as_py()


def _cells(
    row_offsets: pa.ListArray, col_offsets: pa.ListArray, tile_size: int
) -> np.ndarray:
    """Return the flat indices of the tile cells that each member increments."""
    cols_per_row = col_offsets.take(
        np.repeat(np.arange(len(row_offsets)), _lengths(row_offsets))
    )
    row_starts = row_offsets.flatten().to_numpy().astype(np.int64) * tile_size
    return (
        np.repeat(row_starts, _lengths(cols_per_row))
        + cols_per_row.flatten().to_numpy()
    )


def _lengths(lists: pa.ListArray) -> np.ndarray:
    return np.diff(lists.offsets.to_numpy()).astype(np.int64)
