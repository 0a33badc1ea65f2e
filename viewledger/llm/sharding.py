"""Shuffle a corpus into shards with a two-pass external shuffle.

The first pass partitions the rows by a seeded hash into buckets that fit in memory. The second applies a Fisher-Yates
shuffle to each bucket and writes it. The concatenated buckets form a uniform permutation, which is split into shards
whose row counts differ by at most one. The result depends on the rows and the seed, not on the input partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.llm.batches import ROW_BYTES, groups, lengths_to_offsets
from viewledger.llm.tables import get_shuffle_partitions

BUCKET_BYTES = 16 << 20
MIN_BUCKET_BITS = 8


def shuffle_into_shards(
    documents: DataFrame,
    num_shards: int,
    seed: int = 0,
    key_columns: Sequence[str] = ("doc_id", "text"),
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, contiguous from 0, replacing any columns of those names.

    Rows are bucketed by a null-aware hash of ``key_columns``, so identical texts with different ids are distributed
    independently. Rows with duplicate keys get distinct slots but share a bucket; include a column that numbers the
    duplicates to spread them too. Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    row_hash = F.xxhash64(
        F.lit(seed).cast("long"), *key_columns, *map(F.isnull, key_columns)
    )
    metadata = F.struct("*").withField("text", F.lit(None).cast("string"))
    hashed_df = documents.select(
        metadata.alias("document"), "text", row_hash.alias("draw")
    )

    # Partition and bucket ids are both prefixes of the hash, so each partition holds a range of whole buckets.
    prefix_bits = max(1, math.ceil(math.log2(get_shuffle_partitions(hashed_df))))
    counts, total_bytes = _count_rows(hashed_df, prefix_bits)
    bucket_bits = max(
        MIN_BUCKET_BITS, math.ceil(math.log2(max(total_bytes, 1) / bucket_bytes))
    )
    partition_bits = min(prefix_bits, bucket_bits)
    partition_offsets = lengths_to_offsets(counts)[
        :: 2 ** (prefix_bits - partition_bits)
    ]
    shard_starts = np.array(
        [shard * int(counts.sum()) // num_shards for shard in range(num_shards)]
    )

    def shuffle_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows_written = 0
        for bucket, part, bucket_rows in groups(batches, "bucket", 4 * bucket_bytes):
            hash_order = np.argsort(bucket_rows["draw"].to_numpy(), kind="stable")
            order = fisher_yates(
                hash_order.tolist(), np.random.default_rng([seed % 2**64, bucket, part])
            )
            position = (
                partition_offsets[bucket >> (bucket_bits - partition_bits)]
                + rows_written
                + np.arange(len(order))
            )
            shard = np.searchsorted(shard_starts, position, "right") - 1
            shuffled = bucket_rows.select(["document", "text"]).take(order)
            shuffled = shuffled.append_column("shard", pa.array(shard, pa.int32()))
            yield from shuffled.append_column(
                "slot", pa.array(position - shard_starts[shard])
            ).to_batches()
            rows_written += len(order)

    bucketed_df = hashed_df.withColumn("bucket", _leading_bits(bucket_bits))
    bucketed_df = bucketed_df.repartitionById(
        2**partition_bits, _leading_bits(partition_bits).cast("int")
    )
    schema = (
        hashed_df.select("document", "text")
        .schema.toNullable()
        .add("shard", "integer")
        .add("slot", "long")
    )
    output_struct = F.col("document")
    for name in ("text", "shard", "slot"):
        output_struct = output_struct.withField(name, F.col(name))
    shuffled_df = bucketed_df.sortWithinPartitions("bucket").mapInArrow(
        shuffle_buckets, schema
    )
    return shuffled_df.select(output_struct.alias("document")).select("document.*")


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write the result of ``shuffle_into_shards`` to a new directory and read it back.

    Each shard is a ``shard=<n>`` partition whose files, ordered by part number, hold its rows in slot order.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def fisher_yates(items: list, rng: np.random.Generator) -> list:
    """Shuffle a list in place, with every permutation equally likely, and return it."""
    swap_indices = rng.integers(np.arange(len(items)), len(items)).tolist()
    for i, j in enumerate(swap_indices):
        items[i], items[j] = items[j], items[i]
    return items


def _leading_bits(num_bits: int) -> Column:
    return F.shiftrightunsigned("draw", 64 - num_bits)


def _count_rows(df: DataFrame, prefix_bits: int) -> tuple[np.ndarray, int]:
    """Return the row count per hash prefix and the estimated total size in bytes."""
    row_size = F.zeroifnull(F.octet_length("text")).cast("long") + ROW_BYTES
    counts = np.zeros(2**prefix_bits, np.int64)
    total_bytes = 0
    for prefix, count, byte_count in (
        df.groupBy(_leading_bits(prefix_bits))
        .agg(F.count("*"), F.sum(row_size))
        .collect()
    ):
        counts[prefix] = count
        total_bytes += byte_count
    return counts, total_bytes
