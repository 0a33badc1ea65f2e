"""Sort-based exact deduplication.

The normalised bytes are range-partitioned using sampled splitters. Spark's external sort makes equal texts adjacent,
and comparing each full text with the previous one identifies runs of duplicates. Equality never relies on a hash.

A row's partition key is its leading bytes, then a hash of its full content, then a hash of its id. This keeps the
splitters short, avoids skew when many texts share a header, and spreads very large duplicate groups across several
partitions. The few runs that cross a partition boundary are merged afterwards by comparing the full content of their
first rows. Everything runs in the JVM, and the texts are shuffled once.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable
from itertools import accumulate
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewledger.llm.columns import WHITESPACE_CHARS, let, text_or_empty
from viewledger.llm.tables import get_shuffle_partitions
from viewledger.operators.lineage import materialize

Normalizer = Callable[[Column], Column]
KeepStrategy = Literal["smallest", "largest"]

PREFIX_BYTES = 16
SAMPLES_PER_RANGE = 64
SAMPLE_LIMIT = 500_000
_ROW_BYTES = 128


def unchanged(text: Column) -> Column:
    return text


def ignoring_case_and_spacing(text: Column) -> Column:
    return F.lower(F.trim(F.regexp_replace(text, f"[{WHITESPACE_CHARS}]+", " ")))


def find_exact_duplicates(
    documents_df: DataFrame,
    normalize: Normalizer = unchanged,
    keep: KeepStrategy = "smallest",
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Exactly one row per duplicate group is kept: the one with the smallest or largest id, even if that id is repeated.
    A null id is kept only if the group has no other id. ``text_sha256`` is computed on the normalised text, and null
    text is treated as empty. Other columns are ignored, and empty input produces empty output.
    """
    digest = F.sha2("content", 256).alias("text_sha256")
    sorted_df = _build_sorted_runs(
        documents_df.select("doc_id", "text"), normalize, keep
    )
    run_window = Window.partitionBy("range", "run")
    runs_df = materialize(
        sorted_df.select(
            "range", "run", "is_head", "doc_id", "cut_content", digest
        ).withColumns(
            {
                "keep_id": _get_keep_aggregate(keep)("doc_id").over(run_window),
                "group_size": F.count("*").over(run_window),
            }
        )
    )
    return _merge_split_runs(runs_df, keep).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(
    documents_df: DataFrame,
    normalize: Normalizer = unchanged,
    keep: KeepStrategy = "smallest",
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, preserving all input columns regardless of their names.

    Only the first rows of runs that may span partitions are materialized. All other rows are recomputed from the sort
    each time the result is read.
    """
    partitioned_df = _partition_by_range(documents_df, normalize)
    unsplit_df, split_df = (
        _label_runs(
            partitioned_df.filter(F.col("cut") == is_split), normalize, keep
        ).filter("is_head")
        for is_split in (False, True)
    )
    runs_df = materialize(
        split_df.drop("content").withColumns(
            {"keep_id": F.col("doc_id"), "group_size": F.lit(1)}
        )
    )
    return unsplit_df.select("document.*").union(
        _merge_split_runs(runs_df, keep).filter("kept").select("document.*")
    )


def _get_keep_aggregate(keep: KeepStrategy) -> Callable[[str], Column]:
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    return F.min if keep == "smallest" else F.max


def _build_sorted_runs(
    documents_df: DataFrame, normalize: Normalizer, keep: KeepStrategy
) -> DataFrame:
    """Wrap each row as ``document`` and add its ``range``, its ``run`` of equal ``content`` and an ``is_head`` flag.

    If a run may continue in another partition, its first row also carries the content as ``cut_content``.
    """
    return _label_runs(_partition_by_range(documents_df, normalize), normalize, keep)


def _normalize_content(normalize: Normalizer) -> Column:
    return normalize(text_or_empty("document.text")).cast("binary")


def _partition_by_range(documents_df: DataFrame, normalize: Normalizer) -> DataFrame:
    """Wrap each row as ``document`` and repartition by ``range``. ``cut`` flags texts that may span partitions."""
    content = _normalize_content(normalize)
    wrapped_df = documents_df.select(F.struct("*").alias("document"))
    content_key = F.concat_ws(
        " ",
        F.hex(F.substring(content, 1, PREFIX_BYTES)),
        F.hex(F.xxhash64(content)),
        F.lit(""),
    )
    salt = F.hex(F.xxhash64("document.doc_id"))
    splitters = _sample_splitters(
        wrapped_df, F.concat(content_key, salt), F.octet_length(content)
    )

    def assign_range(key: Column) -> Column:
        first_range, last_range = (
            _find_range_index(F.concat(key, F.lit(suffix)), splitters)
            for suffix in ("", "~")
        )
        return F.struct(
            _find_range_index(F.concat(key, salt), splitters).alias("range"),
            (first_range != last_range).alias("cut"),
        )

    assigned_df = wrapped_df.select(
        "document", let(content_key, assign_range).alias("route")
    ).select("document", "route.*")
    return assigned_df.repartitionById(len(splitters) + 1, "range")


def _label_runs(
    partitioned_df: DataFrame, normalize: Normalizer, keep: KeepStrategy
) -> DataFrame:
    normalized_df = partitioned_df.withColumns(
        {"content": _normalize_content(normalize), "doc_id": F.col("document.doc_id")}
    )
    id_order = (
        F.asc_nulls_last("doc_id")
        if keep == "smallest"
        else F.desc_nulls_last("doc_id")
    )
    sort_window = Window.partitionBy("range").orderBy("content", id_order)
    cumulative_window = sort_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        normalized_df.withColumn(
            "is_head", ~F.lag("content").over(sort_window).eqNullSafe(F.col("content"))
        )
        .withColumn("run", F.count_if("is_head").over(cumulative_window))
        .withColumn(
            "cut_content", F.when(F.col("is_head") & F.col("cut"), F.col("content"))
        )
    )


def _sample_splitters(df: DataFrame, key: Column, size_bytes: Column) -> list[str]:
    """Choose range boundaries that balance bytes across partitions, sampling at most ``SAMPLE_LIMIT`` short keys.

    The choice of boundaries never affects the deduplication result.
    """
    num_partitions = get_shuffle_partitions(df)
    fraction = min(num_partitions * SAMPLES_PER_RANGE, SAMPLE_LIMIT // 2) / max(
        df.count(), 1
    )
    sample = sorted(
        df.sample(min(fraction, 1.0), seed=1)
        .select(key, size_bytes)
        .limit(SAMPLE_LIMIT)
        .collect()
    )
    if not sample:
        return []
    cumulative_bytes = list(accumulate(length + _ROW_BYTES for _, length in sample))
    return sorted(
        {
            sample[
                bisect_left(cumulative_bytes, cumulative_bytes[-1] * i / num_partitions)
            ][0]
            for i in range(1, num_partitions)
        }
    )


def _find_range_index(key: Column, splitters: list[str]) -> Column:
    """Count the splitters less than or equal to ``key`` using binary search."""
    if not splitters:
        return F.lit(0)
    splitter_array = F.split(F.lit(",".join(splitters)), ",")
    strides = F.lit([2**bit for bit in reversed(range(len(splitters).bit_length()))])
    return F.aggregate(
        strides,
        F.lit(0),
        lambda index, stride: F.when(
            F.get(splitter_array, index + stride - 1) <= key, index + stride
        ).otherwise(index),
    )


def _merge_split_runs(runs_df: DataFrame, keep: KeepStrategy) -> DataFrame:
    """Aggregate ``keep_id`` and ``group_size`` across all runs of the same text, and set the ``kept`` flag."""
    groups_df = (
        runs_df.filter(F.isnotnull("cut_content"))
        .groupBy("cut_content")
        .agg(
            _get_keep_aggregate(keep)("keep_id").alias("whole_keep_id"),
            F.sum("group_size").alias("whole_size"),
            F.collect_list(F.struct("range", "run")).alias("parts"),
        )
        .select("whole_keep_id", "whole_size", F.inline("parts"))
    )
    # Safe to broadcast: each range has two boundaries, so it contributes about two rows of four numbers.
    joined_df = runs_df.join(F.broadcast(groups_df), ["range", "run"], "left")
    keep_id = F.coalesce("whole_keep_id", "keep_id")
    return joined_df.withColumns(
        {
            "kept": F.col("is_head") & F.col("doc_id").eqNullSafe(keep_id),
            "keep_id": keep_id,
            "group_size": F.coalesce("whole_size", "group_size"),
        }
    )
