"""Mix sources to target weights by upsampling and downsampling their documents.

Each source's sampling rate is its target divided by its total word count. Every document is emitted ``floor(rate)``
times, plus once more with probability ``rate - floor(rate)``. Sampling uses a hash of the document id, so it is
deterministic across reruns and task retries. Everything runs in the JVM, and sources can be of any size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewledger.llm.columns import WORD_PATTERN, count_matches, text_or_empty, uniform
from viewledger.operators.joins import null_safe_join
from viewledger.operators.lineage import materialize

BROADCAST_BYTES = 16 << 20
_PLAN_ROW_BYTES = 96


def document_sizes(documents: DataFrame) -> DataFrame:
    """Materialize ``doc_id``, ``source``, ``size`` and a unique ``row`` id that distinguishes duplicate rows.

    ``size`` is the word count, which is 0 for null text.
    """
    word_count = count_matches(text_or_empty(), WORD_PATTERN)
    row_id = F.monotonically_increasing_id()
    return materialize(
        documents.select(
            "doc_id", "source", word_count.alias("size"), row_id.alias("row")
        )
    )


def plan_mix(
    sizes: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    volume: float = 1.0,
    max_repeats: float = 4.0,
    seeds: Sequence[int] = range(16),
) -> DataFrame:
    """Compute ``source_size``, ``weight``, ``target``, ``rate`` and ``seed`` for each source in ``document_sizes``.

    A budget of ``volume`` times the total word count is allocated by weight. Each target is capped at ``max_repeats``
    times the source size, and the excess is redistributed to other sources up to their caps. ``weights`` is either a
    mapping by source name (unlisted sources get 0) or a sequence cycled over the sources in code point order. Null is
    treated as a separate source and sorts last. A source with no words has a target and rate of 0.

    Independent sampling has high variance for small sources, so each source uses the seed from ``seeds`` that brings
    it closest to its target.
    """
    sources = _assign_weights(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights
    )
    words_per_weight = _words_per_weight(sources, volume, max_repeats)
    target = F.least(
        F.col("weight") * words_per_weight, F.col("source_size") * float(max_repeats)
    )
    rates = sources.withColumns(
        {
            "target": target,
            "rate": F.zeroifnull(F.try_divide(target, F.col("source_size"))),
        }
    )

    def evaluate_seed(seed: int) -> Column:
        sampled_words = F.sum(
            F.col("size") * _sample_copy_count(F.col("doc_id"), F.lit(seed))
        )
        return F.struct(
            F.abs(sampled_words - F.col("target")).alias("miss"),
            F.lit(seed).cast("long").alias("seed"),
        )

    best_seed = F.array_min(F.array(*map(evaluate_seed, seeds)))["seed"].alias("seed")
    return materialize(
        join_sources(sizes, rates).groupBy(*rates.columns).agg(best_seed)
    )


def mix_sources(
    documents: DataFrame, plan: DataFrame, copy_column: str | None = None
) -> DataFrame:
    """Resample rows according to the plan, preserving all input columns regardless of their names.

    If set, ``copy_column`` holds each copy's zero-based index. Rows with equal or null ids share the same random draw.
    Rows whose source is not in the plan are dropped, and empty input produces empty output.
    """
    joined = join_sources(
        documents.select("source", F.struct("*").alias("document")), plan
    )
    num_copies = _sample_copy_count(F.col("document.doc_id"), F.col("seed")).cast("int")
    repeated = joined.select(
        "document", F.posexplode(F.array_repeat(F.lit(0), num_copies))
    )
    if copy_column:
        repeated = repeated.withColumn(
            "document", F.col("document").withField(copy_column, F.col("pos"))
        )
    return repeated.select("document.*")


def _sample_copy_count(doc_id: Column, seed: Column) -> Column:
    base_copies = F.floor("rate")
    return base_copies + (uniform(seed, doc_id) < F.col("rate") - base_copies).cast(
        "long"
    )


def join_sources(df: DataFrame, sources: DataFrame) -> DataFrame:
    """Join on ``source``, broadcasting ``sources`` if its measured size is small. Otherwise AQE handles skewed keys."""
    size_bytes = (
        sources.agg(
            F.sum(F.zeroifnull(F.octet_length("source")) + _PLAN_ROW_BYTES)
        ).first()[0]
        or 0
    )
    return null_safe_join(
        df,
        F.broadcast(sources) if size_bytes <= BROADCAST_BYTES else sources,
        ["source"],
        "inner",
    )


def _assign_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    is_mapping = isinstance(weights, Mapping)
    values = [float(weight) for weight in (weights.values() if is_mapping else weights)]
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and no negative one")
    if is_mapping:
        map_keys = F.lit([name for name in weights if name is not None]).cast(
            "array<string>"
        )
        map_values = F.lit(
            [float(weights[name]) for name in weights if name is not None]
        ).cast("array<double>")
        default_weight = F.when(
            F.isnull("source"), float(weights.get(None, 0))
        ).otherwise(0.0)
        weight = F.coalesce(
            F.try_element_at(F.map_from_arrays(map_keys, map_values), F.col("source")),
            default_weight,
        )
        return materialize(sources.withColumn("weight", weight))
    weight = F.get(F.lit(values), (F.col("rank") % len(values)).cast("int"))
    return materialize(
        _rank_sources(sources).select("source", "source_size", weight.alias("weight"))
    )


def _rank_sources(sources: DataFrame) -> DataFrame:
    """Rank sources by name from 0. There may be millions, so only per-partition counts go through a single task."""
    ordered = sources.orderBy(F.col("source").asc_nulls_last())
    indexed = materialize(
        ordered.withColumns(
            {"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()}
        )
    )
    partition_stats = indexed.groupBy("part").agg(
        F.count("*").alias("rows"), F.min("row").alias("first_row")
    )
    preceding_rows = F.sum("rows").over(Window.orderBy("part")) - F.col("rows")
    offsets = partition_stats.select(
        "part", (preceding_rows - F.col("first_row")).alias("shift")
    )
    return indexed.join(offsets, "part").withColumn(
        "rank", F.col("row") + F.col("shift")
    )


def _words_per_weight(sources: DataFrame, volume: float, max_repeats: float) -> float:
    """Return the word budget per unit of weight after redistributing the excess from capped sources."""
    size = F.col("source_size")
    words_per_weight = 0.0
    prev_num_capped = -1
    while True:
        is_capped = size * float(max_repeats) <= F.col("weight") * words_per_weight
        num_capped, total_words, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(size),
            F.sum(F.when(is_capped, size)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = (
            volume * total_words - max_repeats * (capped_words or 0)
        ) / uncapped_weight
        prev_num_capped = num_capped
