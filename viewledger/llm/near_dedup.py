"""Near-duplicate detection: SuperMinHash, LSH banding, exact Jaccard verification, and union-find clustering.

Documents with identical shingle sets are deduplicated first. The rest are bucketed by band key, and buckets are
resolved without generating all their pairs:

1. The minimum id in a bucket is its hub, and each document is compared with a few of its hubs. This alone connects
   nearly all duplicates, regardless of cluster size.
2. A bucket is resolved once all its members are in one connected component. In unresolved buckets, members outside
   the largest component serve as pivots and are compared with members of other components.
3. Oversized unresolved buckets, typically caused by boilerplate, are first replaced by buckets keyed on rare shingles
   (the prefix and positional filters of Xiao et al., WWW 2008). This loses no matches and separates texts that only
   share a passage.

The components are the same as if all candidate pairs were compared. Only LSH banding can cause false negatives.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewledger.llm.batches import (
    list_array,
    map_texts,
    lengths_to_offsets,
    split_by_bytes,
)
from viewledger.llm.columns import text_or_empty, uniform
from viewledger.llm.superminhash import Banding, superminhash
from viewledger.llm.tokens import (
    distinct_per_text,
    hash_words,
    shingle_hashes,
    split_words,
)
from viewledger.operators.components import connected_components
from viewledger.operators.joins import join_summary
from viewledger.operators.lineage import materialize
from viewledger.sources.files import ScratchFolder

FIRST_HUBS = 3
CROWDED = 16
FIRST_PIVOTS = 16
PIVOT_GROWTH = 16
MEMBERS_PER_BLOCK = 1024
_MEMBER = ["bucket", "node", "n_shingles", "reach"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``threshold``.

    ``miss`` bounds the false negative probability at the threshold. It is far lower for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss: float = 1e-6

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and 0 < self.miss < 1 and self.shingle_words > 0
        ):
            raise ValueError(f"{self} is out of range")

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that pairs exactly at the threshold are not lost to rounding."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    def reach(self, max_overlap: Column) -> Column:
        """Return the size of the largest set a row can match when sharing at most ``max_overlap`` shingles."""
        numerator, denominator = self.ratio
        return F.call_function(
            "div",
            max_overlap.cast("long") * (numerator + denominator),
            F.lit(numerator),
        ) - F.col("n_shingles")

    def hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, counts = split_words(texts)
        return distinct_per_text(
            *shingle_hashes(hash_words(words), counts, self.shingle_words)
        )

    def full_set(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(words[start:] for start in range(min(self.shingle_words, len(words))))
            )
        )


def find_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's minimum id) and ``kept`` for each row.

    The full text is tokenized on ASCII whitespace, and only A-Z is lowercased. A text shorter than the shingle size
    forms a single shingle. Rows with null or blank text, or with a null id, match nothing and are kept; a null id gets
    a null component. Rows with the same id are treated as one document that matches if any of its texts does, so they
    share a component and ``kept`` flag. Other columns are ignored, and empty input produces empty output.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    sketches = materialize(_compute_sketches(texts, similarity))
    sketches = sketches.withColumn(
        "set_id",
        F.when(F.isnotnull("doc_id") & (F.col("n_shingles") > 0), F.col("set_id")),
    )
    representatives = (
        sketches.filter(F.isnotnull("set_id"))
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("node"))
    )
    nodes = sketches.withColumnRenamed("doc_id", "node").join(
        representatives, ["node", "set_id"], "semi"
    )
    components = _find_components(
        nodes, texts.withColumnRenamed("doc_id", "node"), similarity
    )
    components = _merge_shared_ids(
        components, sketches.select("doc_id", "set_id").dropna(), representatives
    )

    min_ids = components.groupBy("component").agg(F.min("node").alias("least"))
    labeled = representatives.join(
        join_summary(components, min_ids, "component"), "node", "left"
    )
    component = F.coalesce("least", "node", "doc_id")
    return join_summary(sketches, labeled, "set_id", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Drop rows whose ids ``find_near_duplicates`` marks as duplicates, preserving all columns regardless of name.

    Only the dropped ids remain on disk; intermediate tables are cleaned up.
    """
    spark = documents.sparkSession
    dropped_path = ScratchFolder(spark) / "dropped"
    with ScratchFolder.short_lived():
        find_near_duplicates(documents, similarity).filter(~F.col("kept")).select(
            "doc_id"
        ).write.parquet(dropped_path)
    dropped_ids = spark.read.schema("doc_id long").parquet(dropped_path)
    return documents.join(
        dropped_ids, documents["doc_id"] == dropped_ids["doc_id"], "anti"
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    banding = Banding.for_similarity(similarity.threshold, similarity.miss)

    def sketch_batch(batch: pa.Array) -> dict:
        shingles, counts = similarity.hashed_sets(batch)
        keys = banding.keys(superminhash(shingles, counts, banding.slots))
        return {
            "n_shingles": counts,
            "set_id": [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(lengths_to_offsets(counts))
            ],
            "bands": list_array(
                keys.view(np.int64).ravel(), np.full(len(counts), banding.bands)
            ),
        }

    return map_texts(
        texts, sketch_batch, "n_shingles long, set_id binary, bands array<long>"
    )


def _find_components(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(node, component)`` for every node with at least one match."""
    max_match_size = similarity.reach(F.col("n_shingles")).alias("reach")
    entries = nodes.select(
        F.explode("bands").alias("bucket"), "node", "n_shingles", max_match_size
    )
    hub = F.min("node").alias("pivot")
    hubs = (
        entries.groupBy("bucket")
        .agg(hub, F.count("*").alias("size"))
        .filter("size > 1")
        .drop("size")
    )
    members = materialize(join_summary(entries, hubs, "bucket"))
    texts = materialize(texts.join(members.select("node").distinct(), "node", "semi"))

    first_hubs = F.explode(
        F.slice(F.sort_array(F.collect_set("pivot")), 1, FIRST_HUBS)
    ).alias("pivot")
    hub_pairs = members.filter("node != pivot").groupBy("node").agg(first_hubs)
    components = materialize(
        connected_components(_verify(hub_pairs, texts, similarity))
    )
    unresolved = materialize(_find_unresolved_members(members, components))
    oversized = unresolved.filter(F.col("size") > CROWDED)
    if not oversized.isEmpty():
        refined = _rare_shingle_buckets(
            texts.join(oversized.select("node", "component").distinct(), "node"),
            similarity,
        )
        pending = materialize(
            unresolved.filter(F.col("size") <= CROWDED)
            .select(*_MEMBER)
            .unionByName(refined)
        )
        unresolved = materialize(_find_unresolved_members(pending, components))

    # Start with a small sample of pivots, since their edges usually resolve the remaining members.
    num_pivots = FIRST_PIVOTS
    while not unresolved.isEmpty():
        is_sampled = uniform(num_pivots, "node") * F.col("outsiders") <= num_pivots
        is_pivot = (F.col("component") != F.col("largest")) & is_sampled
        edges = materialize(
            _verify(
                _cross_component_pairs(unresolved.filter(is_pivot), unresolved),
                texts,
                similarity,
            )
        )
        if not edges.isEmpty():
            components = materialize(connected_components(edges.union(components)))
        pending = unresolved.filter(~is_pivot & (F.col("outsiders") > num_pivots))
        unresolved = (
            pending
            if pending.isEmpty()
            else materialize(_find_unresolved_members(pending, components))
        )
        num_pivots *= PIVOT_GROWTH
    return components


def _merge_shared_ids(
    components: DataFrame, doc_sets: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Merge components of different texts with the same id. Otherwise, dropping that id could empty a component."""
    digest = F.xxhash64("set_id")
    shared_ids = (
        doc_sets.groupBy("doc_id")
        .agg((F.min(digest) != F.max(digest)).alias("differ"))
        .filter("differ")
    )
    if shared_ids.isEmpty():
        return components
    edges = join_summary(
        doc_sets.join(shared_ids, "doc_id", "semi").distinct(), nodes, "set_id"
    ).select("doc_id", "node")
    return materialize(connected_components(edges.toDF("a", "b").union(components)))


def _verify(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges ``(a, b)`` for the ``(node, pivot)`` pairs whose exact Jaccard similarity meets the threshold."""
    numerator, denominator = similarity.ratio

    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached_text, cached_shingles = None, set()
        for chunk in (chunk for batch in batches for chunk in split_by_bytes(batch)):
            is_match = []
            for text, pivot_text in zip(
                chunk["text"].to_pylist(), chunk["pivot_text"].to_pylist()
            ):
                if pivot_text != cached_text:
                    cached_text = pivot_text
                    cached_shingles = similarity.full_set(pivot_text)
                shingles = similarity.full_set(text)
                overlap = len(shingles & cached_shingles)
                is_match.append(
                    overlap > 0
                    and denominator * overlap
                    >= numerator * (len(shingles) + len(cached_shingles) - overlap)
                )
            yield chunk.select(["node", "pivot"]).filter(
                pa.array(is_match)
            ).rename_columns(["a", "b"])

    binary_texts = texts.select("node", F.col("text").cast("binary"))
    distinct_pairs = pairs.select("node", "pivot").distinct()
    with_texts = distinct_pairs.join(binary_texts, "node").join(
        binary_texts.toDF("pivot", "pivot_text"), "pivot"
    )
    return with_texts.mapInArrow(verify_batches, "a long, b long")


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members that could still match a member of another component in their bucket.

    Adds ``component`` and the bucket's ``size``, ``largest`` component and count of members outside it (``outsiders``).
    """
    labeled = members.select(*_MEMBER).join(components, "node", "left")
    labeled = labeled.withColumn("component", F.coalesce("component", "node"))
    bucket_stats = (
        labeled.groupBy("bucket", "component")
        .agg(
            F.count("*").alias("members"),
            F.min("n_shingles").alias("smallest"),
            F.max("reach").alias("widest"),
        )
        .groupBy("bucket")
        .agg(
            F.sum("members").alias("size"),
            (F.sum("members") - F.max("members")).alias("outsiders"),
            F.max(F.struct("members", "component"))["component"].alias("largest"),
            F.min("smallest").alias("smallest"),
            F.max("widest").alias("widest"),
        )
        .filter("outsiders > 0")
    )
    is_size_compatible = (F.col("reach") >= F.col("smallest")) & (
        F.col("n_shingles") <= F.col("widest")
    )
    return (
        join_summary(labeled, bucket_stats, "bucket")
        .filter(is_size_compatible)
        .drop("smallest", "widest")
    )


def _rare_shingle_buckets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Bucket texts by prefix filtering, so matches across components collide on their rarest shared shingle.

    The overlap of two texts is limited to their rarest shared shingle and the more frequent ones. A text is therefore
    only assigned to the buckets of shingles for which this upper bound can meet the threshold.
    """

    def extract_shingles(batch: pa.Array) -> dict:
        shingles, counts = similarity.hashed_sets(batch)
        return {
            "n_shingles": counts,
            "shingles": list_array(shingles.view(np.int64), counts),
        }

    shingle_sets = map_texts(
        texts,
        extract_shingles,
        "n_shingles long, shingles array<long>",
        carry=["node", "component"],
    )
    entries = materialize(shingle_sets).select(
        F.explode("shingles").alias("bucket"), "node", "component", "n_shingles"
    )
    frequencies = (
        entries.groupBy("bucket")
        .agg(F.count_distinct("component").alias("groups"))
        .filter("groups > 1")
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("groups"), "bucket")
    ranked = join_summary(entries, frequencies, "bucket").withColumn(
        "shareable", F.row_number().over(frequency_window)
    )
    numerator, denominator = similarity.ratio
    prefix_entries = ranked.filter(
        F.col("shareable").cast("long") * denominator >= F.col("n_shingles") * numerator
    )
    return prefix_entries.withColumn(
        "reach", similarity.reach(F.col("shareable"))
    ).select(*_MEMBER)


def _cross_component_pairs(pivots: DataFrame, members: DataFrame) -> DataFrame:
    """Return each bucket's size-compatible ``(node, pivot)`` pairs across components. Large buckets are salted."""
    num_blocks = F.ceil(F.col("size") / MEMBERS_PER_BLOCK)
    left = members.withColumn("block", F.pmod(F.xxhash64("node"), num_blocks)).alias(
        "one"
    )
    right = pivots.withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), num_blocks - 1))
    ).alias("other")
    is_candidate = "one.component != other.component AND one.n_shingles <= other.reach AND other.n_shingles <= one.reach"
    pairs = left.join(right, ["bucket", "block"]).filter(is_candidate)
    node_cols = ("one.node", "other.node")
    return pairs.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("pivot")
    )
