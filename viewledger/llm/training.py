"""Training data selection for classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.llm.columns import text_or_empty, uniform

NUM_FOLDS = 5


def held_out() -> Column:
    """Return a predicate for the holdout set: the fifth of all ids whose labels are reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0


def clean_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one ``label`` (0 or 1) per ``doc_id``, dropping null, invalid and conflicting labels."""
    valid_df = labels.filter(F.col(column).cast("int").isin(0, 1)).select(
        "doc_id", F.col(column).cast("int").alias("label")
    )
    consensus_label = F.when(F.min("label") == F.max("label"), F.min("label"))
    return valid_df.groupBy("doc_id").agg(consensus_label.alias("label")).dropna()


def sample_texts(
    documents: DataFrame, candidates: DataFrame, limit: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``limit`` rows of the narrow ``candidates`` table by ``doc_id`` hash and join their full ``text``."""
    sample_key = uniform(seed, "doc_id")
    # Prefilter so that the task applying the limit sees roughly that many rows, regardless of input size.
    prefiltered_df = candidates.filter(
        sample_key < (1.1 * limit + 100) / max(candidates.count(), 1)
    )
    sampled_df = F.broadcast(
        prefiltered_df.distinct().orderBy(sample_key, "doc_id").limit(limit)
    )
    texts_df = documents.select("doc_id", text_or_empty().alias("text")).join(
        sampled_df, "doc_id"
    )
    return texts_df.groupBy(*candidates.columns).agg(F.max("text").alias("text"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
