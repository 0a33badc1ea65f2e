from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from viewledger.llm import bm25
from viewledger.llm.batches import lengths_to_offsets
from viewledger.llm.query_blocks import QueryBlock
from viewledger.llm.tokens import mix64

LANGUAGES, WORDS = 4, 2000
HASHES = np.sort(mix64(np.arange(WORDS, dtype=np.uint64)))


def generate_term_matrix(seed: int, n_texts: int) -> np.ndarray:
    """Generate a boolean document-term matrix.

    Each row mostly uses terms from one language, with lower term ids more frequent. Some rows are empty.
    """
    rng = np.random.default_rng(seed)
    term_ids = np.arange(WORDS)
    in_language = rng.integers(LANGUAGES, size=(n_texts, 1)) == term_ids % LANGUAGES
    probabilities = np.where(in_language, 20 / (1 + term_ids // LANGUAGES), 0.001) * (
        np.arange(n_texts)[:, None] % 50 < 49
    )
    return rng.random((n_texts, WORDS)) < probabilities


def compute_score_matrix(
    query_terms: np.ndarray, weights: np.ndarray, eligible: np.ndarray, thresholds=0.0
) -> np.ndarray:
    """Return a document-by-query score matrix, with NaN rows for documents that were not scored."""
    term_mask, (term_ids, doc_ids) = query_terms.any(axis=0), weights.T.nonzero()
    query_terms = query_terms[:, term_mask]
    block = QueryBlock(
        HASHES[term_mask],
        query_terms.sum(axis=0),
        query_terms.nonzero()[1],
        lengths_to_offsets(query_terms.sum(axis=1)),
    )
    (unique_terms, doc_freqs), result = np.unique(
        term_ids, return_counts=True
    ), np.full((len(weights), len(query_terms)), np.nan)
    thresholds = np.full(len(query_terms), thresholds, np.float32)[
        np.argsort(block.columns)
    ]
    for scored_ids, scores in block.score(
        HASHES[unique_terms],
        doc_freqs,
        doc_ids,
        weights[doc_ids, term_ids],
        eligible,
        thresholds,
    ):
        result[scored_ids] = scores[:, block.columns]
    return result


@pytest.fixture(scope="module")
def weights():
    return generate_term_matrix(1, 500) * np.random.default_rng(2).uniform(
        0.5, 9, (500, WORDS)
    ).astype(np.float32)


@pytest.mark.parametrize("queries", [1, 7, 250, 256, 800])
def test_score_is_sum_of_shared_term_weights(weights, monkeypatch, queries):
    monkeypatch.setattr("viewledger.llm.query_blocks._SCORES_PER_STEP", 20_000)
    query_terms = generate_term_matrix(3, queries)
    eligible = np.arange(len(weights)) % 3 > 0
    scores = compute_score_matrix(query_terms, weights, eligible)
    assert np.isnan(scores[~eligible]).all()
    np.testing.assert_allclose(
        scores[eligible], weights[eligible].astype(float) @ query_terms.T, rtol=1e-4
    )


def test_score_is_independent_of_other_queries_and_documents(weights):
    query_terms = generate_term_matrix(3, 800)
    all_scores = compute_score_matrix(query_terms, weights, np.ones(len(weights), bool))
    assert np.array_equal(
        compute_score_matrix(query_terms[:5], weights[:60], np.ones(60, bool)),
        all_scores[:60, :5],
    )


def test_matmul_skips_common_terms_of_other_languages(weights, monkeypatch):
    op_counts = []
    matmul = np.matmul
    query_terms = generate_term_matrix(3, 800)
    monkeypatch.setattr(
        np,
        "matmul",
        lambda a, b, out: op_counts.append(len(a) * b.size) or matmul(a, b, out=out),
    )
    compute_score_matrix(query_terms, weights, np.ones(len(weights), bool))
    n_common_terms = np.count_nonzero(
        query_terms.mean(axis=0) * (weights > 0).mean(axis=0) > 0.004
    )
    assert 0 < sum(op_counts) < len(query_terms) * len(weights) * n_common_terms / 3


@pytest.mark.parametrize("depth", [1, 20])
def test_scores_at_or_above_threshold_are_exact(weights, monkeypatch, depth):
    monkeypatch.setattr("viewledger.llm.query_blocks._SCORES_PER_STEP", 1)
    query_terms = weights > 0
    eligible = np.ones(len(weights), bool)
    exact_scores = compute_score_matrix(query_terms, weights, eligible)
    thresholds = np.sort(exact_scores, axis=0)[-depth]
    pruned_scores = compute_score_matrix(query_terms, weights, eligible, thresholds)
    meets_threshold = exact_scores >= thresholds
    assert np.array_equal(pruned_scores[meets_threshold], exact_scores[meets_threshold])
    assert (pruned_scores <= exact_scores).all() and (
        pruned_scores < exact_scores
    ).any()


@pytest.mark.parametrize("depth", [1, 20, 900])
def test_top_k_pruning_matches_full_sort(monkeypatch, depth):
    monkeypatch.setattr(bm25, "_SPARE_KEYS", 1)
    rng = np.random.default_rng(4)
    scores = rng.integers(0, 12, (600, 9)).astype(np.float32)
    batches = np.split(rng.permutation(600), 20)
    top_keys = bm25._top_k_keys(
        ((doc_ids, scores[doc_ids]) for doc_ids in batches), 9, depth
    )
    for keys, query_scores in zip(np.sort(top_keys)[:, ::-1], scores.T):
        expected = np.argsort(-query_scores, kind="stable")[
            : min(depth, np.count_nonzero(query_scores))
        ]
        assert (~keys[keys > 0]).astype(np.uint32).tolist() == expected.tolist()


def test_top_k_peak_memory_is_small_multiple_of_output_size():
    scores = np.random.default_rng(5).random((1024, 4096), np.float32)
    tracemalloc.start()
    try:
        top_keys = bm25._top_k_keys(
            [(np.arange(len(scores)), scores)], scores.shape[1], 512
        )
        assert tracemalloc.get_traced_memory()[1] < 2.5 * top_keys.nbytes
    finally:
        tracemalloc.stop()
