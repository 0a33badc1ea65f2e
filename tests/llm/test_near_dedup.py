from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_unchanged,
    documents,
    edited,
    generate_prose,
    split,
    with_conflicting_columns,
)
from tests.support.tables import collect_sorted_tuples
from viewledger.llm import near_dedup
from viewledger.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from viewledger.llm.superminhash import Banding, superminhash
from viewledger.llm.tokens import GOLDEN_GAMMA, mix64


def brute_force_near_duplicates(
    texts: list[str | None], threshold_pct: int
) -> list[tuple]:
    tokenized = [split((text or "").encode().lower().decode()) for text in texts]
    shingle_sets = [
        {
            tuple(words[i : i + 5])
            for i in range(max(len(words) - 4, min(len(words), 1)))
        }
        for words in tokenized
    ]
    components = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            low, high = sorted((components[a], components[b]))
            components = [
                low if component == high else component for component in components
            ]
    return [
        (i, len(shingles), components[i], components[i] == i)
        for i, shingles in enumerate(shingle_sets)
    ]


def make_adversarial_texts() -> list[str | None]:
    """Build a large cluster of variants, texts sharing a passage, a long chain, and pairs straddling 85% similarity."""
    original = generate_prose(10, 150)
    passage = generate_prose(11, 100)
    chain_words = split(generate_prose(12, 400))
    variants = [edited(original, seed, 1 + seed % 5) for seed in range(150)]
    shared_prefix = [
        f"{passage} {generate_prose(100 + seed, 8 + seed % 30)}" for seed in range(120)
    ]
    chain = [" ".join(chain_words[start : start + 104]) for start in range(0, 290, 7)]
    borderline = [
        " ".join(split(generate_prose(seed, 104))[:size])
        for seed, size in [(13, 104), (13, 89), (14, 104), (14, 88)]
    ]
    return [
        *EDGE_CASE_TEXTS,
        *variants,
        *shared_prefix,
        *chain,
        *borderline,
        *[original.upper()] * 50,
        edited(EDGE_CASE_TEXTS[-1], 1, 200),
    ]


def test_duplicate_groups_match_brute_force(spark):
    texts = make_adversarial_texts()
    result_df = find_near_duplicates(
        documents(spark, list(enumerate(texts))), SimilarityConfig(0.85)
    )
    assert collect_sorted_tuples(result_df) == brute_force_near_duplicates(texts, 85)


def test_multi_pass_multi_block_buckets_miss_no_edges(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "FIRST_PIVOTS", 8)
    monkeypatch.setattr(near_dedup, "MEMBERS_PER_BLOCK", 10)
    rng = np.random.default_rng(1)
    lines = [generate_prose(seed, 12) for seed in range(24)]
    texts = [
        " ".join(np.delete(lines, rng.choice(24, 2, replace=False))) for _ in range(60)
    ]
    result_df = find_near_duplicates(
        documents(spark, list(enumerate(texts))), SimilarityConfig(0.88)
    )
    expected = brute_force_near_duplicates(texts, 88)
    assert (
        collect_sorted_tuples(result_df) == expected
        and 5 < sum(row[3] for row in expected) < 55
    )


def test_comparison_count_is_linear_for_skewed_groups(spark, monkeypatch):
    pair_counts = []
    original_verify = near_dedup._verify

    def counting_verify(pairs_df, *args):
        pair_counts.append(pairs_df.select("node", "pivot").distinct().count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_verify", counting_verify)
    original = generate_prose(10, 150)
    passage = generate_prose(11, 100)
    texts = [edited(original, seed, 1) for seed in range(1000)] + [
        f"{passage} {generate_prose(s, 13)}" for s in range(1000)
    ]
    kept_counts = Counter(
        collect_sorted_tuples(
            find_near_duplicates(
                documents(spark, list(enumerate(texts))), SimilarityConfig(0.85)
            ),
            "kept",
        )
    )
    assert kept_counts == {(True,): 1001, (False,): 999} and sum(pair_counts) < 5 * len(
        texts
    )


def test_deduplication_keeps_full_rows_with_null_and_duplicate_ids(spark):
    text = generate_prose(20, 200)
    rows = [
        (1, text),
        (1, text),
        (2, edited(text, 1, 1)),
        (2, edited(text, 1, 1)),
        (None, text),
        (3, None),
        (4, ""),
    ]
    input_df = with_conflicting_columns(documents(spark, rows))
    deduped_rows = assert_columns_unchanged(drop_near_duplicates(input_df), input_df)
    assert Counter(row["doc_id"] for row in deduped_rows) == {1: 2, None: 1, 3: 1, 4: 1}


def test_texts_sharing_an_id_are_treated_as_one_document(spark):
    first = generate_prose(20, 200)
    second = generate_prose(21, 200)
    rows = [
        (1, first),
        (2, first),
        (2, second),
        (3, edited(second, 1, 1)),
        (4, generate_prose(22, 200)),
        (4, generate_prose(23, 200)),
    ]
    actual = collect_sorted_tuples(
        find_near_duplicates(documents(spark, rows)), "doc_id", "component_id", "kept"
    )
    assert actual == [
        (1, 1, True),
        (2, 1, False),
        (2, 1, False),
        (3, 1, False),
        (4, 4, True),
        (4, 4, True),
    ]


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_early_termination_matches_full_permutation_signature():
    slots, counts = 16, np.array([1, 0, 3, 200])
    elements = mix64(np.arange(counts.sum(), dtype=np.uint64))
    expected = np.full((len(counts), slots), slots << 32)
    for set_id, element in zip(np.repeat(range(len(counts)), counts), elements):
        order = list(range(slots))
        for rank, bits in enumerate(
            mix64(
                element + GOLDEN_GAMMA * np.arange(1, slots + 1, dtype=np.uint64)
            ).tolist()
        ):
            swap_index = rank + ((bits >> 32) * (slots - rank) >> 32)
            order[rank], order[swap_index] = order[swap_index], order[rank]
            expected[set_id, order[rank]] = min(
                expected[set_id, order[rank]], rank << 32 | bits & 0xFFFFFFFF
            )
    assert superminhash(elements, counts, slots).tolist() == expected.tolist()


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    num_pairs, slots = 2000, 128
    unions = mix64(np.arange(num_pairs * 80, dtype=np.uint64)).reshape(num_pairs, 80)
    left, right = (
        superminhash(side.ravel(), np.full(num_pairs, 60), slots)
        for side in (unions[:, :60], unions[:, 20:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.6 * 0.25 / slots


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.85, 1.0])
def test_banding_meets_miss_probability_bound(similarity):
    banding = Banding.for_similarity(similarity, 1e-6)
    assert banding.miss_probability(similarity) <= 1e-6 and banding.slots <= 256
