from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_unchanged,
    documents,
    generate_prose,
    split,
    with_conflicting_columns,
)
from tests.support.tables import records, collect_sorted_tuples
from viewledger.llm.quality_rules import (
    BASE_POLICY,
    RULE_BITS,
    STANDARD_POLICY,
    Policy,
    compute_ablations,
    apply_policy,
    compare_policies,
    filter_by_rules,
    compute_rule_results,
)

GOOD_TEXT = generate_prose(2, 120)
# Deliberately corrupted texts, keyed by the only rule that each one fails.
FAILING_TEXTS = {
    "too_short": generate_prose(3, 49),
    "repeated_phrases": " ".join([generate_prose(4, 27)] * 3),
    "symbols": GOOD_TEXT.replace(" ", "# "),
    "repeated_lines": GOOD_TEXT + "\nMenu." * 9,
    "word_length": " ".join(word * 8 for word in split(GOOD_TEXT)),
    "capitals": GOOD_TEXT.upper(),
    "few_letters": " ".join(map(str, range(1000, 1100))) + ".",
    "unfinished_lines": GOOD_TEXT.replace(".", ""),
}
CORPUS = list(
    enumerate(
        [GOOD_TEXT, generate_prose(5, 50), *FAILING_TEXTS.values(), "A# B# C#", None]
    )
)


def compute_expected_metrics(text: str | None) -> tuple[int, ...]:
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def ledger(spark):
    return spark.createDataFrame(
        compute_rule_results(documents(spark, CORPUS)).toArrow()
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "a", "\n", "é#"], k=size))
        for size in range(80)
    ]
    rows = list(enumerate(EDGE_CASE_TEXTS + random_texts + ["ab c d a bc d"]))
    result_df = compute_rule_results(with_conflicting_columns(documents(spark, rows)))
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    assert collect_sorted_tuples(result_df, *columns) == [
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in rows
    ]


def test_each_rule_sets_its_own_bit(ledger):
    failed_bits = [
        bits for _, bits in collect_sorted_tuples(ledger, "doc_id", "failed_bits")
    ]
    assert failed_bits[:-2] == [0, 0, *(RULE_BITS[name] for name in FAILING_TEXTS)]
    assert failed_bits[-1] == RULE_BITS["too_short"]


def test_policies_filter_same_rule_results_differently(ledger):
    reasons = dict(
        collect_sorted_tuples(apply_policy(ledger, BASE_POLICY), "doc_id", "reasons")
    )
    assert reasons[0] == reasons[4] == [] and reasons[10] == ["too_short"]
    assert collect_sorted_tuples(
        compare_policies(ledger), "policy", "documents_kept"
    ) == [("v1", 8), ("v2", 3), ("v3", 2)]


def test_ablation_matches_policy_without_rule(ledger):
    results = records(ledger)
    report = {row["rule"]: row for row in records(compute_ablations(ledger))}
    assert report.keys() == set(STANDARD_POLICY.rules)
    for name, row in report.items():
        ablated_policy = Policy(
            "trial", tuple(rule for rule in STANDARD_POLICY.rules if rule != name)
        )
        failing = [
            result for result in results if result["failed_bits"] & RULE_BITS[name]
        ]
        regained = [
            result["n_words"]
            for result in failing
            if not result["failed_bits"] & ablated_policy.mask
        ]
        expected = (len(failing), len(regained), sum(regained))
        assert (
            row["fails"],
            row["documents_regained"],
            row["words_regained"],
        ) == expected


def test_ablation_reports_rules_covering_redundant_rule(ledger):
    covered_by = dict(
        collect_sorted_tuples(
            compute_ablations(ledger.filter("doc_id >= 10")), "rule", "covered_by"
        )
    )
    assert (
        covered_by["symbols"] == RULE_BITS["too_short"] | RULE_BITS["capitals"]
        and covered_by["too_short"] == 0
    )


def test_filter_preserves_columns_and_avoids_shuffle(spark, small):
    df = with_conflicting_columns(
        documents(spark, [*CORPUS, CORPUS[0], (None, GOOD_TEXT)])
    )
    filtered_rows = assert_columns_unchanged(filter_by_rules(df), df)
    assert Counter(row["doc_id"] for row in filtered_rows) == {
        0: 2,
        1: 1,
        9: 1,
        None: 1,
    }
    plan = (
        filter_by_rules(spark.read.parquet(f"{small}/documents.parquet"))
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert "Exchange" not in plan.toString() and "Python" not in plan.toString()


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    assert (
        filter_by_rules(empty_df).isEmpty()
        and compute_ablations(compute_rule_results(empty_df)).isEmpty()
    )
