from __future__ import annotations

from collections import Counter

import pytest

from tests.llm.corpora import (
    assert_columns_unchanged,
    documents,
    make_edge_case_rows,
    split,
    with_conflicting_columns,
)
from tests.support.tables import records, collect_sorted_tuples
from viewledger.llm import mixing
from viewledger.llm.mixing import document_sizes, mix_sources, plan_mix

# Document count per source, sorted by code point with null last.
SOURCES = {"B": 100, "a": 2000, "é": 400, "～": 300, "😀": 1000, None: 200}
ROWS = [
    (doc_id, "five words in each text", source)
    for doc_id, source in enumerate(Counter(SOURCES).elements())
]


@pytest.fixture(scope="module")
def sizes(spark):
    return document_sizes(documents(spark, ROWS))


@pytest.fixture(scope="module")
def plan(sizes):
    return plan_mix(sizes, (3, 1, 2), volume=1.5, max_repeats=2)


def test_redistributes_excess_from_capped_sources(plan):
    actual = {row["source"]: (row["weight"], row["target"]) for row in records(plan)}
    capped_sources = {"B": (3, 1000), "é": (2, 4000), "～": (3, 3000), None: (2, 2000)}
    assert actual == capped_sources | {"a": (1, 10_000), "😀": (1, 10_000)}


def test_copy_counts_are_sampling_rate_rounded_down_or_up(spark, sizes):
    plan = plan_mix(sizes, {"a": 3, "😀": 8, None: 2.5}, volume=0.675)
    copy_counts = Counter(
        doc_id
        for (doc_id,) in collect_sorted_tuples(
            mix_sources(documents(spark, ROWS), plan), "doc_id"
        )
    )
    for name, rate in {"a": 0.3, "😀": 1.6, None: 2.5, "B": 0}.items():
        source_copy_counts = [
            copy_counts[doc_id] for doc_id, _, source in ROWS if source == name
        ]
        assert set(source_copy_counts) <= {int(rate), int(rate) + 1}
        assert sum(source_copy_counts) == pytest.approx(
            rate * len(source_copy_counts), rel=0.02
        )


def test_mix_is_independent_of_partitioning_and_join_strategy(spark, plan, monkeypatch):
    baseline = collect_sorted_tuples(mix_sources(documents(spark, ROWS), plan, "copy"))
    monkeypatch.setattr(mixing, "BROADCAST_BYTES", 0)
    assert (
        collect_sorted_tuples(
            mix_sources(documents(spark, ROWS[::-1], 7), plan, "copy")
        )
        == baseline
    )
    assert len(set(baseline)) == len(baseline)


def test_edge_case_rows_with_volume_exceeding_max_repeats(spark):
    rows = [
        *make_edge_case_rows(),
        make_edge_case_rows()[5],
        (None, "no id", "a"),
        (99, None, "wordless"),
    ]
    input_df = with_conflicting_columns(documents(spark, rows))
    sizes = document_sizes(input_df)
    assert Counter(collect_sorted_tuples(sizes, "doc_id", "size")) == Counter(
        (doc_id, len(split(text))) for doc_id, text, _ in rows
    )
    mixed_rows = assert_columns_unchanged(
        mix_sources(input_df, plan_mix(sizes, [1], volume=9, max_repeats=2)), input_df
    )
    assert Counter(row["doc_id"] for row in mixed_rows) == Counter(
        [row[0] for row in rows[:-1]] * 2
    )


def test_empty_input(spark):
    empty_df = documents(spark, [])
    assert mix_sources(empty_df, plan_mix(document_sizes(empty_df), [1])).isEmpty()


def test_rejects_negative_weights(sizes):
    with pytest.raises(ValueError):
        plan_mix(sizes, [1, -1])
