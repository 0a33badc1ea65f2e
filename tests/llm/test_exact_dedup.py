from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    assert_columns_unchanged,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support.tables import collect_sorted_tuples
from viewledger.llm import exact_dedup
from viewledger.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    ignoring_case_and_spacing,
)

HEADER = "A header that is longer than the leading bytes. "
ROWS = [
    *(row[:2] for row in make_edge_case_rows()),
    *(
        (100 + i, HEADER + ("hot " * 200 if i % 3 == 0 else str(i % 170)))
        for i in range(600)
    ),
    *[
        (900, "twice"),
        (900, "twice"),
        (None, "twice"),
        (None, "nameless"),
        (None, "nameless"),
    ],
]


def compute_expected_duplicates(rows: list[tuple], select_id) -> Counter:
    ids_by_text = defaultdict(list)
    expected = Counter()
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, doc_ids in ids_by_text.items():
        kept_id = select_id(
            (doc_id for doc_id in doc_ids if doc_id is not None), default=None
        )
        for i, doc_id in enumerate(doc_ids):
            expected[
                doc_id,
                kept_id,
                len(doc_ids),
                i == doc_ids.index(kept_id),
                sha256(text.encode()).hexdigest(),
            ] += 1
    return expected


@pytest.mark.parametrize(("keep", "best"), [("smallest", min), ("largest", max)])
def test_duplicate_groups_match_reference_implementation(spark, keep, best):
    result_df = find_exact_duplicates(
        with_conflicting_columns(documents(spark, ROWS)), keep=keep
    )
    assert Counter(collect_sorted_tuples(result_df)) == compute_expected_duplicates(
        ROWS, best
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    original_xxhash64 = F.xxhash64
    monkeypatch.setattr(
        F,
        "xxhash64",
        lambda value: original_xxhash64(value) if isinstance(value, str) else F.lit(7),
    )
    assert Counter(
        collect_sorted_tuples(find_exact_duplicates(documents(spark, ROWS)))
    ) == compute_expected_duplicates(ROWS, min)


def test_deduplication_keeps_one_full_row_per_text(spark):
    input_df = with_conflicting_columns(documents(spark, ROWS))
    deduped_rows = assert_columns_unchanged(drop_exact_duplicates(input_df), input_df)
    assert Counter(row["doc_id"] for row in deduped_rows) == Counter(
        row[0] for row in compute_expected_duplicates(ROWS, min) if row[3]
    )


def test_skewed_group_is_split_across_ranges_in_one_shuffle(spark):
    duplicates_df = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.lit("always the same").alias("text")
    )
    runs_df = exact_dedup._build_sorted_runs(
        duplicates_df, exact_dedup.unchanged, "smallest"
    )
    assert (
        runs_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    assert max(Counter(collect_sorted_tuples(runs_df, "range")).values()) < 1000


def test_normalisation_affects_matching_but_preserves_output_text(spark):
    input_df = documents(
        spark, [(1, " Two\t\nWords "), (2, "two words"), (3, "twowords")]
    )
    deduped_df = drop_exact_duplicates(input_df, ignoring_case_and_spacing)
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == [
        (1, " Two\t\nWords "),
        (3, "twowords"),
    ]


def test_empty_input(spark):
    empty_df = documents(spark, [])
    assert (
        find_exact_duplicates(empty_df).isEmpty()
        and drop_exact_duplicates(empty_df).isEmpty()
    )
