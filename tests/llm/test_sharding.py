from __future__ import annotations

from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    assert_columns_unchanged,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support.tables import collect_sorted_tuples
from viewledger.llm.sharding import fisher_yates, shuffle_into_shards, write_shards

ROWS = [
    (doc_id, "the same" if doc_id % 3 == 0 else f"text {doc_id}")
    for doc_id in range(4003)
]


def assert_balanced_and_contiguous(
    assignments: list[tuple[int, int]], n_shards: int
) -> None:
    sizes = [
        sum(shard == shard_id for shard, _ in assignments)
        for shard_id in range(n_shards)
    ]
    assert max(sizes) - min(sizes) <= 1
    assert sorted(assignments) == [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]


def test_shards_are_balanced_shuffled_and_written_in_slot_order(spark, target):
    assignments = collect_sorted_tuples(
        write_shards(shuffle_into_shards(documents(spark, ROWS), 8), target),
        "shard",
        "slot",
        "doc_id",
    )
    assert_balanced_and_contiguous([row[:2] for row in assignments], 8)
    doc_ids = [doc_id for _, _, doc_id in assignments]
    assert (
        sorted(doc_ids) == list(range(len(ROWS)))
        and abs(np.corrcoef(doc_ids, sorted(doc_ids))[0, 1]) < 0.06
    )
    assert (
        min(
            Counter(
                shard for shard, _, doc_id in assignments if doc_id % 3 == 0
            ).values()
        )
        > 120
    )
    files = sorted(Path(target).glob("shard=*/*.parquet"))
    assert [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ] == doc_ids


def test_sharding_depends_only_on_rows_and_seed(spark):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "19")
    baseline = collect_sorted_tuples(shuffle_into_shards(documents(spark, ROWS), 8))
    assert (
        collect_sorted_tuples(
            shuffle_into_shards(documents(other_session, ROWS[::-1], 5), 8)
        )
        == baseline
    )
    assert (
        collect_sorted_tuples(shuffle_into_shards(documents(spark, ROWS), 8, seed=-1))
        != baseline
    )


@pytest.mark.parametrize(("shards", "repeats"), [(3, 9000), (50, 2)])
def test_preserves_edge_case_rows(spark, shards, repeats):
    rows = [*make_edge_case_rows(), *[(None, None, None)] * repeats]
    df = with_conflicting_columns(documents(spark, rows))
    sharded_df = shuffle_into_shards(
        df.withColumn("slot", F.lit("old")), shards, bucket_bytes=1000
    )
    output_rows = assert_columns_unchanged(sharded_df.drop("shard", "slot"), df)
    assert Counter(
        (row["doc_id"], row["text"], row["source"]) for row in output_rows
    ) == Counter(rows)
    assert_balanced_and_contiguous(
        collect_sorted_tuples(sharded_df, "shard", "slot"), shards
    )


def test_handles_empty_input(spark, target):
    assert write_shards(shuffle_into_shards(documents(spark, []), 8), target).isEmpty()


def test_fisher_yates_permutations_are_uniform():
    rng = np.random.default_rng(1)
    permutation_counts = Counter(
        tuple(fisher_yates([0, 1, 2], rng)) for _ in range(12_000)
    )
    assert len(permutation_counts) == 6 and all(
        1850 < count < 2150 for count in permutation_counts.values()
    )
