"""Compare distributed operators with plain windows and Python loops, using tiny tasks to force keys to be split."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support.sessions import with_task_rows
from tests.support.tables import collect_sorted_tuples
from viewledger.functions import text
from viewledger.operators import balance, moves, overlap
from viewledger.operators import claims as claiming
from viewledger.operators.balance import apply_bounded_deltas
from viewledger.operators.changes import remap_ids, update_rows, upsert
from viewledger.operators.claims import find_blocked_claims
from viewledger.operators.components import connected_components
from viewledger.operators.ids import assign_ids, highest_id, ids_from_seq
from viewledger.operators.ordered import (
    as_of_join,
    first_per_key,
    next_value,
    latest,
    previous,
    running_count,
    running_max,
    running_sum,
    scan,
)
from viewledger.operators.overlap import set_overlaps
from viewledger.operators.slicing import PLAN_CUTS, SLICE, Slicing, sample_for_skew


def create_df(session, rows, columns: str):
    return session.createDataFrame(
        pa.table(list(map(list, zip(*rows))), columns.split())
    )


@pytest.mark.parametrize("key", [["a", "b"], []])
@pytest.mark.parametrize(
    ("task_rows", "plan_cuts"),
    [(2, PLAN_CUTS), (40, PLAN_CUTS), (40, 3), (100_000, PLAN_CUTS)],
)
def test_scan_matches_window_functions(spark, key, task_rows, plan_cuts, monkeypatch):
    monkeypatch.setattr("viewledger.operators.slicing.PLAN_CUTS", plan_cuts)
    rng = random.Random(1)
    hot_keys = [(1, None)] * 3 + [(None, 1), (None, None)]
    values = [None] * 20 + list(range(-5, 6))
    rows = [
        (*rng.choice([*hot_keys, (seq, 0)]), seq % 7, seq, rng.choice(values))
        for seq in range(600)
    ]
    session = with_task_rows(spark, task_rows)
    steps = {
        "number": running_count(),
        "total": running_sum("value"),
        "highest": running_max("value"),
        "highest_before": running_max("value", inclusive=False),
        "latest": latest("value"),
        "previous": previous("value"),
        "next": next_value("seq"),
    }
    order_by = [-F.col("time"), F.col("seq")]
    actual_df = scan(
        create_df(session, rows + rows[:50] * 3, "a b time seq value"),
        key,
        order_by,
        steps,
        drop_copies=True,
    )

    window = Window.partitionBy(*key).orderBy(*order_by)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    window_exprs = [
        F.row_number().over(window),
        F.sum("value").over(window),
        F.max("value").over(window),
        F.max("value").over(preceding_window),
        F.last("value", True).over(window),
        F.last("value", True).over(preceding_window),
        F.lead("seq").over(window),
    ]
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(
        create_df(session, rows, "a b time seq value").withColumns(
            dict(zip(steps, window_exprs))
        )
    )


def test_hot_key_slices_are_balanced_when_sort_column_is_skewed(spark):
    session = with_task_rows(spark, 2000)
    skewed_seq_expr = "if(id % 1000 = 0, id * 1000000000000, id) AS seq"
    df = session.range(300_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", skewed_seq_expr
    )
    slicing = Slicing(sample_for_skew(df), ["key"], ["seq"])
    slice_sizes_df = slicing.label(slicing.split(df)[1]).groupBy("key", SLICE).count()
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 3 * 2000
    assert collect_sorted_tuples(slice_sizes_df.groupBy("key").sum("count")) == [
        (0, 100_000)
    ]


def test_thousands_of_hot_keys_are_detected_in_parallel_and_split(spark):
    df = with_task_rows(spark, 32).range(1_000_000).selectExpr("id % 5000 AS key", "id")
    slicing = Slicing(sample_for_skew(df), ["key"], ["id"])
    slice_sizes_df = slicing.label(slicing.split(df)[1]).groupBy("key", SLICE).count()
    key_count, row_count, max_slice_size = slice_sizes_df.agg(
        F.count_distinct("key"), F.sum("count"), F.max("count")
    ).first()
    assert (key_count, row_count) == (5000, 1_000_000) and max_slice_size < 3 * 32
    sampling_plan = (
        slicing.cuts_per_key(sample_for_skew(df))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "SinglePartition" not in sampling_plan and "TakeOrdered" not in sampling_plan


def test_first_per_key_supports_limits_above_pushdown_threshold(sliced):
    df = sliced.range(5000).withColumn("key", F.col("id") % 2)
    summary_df = (
        first_per_key(df, ["key"], ["id"], 2000)
        .groupBy("key")
        .agg(F.count("*"), F.max("id"))
    )
    assert collect_sorted_tuples(summary_df) == [(0, 2000, 3998), (1, 2000, 3999)]


def test_as_of_join_matches_latest_event_at_or_before_each_row(sliced):
    rng = random.Random(2)
    events = [
        (rng.choice([1, 2, None]), rng.randrange(5, 40), seq, f"v{seq}")
        for seq in range(150)
    ]
    rows = [(rng.choice([1, 3, None]), rng.randrange(40), seq) for seq in range(150)]

    def get_value_as_of(key, timestamp):
        candidates = [
            event[1:] for event in events if event[0] == key and event[1] <= timestamp
        ]
        return max(candidates)[-1] if candidates else None

    input_dfs = create_df(sliced, rows, "key at seq"), create_df(
        sliced, events, "key at seq value"
    )
    joined_df = as_of_join(*input_dfs, ["key"], ["value"])
    assert collect_sorted_tuples(joined_df, "seq", "value") == [
        (seq, get_value_as_of(key, timestamp)) for key, timestamp, seq in rows
    ]


@pytest.mark.parametrize("task_rows", [50, 100_000])
def test_bounded_balance_matches_sequential_loop(spark, task_rows, monkeypatch):
    monkeypatch.setattr("viewledger.operators.balance.AMOUNTS_PER_PACK", 3)
    monkeypatch.setattr("viewledger.operators.balance.SLICES_PER_RUN", 16)
    rng = random.Random(3)
    max_balance = 1000
    opening_balances = {1: 0, 2: 500, 3: 990, 4: -20}
    deltas = {1: (-80, -30, 50), 2: (-1, 1), 3: (-5, 9), 4: (7, 25)}
    owners = rng.choices([1, 1, 2, 3, 4], k=700)
    rows = [
        (owner, seq, opening_balances[owner], rng.choice(deltas[owner]))
        for seq, owner in enumerate(owners)
    ]
    balances, expected = dict(opening_balances), []
    for owner, seq, _, delta in rows:
        in_bounds = 0 <= balances[owner] + delta <= max_balance
        balances[owner] += delta * in_bounds
        expected.append((seq, in_bounds, balances[owner]))
    requests_df = create_df(
        with_task_rows(spark, task_rows),
        rng.sample(rows, len(rows)),
        "owner seq opening delta",
    )
    assert (
        collect_sorted_tuples(
            apply_bounded_deltas(requests_df, "owner", max_balance),
            "seq",
            "applied",
            "balance",
        )
        == expected
    )


def test_python_fold_only_receives_rows_from_first_rejection_onward(spark, monkeypatch):
    fold_inputs, original_fold = [], balance._fold
    monkeypatch.setattr(
        balance,
        "_fold",
        lambda df, *bounds: fold_inputs.append(df) or original_fold(df, *bounds),
    )
    rows = [
        (1, 1, 0, 50),
        (1, 2, 0, -80),
        (1, 3, 0, -30),
        (2, 4, 10, -10),
        (2, 5, 10, 5),
    ]
    balances_df = apply_bounded_deltas(
        create_df(spark, rows, "owner seq opening delta"), "owner", 100
    )
    assert collect_sorted_tuples(balances_df, "seq", "balance") == [
        (1, 50),
        (2, 50),
        (3, 20),
        (4, 0),
        (5, 5),
    ]
    assert collect_sorted_tuples(fold_inputs[0], "seq") == [(2,), (3,)]


@pytest.mark.parametrize("task_rows", [10, 100_000])
def test_connected_components_of_chain_star_pair_and_self_loop(spark, task_rows):
    chain = list(range(300))
    star = list(range(1000, 1100))
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star),
        (-5, 2**62),
        (2**62, -5),
        (7000, 7000),
    ]
    nodes_by_component: dict[int, list[int]] = {}
    for node, component in collect_sorted_tuples(
        connected_components(create_df(with_task_rows(spark, task_rows), edges, "a b"))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [[-5, 2**62], chain, star, [7000]]


@pytest.mark.parametrize("task_rows", [1, 12, 100_000])
def test_blocked_claims_with_conflict_chains_contention_and_transfers(spark, task_rows):
    existing = [
        (1, "email", "a"),
        (2, "email", "b"),
        (3, "email", "twin"),
        (4, "email", "twin"),
    ]
    chain = [(10 + i, 100 + i, "email", f"e{(i + 1) // 2}") for i in range(5)]
    chain += [(10 + i, 100 + i, "tax", f"t{i // 2}") for i in range(5)]
    competing_claims = [(200 + i, 200 + i, "email", "wanted") for i in range(30)]
    email_updates = [
        (1, "b"),
        (2, "c"),
        (1, "b"),
        (1, "b"),
        (2, "a"),
        (3, "twin"),
        (4, None),
        (3, "twin"),
        (4, "c"),
    ]
    transfers = [
        (300 + i, owner, "email", value)
        for i, (owner, value) in enumerate(email_updates)
    ]
    session = with_task_rows(spark, task_rows)
    claims_df = create_df(
        session, chain + competing_claims + transfers, "seq owner slot value"
    )
    blocked_df = find_blocked_claims(
        claims_df, create_df(session, existing, "owner slot value")
    )
    blocked_by_contention = [(seq, "email") for seq in range(201, 230)]
    assert collect_sorted_tuples(blocked_df) == [
        (11, "tax"),
        (13, "tax"),
        *blocked_by_contention,
        (300, "email"),
        (305, "email"),
    ]


def test_conflict_chain_spanning_ten_tasks_takes_ten_passes(spark, monkeypatch):
    passes = []
    original_play_through = claiming._play_through
    monkeypatch.setattr(
        claiming,
        "_play_through",
        lambda df: passes.append(df) or original_play_through(df),
    )
    chain = [(i, i, "email", f"e{(i + 1) // 2}") for i in range(500)]
    chain += [(i, i, "tax", f"t{i // 2}") for i in range(500)]
    claims_df = create_df(with_task_rows(spark, 100), chain, "seq owner slot value")
    assert collect_sorted_tuples(
        find_blocked_claims(claims_df, claims_df.drop("seq").limit(0))
    ) == [(seq, "tax") for seq in range(1, 500, 2)]
    assert len(passes) == 10


def test_claims_respect_collation_without_joining_on_collated_columns(
    spark, monkeypatch
):
    claim_rows = [
        (1, 11, "name", "CAFE "),
        (2, 12, "name", "Zoë"),
        (3, 13, "name", "zoe"),
        (4, 14, "name", "cafes"),
    ]
    claims_df = create_df(spark, claim_rows, "seq owner slot value")
    existing_df = create_df(spark, [(1, "name", "café")], "owner slot value")
    join_dtypes = []
    original_join = type(claims_df).join
    monkeypatch.setattr(
        type(claims_df),
        "join",
        lambda df, *args: join_dtypes.extend(df.dtypes) or original_join(df, *args),
    )
    blocked_df = find_blocked_claims(
        *(
            df.withColumn("value", text.collate_insensitive("value"))
            for df in (claims_df, existing_df)
        )
    )
    assert collect_sorted_tuples(blocked_df) == [(1, "name"), (3, "name")]
    assert join_dtypes and not any("collate" in dtype for _, dtype in join_dtypes)


def test_independent_id_moves_are_resolved_in_one_batch(spark, monkeypatch):
    batches, original_play = [], moves._play
    monkeypatch.setattr(
        moves,
        "_play",
        lambda batch_df, holders: batches.append(batch_df)
        or original_play(batch_df, holders),
    )
    existing_df = spark.range(300).selectExpr("'titles' AS table_name", "id")
    requests_df = existing_df.selectExpr(
        "id AS seq", "table_name", "id AS old_id", "id + 1000 AS new_id"
    )
    assert collect_sorted_tuples(moves.resolve_id_moves(requests_df, existing_df)) == [
        (key, "accepted", key) for key in range(300)
    ]
    assert [
        len(set(collect_sorted_tuples(batch_df, "group"))) for batch_df in batches
    ] == [1]


@pytest.mark.parametrize("tile", [4, 2048])
def test_overlaps_match_set_intersections(sliced, tile):
    rng = random.Random(4)
    sets = {
        10**12 + i: set(rng.sample(range(40), rng.randint(1, 25))) for i in range(18)
    }
    membership_df = create_df(
        sliced,
        [(set_id, member) for set_id in sets for member in sets[set_id]],
        "set_id member",
    )
    expected = [
        (a, len(sets[a]), b, len(sets[b]), len(sets[a] & sets[b]))
        for a, b in permutations(sets, 2)
    ]
    assert collect_sorted_tuples(set_overlaps(membership_df, 3, tile)) == sorted(
        row for row in expected if row[-1] >= 3
    )


def test_overlap_counts_accumulate_across_batches(spark):
    num_sets, num_members = 120, 700
    membership_df = spark.range(num_sets * num_members).selectExpr(
        f"id % {num_sets} AS set_id", f"id div {num_sets} AS member"
    )
    assert collect_sorted_tuples(
        set_overlaps(membership_df).groupBy("shared").count()
    ) == [(num_members, num_sets * (num_sets - 1))]


def test_each_tile_is_aggregated_by_few_tasks(spark):
    num_bands = 6
    num_members = 200
    num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    offsets_expr = "array(cast(0 AS short))"
    tile_exprs = [f"id % {num_bands} AS band", f"{num_bands}L AS other_band"]
    select_exprs = [
        f"id div {num_bands} AS member",
        *tile_exprs,
        f"{offsets_expr} AS places",
        f"{offsets_expr} AS other_places",
    ]
    partial_counts = collect_sorted_tuples(
        overlap._multiply_tiles(
            spark.range(num_bands * num_members, numPartitions=num_tasks).selectExpr(
                *select_exprs
            ),
            1,
        )
    )
    assert (
        len(partial_counts) <= num_bands + num_tasks
        and sum(shared for *_, shared in partial_counts) == num_bands * num_members
    )


def test_new_ids_start_after_max_existing_id(sliced):
    df = sliced.range(500, 0, -5).toDF("seq").repartition(3)
    max_id = highest_id(sliced.range(8))
    assert collect_sorted_tuples(assign_ids(df, max_id)) == [
        (5 * i, 7 + i) for i in range(1, 101)
    ]
    assert Counter(
        new_id - seq for seq, new_id in collect_sorted_tuples(ids_from_seq(df, max_id))
    ) == {3: 100}
    assert Counter(
        new_id - seq for seq, new_id in collect_sorted_tuples(ids_from_seq(df, 1))
    ) == {0: 100}


def test_snapshot_update_upsert_and_id_remap(spark):
    snapshot_df = create_df(
        spark, [(1, "a", 10), (2, "b", None), (3, "c", 30)], "id text number"
    )
    update_records = [
        (1, 1, ["text", "number"], "x", 11),
        (2, 1, ["number"], "ignored", None),
    ]
    updates_df = create_df(spark, update_records, "seq id changed text number")
    assert collect_sorted_tuples(
        update_rows(snapshot_df, updates_df, ["text", "number"])
    )[0] == (1, "x", None)
    incoming_df = create_df(spark, [(8, "y", None), (9, "z", 5)], "id text number")
    assert collect_sorted_tuples(
        upsert(snapshot_df, incoming_df, ["number"]), "id"
    ) == [(1,), (3,), (8,), (9,)]
    id_mapping_df = create_df(spark, [(1, 2), (2, 1)], "old_id new_id")
    assert collect_sorted_tuples(
        remap_ids(snapshot_df, "id", id_mapping_df), "id", "text"
    ) == [(1, "b"), (2, "a"), (3, "c")]
