"""Test direct DML statements on sessions and ledgers against hand-computed results for a small synthetic dataset."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from tests.support.tables import NOON, statement, collect_sorted_tuples, write_source
from viewledger.plans.entries import apply_entry_statements
from viewledger.sources.database import Database

SESSION_VALUES = {
    "profile_id": 1,
    "movie_id": 2,
    "position_seconds": 30,
    "completed": False,
}
CONSUMPTION_VALUES = {"profile_id": 1, "movie_id": 1, "seconds": 5}
# Role, operation, table and values, followed by the expected verdict, billed seconds and balance.
CASES = [
    ("app", "update", "play_sessions", {"position_seconds": 40}, "accepted", 0, None),
    ("app", "update", "play_sessions", {"position_seconds": -1}, "bounds", None, None),
    ("app", "update", "play_sessions", {"position_seconds": 110}, "accepted", 70, None),
    ("app", "update", "play_sessions", {"completed": False}, "accepted", 0, None),
    ("app", "update", "play_sessions", {"movie_id": 2}, "unknown_column", None, None),
    ("app", "insert", "play_sessions", SESSION_VALUES, "accepted", 30, None),
    ("app", "insert", "play_sessions", SESSION_VALUES, "duplicate", None, None),
    (
        "app",
        "insert",
        "play_sessions",
        SESSION_VALUES | {"movie_id": 1},
        "duplicate",
        None,
        None,
    ),
    (
        "app",
        "insert",
        "consumption",
        CONSUMPTION_VALUES,
        "denied_operation",
        None,
        None,
    ),
    ("admin", "insert", "consumption", CONSUMPTION_VALUES, "accepted", 5, None),
    ("admin", "insert", "consumption", {}, "not_null", None, None),
    ("admin", "update", "consumption", {"seconds": 0}, "append_only", None, None),
    (
        "app",
        "insert",
        "money_ledger",
        {"subscriber_id": 1, "kind": "credito", "amount": 50},
        "accepted",
        None,
        50,
    ),
    (
        "app",
        "insert",
        "money_ledger",
        {"subscriber_id": 1, "kind": "DEBITO", "amount": 80},
        "overdraft",
        None,
        50,
    ),
    (
        "app",
        "insert",
        "money_ledger",
        {"subscriber_id": 1, "kind": "DEBITO", "amount": 30},
        "accepted",
        None,
        20,
    ),
]


def test_statements_update_sessions_ledgers_and_balances_exactly_once(
    spark, tmp_path, target
):
    timestamps = [NOON + timedelta(minutes=seq) for seq in range(len(CASES))]
    feed = [
        statement(
            seq,
            *case[:3],
            entry_id=7,
            changed=list(case[3]),
            changed_at=timestamps[seq],
        )
        for seq, case in enumerate(CASES)
    ]
    source = write_source(
        tmp_path / "source",
        subscribers=[{"id": 1}],
        viewer_profiles=[{"id": 1}],
        titles=[{"id": 1, "duration_seconds": 900}, {"id": 2, "duration_seconds": 900}],
        play_sessions=[{"id": 7, "movie_id": 1, "position_seconds": 100}],
        change_feed=feed * 2,
        entry_values=[
            {"seq": seq} | case[3] for seq, case in enumerate(CASES) if case[3]
        ],
    )
    expected = [
        (seq, table, op, *outcome)
        for seq, (_, op, table, _, *outcome) in enumerate(CASES)
    ]
    for _ in range(2):
        assert (
            collect_sorted_tuples(apply_entry_statements(spark, source, target))
            == expected
        )
    db = Database(spark, target)
    sessions = collect_sorted_tuples(
        db.table("play_sessions"), "id", "movie_id", "position_seconds", "updated_at"
    )
    assert sessions == [(7, 1, 110, timestamps[2]), (8, 2, 30, timestamps[5])]
    assert collect_sorted_tuples(db.table("consumption"), "movie_id", "seconds") == [
        (1, 5),
        (1, 70),
        (2, 30),
    ]
    assert collect_sorted_tuples(db.table("money_ledger"), "kind", "amount") == [
        ("CREDITO", 50),
        ("DEBITO", 30),
    ]
    assert collect_sorted_tuples(db.table("subscribers"), "balance") == [(Decimal(20),)]
