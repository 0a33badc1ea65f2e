"""End-to-end tests for one fictional household, from first payment to reports, with hand-computed results."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.support.tables import (
    NOON,
    append_to_tables,
    statement,
    collect_sorted_tuples,
    write_source,
)
from viewledger.plans.billing import studio_billing
from viewledger.plans.catalog_changes import retire_titles
from viewledger.plans.governance import guard_append_only
from viewledger.plans.integrity import restrict_delete
from viewledger.plans.ledger_audits import ledger_listing
from viewledger.plans.loading import run_sql
from viewledger.plans.nightly import nightly_run
from viewledger.plans.payments import apply_transactions, balance_lookup
from viewledger.plans.playback import ingest_playback
from viewledger.plans.profiles import create_profiles
from viewledger.plans.viewing import continue_watching, profile_sessions
from viewledger.sources.database import Database

LATER = NOON + timedelta(minutes=15)
HOUSEHOLD = {
    "studios": [{"id": 1, "name": "Studio A"}, {"id": 2, "name": "Studio B"}],
    "titles": [
        {"id": 1, "name": "Movie A", "duration_seconds": 7140},
        {
            "id": 2,
            "name": "Series B",
            "studio_id": 2,
            "kind": "SERIE",
            "season_count": 1,
        },
    ],
    "episodes": [
        {"id": 1, "series_id": 2, "duration_seconds": 2700},
        {"id": 2, "series_id": 2, "episode_number": 2},
    ],
    "subscribers": [{"id": 1}],
    "viewer_profiles": [
        {"id": 1, "birth_date": date(1990, 4, 12)},
        {"id": 2, "birth_date": date(2016, 8, 30), "is_child": True},
    ],
    "payment_requests": [
        {"seq": 1, "kind": "CREDITO", "amount": Decimal("50.00")},
        {"seq": 2, "kind": "DEBITO", "amount": Decimal("29.90")},
    ],
    "access_logs": [
        {"seq": 1, "movie_id": 1, "device": "SMART_TV"},
        {"seq": 2, "profile_id": 2, "episode_id": 1, "device": "TABLET"},
    ],
    "progress": [
        {"seq": 1, "movie_id": 1, "position_seconds": 1800},
        {
            "seq": 2,
            "profile_id": 2,
            "episode_id": 1,
            "position_seconds": 2700,
            "completed": True,
        },
        {"seq": 3, "movie_id": 1, "position_seconds": 2700, "event_time": LATER},
    ],
}


@pytest.fixture(scope="module")
def home(spark, tmp_path_factory) -> str:
    location = str(tmp_path_factory.mktemp("database"))
    nightly_run(
        spark, write_source(tmp_path_factory.mktemp("household"), **HOUSEHOLD), location
    )
    return location


@pytest.fixture
def attempt(spark, home, tmp_path, target):
    """Return a helper that runs a job on extra feed rows in an isolated branch of the household database."""

    def run_job(job, **feeds):
        with Database.for_job(spark, home, target).transaction() as txn:
            txn.mark("branched", 1)
        return job(spark, append_to_tables(tmp_path / "feeds", **feeds), target)

    return run_job


def _collect_verdicts(result) -> list[str]:
    return [verdict for _, verdict in collect_sorted_tuples(result, "seq", "verdict")]


def test_balance(spark, home):
    assert collect_sorted_tuples(balance_lookup(spark, home, 1)) == [
        (1, "Account Holder", Decimal("20.10"))
    ]


def test_ledger_lists_playback_deltas_in_order(spark, home):
    assert [row.seconds for row in ledger_listing(spark, home).collect()] == [
        1800,
        2700,
        900,
    ]


def test_resume_positions(spark, home):
    assert collect_sorted_tuples(profile_sessions(spark, home, 1)) == [
        (1, 1, 1, None, 2700, False, LATER)
    ]
    assert collect_sorted_tuples(
        continue_watching(spark, home, 1), "title", "percent_watched"
    ) == [("Movie A", Decimal("37.8"))]
    assert continue_watching(spark, home, 2).isEmpty()


def test_billing_excludes_studios_below_min_hours(spark, home):
    assert studio_billing(spark, home).isEmpty()
    expected_totals = (Decimal("45.00"), Decimal("0.75"))
    assert collect_sorted_tuples(studio_billing(spark, home, min_hours=0)) == [
        ("Studio A", *expected_totals),
        ("Studio B", *expected_totals),
    ]


def test_stored_reports(spark, home):
    db = Database(spark, home)
    assert collect_sorted_tuples(db.table("reports/traffic_by_region_device")) == [
        ("SP", "SMART_TV", 1),
        ("SP", "TABLET", 1),
    ]
    assert collect_sorted_tuples(db.table("reports/regional_engagement")) == [
        ("SP", Decimal("22.5"), Decimal("0.75"))
    ]
    assert db.table("reports/reconcile_balances").isEmpty()
    published = Database(spark, f"{home}/published/analyst").table("engagement")
    assert collect_sorted_tuples(published) == [
        (1, 36, "SP", False, 1, 2700, 0),
        (2, 9, "SP", True, 1, 2700, 1),
    ]


def test_sql_can_query_tables_subtypes_and_engagement_view(spark, home):
    query = """
        SELECT t.name, max(v.age) AS age, sum(c.seconds) AS seconds
        FROM consumption c JOIN movies m ON m.id = c.movie_id JOIN titles t ON t.id = m.id
        JOIN engagement v USING (profile_id) GROUP BY t.name"""
    assert collect_sorted_tuples(run_sql(spark, home, query)) == [("Movie A", 36, 2700)]


def test_overdraft_leaves_balance_and_ledger_unchanged(spark, attempt, target):
    result = attempt(
        apply_transactions,
        payment_requests=[{"seq": 3, "kind": "DEBITO", "amount": Decimal(100)}],
    )
    assert _collect_verdicts(result) == ["accepted", "accepted", "overdraft"]
    db = Database(spark, target)
    assert collect_sorted_tuples(db.table("subscribers"), "balance") == [
        (Decimal("20.10"),)
    ]
    assert db.table("money_ledger").count() == 2


def test_ledgers_are_append_only_even_for_admin(attempt):
    edits = [
        (op, table)
        for op in ("update", "delete")
        for table in ("consumption", "access_logs", "money_ledger")
    ]
    feed = [
        statement(seq, "admin", op, table, entry_id=1)
        for seq, (op, table) in enumerate(edits)
    ]
    assert (
        _collect_verdicts(attempt(guard_append_only, change_feed=feed))
        == ["append_only"] * 6
    )


def test_sixth_profile_exceeds_quota(attempt):
    values = {"display_name": "Guest", "birth_date": date(1999, 9, 9)}
    feed = [
        statement(seq, "app", "insert", "viewer_profiles", values, subscriber_id=1)
        for seq in range(4)
    ]
    assert _collect_verdicts(attempt(create_profiles, change_feed=feed)) == [
        "accepted"
    ] * 3 + ["quota"]


def test_session_requires_exactly_one_item(attempt):
    events = [
        {"seq": 4, "position_seconds": 10},
        {"seq": 5, "movie_id": 1, "episode_id": 1, "position_seconds": 10},
    ]
    assert _collect_verdicts(attempt(ingest_playback, progress=events))[3:] == [
        "one_item",
        "one_item",
    ]


def test_watched_movie_cannot_be_deleted(attempt):
    result = attempt(
        restrict_delete,
        change_feed=[statement(1, "admin", "delete", "movies", title_id=1)],
    )
    assert collect_sorted_tuples(result, "child_rows", "verdict") == [(4, "restricted")]


def test_watched_movie_can_be_retired(attempt):
    retired_at = datetime(2026, 7, 1)
    feed = [
        statement(
            1,
            "admin",
            "update",
            "titles",
            {"active": False},
            title_id=1,
            changed_at=retired_at,
        )
    ]
    titles = collect_sorted_tuples(attempt(retire_titles, change_feed=feed))
    assert titles == [(1, True, False, retired_at, 2700), (2, True, True, None, 2700)]
