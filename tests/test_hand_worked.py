"""Test jobs against hand-computed results for small synthetic datasets."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest

from tests.support.tables import (
    NOON,
    append_to_tables,
    statement,
    collect_sorted_tuples,
    write_source,
)
from viewledger.jobs import JOBS
from viewledger.sources.database import Database


def after(seconds: int) -> datetime:
    return NOON + timedelta(seconds=seconds)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on one account, one movie, one series and any additional rows."""
    source = write_source(
        tmp_path / "source",
        subscribers=[{"id": 1}],
        viewer_profiles=[{"id": 1}],
        titles=[
            {"id": 1, "duration_seconds": 900},
            {"id": 2, "kind": "SERIE", "season_count": 3},
        ],
    )
    return lambda job_name, *job_args, **tables: collect_sorted_tuples(
        JOBS[job_name](spark, append_to_tables(source, **tables), *job_args)
    )


def test_peak_concurrency_counts_distinct_profiles_and_spans_midnight(run):
    views = [
        (1, 100, 100),
        (1, 80, 50),
        (2, 150, 100),
        (3, 200, 100),
        (4, 43_210, 20),
        (5, 60, 90_000),
    ]
    ledger = [
        {
            "id": row_id,
            "profile_id": profile_id,
            "movie_id": 1,
            "recorded_at": after(end_offset),
            "seconds": seconds,
        }
        for row_id, (profile_id, end_offset, seconds) in enumerate(views)
    ]
    expected = [
        (date(2026, 6, 15), 2, after(50)),
        (date(2026, 6, 16), 1, datetime(2026, 6, 16)),
    ]
    assert run("peak_concurrent_profiles", consumption=ledger) == expected


def test_rewatched_seconds_are_billed_again(run):
    events = [
        {"seq": seq, "movie_id": 1, "position_seconds": position}
        for seq, position in enumerate([100, 40, 100])
    ]
    assert run("rewatch_billing", progress=events) == [(1, 160, 100, 60)]


def test_ledger_entry_is_attributed_to_device_of_latest_preceding_play(run):
    plays = [
        {
            "seq": seq,
            "movie_id": 1,
            "device": device,
            "occurred_at": after(offset).replace(tzinfo=timezone.utc),
        }
        for seq, (device, offset) in enumerate(
            [("WEB", 0), ("tablet ", 0), ("TOASTER", 5), ("CONSOLE", 11)]
        )
    ]
    ledger = [
        {"id": offset, "movie_id": 1, "seconds": 1800, "recorded_at": after(offset)}
        for offset in (-1, 0, 10)
    ]
    expected = [
        ("SP", "TABLET", 2, 3600, Decimal("1.00")),
        ("SP", "UNKNOWN", 1, 1800, Decimal("0.50")),
    ]
    assert (
        run("hours_by_region_device", access_logs=plays, consumption=ledger) == expected
    )


def test_engagement_cube_includes_all_subtotals_and_lower_median(run):
    child_profile = {"id": 2, "is_child": True, "birth_date": date(2008, 7, 1)}
    rows = run(
        "engagement_cube",
        viewer_profiles=[child_profile],
        consumption=[{"id": 1, "movie_id": 1, "seconds": 90}],
    )
    cube = {row[:3]: row[3:] for row in rows}
    assert len(cube) == 14 and cube["ALL", "ALL", "ALL"] == (2, 1, 1, 90, 0)
    assert cube["SP", "35_54", "adult"] == (1, 1, 1, 90, 90) and cube[
        "ALL", "under_18", "ALL"
    ] == (1, 1, 0, 0, 0)


def test_account_statements_carry_balance_forward_through_empty_month(run):
    ledger = [
        {
            "id": 1,
            "kind": "CREDITO",
            "amount": Decimal(50),
            "recorded_at": datetime(2026, 4, 30, 23, 59, 59),
        },
        {
            "id": 2,
            "kind": "DEBITO",
            "amount": Decimal("59.90"),
            "recorded_at": datetime(2026, 6, 1),
        },
    ]
    assert run("account_statements", money_ledger=ledger) == [
        (1, date(2026, 4, 1), 1, 0, 50, 0, 50),
        (1, date(2026, 5, 1), 0, 50, 0, 0, 50),
        (1, date(2026, 6, 1), 1, 50, 0, Decimal("59.90"), Decimal("-9.90")),
    ]


def test_next_episode_skips_numbering_gaps(run):
    episodes = [
        {"id": 8, "series_id": 2, "episode_number": 5},
        {"id": 7, "series_id": 2, "season": 3},
    ]
    sessions = [
        {"id": 1, "profile_id": 1, "episode_id": 8, "position_seconds": 30},
        {"id": 2, "profile_id": 2, "episode_id": 7, "position_seconds": 12},
        {"id": 3, "profile_id": 2, "episode_id": 8, "completed": True},
        {"id": 4, "profile_id": 3, "episode_id": 7, "completed": True},
    ]
    expected = [
        (1, 2, 8, "resume", 8, 30),
        (2, 2, 8, "next", 7, 12),
        (3, 2, 7, "finished", None, None),
    ]
    assert run("next_episode", episodes=episodes, play_sessions=sessions) == expected


def test_sessionization_splits_on_gaps_over_30_minutes(run):
    movie_offsets = [(1, 0), (1, 3601), (2, 1800)]
    events = [
        {"seq": seq, "movie_id": movie_id, "event_time": after(offset)}
        for seq, (movie_id, offset) in enumerate(movie_offsets)
    ]
    expected = [
        (1, 1, NOON, after(1800), 2, 2, 0),
        (1, 2, after(3601), after(3601), 1, 1, 0),
    ]
    assert run("viewing_sittings", progress=events + events) == expected


def test_screen_changes_enforces_role_grants(run):
    feed = [
        statement(1, "app", "update", "subscribers", {"state": "RJ"}),
        statement(
            2,
            "app",
            "update",
            "subscribers",
            {"tax_id": "1", "state": "RJ", "balance": Decimal(1)},
        ),
        statement(3, "app", "insert", "consumption"),
        statement(4, "APP", "insert", "subscribers"),
        statement(5, "admin", "delete", "consumption"),
    ]
    allowed = ("allowed", None)
    denied = ("denied_operation", None)
    expected = [allowed, ("denied_column", "balance,tax_id"), denied, denied, allowed]
    assert [row[-2:] for row in run("screen_changes", change_feed=feed)] == expected


def test_access_logs_are_validated_timestamped_and_assigned_ids(run):
    invalid_rows = [
        {"device": None},
        {"device": " WEB"},
        {"ip_address": "f" * 46},
        {"episode_id": 1},
        {"movie_id": 2},
    ]
    input_rows = [
        {"device": "web ", "occurred_at": None},
        *invalid_rows,
        {"ip_address": ""},
    ]
    result_rows = run(
        "ingest_access_logs",
        access_logs=[
            {"seq": seq, "movie_id": 1} | row for seq, row in enumerate(input_rows)
        ],
    )
    assert result_rows[0] == (
        0,
        "accepted",
        1,
        "WEB",
        datetime(2026, 8, 5, tzinfo=timezone.utc),
    )
    assert [row[1] for row in result_rows[1:-1]] == [
        "not_null",
        "enum",
        "bounds",
        "one_item",
        "foreign_key",
    ]
    assert result_rows[-1][:3] == (6, "accepted", 2)


def test_overflowing_reversal_is_rejected_and_later_reversals_are_posted(
    spark, run, target
):
    amounts = enumerate(map(Decimal, (20, 20, 5, 5)), start=1)
    debits = [
        {"id": row_id, "subscriber_id": 2, "kind": "DEBITO", "amount": amount}
        for row_id, amount in amounts
    ]
    near_limit_subscriber = {"id": 2, "balance": Decimal(99_999_990)}
    expected = [(2, 1, 2, 20, False, 99_999_990), (4, 3, 2, 5, True, 99_999_995)]
    assert (
        run(
            "reverse_double_charges",
            target,
            subscribers=[near_limit_subscriber],
            money_ledger=debits,
        )
        == expected
    )
    credits_df = (
        Database(spark, target).table("money_ledger").filter("kind = 'CREDITO'")
    )
    assert collect_sorted_tuples(credits_df, "amount", "description") == [
        (5, "Reversal of repeated debit 4")
    ]


@pytest.mark.parametrize("job", ["register_studios", "register_subscribers"])
def test_collation_equivalent_values_are_rejected_as_duplicates(run, job):
    def build_insert(seq: int, text: str) -> dict:
        if job == "register_studios":
            return statement(seq, "admin", "insert", "studios", {"name": text})
        values = {
            "full_name": "Holder",
            "email": f"{text}@example.test",
            "tax_id": str(seq),
            "state": "SP",
        }
        return statement(seq, "app", "insert", "subscribers", values)

    feed = [
        build_insert(*args)
        for args in enumerate(["Straße", "STRASSE", "Søren", "Soren", "Łódź", "Lodz"])
    ]
    verdicts = [
        row[2 if job == "register_studios" else 1] for row in run(job, change_feed=feed)
    ]
    assert [verdict.partition("_")[0] for verdict in verdicts] == [
        "accepted",
        "duplicate",
    ] * 3
