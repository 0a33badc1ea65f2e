"""Test the physical plan properties that jobs rely on at scale, and the sort order of report output."""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.sessions import with_task_rows
from tests.support.tables import records, collect_sorted_tuples
from viewledger.plans.audience import top_titles_by_region
from viewledger.plans.billing import studio_billing
from viewledger.plans.engagement import regional_engagement
from viewledger.plans.layouts import (
    bucketed_log,
    ledger_by_month,
    logs_by_profile,
    open_sessions_lookup,
    subscribers_by_state,
    subscribers_in_state,
)
from viewledger.plans.ledger_audits import (
    ledger_audit_sample,
    ledger_listing,
    rewatch_billing,
)
from viewledger.plans.playback import consumption_from_progress
from viewledger.plans.traffic import traffic_by_region_device
from viewledger.plans.viewing import continue_watching, viewing_sittings
from viewledger.sources.database import Database


@pytest.fixture
def session(spark):
    """Return a session that prints query plans without truncating scan metadata."""
    verbose_session = spark.newSession()
    verbose_session.conf.set("spark.sql.maxMetadataStringLength", "5000")
    return verbose_session


def plan(df) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def _corrupt_other_partitions(df, partition_dir: str) -> None:
    """Overwrite files outside `partition_dir` with invalid bytes so that any read of them fails."""
    other_files = [
        Path(file.removeprefix("file:"))
        for file in df.inputFiles()
        if f"/{partition_dir}/" not in file
    ]
    assert other_files
    for file in other_files:
        file.write_bytes(b"not a Parquet file")


def test_month_filter_is_pushed_down(session, small):
    scan = next(
        line
        for line in plan(studio_billing(session, small)).splitlines()
        if "consumption.parquet" in line
    )
    assert (
        "GreaterThanOrEqual(recorded_at,2026-06-01T00:00), LessThan(recorded_at,2026-07-01T00:00)"
        in scan
    )
    assert "profile_id" not in scan


def test_profile_filter_is_pushed_down(session, small):
    assert "EqualTo(profile_id,7)" in plan(
        continue_watching(session, small, profile_id=7)
    )


def test_unused_tables_and_columns_are_pruned_from_analyst_view(session, small):
    assert not re.search(
        "play_sessions|movie_id|email", plan(regional_engagement(session, small))
    )


@pytest.mark.parametrize(
    "report", [consumption_from_progress, viewing_sittings, continue_watching]
)
def test_windowed_reports_use_one_shuffle(session, small, report):
    assert len(re.findall(r"\bExchange ", plan(report(session, small)))) == 1


@pytest.mark.parametrize(
    "report", [consumption_from_progress, viewing_sittings, rewatch_billing]
)
def test_hot_key_slicing_scans_feed_at_most_twice(spark, awkward, report):
    session = with_task_rows(spark, 24)
    session.conf.set("spark.sql.maxMetadataStringLength", "5000")
    plan_text = plan(report(session, awkward))
    assert (
        "_slice" in plan_text
        and 1 <= len(re.findall("FileScan .*progress.parquet", plan_text)) <= 2
    )


@pytest.mark.parametrize("report", [top_titles_by_region, ledger_audit_sample])
def test_top_n_limit_is_applied_before_shuffle(session, small, report):
    assert re.search("WindowGroupLimit .* Partial", plan(report(session, small)))


def test_billing_prunes_other_month_partitions(spark, small, target):
    ledger_by_month(spark, small, target)
    _corrupt_other_partitions(
        Database(spark, target).table("consumption"), "month_start=2026-06-01"
    )
    assert collect_sorted_tuples(
        studio_billing(spark, target, min_hours=0)
    ) == collect_sorted_tuples(studio_billing(spark, small, min_hours=0))


def test_state_lookup_prunes_other_region_partitions(spark, small, target):
    subscribers_by_state(spark, small, target)
    _corrupt_other_partitions(Database(spark, target).table("subscribers"), "region=SP")
    results = [
        collect_sorted_tuples(subscribers_in_state(Database(spark, location), "sp"))
        for location in (target, small)
    ]
    assert results[0] == results[1] != []


def test_session_files_are_globally_sorted_by_profile(session, medium, target):
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    open_sessions_lookup(session, medium, target)
    files = Database(session, target).table("play_sessions").inputFiles()
    profile_ids = [
        profile_id
        for file in sorted(files)
        for profile_id in pq.read_table(file)["profile_id"].to_pylist()
    ]
    assert len(files) > 1 and profile_ids == sorted(profile_ids)


def test_join_does_not_shuffle_bucketed_log(session, small, target):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    logs_by_profile(session, small, target)
    db = Database(session, target)
    joined_df = bucketed_log(db).join(
        db.table("viewer_profiles").withColumnRenamed("id", "profile_id"), "profile_id"
    )
    assert len(re.findall(r"\bExchange ", plan(joined_df))) == 1


@pytest.mark.parametrize(
    ("report", "order"),
    [
        (studio_billing, lambda row: -row["hours"]),
        (traffic_by_region_device, lambda row: (row["state"], -row["accesses"])),
        (ledger_listing, lambda row: row["id"]),
    ],
)
def test_report_rows_are_sorted(spark, medium, report, order):
    sort_keys = list(map(order, records(report(spark, medium))))
    assert len(sort_keys) > 1 and sort_keys == sorted(sort_keys)
