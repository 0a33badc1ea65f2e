"""Operational tests for nightly runs, job sequences and the CLI. All account data is synthetic."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support.tables import (
    append_to_tables,
    statement,
    collect_sorted_tuples,
    write_source,
)
from viewledger import cli
from viewledger.jobs import JOBS
from viewledger.plans.access_log import append_log_batches_strict, ingest_access_logs
from viewledger.plans.accounts import subscriber_state_history
from viewledger.plans.billing import month_close_billing
from viewledger.plans.catalog_changes import add_title_subtypes, add_titles
from viewledger.plans.constraints import stored_constraint_audit
from viewledger.plans.integrity import cascade_key_update, cascade_title_ids
from viewledger.plans.layouts import logs_by_profile
from viewledger.plans.loading import load_database
from viewledger.plans.nightly import nightly_run
from viewledger.plans.playback import ingest_playback
from viewledger.sources.database import Database, RejectedRowsError
from viewledger.sources.journal import get_change_journal


@pytest.fixture
def source(spark, tmp_path) -> str:
    return write_source(
        tmp_path / "source",
        studios=[{"id": 1}],
        titles=[{"id": 1, "duration_seconds": 900}, {"id": 2}],
        subscribers=[{"id": 1}],
        viewer_profiles=[{"id": 1}],
        progress=[{"seq": 1, "movie_id": 1, "position_seconds": 100}],
        access_logs=[{"seq": 1, "movie_id": 1}],
        payment_requests=[{"seq": 1, "kind": "CREDITO", "amount": Decimal(5)}],
    )


def test_nightly_run_resumes_after_interruption_and_loads_incrementally(
    spark, stops, source, target
):
    stops.before(target, 4)
    with pytest.raises(InterruptedError):
        nightly_run(spark, source, target)
    consumption_before_resume = Database(spark, target).stored("consumption")
    nightly_run(spark, source, target)
    assert Database(spark, target).stored("consumption") == consumption_before_resume

    append_to_tables(
        source, progress=[{"seq": 2, "movie_id": 1, "position_seconds": 130}]
    )
    append_to_tables(source, access_logs=[{"seq": 9, "movie_id": 1}])
    row_counts = collect_sorted_tuples(
        nightly_run(spark, source, target, now=datetime(2026, 8, 6))
    )
    assert {
        ("tables", "money_ledger", 1),
        ("published/auditor", "consumption", 2),
    } <= set(row_counts)
    db = Database(spark, target)
    assert collect_sorted_tuples(db.table("consumption"), "id", "seconds") == [
        (1, 100),
        (2, 30),
    ]
    assert collect_sorted_tuples(db.table("access_logs"), "id", "seq") == [
        (1, 1),
        (2, 9),
    ]
    assert collect_sorted_tuples(db.table("subscribers"), "balance") == [(Decimal(5),)]


@pytest.mark.parametrize(
    "change", [lambda df: df.drop("name"), lambda df: df.withColumn("id", F.lit("1"))]
)
def test_load_fails_on_schema_mismatch(spark, source, tmp_path, target, change):
    change(Database(spark, source).table("studios")).write.parquet(
        str(tmp_path / "other" / "studios.parquet")
    )
    with pytest.raises(ValueError, match="studios does not have its declared schema"):
        load_database(spark, str(tmp_path / "other"), target)


def test_playback_is_ingested_for_subtype_added_after_load(spark, source, target):
    insert_movie = statement(
        1, "admin", "insert", "movies", {"duration_seconds": 60}, title_id=2
    )
    append_to_tables(
        source,
        change_feed=[insert_movie],
        progress=[{"seq": 2, "movie_id": 2, "position_seconds": 7}],
    )
    load_database(spark, source, target)
    add_title_subtypes(spark, source, target)
    assert collect_sorted_tuples(ingest_playback(spark, source, target)) == [
        (1, "inserted", 100),
        (2, "inserted", 7),
    ]


def test_strict_ingestion_is_atomic(spark, source, target):
    append_to_tables(
        source, progress=[{"seq": 2, "movie_id": 1, "position_seconds": -1}]
    )
    with pytest.raises(RejectedRowsError):
        ingest_playback(spark, source, target, strict=True)
    assert Database(spark, target).number == 0


def test_late_rows_are_not_appended_to_processed_batch(spark, source, target):
    append_log_batches_strict(spark, source, target)
    append_to_tables(
        source,
        access_logs=[
            {"seq": 2, "movie_id": 1},
            {"seq": 3, "movie_id": 1, "batch_id": 2},
        ],
    )
    assert collect_sorted_tuples(append_log_batches_strict(spark, source, target)) == [
        (1, 2, 0, None, 1),
        (2, 1, 0, None, 1),
    ]


def test_raw_feed_copy_is_not_treated_as_validated_log(spark, source, target):
    logs_by_profile(
        spark, append_to_tables(source, access_logs=[{"seq": 2, "batch_id": 2}]), target
    )
    assert collect_sorted_tuples(append_log_batches_strict(spark, source, target)) == [
        (1, 1, 0, None, 1),
        (2, 1, 1, 2, 0),
    ]
    assert collect_sorted_tuples(
        Database(spark, target).table("access_logs"), "id", "seq"
    ) == [(1, 1)]


def test_cascades_ingestion_and_month_close_stay_consistent_on_shared_target(
    spark, source, target
):
    def update_title_id(seq: int, old_id: int, new_id: int) -> None:
        append_to_tables(
            source,
            change_feed=[
                statement(
                    seq,
                    "admin",
                    "update",
                    "titles",
                    title_id=old_id,
                    new_title_id=new_id,
                )
            ],
        )
        cascade_title_ids(spark, source, target)

    def run_month_close() -> list[tuple]:
        return collect_sorted_tuples(
            month_close_billing(spark, source, target, month=6),
            "stored_seconds",
            "new_seconds",
        )

    progress_rows = [
        {"seq": 5, "movie_id": 10, "position_seconds": 70},
        {"seq": 50, "movie_id": 10, "position_seconds": 100},
    ]
    append_to_tables(
        source,
        consumption=[{"id": 50, "movie_id": 1, "seconds": 8}],
        progress=progress_rows,
    )
    update_title_id(1, 1, 10)
    assert collect_sorted_tuples(
        ingest_access_logs(spark, source, target), "seq", "verdict"
    ) == [(1, "accepted")]
    assert run_month_close() == [(8, 100)]
    update_title_id(2, 10, 20)
    assert run_month_close() == [(8, 100)]
    db = Database(spark, target)
    assert collect_sorted_tuples(
        db.table("consumption"), "id", "movie_id", "seconds"
    ) == [(5, 20, 70), (50, 20, 8), (100, 20, 30)]
    assert collect_sorted_tuples(db.table("applied/progress"), "seq", "entry_id") == [
        (5, 5),
        (50, 100),
    ]
    assert collect_sorted_tuples(db.table("access_logs"), "id", "movie_id") == [(1, 20)]


def test_state_history_adds_one_version_per_state_change(spark, source, target):
    for seq, state in enumerate(["RJ", "rj", "SP"]):
        append_to_tables(
            source,
            change_feed=[
                statement(
                    seq,
                    "app",
                    "update",
                    "subscribers",
                    {"state": state},
                    subscriber_id=1,
                )
            ],
        )
        history_df = subscriber_state_history(spark, source, target)
    versions = collect_sorted_tuples(
        history_df.selectExpr("version", "state", "valid_to IS NULL")
    )
    assert versions == [(1, "SP", False), (2, "RJ", False), (3, "SP", True)]


def test_replay_skips_changes_processed_by_another_job(spark, source, target):
    feed = [
        statement(1, "admin", "insert", "titles"),
        statement(2, "admin", "insert", "studios"),
    ]
    add_titles(spark, append_to_tables(source, change_feed=feed), target)
    db = Database(spark, target)
    assert collect_sorted_tuples(
        get_change_journal(db, "replay_change_feed").pending(db.feed("change_feed")),
        "seq",
    ) == [(2,)]


def test_parent_key_update_cascades_to_child_tables(spark, source, target):
    append_to_tables(
        source, money_ledger=[{"id": 1, "kind": "CREDITO", "amount": Decimal(1)}]
    )
    db = Database.for_job(spark, source, target)
    with db.transaction() as txn:
        cascade_key_update(
            txn, "subscribers", spark.sql("SELECT 1L AS old_id, 50L AS new_id")
        )
    assert collect_sorted_tuples(db.table("subscribers"), "id") == [(50,)]
    for table_name in ("viewer_profiles", "money_ledger"):
        assert collect_sorted_tuples(db.table(table_name), "id", "subscriber_id") == [
            (1, 50)
        ]


def test_audit_counts_violations_per_constraint(spark, source):
    append_to_tables(
        source,
        subscribers=[
            {
                "id": 2,
                "email": "HÓLDER@example.test ",
                "tax_id": "2",
                "state": "S",
                "status": "GONE",
            }
        ],
        viewer_profiles=[{"id": profile_id} for profile_id in range(1, 7)],
        titles=[{"id": 3, "studio_id": 9, "season_count": 1, "rating": 300}],
        consumption=[{"id": 1, "seconds": None}],
    )
    assert collect_sorted_tuples(
        stored_constraint_audit(spark, source).filter("violations > 0")
    ) == [
        ("consumption", "not_null", 1),
        ("consumption", "one_item", 1),
        ("series", "subtype", 1),
        ("subscribers", "check", 1),
        ("subscribers", "enum", 1),
        ("subscribers", "unique(email)", 1),
        ("titles", "bounds", 1),
        ("titles", "foreign_key(studio_id)", 1),
        ("viewer_profiles", "quota", 2),
        ("viewer_profiles", "unique(id)", 1),
    ]


def test_cli_runs_job_with_parameters(spark, source, target, tmp_path):
    output_path = str(tmp_path / "report")
    options = [
        "--source",
        source,
        "--target",
        target,
        "--month",
        "6",
        "--min-hours",
        "0",
        "--output",
        output_path,
    ]
    cli.main(["month_close_billing", *options], spark)
    assert collect_sorted_tuples(
        spark.read.parquet(output_path), "studio_id", "new_seconds", "billable"
    ) == [(1, 100, True)]


def test_cli_runs_streaming_job(spark, source, target, capsys):
    options = ["--source", source, "--target", target, "--files-per-batch", "1"]
    cli.main(["stream_access_logs", *options], spark)
    assert "192.0.2.1" in capsys.readouterr().out


def test_cli_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in JOBS)
