"""Streaming results match the reference SQL regardless of batch boundaries and restarts."""

from __future__ import annotations

import os
import random
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support.sessions import in_background, get_selected_params
from tests.support.tables import (
    assert_same_rows,
    append_to_tables,
    read_source,
    run_duckdb,
    statement,
    collect_sorted_tuples,
    write_source,
)
from viewledger.jobs import JOBS
from viewledger.plans.billing import studio_billing
from viewledger.plans.catalog_changes import add_episodes
from viewledger.plans.integrity import cascade_title_ids
from viewledger.plans.playback import ingest_playback
from viewledger.sources.database import Database
from viewledger.streaming import ingestion_sql, reports_sql
from viewledger.streaming.ingestion import (
    stream_balances,
    stream_consumption,
    stream_event_feeds,
)
from viewledger.streaming.reports import (
    stream_profile_engagement,
    stream_studio_billing,
)
from viewledger.streaming.runner import TriggerConfig

# Input tables per stream, each mapped to the column (if any) that must ascend across rows, ignoring redeliveries.
INPUTS = {
    "stream_consumption": {"progress": "seq"},
    "stream_session_state": {"progress": "seq"},
    "stream_balances": {"payment_requests": "seq"},
    "stream_access_logs": {"access_logs": None},
    "stream_event_feeds": {
        "progress": "seq",
        "access_logs": "seq",
        "payment_requests": "seq",
    },
    "stream_profile_quota": {"change_feed": "seq"},
    "stream_hourly_traffic": {"access_logs": None},
    "stream_studio_billing": {"consumption": "id"},
    "stream_profile_engagement": {"consumption": None},
    "stream_unlogged_playback": {"progress": "seq", "access_logs": "seq"},
}
NUM_BATCHES = 4


def _split_into_batches(rows: list[dict], sort_key: str | None) -> list[list[dict]]:
    """Split rows into consecutive batches. For feeds, add duplicates to each batch to simulate redelivery."""
    rng = random.Random(1)
    rows = (
        sorted(rows, key=lambda row: row[sort_key])
        if sort_key
        else rng.sample(rows, len(rows))
    )
    bounds = [len(rows) * i // NUM_BATCHES for i in range(NUM_BATCHES + 1)]
    num_duplicates = 15 if "seq" in rows[0] else 0
    return [
        rows[start:end] + rng.sample(rows[:end], num_duplicates)
        for start, end in zip(bounds, bounds[1:])
    ]


def _stage_batch(
    source_dir: Path,
    tables: dict[str, list[dict]],
    inputs: dict[str, str | None],
    batch_index: int,
    mtime: int,
) -> None:
    """Write one batch of each input table and set the new files' modification time to ``mtime``."""
    for name, sort_key in inputs.items():
        append_to_tables(
            source_dir,
            **{name: _split_into_batches(tables[name], sort_key)[batch_index]},
        )
        os.utime(max((source_dir / f"{name}.parquet").iterdir()), (mtime, mtime))


@pytest.fixture(scope="module")
def interrupted(request, spark, stops, awkward, tmp_path_factory):
    """Run each stream with two injected failures: before a commit, and between a commit and Spark's checkpoint.

    The last batch arrives after both failures, in files backdated to thirty days before the others.
    """
    root = tmp_path_factory.mktemp("streams")

    def run_with_failures(name: str):
        tables = read_source(awkward)
        target = str(root / name / "target")
        base_mtime = 1_800_000_000
        source = append_to_tables(
            root / name,
            **{
                table: rows
                for table, rows in tables.items()
                if table not in INPUTS[name]
            },
        )
        for batch_index in range(NUM_BATCHES - 1):
            _stage_batch(
                root / name, tables, INPUTS[name], batch_index, base_mtime + batch_index
            )
        stops.before(target, 2)
        stops.after(target, 3)
        for _ in range(2):
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                JOBS[name](spark, source, target, TriggerConfig(files_per_batch=1))
        _stage_batch(
            root / name, tables, INPUTS[name], NUM_BATCHES - 1, base_mtime - 30 * 86_400
        )
        return JOBS[name](
            spark, source, target, TriggerConfig(files_per_batch=1)
        ).toArrow(), Database(spark, target)

    with in_background(
        run_with_failures, get_selected_params(request, "name")
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", INPUTS)
def test_batching_duplicates_and_restarts_do_not_change_result(
    interrupted, awkward, name
):
    result, db = interrupted[name,].result()
    assert_same_rows(
        result,
        run_duckdb(awkward, (vars(ingestion_sql) | vars(reports_sql))[name.upper()]),
    )
    assert db.number == NUM_BATCHES


def test_out_of_order_progress_is_quarantined_as_stale(spark, tmp_path, target):
    def make_progress_event(seq: int, movie_id: int, position: int) -> dict:
        return {"seq": seq, "movie_id": movie_id, "position_seconds": position}

    titles = [{"id": 1, "duration_seconds": 900}, {"id": 2, "duration_seconds": 900}]
    source = write_source(
        tmp_path,
        titles=titles,
        viewer_profiles=[{"id": 1}],
        progress=[make_progress_event(5, 1, 100)],
    )
    stream_consumption(spark, source, target)
    append_to_tables(
        source,
        progress=[
            make_progress_event(3, 1, 500),
            make_progress_event(4, 2, 70),
            make_progress_event(5, 1, 100),
            make_progress_event(6, 1, 130),
        ],
    )
    assert collect_sorted_tuples(
        stream_consumption(spark, source, target), "id", "seconds"
    ) == [(4, 70), (5, 100), (6, 30)]
    db = Database(spark, target)
    assert collect_sorted_tuples(db.table("consumption"), "seconds") == [
        (30,),
        (70,),
        (100,),
    ]
    assert collect_sorted_tuples(db.table("quarantine/progress"), "seq", "verdict") == [
        (3, "stale")
    ]
    assert collect_sorted_tuples(
        db.table("quarantine/progress_repeats"), "seq", "verdict"
    ) == [(5, "stale")]


def test_out_of_order_payment_is_quarantined_as_stale(spark, tmp_path, target):
    def make_payment_request(seq: int, kind: str) -> dict:
        return {"seq": seq, "kind": kind, "amount": Decimal(10)}

    source = write_source(
        tmp_path,
        subscribers=[{"id": 1}],
        payment_requests=[make_payment_request(5, "DEBITO")],
    )
    stream_balances(spark, source, target)
    append_to_tables(
        source,
        payment_requests=[
            make_payment_request(4, "CREDITO"),
            make_payment_request(6, "CREDITO"),
        ],
    )
    assert collect_sorted_tuples(stream_balances(spark, source, target)) == [
        (1, Decimal(10), 1, 1, 6)
    ]
    quarantine = Database(spark, target).table("quarantine/payment_requests")
    assert collect_sorted_tuples(quarantine, "seq", "verdict") == [
        (4, "stale"),
        (5, "overdraft"),
    ]


def test_report_picks_up_ledger_rows_appended_by_another_job(spark, tmp_path, target):
    source = write_source(
        tmp_path / "source", consumption=[{"id": 1, "movie_id": 1, "seconds": 60}]
    )
    service_db = Database.for_job(spark, source, str(tmp_path / "service"))
    entry = service_db.table("consumption")
    for entry_id in (2, 3):
        with service_db.transaction() as txn:
            txn.append("consumption", entry.withColumn("id", F.lit(entry_id)))
        totals = stream_profile_engagement(spark, service_db.location, target)
        assert collect_sorted_tuples(totals, "distinct_items", "total_seconds") == [
            (1, 60 * entry_id)
        ]


def test_stream_without_input_files_produces_empty_tables(spark, tmp_path, target):
    (tmp_path / "consumption.parquet").mkdir()
    assert stream_profile_engagement(spark, str(tmp_path), target).isEmpty()
    append_to_tables(tmp_path, consumption=[{"id": 1, "movie_id": 1}])
    assert collect_sorted_tuples(
        stream_profile_engagement(spark, str(tmp_path), target), "total_seconds"
    ) == [(60,)]


def test_streaming_billing_matches_batch_after_catalog_changes(spark, tmp_path, target):
    episode = {
        "season": 1,
        "episode_number": 1,
        "episode_name": "Pilot",
        "duration_seconds": 1800,
    }
    changes = [
        statement(1, "admin", "insert", "episodes", episode, title_id=2),
        statement(2, "admin", "update", "titles", title_id=1, new_title_id=10),
    ]
    titles = [
        {"id": 1, "duration_seconds": 900},
        {"id": 2, "kind": "SERIE", "season_count": 1},
    ]
    seed_tables = {
        "studios": [{"id": 1}],
        "titles": titles,
        "viewer_profiles": [{"id": 1}],
        "change_feed": changes,
    }
    source = write_source(tmp_path / "source", **seed_tables)
    service_path = str(tmp_path / "service")
    ingest_playback(
        spark,
        append_to_tables(
            source, progress=[{"seq": 5, "movie_id": 1, "position_seconds": 100}]
        ),
        service_path,
    )
    assert collect_sorted_tuples(
        stream_studio_billing(spark, service_path, target), "seconds"
    ) == [(100,)]

    add_episodes(spark, source, service_path)
    cascade_title_ids(spark, source, service_path)
    ((new_episode_id,),) = collect_sorted_tuples(
        Database(spark, service_path).table("episodes"), "id"
    )
    late_event = {"seq": 3, "episode_id": new_episode_id, "position_seconds": 500}
    append_to_tables(
        source,
        progress=[late_event, {"seq": 6, "movie_id": 10, "position_seconds": 400}],
    )
    ingest_playback(spark, source, service_path)
    ((batch_hours,),) = collect_sorted_tuples(
        studio_billing(spark, service_path, min_hours=0), "hours"
    )
    assert collect_sorted_tuples(
        stream_studio_billing(spark, service_path, target), "seconds", "hours"
    ) == [(900, batch_hours)]


def test_idle_feed_does_not_block_other_feeds(spark, tmp_path, target):
    empty_tables = dict.fromkeys(
        "titles episodes viewer_profiles play_sessions consumption money_ledger".split(),
        [],
    )
    source = append_to_tables(
        tmp_path / "source", subscribers=[{"id": 1}], **empty_tables
    )
    for seq in (1, 2):
        append_to_tables(
            source,
            payment_requests=[{"seq": seq, "kind": "CREDITO", "amount": Decimal(10)}],
        )
        assert collect_sorted_tuples(stream_event_feeds(spark, source, target)) == [
            (1, Decimal(10 * seq), seq, 0, 0, 0)
        ]
