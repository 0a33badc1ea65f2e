"""Test the tables that writer jobs produce and verify that the jobs are idempotent."""

from __future__ import annotations

import inspect
from collections import Counter
from dataclasses import dataclass

import pytest

from tests.support.row_by_row import Service, deduplicate_and_sort
from tests.support.sessions import in_background, get_selected_params
from tests.support.tables import read_source, records
from viewledger.defaults import RUN_TIME
from viewledger.jobs import JOBS
from viewledger.model import SUBTYPES, TABLES
from viewledger.plans.integrity import id_columns
from viewledger.sources.database import Database

# These jobs have dedicated tests that interrupt them mid-run or check the snapshot or seal each run adds.
_TESTED_ELSEWHERE = (
    "stream_",
    "nightly_run",
    "replay_",
    "publish_",
    "query_as_role",
    "export_",
    "seal_",
    "verify_",
)
WRITER_JOBS = [
    name
    for name, job in JOBS.items()
    if "target" in inspect.signature(job).parameters
    and not name.startswith(_TESTED_ELSEWHERE)
]


@dataclass
class JobRun:
    """A job's initial tables, change feed, returned rows, and output tables after the first and second runs."""

    before: dict[str, dict[int, dict]]
    feed: dict[int, dict]
    result: list[dict]
    written: dict[str, list[dict]]
    written_again: dict[str, list[dict]]

    def after(self, table: str) -> dict[int, dict]:
        rows_by_id = {row["id"]: row for row in self.written[table]}
        assert len(rows_by_id) == len(self.written[table]), "ids must stay unique"
        return rows_by_id

    def added(self, table: str) -> list[dict]:
        """Assert that existing rows are unchanged and return the inserted rows in id order."""
        rows_by_id = self.after(table)
        assert {key: rows_by_id[key] for key in self.before[table]} == self.before[
            table
        ]
        return [
            rows_by_id[key]
            for key in sorted(rows_by_id.keys() - self.before[table].keys())
        ]

    def with_verdict(self, verdict: str) -> list[dict]:
        rows = deduplicate_and_sort(
            [row for row in self.result if row["verdict"] == verdict]
        )
        assert rows
        return rows


@pytest.fixture(scope="module")
def runs(request, spark, awkward, tmp_path_factory):
    target_root = tmp_path_factory.mktemp("jobs")

    def read_tables(location: str) -> dict[str, list[dict]]:
        db = Database(spark, location)
        return {
            table: sorted(records(db.table(table)), key=repr)
            for table in db.version.tables
        }

    def run_job_twice(name: str) -> JobRun:
        target = str(target_root / name)
        source_tables = read_source(awkward)
        result_rows = records(JOBS[name](spark, awkward, target))
        written_tables = read_tables(target)
        JOBS[name](spark, awkward, target)
        feed = {row["seq"]: row for row in source_tables["change_feed"]}
        return JobRun(
            Service(source_tables).tables,
            feed,
            result_rows,
            written_tables,
            read_tables(target),
        )

    with in_background(run_job_twice, get_selected_params(request, "name")) as futures:
        yield lambda name: futures[name,].result()


def _select_columns(rows, *columns: str) -> list[tuple]:
    return [tuple(row[column] for column in columns) for row in rows]


@pytest.mark.parametrize("name", WRITER_JOBS)
def test_job_is_idempotent(runs, name):
    assert runs(name).written and runs(name).written_again == runs(name).written


@pytest.mark.parametrize(
    ("name", "table", "columns"),
    [
        ("register_studios", "studios", ["name"]),
        ("add_titles", "titles", ["studio_id", "kind", "rating", "active"]),
        ("add_episodes", "episodes", ["series_id", "season", "episode_number"]),
        ("create_profiles", "viewer_profiles", ["subscriber_id"]),
        ("register_subscribers", "subscribers", []),
    ],
)
def test_inserts_accepted_rows_in_order_and_quarantines_rejected_rows(
    runs, name, table, columns
):
    run = runs(name)
    inserted_rows = run.added(table)
    assert _select_columns(inserted_rows, *columns) == _select_columns(
        run.with_verdict("accepted"), *columns
    )
    required_columns = [
        field.name for field in TABLES[table].fields.values() if field.required
    ]
    assert all(
        None not in row for row in _select_columns(inserted_rows, *required_columns)
    )
    assert all(
        row.get("created_at", RUN_TIME) == RUN_TIME and row.get("contract_active", True)
        for row in inserted_rows
    )
    rejected_rows = [row for row in run.result if row["verdict"] != "accepted"]
    quarantined_rows = run.written[f"quarantine/{name}"]
    assert sorted(_select_columns(quarantined_rows, "seq", "verdict")) == sorted(
        _select_columns(rejected_rows, "seq", "verdict")
    )


@pytest.mark.parametrize("name", ["ingest_playback"])
def test_each_billed_event_creates_ledger_row(runs, name):
    billed_rows = [
        row for row in deduplicate_and_sort(runs(name).result) if row["billed_seconds"]
    ]
    existing_rows = runs(name).before["consumption"]
    inserted_rows = runs(name).added("consumption")
    non_colliding_rows, colliding_rows = (
        [row for row in billed_rows if (row["seq"] in existing_rows) == collides]
        for collides in (False, True)
    )
    assert _select_columns(
        inserted_rows[: len(non_colliding_rows)], "id", "seconds"
    ) == _select_columns(non_colliding_rows, "seq", "billed_seconds")
    assert (
        _select_columns(inserted_rows[len(non_colliding_rows) :], "seconds")
        == _select_columns(colliding_rows, "billed_seconds")
        != []
    )


@pytest.mark.parametrize("name", ["apply_transactions", "reverse_double_charges"])
def test_balance_changes_reconcile_with_new_ledger_rows(runs, name):
    run, balance_deltas = runs(name), Counter()
    for entry in run.added("money_ledger"):
        balance_deltas[entry["subscriber_id"]] += {"CREDITO": 1, "DEBITO": -1}[
            entry["kind"]
        ] * entry["amount"]
    assert balance_deltas
    expected = {
        key: row | {"balance": row["balance"] + balance_deltas[key]}
        for key, row in run.before["subscribers"].items()
    }
    assert run.after("subscribers") == expected


@pytest.mark.parametrize("name", ["cancel_subscriptions"])
def test_cancellation_updates_only_status(runs, name):
    run = runs(name)
    existing_rows = run.before["subscribers"]
    cancelled_rows = {
        key: existing_rows[key] | {"status": "CANCELADA"}
        for (key,) in _select_columns(run.result, "subscriber_id")
    }
    assert run.after("subscribers") == existing_rows | cancelled_rows


@pytest.mark.parametrize("name", ["add_title_subtypes"])
def test_subtype_values_are_merged_into_titles(runs, name):
    run = runs(name)
    expected = dict(run.before["titles"])
    for seq, table, title_id in _select_columns(
        run.with_verdict("accepted"), "seq", "table_name", "title_id"
    ):
        column = SUBTYPES[table].column
        change = run.feed[seq]
        expected[title_id] = expected[title_id] | {
            column: change["new_values"][column] if column in change["changed"] else 1
        }
    assert run.after("titles") == expected


@pytest.mark.parametrize("name", ["restrict_delete"])
def test_restrict_delete_removes_only_rows_reported_as_deleted(runs, name):
    run = runs(name)
    expected = {table: dict(rows) for table, rows in run.before.items()}
    for table, key in set(
        _select_columns(run.with_verdict("deleted"), "table_name", "target_id")
    ):
        if table in SUBTYPES:
            expected["titles"][key] = expected["titles"][key] | {
                SUBTYPES[table].column: None
            }
        else:
            del expected[table][key]
    assert (
        run.before
        | {table: run.after(table) for table in expected if table in run.written}
        == expected
    )


@pytest.mark.parametrize(
    ("name", "parent"),
    [("cascade_title_ids", "titles"), ("cascade_profile_ids", "viewer_profiles")],
)
def test_cascade_updates_only_mapped_ids(runs, name, parent):
    run = runs(name)
    id_mapping = dict(_select_columns(run.result, "old_id", "new_id"))
    assert run.written.keys() & TABLES.keys() == id_columns(parent).keys()
    for table, column in id_columns(parent).items():
        remapped_rows = [
            row | {column: id_mapping.get(row[column], row[column])}
            for row in run.before[table].values()
        ]
        assert run.after(table) == {row["id"]: row for row in remapped_rows}


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("open_sessions_lookup", "play_sessions"),
        ("ledger_by_month", "consumption"),
        ("subscribers_by_state", "subscribers"),
        ("logs_by_profile", "access_logs"),
    ],
)
def test_layout_job_preserves_all_rows(runs, name, table):
    assert runs(name).after(table) == runs(name).before[table]
