"""Jobs whose verdicts depend on each other give the outcome of running the statements one at a time."""

from __future__ import annotations

import pytest

from tests.support.awkward import generate_edge_case_tables
from tests.support.row_by_row import Service, deduplicate_and_sort
from tests.support.sessions import in_background, get_selected_params
from tests.support.tables import (
    read_source,
    records,
    statement,
    collect_sorted_tuples,
    write_source,
)
from viewledger.operators.history import History
from viewledger.plans.accounts import register_subscribers, update_subscribers
from viewledger.plans.integrity import (
    KEYED_PARENTS,
    cascade_parent_ids,
    current_table,
    id_columns,
)
from viewledger.plans.replay import replay_change_feed
from viewledger.sources.database import Database

CASES = ["supplied", "awkward", "awkward_in_slices"]


def _run_app_statements(source: str, op: str) -> tuple[Service, dict[int, str]]:
    tables = read_source(source)
    service = Service(tables)
    kind = ("app", op, "subscribers")
    sent = [
        row
        for row in deduplicate_and_sort(tables["change_feed"])
        if (row["actor_role"], row["op"], row["table_name"]) == kind
    ]
    return service, {row["seq"]: service.run(row, new_row_id=object()) for row in sent}


@pytest.fixture(scope="module")
def runs(request, spark, sliced, stops, medium, awkward, tmp_path_factory):
    other = write_source(
        tmp_path_factory.mktemp("other"), **generate_edge_case_tables(seed=2)
    )
    inputs = {
        "supplied": (spark, medium),
        "awkward": (spark, other),
        "awkward_in_slices": (sliced, awkward),
    }
    targets = tmp_path_factory.mktemp("changes")

    def run(change_job, case: str) -> tuple[str, Database, list[dict]]:
        (session, source), target = inputs[case], str(
            targets / change_job.__name__ / case
        )
        if (change_job, case) == (replay_change_feed, "awkward"):
            # This one stops in its second stretch, so that the run below resumes it.
            stops.before(target, 2)
            with pytest.raises(InterruptedError):
                replay_change_feed(session, source, target, stretches=2)
        outcome = records(change_job(session, source, target))
        return source, Database(session, target), outcome

    with in_background(
        run, reversed(get_selected_params(request, "change_job", "case"))
    ) as results:
        yield lambda *case: results[case].result()


@pytest.mark.parametrize("case", CASES)
@pytest.mark.parametrize("change_job", [register_subscribers])
def test_sign_ups(runs, change_job, case):
    source, _, outcome = runs(change_job, case)
    _, verdicts = _run_app_statements(source, "insert")
    assert sorted((row["seq"], row["verdict"]) for row in outcome) == list(
        verdicts.items()
    )
    assert {"accepted", "duplicate_email", "duplicate_tax_id"} <= set(verdicts.values())


@pytest.mark.parametrize("case", CASES)
@pytest.mark.parametrize("change_job", [update_subscribers])
def test_account_updates(runs, change_job, case):
    source, db, outcome = runs(change_job, case)
    service, verdicts = _run_app_statements(source, "update")
    expected = service.tables["subscribers"]
    assert {row["id"]: row for row in records(db.table("subscribers"))} == expected
    assert len(outcome) == len(expected) and all(
        row.items() <= expected[row["id"]].items() for row in outcome
    )
    assert {"accepted", "duplicate_email"} <= set(verdicts.values())


def _assert_replayed(source: str, db: Database, outcome: list[dict]) -> None:
    tables = read_source(source)
    service = Service(tables)
    new_ids = {row["seq"]: row["new_row_id"] for row in outcome}
    verdicts = {
        row["seq"]: service.run(row, new_ids[row["seq"]])
        for row in deduplicate_and_sort(tables["change_feed"])
    }
    assert sorted((row["seq"], row["verdict"]) for row in outcome) == list(
        verdicts.items()
    )
    for name, rows in service.tables.items():
        written = sorted(records(current_table(db, name)), key=lambda row: row["id"])
        assert written == [rows[key] for key in sorted(rows)], name


@pytest.mark.parametrize("case", CASES)
@pytest.mark.parametrize("change_job", [replay_change_feed])
def test_replay_gives_the_verdicts_and_tables_of_one_statement_at_a_time(
    runs, change_job, case
):
    _assert_replayed(*runs(change_job, case))


@pytest.mark.parametrize(("change_job", "case"), [(replay_change_feed, "awkward")])
def test_a_finished_replay_has_nothing_left_to_do(spark, runs, change_job, case):
    source, db, outcome = runs(change_job, case)
    assert replay_change_feed(spark, source, db.location).count() == len(outcome)
    assert Database(spark, db.location).number == 2


@pytest.mark.parametrize("case", CASES)
@pytest.mark.parametrize("change_job", [cascade_parent_ids])
def test_parent_ids_move_request_by_request(runs, change_job, case):
    source, db, outcome = runs(change_job, case)
    tables = read_source(source)
    refused = []
    expected = set()
    tables["access_logs"] = [
        row | {"id": row["seq"]} for row in deduplicate_and_sort(tables["access_logs"])
    ]
    for parent in KEYED_PARENTS:
        holders = {row["id"]: row["id"] for row in tables[parent]}
        for sent in deduplicate_and_sort(tables["key_changes"]):
            old = sent[f"{parent[:-1]}_id"]
            new = sent[f"new_{parent[:-1]}_id"]
            if (sent["actor_role"], sent["table_name"]) == ("admin", parent):
                if old not in holders or new is None or (new != old and new in holders):
                    refused.append((sent["seq"],))
                else:
                    holders[new] = holders.pop(old)
        final = {first: last for last, first in holders.items() if first != last}
        for name, column in id_columns(parent).items():
            moved = [row for row in tables[name] if row[column] in final]
            expected |= {
                (name, row["id"], row[column], final[row[column]]) for row in moved
            }
            after = [
                row | {column: final.get(row[column], row[column])}
                for row in tables[name]
            ]
            assert {row["id"]: row for row in records(current_table(db, name))} == {
                row["id"]: row for row in after
            }
    assert sorted(tuple(row.values()) for row in outcome) == sorted(expected) != []
    assert collect_sorted_tuples(db.table("quarantine/key_changes"), "seq") == sorted(
        refused
    )


def test_a_swap_is_not_undone_by_running_again(spark, tmp_path, target):
    moves = [(1, 9), (2, 1), (9, 2)]
    swap = [
        {"seq": n, "table_name": "studios", "studio_id": a, "new_studio_id": b}
        for n, (a, b) in enumerate(moves)
    ]
    source = write_source(
        tmp_path,
        studios=[{"id": 1, "name": "A"}, {"id": 2, "name": "B"}],
        key_changes=swap,
    )
    for _ in range(2):
        assert collect_sorted_tuples(cascade_parent_ids(spark, source, target)) == [
            ("studios", 1, 1, 2),
            ("studios", 2, 2, 1),
        ]
    assert collect_sorted_tuples(
        Database(spark, target).table("studios"), "id", "name"
    ) == [(1, "B"), (2, "A")]


def test_the_replay_weighs_a_long_chain_of_new_ids_in_three_passes(
    spark, tmp_path, target, monkeypatch
):
    consulted, consult = [], History.consult
    monkeypatch.setattr(
        History,
        "consult",
        lambda self, rows: consulted.append(self) or consult(self, rows),
    )
    chain = [
        statement(
            n, "admin", "update", "viewer_profiles", profile_id=n, new_profile_id=n + 1
        )
        for n in range(200)
    ]
    source = write_source(
        tmp_path,
        subscribers=[{"id": 1}],
        viewer_profiles=[{"id": 0}],
        change_feed=chain,
    )
    assert (
        collect_sorted_tuples(replay_change_feed(spark, source, target), "verdict")
        == [("accepted",)] * 200
    )
    assert collect_sorted_tuples(
        Database(spark, target).table("viewer_profiles"), "id"
    ) == [(200,)]
    assert consulted.count(consulted[-1]) == 3


def test_updates_of_plain_values_find_their_rows_in_one_pass(
    spark, tmp_path, target, monkeypatch
):
    seen, consult = [], History.consult
    monkeypatch.setattr(
        History,
        "consult",
        lambda self, rows: seen.extend(collect_sorted_tuples(rows, "seq"))
        or consult(self, rows),
    )
    renamed = {1: 1, 2: 2, 4: 1, 5: 2, 7: 2}
    feed = [
        statement(
            n,
            "admin",
            "update",
            "viewer_profiles",
            profile_id=renamed[n],
            max_rating=12,
        )
        for n in renamed
    ]
    feed.append(
        statement(
            3, "admin", "update", "viewer_profiles", profile_id=1, new_profile_id=2
        )
    )
    feed.append(statement(6, "admin", "delete", "viewer_profiles", profile_id=2))
    source = write_source(
        tmp_path, subscribers=[{"id": 1}], viewer_profiles=[{"id": 1}], change_feed=feed
    )
    verdicts = collect_sorted_tuples(
        replay_change_feed(spark, source, target), "seq", "verdict"
    )
    assert verdicts == [
        (n, "missing" if n in (2, 4, 7) else "accepted") for n in range(1, 8)
    ]
    assert [seen.count((n,)) for n in renamed] == [1] * 5
