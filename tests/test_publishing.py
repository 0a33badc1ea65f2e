"""Test role-based access control for published datasets and queries, and account data exports."""

from __future__ import annotations

import gzip
import json
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support.tables import append_to_tables, collect_sorted_tuples, write_source
from viewledger.plans.engagement import deidentify_profiles, profile_engagement
from viewledger.plans.exports import account_records, export_account_data
from viewledger.plans.governance import publish_for_role
from viewledger.plans.role_queries import run_as_role
from viewledger.sources.database import Database


@pytest.fixture
def source(spark, tmp_path) -> str:
    return write_source(
        tmp_path / "source", subscribers=[{"id": 1}], viewer_profiles=[{"id": 1}]
    )


@pytest.mark.parametrize(
    ("role", "datasets"),
    [
        ("intern", None),
        ("APP", None),
        ("app", ["access_logs"]),
        ("auditor", ["money_ledger"]),
        ("analyst", ["subscribers"]),
    ],
)
def test_publish_rejects_unknown_roles_and_unauthorized_datasets(
    spark, source, target, role, datasets
):
    with pytest.raises(PermissionError):
        publish_for_role(Database(spark, source), target, role, datasets)
    assert not Path(target).exists()


def test_republish_overwrites_snapshot_and_exposes_no_other_tables(
    spark, source, target
):
    publish_for_role(Database(spark, source), target, "analyst")
    append_to_tables(source, viewer_profiles=[{"id": 2}])
    publish_for_role(Database(spark, source), target, "analyst", as_of=date(2030, 1, 1))
    analyst_db = Database(spark, f"{target}/analyst")
    assert collect_sorted_tuples(
        analyst_db.table("engagement"), "profile_id", "age"
    ) == [(1, 40), (2, 40)]
    with pytest.raises(FileNotFoundError):
        analyst_db.table("subscribers")


def test_profile_engagement_registers_temp_view(spark, source):
    session = spark.newSession()
    profile_engagement(session, source)
    assert collect_sorted_tuples(
        session.sql("SELECT region, count(*) FROM engagement GROUP BY region")
    ) == [("SP", 1)]


def test_deidentify_profiles_excludes_new_source_columns(spark, source, tmp_path):
    for table_name in ("subscribers", "viewer_profiles"):
        with_phone_df = (
            Database(spark, source)
            .table(table_name)
            .withColumn("phone", F.lit("made up"))
        )
        with_phone_df.write.parquet(str(tmp_path / "wide" / f"{table_name}.parquet"))
    assert deidentify_profiles(spark, str(tmp_path / "wide")).columns == [
        "profile_id",
        "age",
        "region",
        "is_child",
    ]


def test_republish_removes_stale_files_from_role_directory(
    spark, source, tmp_path, target
):
    previous_source = write_source(
        tmp_path / "earlier", subscribers=[{"id": 1}, {"id": 2}], studios=[{"id": 3}]
    )
    publish_for_role(
        Database(spark, previous_source), target, "app", ["subscribers", "studios"]
    )
    publish_for_role(Database(spark, source), target, "app", ["subscribers"])
    files = Path(target, "app").rglob("*.parquet")
    assert [
        row_id for file in files for row_id in pq.read_table(file)["id"].to_pylist()
    ] == [1]


@pytest.fixture(scope="module")
def analysts(spark, tmp_path_factory):
    """Return the analyst directory and a source directory that analysts must not access, even via a global temp view."""
    root = tmp_path_factory.mktemp("roles")
    source = write_source(
        root / "source", subscribers=[{"id": 1}], viewer_profiles=[{"id": 1}, {"id": 2}]
    )
    Database(spark, source).table("subscribers").createOrReplaceGlobalTempView(
        "engagement"
    )
    return (
        publish_for_role(Database(spark, source), str(root), "analyst").location,
        source,
    )


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (
            "SELECT region, avg(age), avg(total_seconds) / 3600 FROM engagement GROUP BY region;",
            [("SP", 36, 0)],
        ),
        (
            "WITH e AS (SELECT * FROM engagement) SELECT (SELECT count(*) FROM e) -- all",
            [(2,)],
        ),
        (
            "SELECT x FROM VALUES (2), (3) AS wanted(x) WHERE x IN (SELECT profile_id FROM ENGAGEMENT)",
            [(2,)],
        ),
    ],
)
def test_run_as_role_allows_queries_on_published_datasets(
    spark, analysts, query, expected
):
    assert (
        collect_sorted_tuples(run_as_role(spark, analysts[0], "analyst", query))
        == expected
    )


@pytest.mark.parametrize(
    ("role", "query"),
    [
        ("intern", "SELECT 1"),
        ("auditor", "SELECT * FROM engagement"),
        ("analyst", "SELECT * FROM subscribers"),
        (
            "analyst",
            "SELECT * FROM engagement WHERE EXISTS (SELECT 1 FROM IDENTIFIER('sub' || 'scribers'))",
        ),
        ("analyst", "SELECT * FROM parquet.`{source}/subscribers.parquet`"),
        ("analyst", "SELECT (SELECT max(email) FROM global_temp.engagement)"),
        (
            "analyst",
            "WITH e AS (SELECT * FROM global_temp.engagement) SELECT email FROM e",
        ),
        ("analyst", "SELECT REFLECT('java.lang.System', 'getProperty', 'user.dir')"),
        ("analyst", "SELECT TRANSFORM(region) USING 'cat' AS (line) FROM engagement"),
        ("analyst", "DROP VIEW engagement"),
        ("analyst", "SET spark.sql.runSQLOnFiles = true"),
        (
            "analyst",
            "WITH e AS (SELECT 1) INSERT INTO engagement SELECT * FROM engagement",
        ),
        ("analyst", "SELECT 1); CREATE TABLE copied AS (SELECT * FROM engagement"),
    ],
)
def test_run_as_role_rejects_unauthorized_queries(spark, analysts, role, query):
    with pytest.raises(PermissionError):
        run_as_role(spark, analysts[0], role, query.format(source=analysts[1]))


def test_account_lookup_reads_one_partition_and_reexport_overwrites(
    spark, source, target
):
    entry = {
        "id": 7,
        "movie_id": 1,
        "recorded_at": datetime(2026, 6, 1, 1, 2, 3, 456789),
    }
    append_to_tables(
        source,
        subscribers=[{"id": subscriber_id} for subscriber_id in range(2, 40)],
        titles=[{"id": 1}],
        consumption=[entry],
    )
    export_account_data(spark, source, target)
    account_df = account_records(spark, target, 1)
    assert (
        len({Path(file).parent for file in account_df.inputFiles()})
        == 1
        < len(list(Path(target).rglob("folder=*")))
    )
    expected_titles = {
        "consumption": "Title",
        "subscribers": None,
        "viewer_profiles": None,
    }
    assert (
        dict(collect_sorted_tuples(account_df, "section", "title_name"))
        == expected_titles
    )
    expected_record = entry | {
        "profile_id": 1,
        "episode_id": None,
        "seconds": 60,
        "recorded_at": "2026-06-01T01:02:03.456789",
    }
    assert (
        json.loads(collect_sorted_tuples(account_df, "section", "record")[0][1])
        == expected_record
    )

    assert collect_sorted_tuples(
        export_account_data(spark, source, target, subscriber_id=2),
        "subscriber_id",
        "records",
    ) == [(2, 1)]
    assert (
        sum(
            len(file.read_text().splitlines())
            for file in Path(target, "accounts").rglob("part-*")
        )
        == 1
    )
    assert all(
        account_records(spark, target, removed_id).isEmpty() for removed_id in (1, 3, 4)
    )


def test_full_account_export_is_complete_and_compressed(spark, source, target):
    append_to_tables(
        source,
        titles=[{"id": 1}],
        consumption=[{"id": entry_id, "movie_id": 1} for entry_id in range(500)],
    )
    assert ("consumption", 500) in collect_sorted_tuples(
        export_account_data(spark, source, target), "section", "records"
    )
    compressed_parts = [
        file.read_bytes() for file in Path(target, "accounts").rglob("part-*")
    ]
    decompressed = b"".join(map(gzip.decompress, compressed_parts))
    rows = [json.loads(line) for line in decompressed.splitlines()]
    assert sorted(
        row["record"]["id"] for row in rows if row["section"] == "consumption"
    ) == list(range(500))
    assert sorted(row["section"] for row in rows if "title_name" not in row) == [
        "subscribers",
        "viewer_profiles",
    ]
    assert 5 * sum(map(len, compressed_parts)) < len(decompressed)
