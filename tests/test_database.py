"""Test that transactions commit atomically and never overwrite existing data."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support.tables import collect_sorted_tuples, write_source
from viewledger.operators.lineage import materialize
from viewledger.plans.layouts import compact_tables
from viewledger.session import CHECKPOINT_DIR_KEY, shared_folder
from viewledger.sources import database
from viewledger.sources.database import Database, RejectedRowsError
from viewledger.sources.files import ScratchFolder


@pytest.fixture
def db(spark, tmp_path, target) -> Database:
    source = write_source(
        tmp_path / "source",
        studios=[{"id": 1}, {"id": 2}],
        consumption=[{"id": 1, "movie_id": 1}],
    )
    return Database.for_job(spark, source, target)


def test_failed_write_aborts_entire_transaction(spark, db):
    with db.transaction() as txn:
        txn.replace("studios", db.table("studios").filter("id = 1"))
    with pytest.raises(PySparkException, match="broken"), db.transaction() as txn:
        txn.append("consumption", db.table("consumption"))
        txn.replace(
            "studios", db.table("studios").withColumn("name", F.raise_error("broken"))
        )
    reader = Database(spark, db.location)
    assert (
        reader.number,
        reader.table("studios").count(),
        reader.table("consumption").count(),
    ) == (1, 1, 1)


def test_append_preserves_existing_files(spark, db):
    existing_files = set(db.table("consumption").inputFiles())
    with db.transaction() as txn:
        txn.append("consumption", db.table("consumption").withColumn("id", F.lit(2)))
    ledger_df = Database(spark, db.location).table("consumption")
    assert existing_files < set(ledger_df.inputFiles())
    assert collect_sorted_tuples(ledger_df, "id") == [(1,), (2,)]


def test_ledgers_are_append_only(db):
    with db.transaction() as txn:
        with pytest.raises(PermissionError):
            txn.replace("consumption", db.table("consumption"))
        with pytest.raises(PermissionError):
            txn.upsert("money_ledger", db.table("money_ledger"), ["id"])
    assert db.number == 0


def test_second_concurrent_writer_fails_to_commit(spark, db):
    concurrent_db = Database.standalone(spark, db.location)
    with db.transaction() as txn:
        txn.mark("winner", "first")
    with pytest.raises(FileExistsError), concurrent_db.transaction() as txn:
        txn.mark("winner", "second")
    assert Database(spark, db.location).version.marks == {"winner": "first"}


def test_database_opens_latest_version(spark, db):
    for version in range(1, 14):
        with db.transaction() as txn:
            txn.mark("count", version)
        assert Database(spark, db.location).version.marks == {"count": version}


def test_upsert_results_are_unchanged_by_compaction(spark, db, monkeypatch):
    monkeypatch.setattr(database, "MAX_PATCHES", 2)
    expected, patch_counts = {}, []
    for step in range(5):
        updates_df = spark.range(2).select(
            F.when(F.col("id") > 0, step % 3).alias("key"), F.lit(step).alias("step")
        )
        with db.transaction() as txn:
            txn.upsert("totals", updates_df, ["key"])
        expected |= {None: step, step % 3: step}
        assert dict(collect_sorted_tuples(db.table("totals"))) == expected and db.table(
            "totals"
        ).count() == len(expected)
        patch_counts.append(len(db.stored("totals").patches))
    assert patch_counts == [0, 1, 2, 2, 2]

    assert collect_sorted_tuples(compact_tables(spark, db.location)) == [("totals",)]
    compacted_db = Database(spark, db.location)
    assert not compacted_db.stored("totals").patches and collect_sorted_tuples(
        compacted_db.table("totals")
    ) == collect_sorted_tuples(db.table("totals"))


def test_strict_transaction_aborts_on_rejected_row(spark, db):
    with pytest.raises(RejectedRowsError), db.transaction(strict=True) as txn:
        txn.append_split(spark.range(3), F.col("id") > 0, "good", "bad")
    assert Database(spark, db.location).number == 0
    with db.transaction(strict=True) as txn:
        txn.append_split(spark.range(1, 3), F.col("id") > 0, "good", "bad")
    assert (db.table("good").count(), db.table("bad").count()) == (2, 0)


def test_small_appends_are_compacted_and_ids_stay_monotonic(db, monkeypatch):
    monkeypatch.setattr(database, "MAX_APPENDS", 2)
    entry_df = db.table("consumption")
    base_folder = db.stored("consumption").folders[0]
    for _ in range(5):
        with db.transaction() as txn:
            txn.append(
                "consumption",
                entry_df.withColumn("id", F.lit(txn.highest_id("consumption") + 1)),
            )
    assert collect_sorted_tuples(db.table("consumption"), "id") == [
        (row_id,) for row_id in range(1, 7)
    ]
    folders = db.stored("consumption").folders
    assert (folders[0], len(folders)) == (base_folder, 4)


def test_materialize_writes_to_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_DIR_KEY, str(tmp_path))
    files = materialize(session.range(3)).inputFiles()
    assert files and all(
        tmp_path in Path(file.removeprefix("file:")).parents for file in files
    )


def test_scratch_context_cleans_up_only_its_own_folders(spark):
    outer_folder = ScratchFolder(spark)
    with ScratchFolder.short_lived():
        inner_folder = ScratchFolder(spark)
        assert inner_folder.has("")
    assert outer_folder.has("") and not inner_folder.has("")


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
