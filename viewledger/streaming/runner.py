"""Read feeds as streams and commit each micro-batch to a database exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from viewledger.model import FEEDS, TABLES
from viewledger.plans.playback import LATE_ENTRIES
from viewledger.sources.database import Database, Transaction
from viewledger.sources.files import ScratchFolder
from viewledger.sources.journal import Journal
from viewledger.sources.versions import VERSION_FILES


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size for a file stream.

    Without ``every`` (e.g. ``"1 minute"``), the stream processes the available files and stops. With
    ``files_per_batch``, it reads the oldest files first, so an order-sensitive feed must have been written in order.
    """

    every: str | None = None
    files_per_batch: int | None = None


def _file_reader(db: Database) -> DataStreamReader:
    """Return a reader with no file age limit. By default, Spark skips files over a week older than the newest, such as a moved or restored backfill."""
    return db.spark.readStream.option("maxFileAge", f"{2**62}ms")


def read_stream(db: Database, name: str, trigger: TriggerConfig) -> DataFrame:
    """Stream the feed or ledger ``<name>.parquet`` (a single file or a growing directory) with its declared schema."""
    reader = _file_reader(db).schema(
        FEEDS[name] if name in FEEDS else TABLES[name].schema
    )
    if trigger.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger.files_per_batch)
    # The file source only accepts a single file when the path is a glob pattern.
    return reader.parquet(f"{db.version.feeds}/{{{name}.parquet}}")


def run_stream(
    db: Database,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[Transaction, DataFrame], None],
    trigger: TriggerConfig,
) -> None:
    """Call ``process_batch`` in one transaction per micro-batch, until the stream ends or is stopped.

    The batch ID is committed with the changes, so a batch that Spark replays after a restart is skipped.
    """
    last_batch_key = f"streams/{name}"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so if the checkpoint is lost, new batch IDs won't match old ones.
        qualified_batch_id = f"{batch.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}:{batch_id}"
        db.refresh()
        if db.version.marks.get(last_batch_key) != qualified_batch_id:
            with ScratchFolder.short_lived(), db.transaction() as changes:
                process_batch(changes, batch)
                changes.mark(last_batch_key, qualified_batch_id)
        else:
            # Spark's stateful operators commit their state only when their output is consumed.
            batch.write.format("noop").mode("append").save()

    trigger_options = (
        {"processingTime": trigger.every} if trigger.every else {"availableNow": True}
    )
    writer = stream_df.writeStream.option(
        "checkpointLocation", db.folder / f"_streams/{name}"
    )
    writer.foreachBatch(commit_batch).trigger(
        **trigger_options
    ).start().awaitTermination()
    if last_batch_key not in db.version.marks:
        # No files have arrived yet, so commit an empty batch to create the tables for readers.
        commit_batch(db.spark.createDataFrame([], stream_df.schema), -1)


def run_ledger_stream(
    db: Database,
    source: str,
    name: str,
    process_batch: Callable[[Transaction, DataFrame, Database], None],
    trigger: TriggerConfig,
) -> None:
    """Call ``run_stream`` on the consumption ledger at ``source``, either a plain directory or a versioned database.

    ``process_batch`` also receives a database for lookups, at the same version the entries were read from.
    """
    source_db = Database(db.spark, source)
    if not source_db.number:
        run_stream(
            db,
            name,
            read_stream(db, "consumption", trigger),
            lambda *args: process_batch(*args, db),
            trigger,
        )
        return
    last_id_key = f"streams/{name}/last_id"
    version_key = f"streams/{name}/version"

    # The source may contain uncommitted files, so stream its version files and read rows incrementally by increasing ID.
    def process_new_entries(changes: Transaction, _: DataFrame) -> None:
        source_db.refresh()
        new_entries = pending_entries = ledger = source_db.table("consumption")
        if last_id_key in db.version.marks:
            is_after_last_id = F.col("id") > db.version.marks[last_id_key]
            new_entries = pending_entries = ledger.filter(is_after_last_id)
            if source_db.stored(LATE_ENTRIES):
                late_entries = source_db.table(LATE_ENTRIES).filter(
                    F.col("version") > db.version.marks.get(version_key, 0)
                )
                pending_entries = new_entries.unionByName(
                    ledger.filter(~is_after_last_id).join(late_entries, "id", "semi")
                )
        process_batch(changes, pending_entries, source_db)
        changes.mark(version_key, source_db.number)
        if (last_id := new_entries.agg(F.max("id")).first()[0]) is not None:
            changes.mark(last_id_key, last_id)

    run_stream(
        db,
        name,
        _file_reader(db).text(source_db.folder / VERSION_FILES),
        process_new_entries,
        TriggerConfig(trigger.every),
    )


def quarantine_stale_rows(
    changes: Transaction, journal: Journal, batch: DataFrame
) -> None:
    """Quarantine rows already processed by an earlier batch as ``stale``, without adding them to the journal itself."""
    if journal:
        stale_rows = (
            journal.repeated(batch).distinct().withColumn("verdict", F.lit("stale"))
        )
        changes.append(f"{journal.quarantine_table}_repeats", stale_rows)
