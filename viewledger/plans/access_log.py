"""Ingestion of play events into the append-only access log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.defaults import RUN_TIME
from viewledger.functions.text import normalize_enum
from viewledger.functions.times import timestamp_literal
from viewledger.functions.totals import row_count
from viewledger.model import ACCESS_LOG, ITEM_COLUMNS, SESSION_KEY
from viewledger.operators.ids import assign_ids
from viewledger.operators.lineage import materialize
from viewledger.operators.rules import (
    ACCEPTED,
    check_foreign_keys,
    flag_parent_exists,
    is_accepted,
    apply_rules,
    row_rules,
)
from viewledger.operators.slicing import sample_for_skew
from viewledger.sources.database import Database, Transaction
from viewledger.sources.journal import Journal
from viewledger.sources.versions import TableLocation

CHECKED_COLUMNS = (*SESSION_KEY, "ip_address", "device")
BATCH_VERDICTS = ("batch_closed", "batch_aborted")


def log_journal(db: Database) -> Journal:
    """Return the access log's journal. The log stores ``seq``, so it doubles as the table of applied events."""
    return Journal(db, "access_logs", applied="access_logs")


def _validate_plays(plays: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    return check_foreign_keys(
        apply_rules(plays, row_rules(ACCESS_LOG, CHECKED_COLUMNS)), parents
    )


def get_valid_plays(db: Database, plays: DataFrame) -> DataFrame:
    """Return ``seq``, profile, device and time of valid play events, without checking that the profile exists.

    Reports join to the profiles anyway, and can do so after aggregating. Duplicates are not removed.
    """
    item_tables = {
        column: db.table(ACCESS_LOG.parents[column]) for column in ITEM_COLUMNS
    }
    accepted = _validate_plays(plays, item_tables).filter(is_accepted())
    return accepted.select(
        "seq", "profile_id", normalize_enum("device").alias("device"), "occurred_at"
    )


def append_plays(
    changes: Transaction, plays: DataFrame, now: datetime, whole_batches: bool = False
) -> None:
    """Validate new play events, append the accepted ones with ids and timestamps, and quarantine the rest unchanged.

    A layout or cascade job that ran before the first ingestion leaves the raw feed stored as the log, with no
    quarantine table. Those rows are validated here as stored, and the log is rebuilt from the accepted ones.
    """
    db = changes.db
    journal = log_journal(db)
    pending = journal.pending(plays)
    parents = db.parents(ACCESS_LOG)
    is_log_validated = db.stored(journal.quarantine_table) is not None
    last_id = changes.highest_id(ACCESS_LOG.name) if is_log_validated else 0
    if journal and not is_log_validated:
        plays = pending = pending.unionByName(journal.applied().drop("id"))
        changes.adopt(ACCESS_LOG.name, TableLocation(ACCESS_LOG.schema))
    validated = _validate_plays(pending.distinct(), parents)
    if whole_batches:
        if is_log_validated:
            closed_batch_rows = journal.entries().join(
                pending.select("batch_id").distinct(), "batch_id", "left_semi"
            )
            validated = _reject_batches(validated, closed_batch_rows, "batch_closed")
        validated = _reject_batches(
            validated,
            _validate_plays(pending, parents).filter(~is_accepted()),
            "batch_aborted",
        )
    for name, normalized in {
        "device": normalize_enum("device"),
        "occurred_at": F.coalesce("occurred_at", timestamp_literal(now)),
    }.items():
        validated = validated.withColumn(
            name, F.when(is_accepted(), normalized).otherwise(F.col(name))
        )
    journal.record(
        changes, assign_ids(validated, last_id, is_accepted(), sample_for_skew(plays))
    )


def _reject_batches(
    validated: DataFrame, blocking_rows: DataFrame, verdict: str
) -> DataFrame:
    """Reject accepted rows whose ``batch_id`` appears in ``blocking_rows``."""
    batch_ids = materialize(
        blocking_rows.select(F.col("batch_id").alias("id")).distinct()
    )
    return apply_rules(
        flag_parent_exists(validated, "batch_id", batch_ids, "_falls"),
        {verdict: F.col("_falls")},
    ).drop("_falls")


def ingest_access_logs(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    now: datetime = RUN_TIME,
    strict: bool = False,
) -> DataFrame:
    """Validate play events individually and append the valid ones with ids and timestamps. Returns each verdict."""
    db = Database.for_job(spark, source, target)
    with db.transaction(strict) as changes:
        append_plays(changes, db.feed("access_logs"), now)
    journal = log_journal(db)
    logged = journal.applied().select(
        "seq",
        F.lit(ACCEPTED).alias("verdict"),
        F.col("id").alias("log_id"),
        "device",
        "occurred_at",
    )
    return logged.unionByName(
        journal.quarantined().select("seq", "verdict"), allowMissingColumns=True
    )


def append_log_batches_strict(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Append each batch of play events to the log atomically. Returns one summary row per batch.

    New rows for a batch that an earlier run has already processed are rejected.
    """
    db = Database.for_job(spark, source, target)
    with db.transaction() as changes:
        append_plays(changes, db.feed("access_logs"), now, whole_batches=True)
    is_invalid = ~F.col("verdict").isin(*BATCH_VERDICTS)
    return (
        log_journal(db)
        .entries()
        .groupBy("batch_id")
        .agg(
            row_count("sent_rows"),
            F.count_if(is_invalid).alias("invalid_rows"),
            F.min(F.when(is_invalid, F.col("seq"))).alias("first_invalid_seq"),
            F.count("id").alias("appended_rows"),
        )
    )
