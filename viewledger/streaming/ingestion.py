"""Streaming versions of the ingestion jobs.

Each micro-batch runs the same code as the batch job and uses the stored tables as its state. That state never
expires, is committed atomically with the ledgers, and lets a hot session or account key be split across many tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.defaults import RUN_TIME
from viewledger.functions.totals import row_count, total
from viewledger.operators.changes import union_all
from viewledger.operators.lineage import materialize
from viewledger.operators.rules import is_accepted
from viewledger.plans.access_log import CHECKED_COLUMNS, append_plays, log_journal
from viewledger.plans.payments import payment_journal, post_requests, request_totals
from viewledger.plans.playback import (
    apply_writes,
    build_ledger_entries,
    playback_journal,
    resume_pointers,
)
from viewledger.plans.profiles import admission_journal, admit_profiles
from viewledger.session import run_in_parallel
from viewledger.sources.database import Database, Transaction
from viewledger.streaming.runner import (
    TriggerConfig,
    read_stream,
    run_stream,
    quarantine_stale_rows,
)


def _apply_write_batch(changes: Transaction, batch: DataFrame) -> None:
    quarantine_stale_rows(changes, playback_journal(changes.db), batch)
    apply_writes(changes, batch)


def _apply_payment_batch(changes: Transaction, batch: DataFrame) -> None:
    quarantine_stale_rows(changes, payment_journal(changes.db), batch)
    post_requests(changes, batch)


def _stream_playback(db: Database, trigger: TriggerConfig) -> Database:
    run_stream(
        db,
        "playback",
        read_stream(db, "progress", trigger),
        _apply_write_batch,
        trigger,
    )
    return db


def stream_consumption(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Update the consumption ledger as play-head writes arrive. Returns the rows billed so far."""
    db = _stream_playback(Database.for_job(spark, source, target), trigger)
    return build_ledger_entries(playback_journal(db).applied())


def stream_session_state(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Update the resume pointers as play-head writes arrive. Returns the sessions table.

    Runs the same stream as ``stream_consumption``, so pointer updates and their ledger entries commit atomically.
    """
    return resume_pointers(
        _stream_playback(Database.for_job(spark, source, target), trigger)
    )


def stream_balances(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Update prepaid balances as credits and debits arrive. Returns the accounts that had valid requests."""
    db = Database.for_job(spark, source, target)
    run_stream(
        db,
        "payments",
        read_stream(db, "payment_requests", trigger),
        _apply_payment_batch,
        trigger,
    )
    return request_totals(payment_journal(db).entries())


def stream_access_logs(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
    now: datetime | None = RUN_TIME,
) -> DataFrame:
    """Validate, timestamp and append play events as they arrive. Returns the access log."""
    db = Database.for_job(spark, source, target)
    run_stream(
        db,
        "access_log",
        read_stream(db, "access_logs", trigger),
        _with_batch_timestamp(append_plays, now),
        trigger,
    )
    return db.table("access_logs").select("seq", *CHECKED_COLUMNS, "occurred_at")


def stream_event_feeds(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
    now: datetime | None = RUN_TIME,
) -> DataFrame:
    """Ingest the playback, access log and payment feeds into one database. Returns each account's totals.

    Each micro-batch contains the new rows from all three feeds and commits their changes as a single version.
    """
    db = Database.for_job(spark, source, target)
    handlers = {
        "progress": _apply_write_batch,
        "access_logs": _with_batch_timestamp(append_plays, now),
        "payment_requests": _apply_payment_batch,
    }
    journals = dict(
        zip(handlers, (playback_journal(db), log_journal(db), payment_journal(db)))
    )

    def read_tagged_feed(feed: str) -> DataFrame:
        return read_stream(db, feed, trigger).select(
            F.lit(feed).alias("feed"), F.struct("*").alias(feed)
        )

    def process_batch(changes: Transaction, batch: DataFrame) -> None:
        materialized_batch = materialize(batch)

        def process_feed(feed: str) -> None:
            feed_rows = materialized_batch.filter(F.col("feed") == feed).select(
                f"{feed}.*"
            )
            if (
                not db.stored(journals[feed].quarantine_table)
                or not feed_rows.isEmpty()
            ):
                handlers[feed](changes, feed_rows)

        run_in_parallel(spark, [partial(process_feed, feed) for feed in handlers])

    run_stream(
        db,
        "event_feeds",
        union_all(map(read_tagged_feed, handlers)),
        process_batch,
        trigger,
    )
    return _account_activity(db)


def _account_activity(db: Database) -> DataFrame:
    writes = (
        playback_journal(db)
        .applied()
        .groupBy("profile_id")
        .agg(row_count("writes"), total("billed_seconds"))
    )
    plays = log_journal(db).applied().groupBy("profile_id").agg(row_count("plays"))
    viewing = union_all([writes, plays]).join(
        db.lookup("viewer_profiles", "subscriber_id"), "profile_id"
    )
    payments = (
        payment_journal(db)
        .applied()
        .select("subscriber_id", F.lit(1).alias("payments"))
    )
    measures = ["payments", "writes", "plays", "billed_seconds"]
    totals = (
        union_all([viewing, payments])
        .groupBy("subscriber_id")
        .agg(*map(total, measures))
    )
    return (
        db.lookup("subscribers", "balance")
        .join(totals, "subscriber_id", "left")
        .fillna(0, measures)
    )


def stream_profile_quota(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
    now: datetime | None = RUN_TIME,
) -> DataFrame:
    """Create profiles as requests arrive, enforcing the profile quota. Returns the valid requests."""
    db = Database.for_job(spark, source, target)
    run_stream(
        db,
        "profiles",
        read_stream(db, "change_feed", trigger),
        _with_batch_timestamp(admit_profiles, now),
        trigger,
    )
    valid_requests = (
        admission_journal(db).entries().filter(F.col("rows_before").isNotNull())
    )
    outcome_columns = [
        F.col("rows_before").alias("profiles_before"),
        is_accepted().alias("admitted"),
    ]
    return valid_requests.select("seq", "subscriber_id", *outcome_columns)


def _with_batch_timestamp(
    handler: Callable[[Transaction, DataFrame, datetime], None], now: datetime | None
) -> Callable:
    """Wrap a handler to pass it the fixed timestamp ``now``, or each batch's processing time if ``now`` is None."""
    return lambda changes, batch: handler(
        changes, batch, now or datetime.now(timezone.utc).replace(microsecond=0)
    )
