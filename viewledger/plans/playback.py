"""Playback progress writes: update resume positions and bill every forward move to the consumption ledger.

Billing is relative to the previous position, not the maximum one: positions 100, 40, 100 bill 100 and 60 seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.functions.items import item_key, has_exactly_one_item
from viewledger.model import SESSION_KEY, SESSIONS
from viewledger.operators.changes import latest_per_key, union_all
from viewledger.operators.ordered import latest, previous, scan
from viewledger.operators.rules import (
    ACCEPTED,
    check_foreign_keys,
    flag_parent_exists,
    is_accepted,
    apply_rules,
    row_rules,
)
from viewledger.operators.slicing import sample_for_skew
from viewledger.session import run_in_parallel
from viewledger.sources.database import Database, Transaction
from viewledger.sources.journal import Journal

WRITTEN_COLUMNS = (*SESSION_KEY, "position_seconds", "completed")
# Late-arriving entries: ids inserted below the ledger's maximum id, with the version that added them.
LATE_ENTRIES = "state/late_entries"


def playback_journal(db: Database) -> Journal:
    """Return the journal shared by all jobs that apply progress writes. Sharing it prevents double billing."""
    return Journal(db, "progress")


def validate_writes(db: Database, writes: DataFrame) -> DataFrame:
    """Check row rules and foreign keys, adding a verdict to every write, including duplicates."""
    return check_foreign_keys(
        apply_rules(writes, row_rules(SESSIONS, WRITTEN_COLUMNS)), db.parents(SESSIONS)
    )


def compute_playback_moves(
    validated: DataFrame, sessions: DataFrame, sample: DataFrame
) -> DataFrame:
    """Deduplicate the writes and add the previous session state and ``billed_seconds`` to each.

    Stored sessions are unioned in and sorted before the writes rather than joined, so only one shuffle is needed.
    ``session_id`` and ``started_at`` are null unless the session is stored. ``sample`` is the result of
    ``sample_for_skew`` on the writes.
    """
    stored_sessions = sessions.select(
        *WRITTEN_COLUMNS,
        F.col("id").alias("seq"),
        F.col("id").alias("session_id"),
        "started_at",
        F.lit(ACCEPTED).alias("verdict"),
        F.lit(0).alias("is_write"),
    )
    scan_columns = {
        "previous_position": previous(F.when(is_accepted(), F.col("position_seconds"))),
        "previous_completed": previous(F.when(is_accepted(), F.col("completed"))),
        "session_id": latest("session_id"),
        "started_at": latest("started_at"),
    }
    timeline = union_all([validated.withColumn("is_write", F.lit(1)), stored_sessions])
    sample = union_all(
        [sample.withColumn("is_write", F.lit(1)), sample_for_skew(stored_sessions)]
    )
    with_state = scan(
        timeline,
        SESSION_KEY,
        ["is_write", "seq"],
        scan_columns,
        sample,
        drop_copies=True,
    )
    position_delta = F.col("position_seconds") - F.zeroifnull("previous_position")
    billed_seconds = F.when(is_accepted(), F.greatest(position_delta, F.lit(0)))
    return (
        with_state.filter(F.col("is_write") == 1)
        .drop("is_write")
        .withColumn("billed_seconds", billed_seconds)
    )


def pending_moves(db: Database) -> DataFrame:
    """Return the ``compute_playback_moves`` output for valid writes that have not been applied yet."""
    writes = playback_journal(db).pending(db.feed("progress"))
    return compute_playback_moves(
        validate_writes(db, writes).filter(is_accepted()),
        db.table("play_sessions"),
        sample_for_skew(writes),
    )


def build_ledger_entries(moves: DataFrame, id_column: str = "seq") -> DataFrame:
    """Build one ledger row per forward move."""
    columns = [
        f"{id_column} AS id",
        *SESSION_KEY,
        "billed_seconds AS seconds",
        "event_time AS recorded_at",
    ]
    return moves.filter(F.col("billed_seconds") > 0).selectExpr(*columns)


def apply_writes(changes: Transaction, writes: DataFrame) -> None:
    """Validate pending writes, then upsert sessions and append ledger entries in the same transaction."""
    db = changes.db
    journal = playback_journal(db)
    pending = journal.pending(writes)
    # An incremental batch affects few sessions, so filter out the rest to avoid shuffling them.
    sessions = db.table(
        "play_sessions", matching=writes.select(*SESSION_KEY) if journal else None
    )
    was_attempted = F.col("billed_seconds").isNotNull()
    validated = journal.reject_stale(
        validate_writes(db, pending), list(SESSION_KEY), was_attempted
    )
    is_unchanged = F.expr(
        "position_seconds = previous_position AND completed = previous_completed"
    )
    outcomes = {
        "inserted": F.col("previous_position").isNull(),
        "unchanged": is_unchanged,
        "updated": ~is_unchanged,
    }
    with_state, max_ledger_id, (min_seq, max_seq) = run_in_parallel(
        db.spark,
        [
            lambda: compute_playback_moves(
                validated, sessions, sample_for_skew(writes)
            ),
            lambda: changes.highest_id("consumption"),
            writes.agg(F.min("seq"), F.max("seq")).first,
        ],
    )
    evaluated = apply_rules(with_state, outcomes)

    # A ledger entry uses its write's seq as its id. On a collision, the id is offset above all other ids.
    ids_overlap = min_seq is not None and min_seq <= max_ledger_id
    entry_id = F.col("seq")
    if ids_overlap:
        evaluated = flag_parent_exists(
            evaluated,
            "seq",
            db.table("consumption").filter(F.col("id") >= min_seq),
            "_taken",
        )
        entry_id += F.when(
            F.col("_taken"), max(max_ledger_id, max_seq) + 1 - min_seq
        ).otherwise(0)
    with_entry_ids = evaluated.withColumn(
        "entry_id", F.when(F.col("billed_seconds") > 0, entry_id)
    ).drop("_taken")

    moves = journal.record(changes, with_entry_ids, was_attempted)
    entries = build_ledger_entries(moves, "entry_id")
    changes.upsert("play_sessions", _build_session_upserts(moves), SESSION_KEY)
    changes.append("consumption", entries)
    if ids_overlap:
        late_entries = entries.filter(F.col("id") <= max_ledger_id)
        changes.append(
            LATE_ENTRIES,
            late_entries.select("id", F.lit(db.number + 1).alias("version")),
        )


def _build_session_upserts(moves: DataFrame) -> DataFrame:
    """Aggregate the moves into one upsert row per session.

    No-op writes do not refresh ``updated_at``. A new session uses the ``seq`` of its first write as its id.
    """
    return (
        moves.filter(F.col("verdict") != "unchanged")
        .groupBy(*SESSION_KEY)
        .agg(
            F.coalesce(F.max("session_id"), F.min("seq")).alias("id"),
            F.max_by("position_seconds", "seq").alias("position_seconds"),
            F.max_by("completed", "seq").alias("completed"),
            F.coalesce(F.max("started_at"), F.min_by("event_time", "seq")).alias(
                "started_at"
            ),
            F.max_by("event_time", "seq").alias("updated_at"),
        )
    )


def apply_progress_feed(db: Database, strict: bool = False) -> Database:
    with db.transaction(strict) as changes:
        apply_writes(changes, db.feed("progress"))
    return db


def resume_pointers(db: Database) -> DataFrame:
    """Return one session per profile and item, deduplicating by keeping the row with the highest id."""
    sessions = latest_per_key(
        db.table("play_sessions").filter(has_exactly_one_item()), SESSION_KEY, "id"
    )
    state_columns = ["position_seconds", "completed", "started_at", "updated_at"]
    return sessions.select(
        "profile_id", *item_key(), F.col("id").alias("session_id"), *state_columns
    )


def ingest_playback(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Validate progress writes, update resume positions and bill the ledger. Return the outcome of each write."""
    db = apply_progress_feed(Database.for_job(spark, source, target), strict)
    return playback_journal(db).entries().select("seq", "verdict", "billed_seconds")


def session_state(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge progress writes into the resume positions and return the updated sessions table.

    Runs the same job as ``ingest_playback``, so a position is never updated without the corresponding billing.
    """
    return resume_pointers(apply_progress_feed(Database.for_job(spark, source, target)))


def consumption_from_progress(spark: SparkSession, source: str) -> DataFrame:
    """Return the ledger rows that the pending progress writes would add, without writing anything."""
    return build_ledger_entries(pending_moves(Database(spark, source)))


def reconcile_sessions_ledger(spark: SparkSession, source: str) -> DataFrame:
    """Find ledger rows that have no session, and sessions whose position was never billed in full."""
    db = Database(spark, source)
    combined = union_all(
        [
            db.table("play_sessions").select(
                "profile_id", *item_key(), "position_seconds"
            ),
            db.table("consumption").select("profile_id", *item_key(), "seconds"),
        ]
    )
    totals = (
        combined.filter(F.col("item_id").isNotNull())
        .groupBy("profile_id", "item_kind", "item_id")
        .agg(
            F.max("position_seconds").alias("position_seconds"),
            F.count("seconds").alias("ledger_rows"),
            F.zeroifnull(F.sum("seconds")).alias("ledger_seconds"),
        )
    )
    position = F.col("position_seconds")
    finding = F.when(position.isNull(), "no_session").when(
        F.col("ledger_seconds") < position, "underbilled"
    )
    return totals.withColumn("finding", finding).filter(F.col("finding").isNotNull())
