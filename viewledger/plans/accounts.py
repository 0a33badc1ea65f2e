"""Subscriber accounts: sign-ups, updates, cancellations and change history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.defaults import RUN_TIME
from viewledger.functions.text import normalize_enum, collate_insensitive
from viewledger.functions.totals import row_count, total
from viewledger.model import CANCELLED, SUBSCRIBERS
from viewledger.operators.changes import union_all, update_rows, with_defaults
from viewledger.operators.claims import find_blocked_claims
from viewledger.operators.components import connected_components, build_star_edges
from viewledger.operators.ids import assign_ids, highest_id, ids_from_seq
from viewledger.operators.joins import join_summary
from viewledger.operators.lineage import materialize
from viewledger.operators.ordered import next_value, previous, running_sum, scan_slices
from viewledger.operators.rules import check_target, is_accepted, keep_last, apply_rules
from viewledger.operators.slicing import Slicing, sample_for_skew
from viewledger.policy import APP, COLUMN_GRANTS
from viewledger.sources.database import Database
from viewledger.sources.journal import Journal, get_change_journal
from viewledger.sources.statements import (
    get_column_updates,
    get_inserts,
    validate_inserts,
    validate_updates,
)

# Each column has its own unique constraint, ignoring case, accents and trailing spaces.
IDENTIFIERS = ("email", "tax_id")
STATE_HISTORY = "subscriber_state_history"


def identifier_values(
    df: DataFrame, columns: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Unpivot the unique columns into ``(owner, slot, value)`` rows, with each row's ``id`` as the owner."""
    normalized = df.select(
        F.col("id").alias("owner"),
        *extra_cols,
        *(collate_insensitive(column).alias(column) for column in columns),
    )
    return normalized.unpivot(["owner", *extra_cols], list(columns), "slot", "value")


def reject_blocked(
    df: DataFrame, blocked_claims: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Reject rows with a blocked claim as ``duplicate_<column>``, using the first conflicting column."""
    conflicts = blocked_claims.groupBy("seq").agg(
        F.collect_set("slot").alias("_blocked")
    )
    rules = {
        f"duplicate_{column}": F.array_contains("_blocked", column)
        for column in columns
    }
    return apply_rules(df.join(conflicts, "seq", "left"), rules).drop("_blocked")


def signup_defaults(
    spark: SparkSession, source: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Stage sign-ups without validation, filling omitted columns with defaults and adding an id and creation time."""
    db = Database(spark, source)
    with_ids = assign_ids(
        get_inserts(db.feed("change_feed"), APP, SUBSCRIBERS),
        highest_id(db.table("subscribers")),
    )
    staged = with_defaults(with_ids, SUBSCRIBERS, now)
    return staged.select(
        "seq",
        F.col("id").alias("new_id"),
        "payment_method",
        "status",
        "balance",
        "created_at",
    )


def register_subscribers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Validate and insert sign-ups in order. A rejected sign-up reserves neither its e-mail nor its tax id."""
    db = Database.for_job(spark, source, target)
    journal = get_change_journal(db, "register_subscribers")
    subscribers = db.table("subscribers")
    requests = materialize(
        journal.pending(validate_inserts(db.feed("change_feed"), APP, SUBSCRIBERS))
    )
    last_id = highest_id(subscribers)
    claims = identifier_values(
        ids_from_seq(requests.filter(is_accepted()), last_id), IDENTIFIERS, "seq"
    )
    blocked_claims = find_blocked_claims(
        claims, identifier_values(subscribers, IDENTIFIERS)
    )
    with db.transaction() as changes:
        accepted = journal.record(
            changes, reject_blocked(requests, blocked_claims, IDENTIFIERS)
        )
        changes.append(
            "subscribers",
            with_defaults(assign_ids(accepted, last_id), SUBSCRIBERS, now),
        )
    return journal.entries().select("seq", "verdict")


def update_subscribers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply the application's account updates in order, each atomically. A replaced e-mail can be reused."""
    db = Database.for_job(spark, source, target)
    journal = get_change_journal(db, "update_subscribers")
    subscribers = db.table("subscribers")
    columns = COLUMN_GRANTS[APP, "subscribers"]
    pending = journal.pending(
        validate_updates(db.feed("change_feed"), APP, SUBSCRIBERS, columns)
    )
    requests = materialize(check_target(pending, "id", subscribers))
    claims = identifier_values(
        requests.filter(is_accepted() & F.array_contains("changed", "email")),
        ["email"],
        "seq",
    )
    blocked_claims = find_blocked_claims(
        claims, identifier_values(subscribers, ["email"])
    )
    with db.transaction() as changes:
        accepted = journal.record(
            changes, reject_blocked(requests, blocked_claims, ["email"])
        )
        changes.replace("subscribers", update_rows(subscribers, accepted, columns))
    return db.table("subscribers").select("id", *columns)


def cancel_subscriptions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Cancel subscriptions by updating only their status, and report the retained profiles, balance and history.

    Only the latest status request for each account is considered.
    """
    db = Database.for_job(spark, source, target)
    journal = get_change_journal(db, "cancel_subscriptions")
    subscribers = db.table("subscribers")
    requests = journal.pending(
        get_column_updates(db.feed("change_feed"), APP, SUBSCRIBERS, "status")
    )
    existing = subscribers.select(
        "id", F.col("status").alias("previous_status"), "balance"
    )
    joined = requests.join(existing, "id", "left")
    validated = keep_last(
        apply_rules(joined, {"missing": F.col("previous_status").isNull()}), "id"
    )
    noop_rules = {
        "not_a_cancellation": ~F.col("status").eqNullSafe(CANCELLED),
        "already_cancelled": normalize_enum("previous_status") == CANCELLED,
    }
    with db.transaction() as changes:
        accepted = journal.record(changes, apply_rules(validated, noop_rules))
        changes.replace("subscribers", update_rows(subscribers, accepted, ["status"]))
    cancelled = journal.applied().select(
        F.col("id").alias("subscriber_id"),
        "previous_status",
        F.col("changed_at").alias("cancelled_at"),
        "balance",
    )
    return _with_retained_totals(db, cancelled)


def _with_retained_totals(db: Database, accounts: DataFrame) -> DataFrame:
    watch_time = (
        db.table("consumption")
        .groupBy(F.col("profile_id").alias("id"))
        .agg(total("seconds"))
    )
    profile_totals = (
        db.table("viewer_profiles")
        .join(accounts, "subscriber_id", "left_semi")
        .join(watch_time, "id", "left")
        .groupBy("subscriber_id")
        .agg(row_count("kept_profiles"), total("seconds", "kept_seconds"))
    )
    transaction_counts = (
        db.table("money_ledger")
        .groupBy("subscriber_id")
        .agg(row_count("kept_transactions"))
    )
    joined = accounts.join(profile_totals, "subscriber_id", "left").join(
        transaction_counts, "subscriber_id", "left"
    )
    return joined.fillna(0, ["kept_profiles", "kept_seconds", "kept_transactions"])


def state_moves(feed: DataFrame) -> DataFrame:
    """Return the application's updates that set a subscriber's state to a two-character code, uppercasing the code."""
    state_updates = get_column_updates(feed, APP, SUBSCRIBERS, "state").filter(
        F.char_length("state") == 2
    )
    return state_updates.select(
        "seq",
        F.col("id").alias("subscriber_id"),
        F.upper("state").alias("state"),
        "changed_at",
    )


def subscriber_state_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history of each subscriber's state. A version is added only when the state changes."""
    db = Database.for_job(spark, source, target)
    journal = Journal(db, STATE_HISTORY)
    current_versions = db.table("subscribers").select(
        F.col("id").alias("subscriber_id"),
        F.lit(1).cast("bigint").alias("version"),
        F.upper("state").alias("state"),
        F.col("created_at").alias("valid_from"),
    )
    if journal:
        open_versions = (
            db.table(STATE_HISTORY).filter(F.col("valid_to").isNull()).drop("valid_to")
        )
        current_versions = current_versions.join(
            open_versions, "subscriber_id", "left_anti"
        ).unionByName(open_versions)
    state_updates = check_target(
        journal.pending(state_moves(db.feed("change_feed"))),
        "subscriber_id",
        db.table("subscribers"),
    )
    with db.transaction() as changes:
        versions = _extend_history(
            current_versions, journal.record(changes, state_updates)
        )
        changes.upsert(STATE_HISTORY, versions, ["subscriber_id", "version"])
    return db.table(STATE_HISTORY)


def _extend_history(current_versions: DataFrame, state_updates: DataFrame) -> DataFrame:
    """Return the current versions plus one new version per state change, with ``valid_to`` set on superseded ones."""
    state_updates = state_updates.selectExpr(
        "subscriber_id", "state", "changed_at AS valid_from", "seq", "1 AS is_move"
    )
    timeline = union_all(
        [
            current_versions.withColumns({"seq": F.lit(0), "is_move": F.lit(0)}),
            state_updates,
        ]
    )
    slicing = Slicing(
        sample_for_skew(state_updates), ["subscriber_id"], ["is_move", "seq"]
    )
    with_previous_state = scan_slices(
        timeline, slicing, {"previous_state": previous("state")}
    )
    versions = with_previous_state.filter(
        ~F.col("state").eqNullSafe(F.col("previous_state"))
    )
    steps = {
        "version": running_sum(F.coalesce("version", F.lit(1))),
        "valid_to": next_value("valid_from"),
    }
    return scan_slices(versions, slicing, steps).select(
        *current_versions.columns, "valid_to"
    )


def duplicate_identity_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster sign-up attempts and existing accounts that are transitively linked by shared e-mails or tax ids."""
    db = Database(spark, source)
    subscribers = db.table("subscribers")
    signups = get_inserts(db.feed("change_feed"), APP, SUBSCRIBERS).select(
        "seq", *IDENTIFIERS
    )
    with_ids = ids_from_seq(signups, highest_id(subscribers))
    records = materialize(union_all([with_ids, subscribers.select("id", *IDENTIFIERS)]))
    identifiers = identifier_values(records, IDENTIFIERS).filter(
        F.col("value").isNotNull()
    )
    components = connected_components(
        build_star_edges(
            identifiers.withColumnRenamed("owner", "node"), ["slot", "value"]
        )
    )
    with_components = records.join(components, F.col("id") == F.col("node"), "left")
    clustered = materialize(
        with_components.select("seq", F.coalesce("component", "id").alias("cluster"))
    )
    cluster_stats = clustered.groupBy("cluster").agg(
        F.min("seq").alias("cluster_seq"),
        F.count("seq").alias("signups"),
        F.count_if(F.col("seq").isNull()).alias("stored_accounts"),
    )
    return join_summary(
        clustered.filter(F.col("seq").isNotNull()), cluster_stats, "cluster"
    ).drop("cluster")
