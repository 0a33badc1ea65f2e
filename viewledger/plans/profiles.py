"""Viewer profiles: quota-checked creation, partial updates, and an audit of accounts that exceed the quota."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.defaults import RUN_TIME
from viewledger.functions.times import to_micros
from viewledger.functions.totals import total
from viewledger.model import PROFILE_QUOTA, PROFILES
from viewledger.operators.changes import update_rows, with_defaults
from viewledger.operators.ids import assign_ids
from viewledger.operators.joins import join_summary
from viewledger.operators.ordered import running_count, scan
from viewledger.operators.rules import (
    check_foreign_keys,
    check_quota,
    check_target,
    is_accepted,
    is_listed,
)
from viewledger.policy import APP
from viewledger.sources.database import Database, Transaction
from viewledger.sources.journal import Journal, get_change_journal
from viewledger.sources.statements import (
    PAYLOAD_COLUMNS,
    validate_inserts,
    validate_updates,
)


def admission_journal(db: Database) -> Journal:
    return get_change_journal(db, "create_profiles")


def admit_profiles(changes: Transaction, feed: DataFrame, now: datetime) -> None:
    """Validate the application's pending profile inserts and append the accepted profiles."""
    db = changes.db
    journal = admission_journal(db)
    requests = check_foreign_keys(
        journal.pending(validate_inserts(feed, APP, PROFILES)), db.parents(PROFILES)
    )
    validated = check_quota(
        requests, "subscriber_id", db.table("viewer_profiles"), PROFILE_QUOTA
    )
    accepted = assign_ids(
        journal.record(changes, validated), changes.highest_id("viewer_profiles")
    )
    changes.append("viewer_profiles", with_defaults(accepted, PROFILES, now))


def create_profiles(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Create profiles in request order, at most five per subscriber. Return each verdict and the assigned slot."""
    db = Database.for_job(spark, source, target)
    with db.transaction() as changes:
        admit_profiles(changes, db.feed("change_feed"), now)
    slot = F.when(is_accepted(), F.col("rows_before") + 1).cast("int")
    return (
        admission_journal(db)
        .entries()
        .select("seq", "subscriber_id", "verdict", slot.alias("slot"))
    )


def update_profiles(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge partial updates into the profiles, keeping the latest accepted value of each column.

    The quota is enforced only on inserts, so an update may move a profile into a full account.
    """
    db = Database.for_job(spark, source, target)
    journal = get_change_journal(db, "update_profiles")
    profiles = db.table("viewer_profiles")
    columns = PAYLOAD_COLUMNS["viewer_profiles"]
    requests = journal.pending(
        validate_updates(db.feed("change_feed"), APP, PROFILES, columns)
    )
    requests = requests.withColumn(
        "subscriber_id", F.when(is_listed("subscriber_id"), F.col("subscriber_id"))
    )
    with db.transaction() as changes:
        validated = check_foreign_keys(
            check_target(requests, "id", profiles), db.parents(PROFILES)
        )
        accepted = journal.record(changes, validated)
        changes.replace("viewer_profiles", update_rows(profiles, accepted, columns))
    with_update_counts = db.table("viewer_profiles").join(
        journal.applied().groupBy("id").count(), "id", "left"
    )
    return with_update_counts.select(
        "id", *columns, F.zeroifnull("count").alias("applied_updates")
    )


def profile_quota_audit(
    spark: SparkSession, source: str, quota: int = PROFILE_QUOTA
) -> DataFrame:
    """List the stored profiles that exceed their account's quota, counting from the oldest."""
    db = Database(spark, source)
    profiles = db.lookup("viewer_profiles", "subscriber_id", "created_at")
    ranked = scan(
        profiles,
        ["subscriber_id"],
        [to_micros("created_at"), "profile_id"],
        {"slot": running_count()},
    )
    over_quota_accounts = (
        profiles.groupBy("subscriber_id").count().filter(F.col("count") > quota)
    )
    watch_time = db.table("consumption").groupBy("profile_id").agg(total("seconds"))
    return (
        join_summary(
            ranked.filter(F.col("slot") > quota), over_quota_accounts, "subscriber_id"
        )
        .join(watch_time, "profile_id", "left")
        .select(
            "profile_id",
            "subscriber_id",
            "slot",
            F.col("count").alias("account_profiles"),
            F.zeroifnull("seconds").alias("total_seconds"),
        )
    )
