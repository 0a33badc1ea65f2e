"""Consumption ledger audits: listings, samples, licence and age rating compliance, and overbilling checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.defaults import BILLED_MONTH, BILLING_YEAR
from viewledger.functions.exact import integer_divide
from viewledger.functions.times import SECOND, to_micros, month_start
from viewledger.functions.totals import row_count, total
from viewledger.model import ITEM_COLUMNS, SESSION_KEY
from viewledger.operators.ordered import (
    first_per_key,
    previous,
    running_max,
    scan,
    sort_and_number,
)
from viewledger.operators.rules import first_violated_rule, is_accepted
from viewledger.operators.slicing import sample_for_skew
from viewledger.plans.billing import read_ledger_month
from viewledger.plans.catalog import with_title, with_title_id
from viewledger.plans.playback import pending_moves, validate_writes
from viewledger.sources.database import Database


def ledger_listing(spark: SparkSession, source: str) -> DataFrame:
    """List the full consumption ledger in id order, with consecutive line numbers."""
    numbered = sort_and_number(
        Database(spark, source).table("consumption"), "id", "line_number"
    )
    return numbered.select("id", "line_number", *SESSION_KEY, "seconds", "recorded_at")


def ledger_audit_sample(
    spark: SparkSession,
    source: str,
    year: int = BILLING_YEAR,
    month: int = BILLED_MONTH,
    size: int = 50,
    seed: int = 1,
) -> DataFrame:
    """Randomly sample ``size`` ledger rows per studio for a month. The sample depends only on the ids and ``seed``."""
    db = Database(spark, source)
    with_studio = with_title(db, read_ledger_month(db, year, month), "studio_id")
    entries = with_studio.select("id", "studio_id", "seconds", "recorded_at")
    sampled = first_per_key(
        entries, ["studio_id"], [F.xxhash64("id", F.lit(seed)), "id"], size
    )
    studio_counts = entries.groupBy("studio_id").agg(row_count("studio_rows"))
    return sampled.join(studio_counts, "studio_id").select(
        *entries.columns, "studio_rows"
    )


def unlicensed_consumption(spark: SparkSession, source: str) -> DataFrame:
    """Sum viewing outside the studio's contract dates or after the title's removal, per title and month."""
    db = Database(spark, source)
    contracts = db.lookup("studios", "contract_start", "contract_end")
    recorded_date = F.col("recorded_at").cast("date")
    rules = {
        "before_contract": recorded_date < F.col("contract_start"),
        "after_contract": recorded_date > F.col("contract_end"),
        "after_removal": ~F.col("active")
        & (F.col("recorded_at") > F.col("removed_at")),
    }
    return (
        with_title(db, db.table("consumption"), "studio_id", "active", "removed_at")
        .join(contracts, "studio_id")
        .withColumn("finding", first_violated_rule(rules, otherwise=None))
        .filter(F.col("finding").isNotNull())
        .groupBy(
            "title_id",
            month_start("recorded_at").alias("month_start"),
            "finding",
            "studio_id",
        )
        .agg(row_count("ledger_rows"), total("seconds"))
    )


def age_rating_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report profiles that watched titles above their maximum age rating."""
    db = Database(spark, source)
    profiles = db.lookup("viewer_profiles", "is_child", "max_rating")
    per_rating = (
        with_title(db, db.table("consumption"), "rating")
        .groupBy("profile_id", "rating")
        .agg(F.count_distinct("title_id").alias("titles"), total("seconds"))
    )
    exceeds_limit = F.col("rating") > F.col("max_rating")
    return (
        per_rating.join(profiles, "profile_id")
        .groupBy(*profiles.columns)
        .agg(
            F.sum(F.when(exceeds_limit, F.col("titles"))).alias("titles_over"),
            F.max("rating").alias("highest_rating"),
            F.sum(F.when(exceeds_limit, F.col("seconds"))).alias("seconds_over"),
            total("seconds", "total_seconds"),
        )
        .filter(F.col("titles_over") > 0)
    )


def rewatch_billing(spark: SparkSession, source: str) -> DataFrame:
    """Split each title's pending billable time into unique and rewatched seconds, based on interval overlap."""
    db = Database(spark, source)
    intervals = (
        pending_moves(db)
        .filter(F.col("billed_seconds") > 0)
        .selectExpr(
            "seq",
            *SESSION_KEY,
            "zeroifnull(previous_position) AS start",
            "position_seconds AS end",
        )
    )
    # Every interval starts at a reported position, so the raw feed approximates the distribution of starts.
    sample = sample_for_skew(db.feed("progress")).withColumn(
        "start", F.zeroifnull("position_seconds")
    )
    scanned = scan(
        intervals,
        SESSION_KEY,
        ["start", "seq"],
        {"covered": running_max("end", inclusive=False)},
        sample,
    )
    unique_length = F.greatest(F.col("end") - F.greatest("start", "covered"), F.lit(0))
    length = F.col("end") - F.col("start")
    per_item = scanned.groupBy(*ITEM_COLUMNS).agg(
        F.sum(length).alias("billed"), F.sum(unique_length).alias("unique")
    )
    return (
        with_title_id(db, per_item)
        .groupBy("title_id")
        .agg(total("billed", "billed_seconds"), total("unique", "unique_seconds"))
        .withColumn(
            "rewatched_seconds", F.col("billed_seconds") - F.col("unique_seconds")
        )
    )


def skip_ahead_billing(
    spark: SparkSession, source: str, tolerance_seconds: int = 60
) -> DataFrame:
    """Find profiles whose playback position advances faster than real time, inflating the time credited to studios."""
    db = Database(spark, source)
    feed = db.feed("progress")
    valid = validate_writes(db, feed).filter(is_accepted())
    writes = valid.select(
        "seq", *SESSION_KEY, "position_seconds", to_micros("event_time").alias("at")
    )
    lag_columns = {
        "previous_position": previous("position_seconds"),
        "previous_at": previous("at"),
    }
    lagged = scan(
        writes,
        SESSION_KEY,
        ["seq"],
        lag_columns,
        sample_for_skew(feed),
        drop_copies=True,
    )
    position_delta = F.col("position_seconds") - F.col("previous_position")
    excess_seconds = position_delta - F.greatest(
        integer_divide(F.col("at") - F.col("previous_at"), SECOND), F.lit(0)
    )
    is_skip = excess_seconds > tolerance_seconds
    return (
        lagged.filter(position_delta > 0)
        .groupBy("profile_id")
        .agg(
            row_count("forward_moves"),
            F.sum(position_delta).alias("advanced_seconds"),
            F.count_if(is_skip).alias("skips"),
            F.sum(F.when(is_skip, excess_seconds)).alias("excess_seconds"),
        )
        .filter(F.col("skips") > 0)
    )
