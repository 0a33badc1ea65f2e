"""Traffic reports: plays and watch time by region and device, and peak concurrent viewers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewledger.functions.exact import hours
from viewledger.functions.text import normalize_enum
from viewledger.functions.times import DAY, SECOND, from_micros, to_micros
from viewledger.functions.totals import row_count, total
from viewledger.model import DEVICES, SESSION_KEY
from viewledger.operators.ordered import as_of_join
from viewledger.operators.slicing import sample_for_skew
from viewledger.plans.access_log import get_valid_plays
from viewledger.plans.accounts import state_moves
from viewledger.sources.database import Database

UNKNOWN_DEVICE = "UNKNOWN"


def with_state(db: Database, df: DataFrame) -> DataFrame:
    """Add ``subscriber_id`` and uppercase ``state``. Rows with no matching profile or subscriber are dropped."""
    profiles = db.lookup("viewer_profiles", "subscriber_id")
    states = db.lookup("subscribers", F.upper("state").alias("state"))
    return df.join(profiles, "profile_id").join(states, "subscriber_id")


def traffic_by_region_device(spark: SparkSession, source: str) -> DataFrame:
    """Count all valid play events by the subscriber's current state and device, highest count first in each state."""
    db = Database(spark, source)
    plays = get_valid_plays(db, db.plays()).drop("occurred_at").distinct()
    return (
        with_state(db, plays.groupBy("profile_id", "device").count())
        .groupBy("state", "device")
        .agg(total("count", "accesses"))
        .orderBy("state", F.desc("accesses"), "device")
    )


def traffic_by_state_at_play(spark: SparkSession, source: str) -> DataFrame:
    """Count valid play events by device and the subscriber's state as of the event time."""
    db = Database(spark, source)

    def with_account(plays: DataFrame) -> DataFrame:
        timestamped = (
            get_valid_plays(db, plays)
            .withColumn("at", F.unix_micros("occurred_at"))
            .filter(F.col("at").isNotNull())
        )
        return with_state(db, timestamped).select(
            "subscriber_id", "at", "seq", "device", F.col("state").alias("stored")
        )

    state_changes = state_moves(db.feed("change_feed")).withColumn(
        "at", to_micros("changed_at")
    )
    return (
        as_of_join(
            with_account(db.plays()),
            state_changes,
            ["subscriber_id"],
            ["state"],
            with_account(sample_for_skew(db.plays())),
        )
        .withColumn("state", F.coalesce("state", "stored"))
        .groupBy("state", "device")
        .agg(
            row_count("accesses"),
            F.count_if(F.col("state") != F.col("stored")).alias("moved_accesses"),
        )
    )


def hours_by_region_device(spark: SparkSession, source: str) -> DataFrame:
    """Sum hours watched by region and device, using an as-of join from each ledger row to its latest play event."""
    db = Database(spark, source)
    plays = (
        db.plays()
        .withColumns(
            {"device": normalize_enum("device"), "at": F.unix_micros("occurred_at")}
        )
        .filter(F.col("occurred_at").isNotNull() & F.col("device").isin(*DEVICES))
    )
    entries = db.table("consumption").select(
        *SESSION_KEY,
        to_micros("recorded_at").alias("at"),
        F.col("id").alias("seq"),
        "seconds",
    )
    per_profile = (
        as_of_join(entries, plays, SESSION_KEY, ["device"])
        .groupBy(
            "profile_id", F.coalesce("device", F.lit(UNKNOWN_DEVICE)).alias("device")
        )
        .agg(row_count("ledger_rows"), total("seconds"))
    )
    return (
        with_state(db, per_profile)
        .groupBy(F.col("state").alias("region"), "device")
        .agg(total("ledger_rows"), total("seconds"))
        .withColumn("hours", hours("seconds"))
    )


def peak_concurrent_profiles(spark: SparkSession, source: str) -> DataFrame:
    """Find each day's peak number of concurrently watching profiles and when it is first reached.

    A ledger row covers the ``seconds`` before ``recorded_at``. Rows longer than a day are excluded as implausible.
    """
    ledger = (
        Database(spark, source)
        .table("consumption")
        .filter(F.col("seconds").between(1, DAY // SECOND))
    )
    end = to_micros("recorded_at")
    intervals = ledger.select(
        "profile_id", (end - F.col("seconds") * SECOND).alias("start"), end.alias("end")
    )

    def truncate_to_day(micros):
        return micros - F.pmod(micros, F.lit(DAY))

    # Split intervals at midnight so that each day can be processed independently.
    days = F.sequence(
        truncate_to_day(F.col("start")), truncate_to_day(F.col("end") - 1), F.lit(DAY)
    )
    endpoints = F.array(
        F.struct(F.greatest("start", "day").alias("at"), F.lit(1).alias("step")),
        F.struct(
            F.least("end", F.col("day") + DAY).alias("at"), F.lit(-1).alias("step")
        ),
    )
    daily_intervals = intervals.withColumn("day", F.explode(days))
    open_intervals = _sweep_line(
        daily_intervals.select("profile_id", "day", F.inline(endpoints)),
        "profile_id",
        "day",
    )
    active_delta = F.signum("level") - F.signum(F.col("level") - F.col("step"))
    concurrency = _sweep_line(
        open_intervals.withColumn("step", active_delta.cast("int")).filter(
            F.col("step") != 0
        ),
        "day",
    )
    peaks = concurrency.groupBy("day").agg(
        F.max(F.struct("level", (-F.col("at")).alias("earliness"))).alias("peak")
    )
    return peaks.select(
        from_micros(F.col("day")).cast("date").alias("watch_date"),
        F.col("peak.level").alias("peak_profiles"),
        from_micros(-F.col("peak.earliness")).alias("peak_at"),
    )


def _sweep_line(endpoints: DataFrame, *partition_keys: str) -> DataFrame:
    """Compute ``level``, the running sum of ``step``. Pre-aggregating by time caps a window at one row per second."""
    deltas = endpoints.groupBy(*partition_keys, "at").agg(total("step"))
    return deltas.withColumn(
        "level", F.sum("step").over(Window.partitionBy(*partition_keys).orderBy("at"))
    )
