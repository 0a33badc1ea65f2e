"""Data quality reports for the raw event feeds: rule violations, orphaned references, duplicates and late events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.functions.exact import integer_divide
from viewledger.functions.times import SECOND, to_micros
from viewledger.functions.totals import row_count, total
from viewledger.model import ACCESS_LOG, MONEY_LEDGER, SESSIONS
from viewledger.operators.changes import union_all
from viewledger.operators.ordered import running_max, scan
from viewledger.operators.rules import row_rules
from viewledger.operators.slicing import sample_for_skew
from viewledger.plans.access_log import CHECKED_COLUMNS
from viewledger.plans.payments import REQUESTED_COLUMNS
from viewledger.plans.playback import WRITTEN_COLUMNS
from viewledger.sources.database import Database

# Maps each feed to its target table and the columns it populates.
EVENT_FEEDS = {
    "progress": (SESSIONS, WRITTEN_COLUMNS),
    "access_logs": (ACCESS_LOG, CHECKED_COLUMNS),
    "payment_requests": (MONEY_LEDGER, REQUESTED_COLUMNS),
}


def feed_violation_report(spark: SparkSession, source: str) -> DataFrame:
    """Count violations per event feed and row-level rule. A row is counted under every rule it violates."""
    db = Database(spark, source)
    reports = []
    for feed, (table, columns) in EVENT_FEEDS.items():
        rules = row_rules(table, columns)
        violation_flags = (
            db.feed(feed)
            .select(
                "seq", *(is_violated.alias(rule) for rule, is_violated in rules.items())
            )
            .distinct()
        )
        rule_metrics = [
            F.struct(
                F.lit(feed).alias("feed"),
                F.lit(rule).alias("rule_name"),
                row_count("checked_rows"),
                F.count_if(rule).alias("violations"),
                F.min(F.when(F.col(rule), F.col("seq"))).alias("first_seq"),
            )
            for rule in rules
        ]
        reports.append(
            violation_flags.agg(F.array(*rule_metrics).alias("findings")).select(
                F.inline("findings")
            )
        )
    return union_all(reports)


def orphan_references(spark: SparkSession, source: str) -> DataFrame:
    """List foreign key values in the event feeds that have no matching parent row."""
    db = Database(spark, source)
    orphans = []
    for feed, (table, _) in EVENT_FEEDS.items():
        for column, parent in db.parents(table).items():
            references = db.feed(feed).filter(F.col(column).isNotNull())
            unmatched = references.join(
                parent.select(F.col("id").alias(column)), column, "left_anti"
            )
            source_labels = [
                F.lit(feed).alias("feed"),
                F.lit(column).alias("column_name"),
            ]
            orphans.append(
                unmatched.select(
                    *source_labels, F.col(column).alias("missing_id"), "seq"
                )
            )
    return (
        union_all(orphans)
        .distinct()
        .groupBy("feed", "column_name", "missing_id")
        .agg(
            row_count("orphan_rows"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )


def feed_delivery_report(
    spark: SparkSession, source: str, late_seconds: int = 3600
) -> DataFrame:
    """Report duplicate and late playback progress events per day, to determine when a billing period can be closed.

    An event's lateness is how far its event time lags behind the maximum event time seen when it arrived.
    """
    feed = Database(spark, source).feed("progress")
    events = feed.groupBy("seq", "event_time").agg(row_count("deliveries"))
    with_max_event_time = scan(
        events,
        [],
        ["seq"],
        {"newest": running_max("event_time")},
        sample_for_skew(feed),
    )
    lateness = integer_divide(to_micros("newest") - to_micros("event_time"), SECOND)
    return with_max_event_time.groupBy(
        F.col("event_time").cast("date").alias("event_date")
    ).agg(
        total("deliveries", "delivered_rows"),
        row_count("writes"),
        F.count_if(F.col("deliveries") > 1).alias("repeated_writes"),
        F.count_if(lateness > late_seconds).alias("late_writes"),
        F.max(lateness).alias("max_lateness_seconds"),
    )
