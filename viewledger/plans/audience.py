"""Title and studio audience metrics: rankings, retention, overlap and reach."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewledger.functions.exact import percent
from viewledger.functions.times import month_start, calendar_months_between
from viewledger.functions.totals import row_count, total
from viewledger.operators.changes import top_per_key
from viewledger.operators.lineage import materialize
from viewledger.operators.overlap import set_overlaps
from viewledger.plans.catalog import with_title, with_title_id
from viewledger.plans.traffic import with_state
from viewledger.sources.database import Database

AUDIENCE_SKETCHES = "studio_audience_sketches"
# A sketch has 2 ** 14 registers, for a standard error of 0.8%.
SKETCH_LG_CONFIG_K = 14


def _monthly_ledger(db: Database) -> DataFrame:
    return db.table("consumption").withColumn("month_start", month_start("recorded_at"))


def top_titles_by_region(
    spark: SparkSession, source: str, length: int = 10
) -> DataFrame:
    """Return the top ``length`` titles by viewer count for each region and month."""
    db = Database(spark, source)
    title_names = db.lookup("titles", F.col("name").alias("title"))
    per_viewer = (
        with_title_id(db, _monthly_ledger(db))
        .groupBy("profile_id", "month_start", "title_id")
        .agg(total("seconds"))
    )
    totals = (
        with_state(db, per_viewer)
        .groupBy(F.col("state").alias("region"), "month_start", "title_id")
        .agg(row_count("viewers"), total("seconds"))
        .join(title_names, "title_id")
    )
    order_by = [F.desc("viewers"), F.desc("seconds"), "title_id"]
    top_titles = top_per_key(
        totals, ["region", "month_start"], order_by, length, "chart_rank"
    )
    return top_titles.select(
        "region", "month_start", "chart_rank", "title_id", "title", "viewers", "seconds"
    )


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute the percentage of each sign-up cohort with viewing activity per month, from the sign-up month onward."""
    db = Database(spark, source)
    cohorts = db.lookup("subscribers", month_start("created_at").alias("cohort_month"))
    active_counts = (
        _monthly_ledger(db)
        .select("profile_id", "month_start")
        .distinct()
        .join(db.lookup("viewer_profiles", "subscriber_id"), "profile_id")
        .join(cohorts, "subscriber_id")
        .groupBy(
            "cohort_month",
            calendar_months_between(F.col("cohort_month"), F.col("month_start")).alias(
                "months_since"
            ),
        )
        .agg(F.count_distinct("subscriber_id").alias("active_subscribers"))
        .filter(F.col("months_since") >= 0)
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(row_count("cohort_size"))
    return active_counts.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_subscribers",
        percent("active_subscribers", "cohort_size", 5, 2).alias("retention_percent"),
    )


def title_audiences(ledger: DataFrame) -> DataFrame:
    """Return distinct (title, profile) pairs in the membership schema that ``set_overlaps`` expects."""
    title_views = ledger.filter(F.col("title_id").isNotNull())
    return materialize(
        title_views.selectExpr("title_id AS set_id", "profile_id AS member").distinct()
    )


def co_viewed_titles(
    spark: SparkSession, source: str, neighbours: int = 5, min_shared: int = 2
) -> DataFrame:
    """Return each title's nearest neighbours by the exact Jaccard similarity of their audiences."""
    db = Database(spark, source)
    pairs = set_overlaps(
        title_audiences(with_title_id(db, db.table("consumption"))), min_shared
    ).select(
        F.col("set_id").alias("title_id"),
        F.col("other_id").alias("other_title_id"),
        F.col("shared").alias("shared_viewers"),
        (
            F.col("shared") / (F.col("size") + F.col("other_size") - F.col("shared"))
        ).alias("similarity"),
    )
    nearest = top_per_key(
        pairs,
        ["title_id"],
        [F.desc("similarity"), "other_title_id"],
        neighbours,
        "neighbour_rank",
    )
    return nearest.select(
        "title_id", "neighbour_rank", "other_title_id", "shared_viewers", "similarity"
    )


def approx_studio_audience(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Estimate each studio's monthly and cumulative distinct viewers.

    Stores one HyperLogLog sketch per studio and month, which ``studio_reach`` can merge over any range of months.
    """
    db = Database.for_job(spark, source, target)
    sketches = (
        with_title(db, _monthly_ledger(db), "studio_id")
        .groupBy("studio_id", "month_start")
        .agg(
            row_count("ledger_rows"),
            F.hll_sketch_agg("profile_id", SKETCH_LG_CONFIG_K).alias("sketch"),
        )
    )
    with db.transaction() as txn:
        txn.replace(AUDIENCE_SKETCHES, sketches)
    cumulative_window = Window.partitionBy("studio_id").orderBy("month_start")
    return db.table(AUDIENCE_SKETCHES).select(
        "studio_id",
        "month_start",
        "ledger_rows",
        F.hll_sketch_estimate("sketch").alias("viewers"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "viewers_to_date"
        ),
    )


def studio_reach(
    spark: SparkSession,
    source: str,
    first_month: date = date.min,
    last_month: date = date.max,
) -> DataFrame:
    """Estimate each studio's distinct viewers over a month range from stored sketches, without scanning the ledger."""
    sketches = Database(spark, source).table(AUDIENCE_SKETCHES)
    in_range = sketches.filter(
        F.col("month_start").between(first_month.isoformat(), last_month.isoformat())
    )
    return in_range.groupBy("studio_id").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("viewers")
    )
