"""Viewer engagement for analysts. Pseudonymous, not anonymous: direct identifiers are dropped, profile ids remain."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.defaults import AS_OF
from viewledger.functions.exact import ratio
from viewledger.functions.times import age_in_years
from viewledger.functions.totals import row_count, total
from viewledger.model import ITEM_COLUMNS, SESSION_KEY
from viewledger.operators.changes import union_all
from viewledger.operators.joins import join_summary
from viewledger.operators.lineage import materialize
from viewledger.operators.ordered import running_sum, scan
from viewledger.operators.rules import first_violated_rule
from viewledger.operators.slicing import sample_for_skew
from viewledger.plans.playback import pending_moves
from viewledger.sources.database import Database

ENGAGEMENT_VIEW = "engagement"
MEASURES = ("distinct_items", "total_seconds", "completed_items")

# Exclusive upper bound of each age band; all remaining ages fall into OLDEST_BAND.
AGE_BANDS = {"under_18": 18, "18_34": 35, "35_54": 55}
OLDEST_BAND = "55_plus"


def _demographics(db: Database, as_of: date) -> DataFrame:
    """Select an allow-list of demographic columns, so that columns added to the inputs later are never exposed."""
    regions = db.lookup("subscribers", F.col("state").alias("region"))
    profiles = db.lookup(
        "viewer_profiles",
        "subscriber_id",
        age_in_years("birth_date", as_of).alias("age"),
        "is_child",
    )
    return profiles.join(regions, "subscriber_id").select(
        "profile_id", "age", "region", "is_child", "subscriber_id"
    )


def with_measures(db: Database, profiles: DataFrame) -> DataFrame:
    """Add the viewing measures by ``profile_id``. Each fact table is pre-aggregated to avoid join fan-out."""
    watch_totals = (
        db.table("consumption")
        .groupBy("profile_id")
        .agg(
            F.count_distinct(F.struct(*ITEM_COLUMNS)).alias("distinct_items"),
            total("seconds", "total_seconds"),
        )
    )
    completions = (
        db.table("play_sessions")
        .filter("completed")
        .groupBy("profile_id")
        .agg(row_count("completed_items"))
    )
    return (
        profiles.join(watch_totals, "profile_id", "left")
        .join(completions, "profile_id", "left")
        .fillna(0, MEASURES)
    )


def engagement_view(db: Database, as_of: date) -> DataFrame:
    return with_measures(db, _demographics(db, as_of).drop("subscriber_id"))


def deidentify_profiles(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Remove direct identifiers from profiles and replace birth date with age."""
    return _demographics(Database(spark, source), as_of).drop("subscriber_id")


def profile_engagement(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Return age, region and viewing totals per profile, and register them as the temp view ``engagement``."""
    view = engagement_view(Database(spark, source), as_of)
    view.createOrReplaceTempView(ENGAGEMENT_VIEW)
    return view


def regional_engagement(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute mean age and mean hours watched per region. Both include profiles with no viewing activity."""
    profile_count = F.count("*")
    return (
        engagement_view(Database(spark, source), as_of)
        .groupBy(F.upper("region").alias("region"))
        .agg(
            ratio(F.sum("age"), profile_count, 18, 4).alias("avg_age"),
            ratio(F.sum("total_seconds"), profile_count * 3600, 18, 4).alias(
                "avg_hours"
            ),
        )
    )


def refresh_engagement(spark: SparkSession, source: str) -> DataFrame:
    """Compute each profile's viewing measures as if the pending playback progress updates had been applied."""
    db = Database(spark, source)
    billed_seconds = F.when(F.col("billed_seconds") > 0, F.col("billed_seconds"))
    activity = union_all(
        [
            db.table("consumption").select(*SESSION_KEY, "seconds"),
            db.table("play_sessions")
            .filter("completed")
            .select(*SESSION_KEY, F.lit(True).alias("stored_complete")),
            pending_moves(db).select(
                *SESSION_KEY, billed_seconds.alias("seconds"), "seq", "completed"
            ),
        ]
    )
    completions = F.coalesce(
        F.max_by("completed", "seq").cast("bigint"), F.count("stored_complete")
    )
    measures = (
        activity.groupBy(*SESSION_KEY)
        .agg(total("seconds"), completions.alias("completions"))
        .groupBy("profile_id")
        .agg(
            F.count("seconds").alias("distinct_items"),
            total("seconds", "total_seconds"),
            total("completions", "completed_items"),
        )
    )
    profiles = db.lookup("viewer_profiles")
    return profiles.join(measures, "profile_id", "left").fillna(0, MEASURES)


def reidentification_risk(
    spark: SparkSession, source: str, as_of: date = AS_OF, min_accounts: int = 5
) -> DataFrame:
    """Flag quasi-identifier combinations (age, region, child flag) rare enough to re-identify a household."""
    return (
        _demographics(Database(spark, source), as_of)
        .groupBy("age", F.upper("region").alias("region"), "is_child")
        .agg(row_count("profiles"), F.count_distinct("subscriber_id").alias("accounts"))
        .withColumn("at_risk", F.col("accounts") < min_accounts)
    )


def engagement_cube(spark: SparkSession, source: str, as_of: date = AS_OF) -> DataFrame:
    """Build an engagement cube over region, age band and audience. Subtotals show ``ALL`` for rolled-up dimensions.

    The exact median is computed from each group's cumulative histogram, so no task holds an entire group.
    """
    db = Database(spark, source)
    dimensions = ["region", "age_band", "audience"]
    profiles = materialize(
        with_measures(db, _demographics(db, as_of)).select(
            F.upper("region").alias("region"),
            first_violated_rule(
                {band: F.col("age") < bound for band, bound in AGE_BANDS.items()},
                OLDEST_BAND,
            ).alias("age_band"),
            F.when(F.col("is_child"), "child").otherwise("adult").alias("audience"),
            "subscriber_id",
            F.col("total_seconds").alias("seconds"),
        )
    )

    def expand_grouping_sets(df: DataFrame) -> DataFrame:
        for dimension in dimensions:
            df = df.withColumn(dimension, F.explode(F.array(dimension, F.lit("ALL"))))
        return df

    expanded = expand_grouping_sets(profiles)
    totals = expanded.groupBy(*dimensions).agg(
        row_count("profiles"),
        F.count_distinct("subscriber_id").alias("accounts"),
        F.count_if(F.col("seconds") > 0).alias("viewers"),
        total("seconds", "total_seconds"),
    )
    histograms = expanded.groupBy(*dimensions, "seconds").count()
    steps = {"up_to": running_sum("count")}
    cumulative = scan(
        histograms,
        dimensions,
        ["seconds"],
        steps,
        expand_grouping_sets(sample_for_skew(profiles)),
    )
    median_rank = F.ceil(F.col("profiles") / 2)
    return (
        join_summary(cumulative, totals, dimensions)
        .filter(
            (F.col("up_to") >= median_rank)
            & (F.col("up_to") - F.col("count") < median_rank)
        )
        .select(*totals.columns, F.col("seconds").alias("median_seconds"))
    )
