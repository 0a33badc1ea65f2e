"""Catalog lookups that resolve movies and episodes to their titles, plus catalog consistency checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.functions.totals import row_count, total
from viewledger.model import EPISODE, ITEM_COLUMNS, MOVIE, SERIES
from viewledger.operators.changes import union_all
from viewledger.operators.ordered import next_value, previous, running_count, scan
from viewledger.sources.database import Database

EPISODE_DETAILS = ("season", "episode_number", "episode_name")


def with_title_id(db: Database, facts: DataFrame) -> DataFrame:
    """Add ``title_id``: the movie id if present, otherwise the episode's series id, otherwise null."""
    series_lookup = db.lookup("episodes", "series_id")
    return facts.join(series_lookup, "episode_id", "left").withColumn(
        "title_id", F.coalesce("movie_id", "series_id")
    )


def with_title(db: Database, facts: DataFrame, *columns: Column | str) -> DataFrame:
    """Add ``title_id`` and the given title columns. Fact rows with no matching title are dropped."""
    titles = db.lookup("titles", *columns)
    return with_title_id(db, facts).join(titles, "title_id")


def item_totals(ledger: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Pre-aggregate ``ledger_rows`` and ``seconds`` by item and ``group_cols`` to reduce the input to catalog joins."""
    return ledger.groupBy(*ITEM_COLUMNS, *group_cols).agg(
        row_count("ledger_rows"), total("seconds")
    )


def title_seconds(db: Database, ledger: DataFrame) -> DataFrame:
    """Sum ``seconds`` by ``title_id``."""
    return (
        with_title_id(db, item_totals(ledger)).groupBy("title_id").agg(total("seconds"))
    )


def items(db: Database) -> DataFrame:
    """Return every item that an item key can reference: all titles, treated as movies, and all episodes."""
    movies = db.table("titles").select(
        F.lit(MOVIE).alias("item_kind"),
        F.col("id").alias("item_id"),
        F.col("id").alias("title_id"),
        "duration_seconds",
    )
    episodes = db.table("episodes").withColumnsRenamed(
        {"id": "item_id", "series_id": "title_id"}
    )
    return union_all([movies, episodes.withColumn("item_kind", F.lit(EPISODE))])


def episode_order(db: Database) -> DataFrame:
    """Rank episodes within each series and add the previous and next episode ids, across seasons and numbering gaps."""
    steps = {
        "episode_rank": running_count(),
        "previous_id": previous("id"),
        "next_id": next_value("id"),
    }
    ranked = scan(
        db.table("episodes"), ["series_id"], ["season", "episode_number", "id"], steps
    )
    return ranked.select(F.col("id").alias("episode_id"), "series_id", *steps)


def playable_items(spark: SparkSession, source: str) -> DataFrame:
    """Denormalize the catalog into one row per movie or episode, with its title, studio and duration."""
    db = Database(spark, source)
    titles = db.lookup("titles", F.col("name").alias("title"), "active", "studio_id")
    studios = db.lookup("studios", F.col("name").alias("studio"))
    detail_cols = [
        "title_id",
        "title",
        "active",
        "studio_id",
        "studio",
        "duration_seconds",
    ]
    return (
        items(db)
        .filter(F.col("duration_seconds").isNotNull())
        .join(titles, "title_id")
        .join(studios, "studio_id", "left")
        .select("item_kind", "item_id", *detail_cols, *EPISODE_DETAILS)
    )


def catalog_consistency_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find titles with a missing or mismatched subtype, missing or inconsistent episodes, or zero durations."""
    db = Database(spark, source)
    titles = db.table("titles").withColumnRenamed("id", "title_id")
    number = F.col("episode_number")
    count = F.count("*")
    is_contiguous = (
        (F.min(number) == 1)
        & (F.max(number) == count)
        & (F.count_distinct(number) == count)
    )
    season_stats = (
        db.table("episodes")
        .groupBy(F.col("series_id").alias("title_id"), "season")
        .agg(
            row_count("episodes"),
            is_contiguous.alias("complete"),
            F.count_if(F.col("duration_seconds") == 0).alias("empty"),
        )
    )
    series_stats = (
        season_stats.join(titles, "title_id")
        .groupBy("title_id")
        .agg(
            F.sum(
                F.when(F.col("season") > F.col("season_count"), F.col("episodes"))
            ).alias("beyond_last_season"),
            F.count_if(~F.col("complete")).alias("seasons_with_gaps"),
            total("empty", "empty_episodes"),
        )
    )
    is_movie = F.col("kind") == MOVIE
    is_series = F.col("kind") == SERIES
    has_duration = F.col("duration_seconds").isNotNull()
    has_season_count = F.col("season_count").isNotNull()
    checks = {
        "no_subtype": (is_movie & ~has_duration) | (is_series & ~has_season_count),
        "wrong_subtype": (is_movie & has_season_count) | (is_series & has_duration),
        "no_episodes": has_season_count & F.col("empty_episodes").isNull(),
        "extra_season": F.col("beyond_last_season"),
        "numbering_gap": F.col("seasons_with_gaps"),
        "zero_duration": F.zeroifnull("empty_episodes")
        + F.col("duration_seconds").eqNullSafe(0).cast("int"),
    }
    violation_counts = titles.join(series_stats, "title_id", "left").select(
        "title_id",
        *(expr.cast("bigint").alias(finding) for finding, expr in checks.items()),
    )
    return violation_counts.unpivot(
        "title_id", list(checks), "finding", "cases"
    ).filter(F.col("cases") > 0)
