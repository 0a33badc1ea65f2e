"""Viewing analytics: in-progress sessions, next-episode suggestions and drop-off metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.functions.exact import percent, integer_divide
from viewledger.functions.items import is_movie, item_key, has_exactly_one_item
from viewledger.functions.times import SECOND, to_micros
from viewledger.functions.totals import row_count, total
from viewledger.model import ITEM_COLUMNS, SESSION_KEY
from viewledger.operators.changes import latest_per_key
from viewledger.operators.ordered import previous, running_count, scan, scan_slices
from viewledger.operators.slicing import Slicing, sample_for_skew
from viewledger.plans.catalog import EPISODE_DETAILS, episode_order, items
from viewledger.sources.database import Database

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def _unfinished_sessions(db: Database, profile_id: int | None = None) -> DataFrame:
    sessions = db.table("play_sessions").filter(~F.col("completed"))
    return (
        sessions
        if profile_id is None
        else sessions.filter(F.col("profile_id") == profile_id)
    )


def _rank_by_recency(sessions: DataFrame) -> DataFrame:
    return scan(
        sessions,
        ["profile_id"],
        [-to_micros("updated_at"), "id"],
        {"list_rank": running_count()},
    )


def continue_watching(
    spark: SparkSession, source: str, profile_id: int | None = None
) -> DataFrame:
    """Build the continue-watching lists: unfinished items with their details and percent watched, newest first.

    ``list_rank`` gives the order within each list. The output is sorted by it only when ``profile_id`` is given.
    """
    db = Database(spark, source)
    sessions = _unfinished_sessions(db, profile_id)
    title_names = db.lookup("titles", F.col("name").alias("title"))
    watch_lists = (
        _rank_by_recency(
            sessions.select(
                "id", "profile_id", *ITEM_COLUMNS, "position_seconds", "updated_at"
            )
        )
        .select("*", *item_key())
        .join(items(db), ["item_kind", "item_id"], "left")
        .join(title_names, "title_id", "left")
        .select(
            F.col("id").alias("session_id"),
            "profile_id",
            "list_rank",
            "title",
            "item_kind",
            *EPISODE_DETAILS,
            "position_seconds",
            "duration_seconds",
            percent("position_seconds", "duration_seconds", 22, 1).alias(
                "percent_watched"
            ),
            "updated_at",
        )
    )
    return watch_lists if profile_id is None else watch_lists.orderBy("list_rank")


def profile_sessions(
    spark: SparkSession, source: str, profile_id: int = 1
) -> DataFrame:
    """Return all play sessions for a profile with their resume positions, including completed sessions."""
    sessions = (
        Database(spark, source)
        .table("play_sessions")
        .filter(F.col("profile_id") == profile_id)
    )
    return sessions.select(
        F.col("id").alias("session_id"),
        *SESSION_KEY,
        "position_seconds",
        "completed",
        "updated_at",
    )


def open_sessions(
    spark: SparkSession, source: str, profile_id: int | None = None
) -> DataFrame:
    """Return unfinished sessions as stored, ranked newest first. Sort by rank when ``profile_id`` is given."""
    ranked = _rank_by_recency(_unfinished_sessions(Database(spark, source), profile_id))
    return ranked if profile_id is None else ranked.orderBy("list_rank")


def next_episode(spark: SparkSession, source: str) -> DataFrame:
    """Suggest the episode to resume or play next, with one row per profile and started series."""
    db = Database(spark, source)
    sessions = db.table("play_sessions").filter(~is_movie())
    series_sessions = sessions.join(episode_order(db), "episode_id")
    latest_sessions = latest_per_key(
        series_sessions, ["profile_id", "series_id"], "updated_at", "id"
    )
    is_completed = F.col("completed")
    suggestions = latest_sessions.select(
        "profile_id",
        "series_id",
        F.col("episode_id").alias("last_episode_id"),
        F.when(~is_completed, "resume")
        .when(F.col("next_id").isNotNull(), "next")
        .otherwise("finished")
        .alias("suggestion"),
        F.when(is_completed, F.col("next_id"))
        .otherwise(F.col("episode_id"))
        .alias("play_episode_id"),
    )
    resume_positions = (
        sessions.filter(~is_completed)
        .groupBy("profile_id", F.col("episode_id").alias("play_episode_id"))
        .agg(F.max_by("position_seconds", "id").alias("paused_at"))
    )
    start = F.when(
        F.col("play_episode_id").isNotNull(), F.zeroifnull("paused_at")
    ).alias("start_seconds")
    return suggestions.join(
        resume_positions, ["profile_id", "play_episode_id"], "left"
    ).select(*suggestions.columns, start)


def series_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Compute the drop-off funnel: how many viewers start each episode, finish it, and continue to the next."""
    db = Database(spark, source)
    episodes = episode_order(db)
    sessions = (
        db.table("play_sessions").filter(~is_movie()).join(episodes, "episode_id")
    )
    # Explode each session into rows for its own episode and the previous one to avoid a self-join on sessions.
    episode_refs = F.posexplode(F.array("episode_id", "previous_id")).alias(
        "back", "about"
    )
    exploded_sessions = sessions.select("profile_id", "completed", episode_refs)
    is_current_episode = F.col("back") == 0
    viewer_flags = (
        exploded_sessions.filter(F.col("about").isNotNull())
        .groupBy("profile_id", F.col("about").alias("episode_id"))
        .agg(
            F.bool_or(is_current_episode).alias("began"),
            F.bool_or(is_current_episode & F.col("completed")).alias("ended"),
            F.bool_or(~is_current_episode).alias("went_on"),
        )
    )
    counts = viewer_flags.groupBy("episode_id").agg(
        F.count_if("began").alias("started"),
        F.count_if("ended").alias("finished"),
        F.count_if(F.col("ended") & F.col("went_on")).alias("continued"),
    )
    return episodes.join(counts, "episode_id", "left").select(
        "episode_id",
        "series_id",
        F.col("episode_rank").cast("int"),
        F.zeroifnull("started").alias("started"),
        F.zeroifnull("finished").alias("finished"),
        F.when(F.col("next_id").isNotNull(), F.zeroifnull("continued")).alias(
            "continued"
        ),
    )


def approx_resume_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate per-title quantiles of the resume position in unfinished sessions, in thousandths of item duration."""
    db = Database(spark, source)
    timed_items = items(db).filter(F.col("duration_seconds") > 0)
    sessions = (
        _unfinished_sessions(db)
        .select(*item_key(), "position_seconds")
        .join(timed_items, ["item_kind", "item_id"])
    )
    progress_permille = integer_divide(
        F.col("position_seconds") * 1000, F.col("duration_seconds")
    )
    quantiles = {"p25": 0.25, "p50": 0.5, "p90": 0.9}
    estimates = F.percentile_approx(
        progress_permille, list(quantiles.values()), QUANTILE_ACCURACY
    )
    return sessions.groupBy("title_id").agg(
        row_count("open_sessions"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
    )


def viewing_sittings(
    spark: SparkSession, source: str, gap_seconds: int = 1800
) -> DataFrame:
    """Sessionize each profile's progress events into sittings, split on inactivity longer than ``gap_seconds``."""
    feed = Database(spark, source).feed("progress")
    events = feed.filter(
        F.col("profile_id").isNotNull() & has_exactly_one_item()
    ).select("seq", *SESSION_KEY, "event_time")
    events = events.withColumn("at", to_micros("event_time"))
    time_slicing = Slicing(sample_for_skew(events), ["profile_id"], ["at", "seq"])
    lagged = scan_slices(
        events, time_slicing, {"previous_at": previous("at")}, drop_copies=True
    )
    is_new_sitting = F.coalesce(
        F.col("at") - F.col("previous_at") > gap_seconds * SECOND, F.lit(True)
    )
    sessionized = scan_slices(
        lagged, time_slicing, {"sitting_number": running_count(is_new_sitting)}
    )
    item_stats = sessionized.groupBy("profile_id", "sitting_number", *ITEM_COLUMNS).agg(
        F.min("event_time").alias("first"),
        F.max("event_time").alias("last"),
        row_count("writes"),
    )
    return item_stats.groupBy("profile_id", "sitting_number").agg(
        F.min("first").alias("started_at"),
        F.max("last").alias("ended_at"),
        total("writes"),
        F.count("movie_id").alias("movies"),
        F.count("episode_id").alias("episodes"),
    )
