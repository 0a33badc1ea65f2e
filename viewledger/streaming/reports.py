"""Reports updated incrementally from streams. None uses a watermark, so late-arriving rows are always included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.defaults import BILLABLE_HOURS
from viewledger.functions.exact import hours
from viewledger.functions.items import has_exactly_one_item
from viewledger.functions.times import HOUR, from_micros, to_micros, month_start
from viewledger.functions.totals import total
from viewledger.model import SESSION_KEY
from viewledger.operators.changes import union_all
from viewledger.operators.joins import null_safe_join
from viewledger.operators.lineage import materialize
from viewledger.operators.ordered import as_of_join, running_sum, scan
from viewledger.operators.slicing import sample_for_skew
from viewledger.plans.access_log import get_valid_plays
from viewledger.plans.billing import is_billable
from viewledger.plans.catalog import with_title
from viewledger.plans.traffic import with_state
from viewledger.sources.database import Database, Transaction
from viewledger.streaming.runner import (
    TriggerConfig,
    run_ledger_stream,
    read_stream,
    run_stream,
)

HOURLY_TRAFFIC = "reports/hourly_traffic"
STUDIO_TOTALS = "reports/studio_totals"
PROFILE_TOTALS = "reports/profile_totals"
UNLOGGED_WRITES = "reports/unlogged_playback"
WITHDRAWN_UNLOGGED_WRITES = "reports/unlogged_playback_withdrawn"
ITEMS_SEEN = "state/items_seen"
PLAYS_SEEN = "state/plays_seen"

_STUDIO_MONTH_KEY = ["studio_id", "month_start"]


def _union_with_stored_rows(
    db: Database, table_name: str, new_rows: DataFrame, key_columns: list[str]
) -> DataFrame:
    """Union the new rows with the stored rows that have the same keys."""
    return (
        union_all(
            [new_rows, db.table(table_name, matching=new_rows.select(*key_columns))]
        )
        if db.stored(table_name)
        else new_rows
    )


def stream_hourly_traffic(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the count of valid plays per UTC hour, state and device."""
    db = Database.for_job(spark, source, target)
    key_columns = ["hour_start", "state", "device"]

    def process_batch(changes: Transaction, batch: DataFrame) -> None:
        # Pre-aggregate by profile so hot keys don't skew the joins: stateful streams don't split skewed partitions.
        profile_counts = batch.groupBy(
            F.window("occurred_at", "1 hour"), "profile_id", "device"
        ).count()
        counts_with_state = with_state(db, profile_counts).withColumn(
            "hour_start", F.col("window.start")
        )
        batch_counts = materialize(
            counts_with_state.groupBy(*key_columns).agg(total("count", "accesses"))
        )
        counts = (
            _union_with_stored_rows(db, HOURLY_TRAFFIC, batch_counts, key_columns)
            .groupBy(*key_columns)
            .agg(total("accesses"))
        )
        changes.upsert(HOURLY_TRAFFIC, counts, key_columns)

    plays = get_valid_plays(db, read_stream(db, "access_logs", trigger)).filter(
        F.col("occurred_at").isNotNull()
    )
    run_stream(
        db, "hourly_traffic", plays.dropDuplicates(["seq"]), process_batch, trigger
    )
    return db.table(HOURLY_TRAFFIC)


def stream_studio_billing(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
    min_hours: int = BILLABLE_HOURS,
) -> DataFrame:
    """Maintain each studio's monthly hours and record the ledger entry that first crosses the billing threshold."""
    db = Database.for_job(spark, source, target)

    def process_batch(
        changes: Transaction, batch: DataFrame, catalog_db: Database
    ) -> None:
        months = materialize(
            _summarize_affected_months(
                db, _attribute_to_studio_months(catalog_db, batch)
            )
        )
        totals = (
            months.join(
                _find_threshold_crossings(catalog_db, batch, months, min_hours),
                _STUDIO_MONTH_KEY,
                "left",
            )
            .withColumns(
                {
                    "seconds": F.col("before") + F.col("added"),
                    "crossing_id": F.coalesce("crossing_id", "id"),
                }
            )
            .select(
                *_STUDIO_MONTH_KEY,
                "seconds",
                hours("seconds").alias("hours"),
                "crossing_id",
            )
        )
        changes.upsert(STUDIO_TOTALS, totals, _STUDIO_MONTH_KEY)

    run_ledger_stream(db, source, "studio_billing", process_batch, trigger)
    return db.table(STUDIO_TOTALS)


def _attribute_to_studio_months(db: Database, entries: DataFrame) -> DataFrame:
    enriched_entries = with_title(db, entries, "studio_id").withColumn(
        "month_start", month_start("recorded_at")
    )
    return enriched_entries.select(*_STUDIO_MONTH_KEY, "id", "seconds")


def _summarize_affected_months(db: Database, studio_entries: DataFrame) -> DataFrame:
    """Return each affected studio month's prior total (``before``), delta (``added``) and upper bound (``reach``)."""
    positive_seconds = F.sum(F.greatest("seconds", F.lit(0))).alias("rise")
    batch_totals = studio_entries.groupBy(*_STUDIO_MONTH_KEY).agg(
        total("seconds", "added"), positive_seconds
    )
    if db.stored(STUDIO_TOTALS):
        months = batch_totals.join(db.table(STUDIO_TOTALS), _STUDIO_MONTH_KEY, "left")
    else:
        months = batch_totals.selectExpr(
            "*", "0L AS seconds", "bigint(NULL) AS crossing_id"
        )
    prior_seconds = F.zeroifnull("seconds")
    return months.withColumns(
        {"before": prior_seconds, "reach": prior_seconds + F.col("rise")}
    ).drop("seconds", "hours")


def _find_threshold_crossings(
    db: Database, batch: DataFrame, months: DataFrame, min_hours: int
) -> DataFrame:
    """Return the ``id`` at which each studio month crosses the threshold. Only months that could cross it are sorted."""
    candidate_months = months.filter(
        F.col("crossing_id").isNull() & is_billable("reach", min_hours)
    )
    entries, sample = (
        _attribute_to_studio_months(db, df).join(candidate_months, _STUDIO_MONTH_KEY)
        for df in (batch, sample_for_skew(batch))
    )
    return (
        scan(
            entries,
            _STUDIO_MONTH_KEY,
            ["id"],
            {"so_far": running_sum("seconds")},
            sample,
        )
        .withColumn("reached", F.col("before") + F.col("so_far"))
        .filter(is_billable("reached", min_hours))
        .groupBy(*_STUDIO_MONTH_KEY)
        .agg(F.min("id").alias("id"))
    )


def stream_profile_engagement(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain each profile's viewing totals without rereading the ledger. The only extra state is the items seen."""
    db = Database.for_job(spark, source, target)

    def process_batch(changes: Transaction, batch: DataFrame, _: Database) -> None:
        measures = [
            total("seconds", "total_seconds"),
            F.max("recorded_at").alias("last_watched_at"),
        ]
        session_totals = materialize(batch.groupBy(*SESSION_KEY).agg(*measures))
        new_items = session_totals.select(*SESSION_KEY)
        if db.stored(ITEMS_SEEN):
            seen_items = db.table(ITEMS_SEEN, matching=new_items)
            new_items = materialize(
                null_safe_join(new_items, seen_items, SESSION_KEY, "left_anti")
            )
        increments = union_all(
            [session_totals, new_items.withColumn("distinct_items", F.lit(1))]
        )
        totals = (
            _union_with_stored_rows(db, PROFILE_TOTALS, increments, ["profile_id"])
            .groupBy("profile_id")
            .agg(
                total("distinct_items"),
                total("total_seconds"),
                F.max("last_watched_at").alias("last_watched_at"),
            )
        )
        changes.append(ITEMS_SEEN, new_items)
        changes.upsert(PROFILE_TOTALS, totals, ["profile_id"])

    run_ledger_stream(db, source, "profile_engagement", process_batch, trigger)
    return db.table(PROFILE_TOTALS)


def find_writes_without_play(
    writes: DataFrame, plays: DataFrame, window_micros: int
) -> DataFrame:
    """Return the writes with no play event for the same session in the preceding ``window_micros`` (inclusive)."""
    timestamped_writes = writes.withColumn("at", to_micros("event_time"))
    joined = as_of_join(
        timestamped_writes,
        plays.withColumn("pressed_at", F.col("at")),
        SESSION_KEY,
        ["pressed_at"],
    )
    is_unlogged = F.col("pressed_at").isNull() | (
        F.col("at") - F.col("pressed_at") > window_micros
    )
    return joined.filter(is_unlogged).select(*writes.columns)


def stream_unlogged_playback(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
    window_hours: int = 6,
) -> DataFrame:
    """Flag play-head writes that have no logged play event in the preceding ``window_hours``.

    A late-arriving play event retracts the flagged writes it matches, which a stream-stream join could not do. Both
    flagged writes and retractions are append-only; ``read_unlogged_writes`` returns the writes that remain flagged.
    """
    db = Database.for_job(spark, source, target)
    window_micros = window_hours * HOUR
    events = union_all(
        [
            read_stream(db, "progress", trigger).select(
                "seq", *SESSION_KEY, "event_time"
            ),
            read_stream(db, "access_logs", trigger).select(
                "seq", *SESSION_KEY, F.unix_micros("occurred_at").alias("at")
            ),
        ]
    )

    def process_batch(changes: Transaction, batch: DataFrame) -> None:
        writes = batch.filter(F.col("event_time").isNotNull()).drop("at")
        plays = known_plays = batch.filter(F.col("at").isNotNull()).drop("event_time")
        if db.stored(PLAYS_SEEN):
            min_seq, lookback_start = writes.agg(
                F.min("seq"), F.min(to_micros("event_time")) - window_micros
            ).first()
            known_plays = plays.unionByName(
                db.table(PLAYS_SEEN).filter(F.col("at") >= F.lit(lookback_start))
            )
            writes = writes.join(
                db.table(UNLOGGED_WRITES).filter(F.col("seq") >= F.lit(min_seq)),
                "seq",
                "anti",
            )
            # Literal bounds let the scan skip flagged writes that no play event in this batch can match.
            bounds_micros = plays.agg(F.min("at"), F.max("at") + window_micros).first()
            time_bounds = [
                from_micros(F.lit(bound).cast("long")) for bound in bounds_micros
            ]
            flagged_writes = read_unlogged_writes(db).filter(
                F.col("event_time").between(*time_bounds)
            )
            matched_writes = flagged_writes.join(
                find_writes_without_play(flagged_writes, plays, window_micros),
                "seq",
                "anti",
            )
            changes.append(WITHDRAWN_UNLOGGED_WRITES, matched_writes.select("seq"))
        changes.append(
            UNLOGGED_WRITES,
            find_writes_without_play(writes, known_plays, window_micros),
        )
        changes.append(PLAYS_SEEN, plays)

    run_stream(
        db,
        "unlogged_playback",
        events.filter(F.col("profile_id").isNotNull() & has_exactly_one_item()),
        process_batch,
        trigger,
    )
    return read_unlogged_writes(db)


def read_unlogged_writes(db: Database) -> DataFrame:
    """Return the writes flagged by ``stream_unlogged_playback``, excluding those retracted by a late play event."""
    flagged_writes = db.table(UNLOGGED_WRITES)
    return (
        flagged_writes.join(db.table(WITHDRAWN_UNLOGGED_WRITES), "seq", "anti")
        if db.stored(WITHDRAWN_UNLOGGED_WRITES)
        else flagged_writes
    )
