"""Studio billing. Watch time is attributed to the title's current studio, even if the title is retired."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewledger.defaults import BILLABLE_HOURS, BILLED_MONTH, BILLING_YEAR, OPEN_MONTH
from viewledger.functions.exact import hours, minutes, percent
from viewledger.functions.times import in_month, month_start, calendar_months_between
from viewledger.functions.totals import total
from viewledger.model import TITLES
from viewledger.operators.joins import join_summary
from viewledger.operators.lineage import materialize
from viewledger.operators.ordered import running_count, scan
from viewledger.plans.catalog import (
    item_totals,
    title_seconds,
    with_title,
    with_title_id,
)
from viewledger.plans.playback import apply_progress_feed, playback_journal
from viewledger.policy import ADMIN
from viewledger.sources.database import Database
from viewledger.sources.statements import get_column_updates


def read_ledger_month(db: Database, year: int, month: int) -> DataFrame:
    """Read one calendar month of consumption rows, with partition pruning if the ledger is partitioned by month."""
    return db.table("consumption", partition=date(year, month, 1)).filter(
        in_month("recorded_at", year, month)
    )


def is_billable(seconds_col: str, min_hours: int) -> Column:
    """Check that unrounded watch time strictly exceeds ``min_hours``. A billable studio's rounded hours may equal it."""
    return F.col(seconds_col) > min_hours * 3600


def studio_seconds(db: Database, ledger: DataFrame, *group_cols: str) -> DataFrame:
    """Sum ``seconds`` by ``studio_id`` and the ledger columns in ``group_cols``."""
    per_item = with_title(db, item_totals(ledger, *group_cols), "studio_id")
    return per_item.groupBy("studio_id", *group_cols).agg(total("seconds"))


def _studios(db: Database) -> DataFrame:
    return db.lookup("studios", F.col("name").alias("studio"))


def studio_billing(
    spark: SparkSession,
    source: str,
    year: int = BILLING_YEAR,
    month: int = BILLED_MONTH,
    min_hours: int = BILLABLE_HOURS,
) -> DataFrame:
    """Return one month's minutes and hours watched for each studio above the threshold, by descending hours."""
    db = Database(spark, source)
    billable = studio_seconds(db, read_ledger_month(db, year, month)).filter(
        is_billable("seconds", min_hours)
    )
    return (
        billable.join(_studios(db), "studio_id")
        .select(
            "studio",
            minutes("seconds").alias("minutes"),
            hours("seconds").alias("hours"),
        )
        .orderBy(F.desc("hours"), "studio")
    )


def month_close_billing(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    year: int = BILLING_YEAR,
    month: int = OPEN_MONTH,
    min_hours: int = BILLABLE_HOURS,
) -> DataFrame:
    """Apply pending playback progress updates to the ledger, then write and return the month-close report.

    The report separates the seconds added by the feed from those already in the ledger.
    """
    db = apply_progress_feed(Database.for_job(spark, source, target))
    billed_ids = (
        playback_journal(db)
        .applied()
        .filter(in_month("event_time", year, month))
        .selectExpr("entry_id AS id")
    )
    feed_entries = read_ledger_month(db, year, month).join(billed_ids, "id", "semi")
    new_seconds = F.zeroifnull("new_seconds")
    report = (
        studio_seconds(db, read_ledger_month(db, year, month))
        .join(
            studio_seconds(db, feed_entries).withColumnRenamed(
                "seconds", "new_seconds"
            ),
            "studio_id",
            "left",
        )
        .join(_studios(db), "studio_id")
        .select(
            "studio_id",
            "studio",
            (F.col("seconds") - new_seconds).alias("stored_seconds"),
            new_seconds.alias("new_seconds"),
            minutes("seconds").alias("minutes"),
            hours("seconds").alias("hours"),
            is_billable("seconds", min_hours).alias("billable"),
        )
    )
    report_table = f"reports/month_close_{year}_{month:02d}"
    with db.transaction() as txn:
        txn.replace(report_table, report)
    return db.table(report_table)


def studio_title_statement(
    spark: SparkSession,
    source: str,
    year: int = BILLING_YEAR,
    month: int = BILLED_MONTH,
) -> DataFrame:
    """Break down each studio's monthly watch time by title, with viewer count, share and rank."""
    db = Database(spark, source)
    titles = db.lookup("titles", F.col("name").alias("title"), "studio_id")
    title_totals = materialize(
        with_title_id(db, read_ledger_month(db, year, month))
        .groupBy("title_id")
        .agg(F.count_distinct("profile_id").alias("viewers"), total("seconds"))
        .join(titles, "title_id")
    )
    studio_totals = title_totals.groupBy("studio_id").agg(
        total("seconds", "studio_total")
    )
    ranked = scan(
        title_totals,
        ["studio_id"],
        [-F.col("seconds"), "title_id"],
        {"title_rank": running_count()},
    )
    return join_summary(ranked, studio_totals, "studio_id").select(
        "title_id",
        "title",
        "studio_id",
        "viewers",
        "seconds",
        hours("seconds").alias("hours"),
        percent("seconds", "studio_total", 14, 2).alias("share_percent"),
        F.col("title_rank").cast("int"),
    )


def studio_monthly_trend(
    spark: SparkSession, source: str, min_hours: int = BILLABLE_HOURS
) -> DataFrame:
    """Compute monthly billing per studio with month-over-month change and YTD totals, zero-filling empty months."""
    db = Database(spark, source)
    ledger = db.table("consumption").withColumn(
        "month_start", month_start("recorded_at")
    )
    month_range = ledger.agg(
        F.min("month_start").alias("first"), F.max("month_start").alias("last")
    )
    offsets = F.sequence(
        F.lit(0), calendar_months_between(F.col("first"), F.col("last"))
    )
    months = month_range.select(
        F.transform(offsets, lambda offset: F.add_months("first", offset))
    ).scalar()
    calendar = (
        _studios(db)
        .withColumn("months", months)
        .select("studio_id", F.explode("months").alias("month_start"))
    )
    monthly = calendar.join(
        studio_seconds(db, ledger, "month_start"), ["studio_id", "month_start"], "left"
    )
    # These window partitions contain only one row per calendar month.
    studio_window = Window.partitionBy("studio_id").orderBy("month_start")
    ytd_window = Window.partitionBy("studio_id", F.year("month_start")).orderBy(
        "month_start"
    )
    return monthly.fillna({"seconds": 0}).withColumns(
        {
            "hours": hours("seconds"),
            "billable": is_billable("seconds", min_hours),
            "change_seconds": F.col("seconds") - F.lag("seconds").over(studio_window),
            "year_to_date_seconds": F.sum("seconds").over(ytd_window),
        }
    )


def studio_transfer_impact(
    spark: SparkSession,
    source: str,
    year: int = BILLING_YEAR,
    month: int = BILLED_MONTH,
    min_hours: int = BILLABLE_HOURS,
) -> DataFrame:
    """Show how pending title transfers between studios would restate an already billed month."""
    db = Database(spark, source)
    studios = db.lookup("studios")
    transfers = get_column_updates(
        db.feed("change_feed"), ADMIN, TITLES, "studio_id"
    ).join(studios, "studio_id")
    new_owners = transfers.groupBy(F.col("id").alias("title_id")).agg(
        F.max_by("studio_id", "seq").alias("buyer")
    )
    title_totals = title_seconds(db, read_ledger_month(db, year, month))
    owners = F.array("studio_id", F.coalesce("buyer", "studio_id"))
    ownership = (
        db.lookup("titles", "studio_id")
        .join(new_owners, "title_id", "left")
        .join(title_totals, "title_id", "left")
        .withColumn("moves", F.col("buyer") != F.col("studio_id"))
        .select("seconds", "moves", F.posexplode(owners).alias("side", "owner"))
    )
    is_after_transfer = F.col("side") == 1
    impact = ownership.groupBy(F.col("owner").alias("studio_id")).agg(
        F.count_if(F.col("moves") & is_after_transfer).alias("titles_gained"),
        F.count_if(F.col("moves") & ~is_after_transfer).alias("titles_lost"),
        F.sum(F.when(~is_after_transfer, F.col("seconds"))).alias("seconds_before"),
        F.sum(F.when(is_after_transfer, F.col("seconds"))).alias("seconds_after"),
    )
    billable_flags = {
        f"billable_{side}": is_billable(f"seconds_{side}", min_hours)
        for side in ("before", "after")
    }
    return (
        studios.join(impact, "studio_id", "left").fillna(0).withColumns(billable_flags)
    )
