"""Partitioned, sorted and bucketed layouts that let Spark skip most of a table, like indexes in a row store.

Each job rewrites a table with the same rows in a new layout, so later reports on the target benefit without changes.
The ``rebalance`` hint keeps the file count per partition low while letting Spark split large partitions across tasks.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.functions.exact import ratio
from viewledger.functions.times import month_start
from viewledger.functions.totals import row_count, total
from viewledger.model import ACCESS_LOG
from viewledger.plans.viewing import open_sessions
from viewledger.sources.database import Database, TableLocation, Transaction


def _write_partitioned(
    changes: Transaction, table: str, partition_column: str, partition_expr: Column
) -> None:
    df = changes.db.table(table).withColumn(partition_column, partition_expr)
    changes.rewrite(
        table, df.hint("rebalance", partition_column), partition_by=partition_column
    )


def open_sessions_lookup(
    spark: SparkSession, source: str, target: str | None = None, profile_id: int = 1
) -> DataFrame:
    """Rewrite sessions sorted by profile, completion flag and recency, then return one profile's open sessions."""
    db = Database.for_job(spark, source, target)
    with db.transaction() as changes:
        sorted_sessions = db.table("play_sessions").orderBy(
            "profile_id", "completed", F.desc("updated_at"), "id"
        )
        changes.rewrite("play_sessions", sorted_sessions)
    return open_sessions(spark, db.location, profile_id)


def ledger_by_month(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Partition the consumption ledger by month and return control totals for the rewritten table."""
    db = Database.for_job(spark, source, target)
    month = month_start("recorded_at").alias("month_start")
    with db.transaction() as changes:
        _write_partitioned(changes, "consumption", "month_start", month)
    return (
        db.table("consumption")
        .groupBy(month)
        .agg(
            row_count("ledger_rows"),
            total("seconds"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
    )


def subscribers_by_state(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Partition subscribers by state, then return account counts and balances per state and status."""
    db = Database.for_job(spark, source, target)
    with db.transaction() as changes:
        _write_partitioned(changes, "subscribers", "region", F.upper("state"))
    return (
        db.table("subscribers")
        .groupBy(F.upper("state").alias("state"), "status")
        .agg(
            row_count("accounts"),
            total("balance", "total_balance"),
            ratio(F.sum("balance"), F.count("*"), 10, 2).alias("avg_balance"),
        )
    )


def subscribers_in_state(db: Database, state: str) -> DataFrame:
    """Return the subscribers in one state, using partition pruning if the table is partitioned by state."""
    return db.table("subscribers", partition=state.upper()).filter(
        F.upper("state") == state.upper()
    )


def logs_by_profile(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Rewrite the access log bucketed and sorted by profile, then summarise plays per profile.

    Defaults to one bucket per shuffle partition. Use ``bucketed_log`` to read the rewritten table for joins.
    """
    db = Database.for_job(spark, source, target)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    with db.transaction() as changes:
        folder = changes.new_folder("access_logs")
        bucket_id = F.pmod(F.hash("profile_id"), buckets)
        rebalanced = (
            db.log_table().withColumn("bucket", bucket_id).hint("rebalance", "bucket")
        )
        writer = (
            rebalanced.drop("bucket")
            .write.bucketBy(buckets, "profile_id")
            .sortBy("profile_id")
        )
        writer.saveAsTable(_catalog_name(folder), format="parquet", path=folder)
        changes.adopt(
            "access_logs", TableLocation(ACCESS_LOG.schema, [folder], buckets=buckets)
        )
    # Read without bucket metadata so that Spark can split a skewed profile's bucket across tasks.
    plays = (
        db.table("access_logs")
        .groupBy("profile_id")
        .agg(
            row_count("plays"),
            F.min("occurred_at").alias("first_play"),
            F.max("occurred_at").alias("last_play"),
        )
    )
    profiles = db.lookup("viewer_profiles", "subscriber_id")
    return profiles.join(plays, "profile_id", "left").fillna(0, ["plays"])


def bucketed_log(db: Database) -> DataFrame:
    """Return the access log for joins on ``profile_id``. The log is not shuffled as long as it is fully bucketed."""
    metadata = db.stored("access_logs")
    if not metadata or not metadata.buckets or len(metadata.folders) > 1:
        return db.log_table()
    name = _catalog_name(metadata.folders[0])
    location = metadata.folders[0].replace("\\", "\\\\").replace("'", "\\'")
    db.spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {name} ({metadata.schema}) USING parquet
        CLUSTERED BY (profile_id) SORTED BY (profile_id) INTO {metadata.buckets} BUCKETS LOCATION '{location}'"""
    )
    return db.spark.table(name)


def merge_patches(changes: Transaction) -> list[str]:
    """Compact tables that have upsert patches and return their names. Partitioned tables are left to layout jobs."""
    names = [
        name
        for name, table in changes.db.version.tables.items()
        if table.patches and not table.partition_by
    ]
    for name in names:
        changes.rewrite(name, changes.db.table(name))
    return names


def compact_tables(spark: SparkSession, source: str) -> DataFrame:
    """Compact tables in place, merging patches from streaming and repeated jobs so that reads need no join."""
    with Database(spark, source).transaction() as changes:
        names = merge_patches(changes)
    return spark.createDataFrame([(name,) for name in names], "table_name string")


def _catalog_name(folder: str) -> str:
    """Derive a table name for a bucketed folder, since Spark keeps bucket metadata only in its catalog."""
    return f"access_logs_{hashlib.sha256(folder.encode()).hexdigest()[:16]}"
