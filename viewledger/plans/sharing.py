"""Detect shared credentials, linked accounts and gateways from IP addresses. Addresses are not parsed."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.functions.text import address
from viewledger.functions.times import from_micros
from viewledger.functions.totals import row_count, total
from viewledger.operators.components import connected_components, build_star_edges
from viewledger.operators.joins import join_summary
from viewledger.operators.lineage import materialize
from viewledger.operators.ordered import previous, scan
from viewledger.operators.slicing import sample_for_skew
from viewledger.sources.database import Database


def _with_address(plays: DataFrame) -> DataFrame:
    return plays.withColumn("ip_address", address("ip_address")).filter(
        F.col("ip_address").isNotNull()
    )


def account_sharing(
    spark: SparkSession, source: str, min_addresses: int = 3
) -> DataFrame:
    """Flag days on which an account played from at least ``min_addresses`` IPs, and count the switches between them."""
    db = Database(spark, source)

    def with_account_and_date(plays: DataFrame) -> DataFrame:
        event_micros = F.unix_micros("occurred_at")
        timestamped = _with_address(plays).filter(F.col("occurred_at").isNotNull())
        play_date = from_micros(event_micros).cast("date").alias("play_date")
        projected = timestamped.select(
            "seq", "profile_id", "ip_address", event_micros.alias("at"), play_date
        )
        return projected.join(
            db.lookup("viewer_profiles", "subscriber_id"), "profile_id"
        )

    partition_keys = ["subscriber_id", "play_date"]
    plays = with_account_and_date(db.plays())
    sample = with_account_and_date(sample_for_skew(db.plays()))
    with_previous_ip = scan(
        plays,
        partition_keys,
        ["at", "seq"],
        {"before": previous("ip_address")},
        sample,
        drop_copies=True,
    )
    return (
        with_previous_ip.groupBy(*partition_keys, "ip_address", "profile_id")
        .agg(
            row_count("plays"),
            F.count_if(F.col("ip_address") != F.col("before")).alias("switches"),
        )
        .groupBy(*partition_keys)
        .agg(
            total("plays"),
            F.count_distinct("ip_address").alias("addresses"),
            F.count_distinct("profile_id").alias("profiles"),
            total("switches"),
        )
        .filter(F.col("addresses") >= min_addresses)
    )


def shared_address_clusters(
    spark: SparkSession, source: str, max_accounts: int = 20
) -> DataFrame:
    """Cluster accounts into connected components linked by shared IP addresses.

    An address used by more than ``max_accounts`` accounts is treated as public and creates no edges.
    """
    db = Database(spark, source)
    accounts = db.lookup("subscribers")
    account_addresses = (
        _with_address(db.plays().select("profile_id", "ip_address").distinct())
        .join(db.lookup("viewer_profiles", "subscriber_id"), "profile_id")
        .join(accounts, "subscriber_id")
        .select(F.col("subscriber_id").alias("node"), "ip_address")
        .distinct()
    )
    components = connected_components(
        build_star_edges(account_addresses, ["ip_address"], max_accounts)
    )
    linked_accounts = materialize(components.withColumnRenamed("node", "subscriber_id"))
    clusters = linked_accounts.groupBy("component").agg(
        F.min("subscriber_id").alias("least"), row_count("size")
    )
    return accounts.join(
        join_summary(linked_accounts, clusters, "component"), "subscriber_id", "left"
    ).select(
        "subscriber_id",
        F.coalesce("least", "subscriber_id").alias("cluster_id"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )


def approx_heavy_addresses(
    spark: SparkSession, source: str, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find heavy hitters: every IP address with at least ``share`` of all plays, and none below ``share - error``.

    Counts come from a fixed-size frequent-items sketch, with an error of at most ``error`` times the total play count.
    """
    plays = _with_address(Database(spark, source).distinct_plays("ip_address"))
    # A sketch tracking k items has an error below 3.5 / k. Allow half of the error on each side of the threshold.
    max_items_tracked = math.ceil(3.5 / (error / 2))
    frequent_items = F.call_function(
        "approx_top_k",
        F.col("ip_address"),
        F.lit(max_items_tracked),
        F.lit(max_items_tracked),
    )
    return (
        plays.agg(frequent_items.alias("frequent"), row_count("total_plays"))
        .select(
            F.inline("frequent").alias("ip_address", "estimated_plays"), "total_plays"
        )
        .filter(F.col("estimated_plays") >= F.col("total_plays") * (share - error / 2))
    )
