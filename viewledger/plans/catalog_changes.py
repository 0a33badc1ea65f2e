"""Back-office changes to the catalog: new studios, titles, subtypes and episodes, and title retirements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.functions.text import collate_insensitive
from viewledger.model import EPISODE_KEY, EPISODES, STUDIOS, SUBTYPES, TABLES, TITLES
from viewledger.operators.changes import union_all, update_rows, with_defaults
from viewledger.operators.ids import assign_ids, highest_id
from viewledger.operators.rules import (
    check_foreign_keys,
    check_target,
    check_unique,
    is_accepted,
    apply_rules,
    row_rules,
)
from viewledger.operators.slicing import sample_for_skew
from viewledger.plans.catalog import title_seconds
from viewledger.policy import ADMIN, INSERT
from viewledger.sources.database import Database, Transaction
from viewledger.sources.journal import get_change_journal
from viewledger.sources.statements import (
    get_column_updates,
    inserted_value,
    validate_inserts,
    filter_statements,
)


def write_titles(txn: Transaction, titles: DataFrame) -> None:
    """Overwrite the titles table and sync the movie and series tables if they exist."""
    txn.replace("titles", titles)
    for table_name, subtype in SUBTYPES.items():
        if txn.db.stored(table_name):
            txn.replace(
                table_name,
                titles.filter(
                    (F.col("kind") == subtype.kind) & F.col(subtype.column).isNotNull()
                ),
            )


def removal_time() -> Column:
    """Derive ``removed_at`` for an update to ``active``: ``changed_at`` when retiring, null when restoring."""
    return F.when(~F.col("active"), F.col("changed_at"))


def register_studios(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Insert new studios whose names are unique, ignoring case, accents and trailing spaces."""
    db = Database.for_job(spark, source, target)
    journal = get_change_journal(db, "register_studios")
    studios = db.table("studios")
    feed = journal.pending(
        filter_statements(db.feed("change_feed"), ADMIN, INSERT, "studios")
    )
    requests = validate_inserts(feed, ADMIN, STUDIOS).withColumn(
        "name_key", collate_insensitive("name")
    )
    validated = check_unique(
        requests,
        ["name_key"],
        studios.withColumn("name_key", collate_insensitive("name")),
    ).drop("name_key")
    with db.transaction() as txn:
        accepted = journal.record(
            txn,
            assign_ids(
                validated, highest_id(studios), is_accepted(), sample_for_skew(feed)
            ),
        )
        txn.append("studios", with_defaults(accepted, STUDIOS))
    return journal.entries().select(
        "seq", "name", "verdict", F.col("id").alias("new_id")
    )


def add_titles(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Validate new titles, apply column defaults and insert them. Each must reference an existing studio."""
    db = Database.for_job(spark, source, target)
    journal = get_change_journal(db, "add_titles")
    requests = journal.pending(validate_inserts(db.feed("change_feed"), ADMIN, TITLES))
    with db.transaction() as txn:
        accepted = journal.record(txn, check_foreign_keys(requests, db.parents(TITLES)))
        txn.append(
            "titles",
            with_defaults(assign_ids(accepted, highest_id(db.table("titles"))), TITLES),
        )
    return journal.entries().select(
        "seq", "studio_id", "kind", "rating", "active", "verdict"
    )


def add_title_subtypes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Add movie and series subtype rows, rejecting those whose title is missing or has a different kind."""
    db = Database.for_job(spark, source, target)
    journal = get_change_journal(db, "add_title_subtypes")
    feed = journal.pending(
        filter_statements(db.feed("change_feed"), ADMIN, INSERT, *SUBTYPES)
    )
    titles = db.table("titles")
    validated = union_all(
        _validate_subtype_rows(feed, titles, table_name) for table_name in SUBTYPES
    )
    with db.transaction() as txn:
        accepted = journal.record(txn, check_unique(validated, ["title_id"]))
        columns = [subtype.column for subtype in SUBTYPES.values()]
        write_titles(
            txn,
            update_rows(titles, accepted.withColumnRenamed("title_id", "id"), columns),
        )
    return journal.entries().select("seq", "table_name", "title_id", "verdict")


def _validate_subtype_rows(
    feed: DataFrame, titles: DataFrame, table_name: str
) -> DataFrame:
    table = TABLES[table_name]
    subtype = SUBTYPES[table_name]
    value = inserted_value(table, subtype.column).alias(subtype.column)
    requests = (
        feed.filter(F.col("table_name") == table_name)
        .select("seq", "table_name", "title_id", value)
        .distinct()
    )
    parents = titles.select(
        F.col("id").alias("title_id"),
        "kind",
        F.col(subtype.column).isNotNull().alias("taken"),
    )
    rules = {
        "subtype": ~F.col("kind").eqNullSafe(subtype.kind),
        **row_rules(table, [subtype.column]),
        "duplicate": F.col("taken"),
    }
    validated = apply_rules(requests.join(parents, "title_id", "left"), rules)
    return validated.drop("kind", "taken").withColumn(
        "changed", F.lit([subtype.column])
    )


def add_episodes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Insert episodes for existing series, enforcing a unique (series, season, episode number) key."""
    db = Database.for_job(spark, source, target)
    journal = get_change_journal(db, "add_episodes")
    episodes = db.table("episodes")
    requests = journal.pending(
        validate_inserts(db.feed("change_feed"), ADMIN, EPISODES)
    )
    validated = check_unique(
        check_foreign_keys(requests, db.parents(EPISODES)), EPISODE_KEY, episodes
    )
    with db.transaction() as txn:
        txn.append(
            "episodes", assign_ids(journal.record(txn, validated), highest_id(episodes))
        )
    return journal.entries().select("seq", *EPISODE_KEY, "verdict")


def retire_titles(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Soft-delete or restore titles via ``active``, and report each title's watch time, which remains billable.

    The latest accepted request for each title takes precedence.
    """
    db = Database.for_job(spark, source, target)
    journal = get_change_journal(db, "retire_titles")
    old_titles = db.table("titles")
    requests = journal.pending(
        get_column_updates(db.feed("change_feed"), ADMIN, TITLES, "active")
    )
    with db.transaction() as txn:
        accepted = journal.record(
            txn,
            check_target(
                apply_rules(requests, row_rules(TITLES, ["active"])), "id", old_titles
            ),
        )
        columns = ["active", "removed_at"]
        updates = accepted.withColumns(
            {"removed_at": removal_time(), "changed": F.lit(columns)}
        )
        txn.replace("titles", update_rows(old_titles, updates, columns))
    title_totals = title_seconds(db, db.table("consumption"))
    return (
        old_titles.select("id", F.col("active").alias("was_active"))
        .join(db.table("titles"), "id")
        .withColumnRenamed("id", "title_id")
        .join(title_totals, "title_id", "left")
        .select(
            "title_id",
            "was_active",
            "active",
            "removed_at",
            F.zeroifnull("seconds").alias("kept_seconds"),
        )
    )
