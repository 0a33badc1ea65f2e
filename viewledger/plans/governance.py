"""Role-based access control: authorize incoming statements and publish the datasets each role may read.

Spark has no built-in grants. These jobs select each role's data; permissions on the output folders enforce access.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.defaults import AS_OF
from viewledger.operators.changes import row_counts
from viewledger.operators.rules import first_violated_rule
from viewledger.plans.engagement import ENGAGEMENT_VIEW, engagement_view
from viewledger.policy import (
    LEDGERS,
    READ_GRANTS,
    append_only_rule,
    denied_columns,
    grant_rules,
)
from viewledger.session import run_in_parallel
from viewledger.sources.database import Database
from viewledger.sources.files import Folder, new_scratch_path, withdraw_stale_versions
from viewledger.sources.journal import Journal


def screen_changes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Check each statement against the role policy, and store allowed and denied statements separately."""
    db = Database.for_job(spark, source, target)
    journal = Journal(db, "screen_changes")
    pending = journal.pending(db.feed("change_feed"))
    evaluated = pending.distinct().withColumn(
        "verdict", first_violated_rule(grant_rules(), "allowed")
    )
    with db.transaction() as txn:
        journal.record(txn, evaluated, F.col("verdict") == "allowed")
    denied_column_names = F.when(
        F.col("verdict") == "denied_column", F.array_join(denied_columns(), ",")
    )
    return journal.entries().select(
        "seq",
        "actor_role",
        "table_name",
        "op",
        "verdict",
        denied_column_names.alias("denied_columns"),
    )


def guard_append_only(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Reject all updates and deletes on ledger tables, regardless of role."""
    db = Database.for_job(spark, source, target)
    journal = Journal(db, "guard_append_only")
    ledger_statements = db.feed("change_feed").filter(
        F.col("table_name").isin(*LEDGERS)
    )
    pending = journal.pending(
        ledger_statements.select(
            "seq", "table_name", "op", "actor_role", "entry_id", "changed", "changed_at"
        )
    )
    evaluated = pending.distinct().withColumn(
        "verdict", first_violated_rule(append_only_rule(), "passed")
    )
    with db.transaction() as txn:
        journal.record(txn, evaluated, F.col("verdict") == "passed")
    return journal.entries().drop("changed", "changed_at")


def granted_datasets(
    role: str, requested: Sequence[str] | None = None
) -> Sequence[str]:
    """Return the requested datasets, or all the role may read. Raises ``PermissionError`` for anything not granted."""
    if role not in READ_GRANTS:
        raise PermissionError(f"unknown role {role!r}")
    if denied := sorted(set(requested or ()) - set(READ_GRANTS[role])):
        raise PermissionError(f"role {role!r} may not read {', '.join(denied)}")
    return READ_GRANTS[role] if requested is None else requested


def _read_dataset(db: Database, name: str, as_of: date) -> DataFrame:
    if name == ENGAGEMENT_VIEW:
        return engagement_view(db, as_of)
    return db.distinct_plays() if name == "access_logs" else db.table(name)


def publish_for_role(
    db: Database,
    location: str,
    role: str,
    datasets: Sequence[str] | None = None,
    as_of: date = AS_OF,
) -> Database:
    """Publish copies of a role's datasets under ``<location>/<role>``, with no references to external files.

    Previously published data is moved to ``<location>/_withdrawn``.
    """
    dataset_names = granted_datasets(role, datasets)
    role_db = Database.standalone(db.spark, f"{location}/{role}")
    with role_db.transaction() as txn:
        txn.version.tables.clear()
        for name in dataset_names:
            txn.rewrite(name, _read_dataset(db, name, as_of))
    current_folders = [
        folder
        for stored_table in role_db.version.tables.values()
        for folder in stored_table.folders
    ]
    withdraw_stale_versions(
        Folder(db.spark, location), role, READ_GRANTS[role], current_folders
    )
    return role_db


def publish_for_roles(
    spark: SparkSession, source: str, target: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Publish the datasets each role may read, then read them back to report their row counts and column names."""
    db = Database(spark, source)
    location = target or new_scratch_path(spark, "published")
    role_dbs = run_in_parallel(
        spark,
        [
            partial(publish_for_role, db, location, role, as_of=as_of)
            for role in READ_GRANTS
        ],
    )
    published_datasets = {}
    for (role, dataset_names), role_db in zip(READ_GRANTS.items(), role_dbs):
        for name in dataset_names:
            df = role_db.table(name)
            published_datasets[role, name, ",".join(sorted(df.columns))] = df
    counts = row_counts(published_datasets, ["role_name", "dataset", "column_names"])
    return counts.select("role_name", "dataset", "row_count", "column_names")
