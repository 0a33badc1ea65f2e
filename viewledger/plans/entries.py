"""Apply statements that write directly to sessions and ledgers, such as back-office corrections.

Statements come from the change feed and their values from ``entry_values``. They have the same effects as the event
feeds: a payment updates the account balance, and a session is billed when it is created or its position advances.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.model import CONSUMPTION, MONEY_LEDGER, SESSION_KEY, SESSIONS, Table
from viewledger.operators.changes import union_all, update_rows
from viewledger.operators.ids import highest_id, ids_from_seq
from viewledger.operators.lineage import materialize
from viewledger.operators.ordered import previous, scan
from viewledger.operators.rules import (
    any_of,
    check_foreign_keys,
    check_unique,
    is_accepted,
    is_listed,
    apply_rules,
    row_rules,
)
from viewledger.plans.payments import post_entries, evaluate_requests
from viewledger.plans.playback import WRITTEN_COLUMNS
from viewledger.policy import DELETE, INSERT, UPDATE, append_only_rule, grant_rules
from viewledger.sources.database import Database, Transaction
from viewledger.sources.journal import Journal

# Session columns that an update may set. The profile and item are immutable.
_UPDATABLE_COLUMNS = ["position_seconds", "completed"]
_STATEMENT_COLUMNS = (
    "seq",
    "changed_at",
    "actor_role",
    "table_name",
    "op",
    "entry_id",
    "changed",
)


def apply_entry_statements(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply consumption and money ledger statements and session inserts and updates, in order and as one version.

    Returns each statement's verdict, billed seconds and resulting balance. A statement with no ``entry_values`` row
    gets null values, and updates only match sessions that existed before the run. Session deletes are handled by
    ``replay_change_feed``, and the access log is only populated from its own feed.
    """
    db = Database.for_job(spark, source, target)
    journal = Journal(db, "entry_statements")
    is_ledger_op = any_of(
        _matches_operation(ledger, INSERT, UPDATE, DELETE)
        for ledger in (CONSUMPTION, MONEY_LEDGER)
    )
    statements = (
        db.feed("change_feed")
        .filter(is_ledger_op | _matches_operation(SESSIONS, INSERT, UPDATE))
        .select(*_STATEMENT_COLUMNS)
    )
    with_values = (
        journal.pending(statements)
        .distinct()
        .join(db.feed("entry_values"), "seq", "left")
    )
    validated = materialize(
        apply_rules(with_values, grant_rules() | append_only_rule())
    )
    authorized = validated.filter(is_accepted())
    evaluated = [
        validated.filter(~is_accepted()),
        _evaluate_consumption_inserts(
            db, authorized.filter(_matches_operation(CONSUMPTION, INSERT))
        ),
        _evaluate_session_inserts(
            db, authorized.filter(_matches_operation(SESSIONS, INSERT))
        ),
        _evaluate_session_updates(
            journal, authorized.filter(_matches_operation(SESSIONS, UPDATE))
        ),
        evaluate_requests(
            journal,
            authorized.filter(_matches_operation(MONEY_LEDGER, INSERT)).drop("verdict"),
        ),
    ]
    with db.transaction() as txn:
        accepted = journal.record(txn, union_all(evaluated))
        _write_entries(txn, accepted.withColumnRenamed("changed_at", "recorded_at"))
        _write_sessions(txn, accepted.filter(F.isnotnull("updated_at")))
    return journal.entries().select(
        "seq", "table_name", "op", "verdict", "billed_seconds", "balance_after"
    )


def _matches_operation(table: Table, *ops: str) -> Column:
    return (F.col("table_name") == table.name) & F.col("op").isin(*ops)


def _validate_inserts(
    db: Database, inserts: DataFrame, table: Table, columns: Sequence[str]
) -> DataFrame:
    return check_foreign_keys(
        apply_rules(inserts, row_rules(table, columns)), db.parents(table)
    )


def _evaluate_consumption_inserts(db: Database, inserts: DataFrame) -> DataFrame:
    validated = _validate_inserts(db, inserts, CONSUMPTION, [*SESSION_KEY, "seconds"])
    return validated.withColumn(
        "billed_seconds", F.when(is_accepted(), F.col("seconds"))
    )


def _evaluate_session_inserts(db: Database, inserts: DataFrame) -> DataFrame:
    """Validate new sessions and bill up to their initial position. The key is a struct for null-safe equality."""
    key = F.struct(*SESSION_KEY).alias("session")
    validated = _validate_inserts(db, inserts, SESSIONS, WRITTEN_COLUMNS).select(
        "*", key
    )
    derived_columns = {
        "billed_seconds": F.when(is_accepted(), F.col("position_seconds")),
        "updated_at": F.col("changed_at"),
    }
    return (
        check_unique(validated, ["session"], db.table(SESSIONS.name).select(key))
        .drop("session")
        .withColumns(derived_columns)
    )


def _evaluate_session_updates(journal: Journal, updates: DataFrame) -> DataFrame:
    """Validate updates and bill each for its advance past the previous position. No-ops get a null ``updated_at``."""
    stored_columns = [
        F.col(column).alias(f"stored_{column}") for column in _UPDATABLE_COLUMNS
    ]
    existing = journal.db.table(SESSIONS.name).select(
        "id", *SESSION_KEY, *stored_columns
    )
    assigned_values = {
        column: F.when(is_listed(column), F.col(column))
        for column in _UPDATABLE_COLUMNS
    }
    joined = (
        updates.drop(*SESSION_KEY)
        .withColumns(assigned_values)
        .join(existing, F.col("entry_id") == F.col("id"), "left")
    )
    rules = {
        "unknown_column": F.size(F.array_except("changed", F.lit(_UPDATABLE_COLUMNS)))
        > 0,
        **row_rules(SESSIONS, _UPDATABLE_COLUMNS, listed_only=True),
        "missing": F.isnull("id"),
    }
    was_applied = is_accepted() & _matches_operation(SESSIONS, UPDATE)
    validated = materialize(
        journal.reject_stale(apply_rules(joined, rules), ["entry_id"], was_applied)
    )
    scan_steps = {
        f"earlier_{column}": previous(F.when(is_accepted(), F.col(column)))
        for column in _UPDATABLE_COLUMNS
    }
    previous_values = {
        column: F.coalesce(f"earlier_{column}", f"stored_{column}")
        for column in _UPDATABLE_COLUMNS
    }
    seconds_advanced = F.greatest(
        F.col("position_seconds") - previous_values["position_seconds"], F.lit(0)
    )
    has_changes = any_of(
        F.col(column) != previous_values[column] for column in _UPDATABLE_COLUMNS
    )
    derived_columns = {
        "billed_seconds": F.when(is_accepted(), seconds_advanced),
        "updated_at": F.when(has_changes, F.col("changed_at")),
    }
    return (
        scan(validated, ["entry_id"], ["seq"], scan_steps)
        .withColumns(derived_columns)
        .select(*updates.columns, *derived_columns)
    )


def _write_entries(txn: Transaction, accepted: DataFrame) -> None:
    post_entries(txn, accepted.filter(_matches_operation(MONEY_LEDGER, INSERT)))
    billed = accepted.filter(
        _matches_operation(CONSUMPTION, INSERT) | (F.col("billed_seconds") > 0)
    )
    entries = billed.withColumn("seconds", F.col("billed_seconds"))
    txn.append(
        CONSUMPTION.name, ids_from_seq(entries, txn.highest_id(CONSUMPTION.name))
    )


def _write_sessions(txn: Transaction, session_changes: DataFrame) -> None:
    if session_changes.isEmpty():
        return
    existing = txn.db.table(SESSIONS.name)
    inserts = session_changes.filter(_matches_operation(SESSIONS, INSERT)).withColumn(
        "started_at", F.col("changed_at")
    )
    update_metadata = {
        "id": F.col("entry_id"),
        "changed": F.array_append("changed", "updated_at"),
    }
    updates = session_changes.filter(_matches_operation(SESSIONS, UPDATE)).withColumns(
        update_metadata
    )
    updated_sessions = update_rows(
        existing, updates, [*_UPDATABLE_COLUMNS, "updated_at"]
    )
    txn.replace(
        SESSIONS.name,
        updated_sessions.union(
            ids_from_seq(inserts, highest_id(existing)).select(*existing.columns)
        ),
    )
