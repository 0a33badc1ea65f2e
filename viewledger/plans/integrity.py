"""Enforce referential integrity with ``ON DELETE RESTRICT`` and ``ON UPDATE CASCADE`` semantics."""

from __future__ import annotations

from collections.abc import Callable, Container, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.functions.totals import row_count, total
from viewledger.model import ID_NAMES, SUBTYPES, TABLES
from viewledger.operators.changes import remap_ids, union_all, update_rows
from viewledger.operators.joins import join_summary
from viewledger.operators.lineage import materialize
from viewledger.operators.moves import resolve_id_moves
from viewledger.operators.rules import (
    ACCEPTED,
    check_target,
    check_unique,
    first_violated_rule,
    flag_parent_exists,
    keep_last,
    apply_rules,
)
from viewledger.plans.catalog_changes import write_titles
from viewledger.policy import ADMIN, DELETE, UPDATE
from viewledger.sources.database import Database, Transaction
from viewledger.sources.journal import Journal, get_change_journal
from viewledger.sources.statements import (
    NEW_ID_COLUMN,
    column_by_table,
    filter_statements,
)

# Parent tables whose ids are updated by the ``key_changes`` feed.
KEYED_PARENTS = ("subscribers", "studios", "episodes")


def current_table(db: Database, name: str) -> DataFrame:
    """Return a table by name. Play events serve as ``access_logs`` even before they have been ingested."""
    return db.log_table() if name == "access_logs" else db.table(name)


def write_tables(txn: Transaction, tables: dict[str, DataFrame]) -> None:
    """Write new table versions. Append-only ledgers are allowed, since a cascaded id does not count as an edit."""
    for name, df in tables.items():
        if name == "titles":
            write_titles(txn, df)
        elif TABLES[name].append_only:
            txn.rewrite(name, df)
        else:
            txn.replace(name, df)


def stored_ids(db: Database, table_names: Iterable[str]) -> DataFrame:
    """Return ``(table_name, id)`` for every row in the given tables."""
    return union_all(
        db.table(name).select(F.lit(name).alias("table_name"), "id")
        for name in table_names
    )


def child_counts(
    db: Database, parent_keys: DataFrame, child_tables: Container[str] = TABLES
) -> DataFrame:
    """Count ``child_rows`` for each ``(table_name, id)`` in ``parent_keys`` with direct children in ``child_tables``.

    Each table is scanned once and filtered to ``parent_keys`` before aggregating. ``parent_keys`` should be backed by
    a table, so that Spark can tell whether it is small enough to broadcast.
    """
    join_keys, references = ["table_name", "id"], []
    for name, table in TABLES.items():
        parents = {"id": "titles"} if name in SUBTYPES else table.parents
        if parents and name in child_tables:
            is_raw_feed = name == "access_logs" and not db.stored(name)
            df, dedup_keys = (
                (db.plays(), ["seq"]) if is_raw_feed else (db.table(name), [])
            )
            foreign_keys = df.select(
                *dedup_keys,
                *(F.col(column).alias(parent) for column, parent in parents.items()),
            )
            children = (
                foreign_keys.unpivot(dedup_keys, list(parents.values()), *join_keys)
                .dropna()
                .join(parent_keys, join_keys, "semi")
            )
            references.append(children.distinct() if is_raw_feed else children)
    return union_all(references).groupBy(*join_keys).agg(row_count("child_rows"))


def restrict_delete(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply admin deletes to unreferenced rows. Each request is evaluated independently against the stored tables."""
    db = Database.for_job(spark, source, target)
    journal = get_change_journal(db, "restrict_delete")
    statements = filter_statements(db.feed("change_feed"), ADMIN, DELETE, *ID_NAMES)
    requests = journal.pending(
        statements.select("seq", "table_name", column_by_table(ID_NAMES).alias("id"))
    ).distinct()
    join_keys = ["table_name", "id"]
    targets = materialize(stored_ids(db, ID_NAMES).join(requests, join_keys, "semi"))
    reference_counts = targets.join(
        child_counts(db, targets), join_keys, "left"
    ).fillna(0, ["child_rows"])
    rules = {
        "missing": F.col("child_rows").isNull(),
        "restricted": F.col("child_rows") > 0,
    }
    evaluated = join_summary(requests, reference_counts, join_keys, "left").withColumn(
        "verdict", first_violated_rule(rules, "deleted")
    )
    with db.transaction() as txn:
        write_tables(
            txn,
            _apply_deletes(
                db, journal.record(txn, evaluated, F.col("verdict") == "deleted")
            ),
        )
    return journal.entries().select(
        "seq",
        "table_name",
        F.col("id").alias("target_id"),
        F.zeroifnull("child_rows").alias("child_rows"),
        "verdict",
    )


def _apply_deletes(db: Database, deletes: DataFrame) -> dict[str, DataFrame]:
    """Return the affected tables with deletes applied. Deleting a subtype row nulls its column in ``titles``."""
    tables: dict[str, DataFrame] = {}
    for (name,) in sorted(deletes.select("table_name").distinct().collect()):
        table_deletes = deletes.filter(F.col("table_name") == name)
        base_table = "titles" if name in SUBTYPES else name
        df = tables[base_table] if base_table in tables else db.table(base_table)
        if name in SUBTYPES:
            column = SUBTYPES[name].column
            null_updates = table_deletes.withColumns(
                {"changed": F.lit([column]), column: F.lit(None)}
            )
            tables[base_table] = update_rows(df, null_updates, [column])
        else:
            tables[base_table] = df.join(table_deletes, "id", "left_anti")
    return tables


def id_columns(parent: str) -> dict[str, str]:
    """Map ``parent`` to its primary key and each referencing table to its foreign key. Subtypes share the title id."""
    parent_tables = {parent, *SUBTYPES} if parent == "titles" else {parent}
    foreign_keys = [
        (name, column, referenced_table)
        for name, table in TABLES.items()
        for column, referenced_table in table.parents.items()
    ]
    return {parent: "id"} | {
        name: column
        for name, column, referenced_table in foreign_keys
        if referenced_table in parent_tables
    }


def cascade_key_update(txn: Transaction, parent: str, id_map: DataFrame) -> None:
    """Update ids in any parent table and cascade the change to all referencing tables.

    ``id_map`` has one ``(old_id, new_id)`` per row to update. The new ids must not already be in use.
    """
    columns = id_columns(parent)
    write_tables(
        txn,
        {
            name: remap_ids(current_table(txn.db, name), columns[name], id_map)
            for name in columns
        },
    )


def _cascade_and_report(
    db: Database, parent: str, build_report: Callable[[Database, DataFrame], DataFrame]
) -> DataFrame:
    """Update ids in ``parent`` and its referencing tables, and write a change report in the same version."""
    journal = get_change_journal(db, f"renumber_{parent}")
    statements = filter_statements(
        db.feed("change_feed"), ADMIN, UPDATE, parent
    ).filter(F.col(NEW_ID_COLUMN[parent]).isNotNull())
    requests = statements.select("seq", ID_NAMES[parent], NEW_ID_COLUMN[parent]).toDF(
        "seq", "old_id", "new_id"
    )
    existing = db.table(parent)
    pending = (
        journal.pending(requests).distinct().withColumn("verdict", F.lit(ACCEPTED))
    )
    target_checked = check_target(keep_last(pending, "old_id"), "old_id", existing)
    validated = apply_rules(
        flag_parent_exists(target_checked, "new_id", existing, "taken"),
        {"id_taken": F.col("taken")},
    ).drop("taken")
    report_table = f"reports/renumber_{parent}"
    with db.transaction() as txn:
        id_map = journal.record(txn, check_unique(validated, ["new_id"])).select(
            "old_id", "new_id"
        )
        if not id_map.isEmpty():
            cascade_key_update(txn, parent, id_map)
        txn.append(report_table, build_report(db, id_map))
    return db.table(report_table)


def cascade_title_ids(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Update title ids and cascade to episodes, sessions, consumption and the access log. Returns each changed row."""
    return _cascade_and_report(
        Database.for_job(spark, source, target),
        "titles",
        partial(_report_remapped_rows, "titles"),
    )


def _report_remapped_rows(parent: str, db: Database, id_map: DataFrame) -> DataFrame:
    reports = []
    for name, column in id_columns(parent).items():
        df = (
            db.plays().withColumn("id", F.col("seq"))
            if name == "access_logs"
            else db.table(name)
        )
        references = df.select(
            F.lit(name).alias("table_name"),
            F.col("id").alias("row_id"),
            F.col(column).alias("old_id"),
        )
        remapped = references.join(id_map, "old_id").select(
            *references.columns, "new_id"
        )
        reports.append(remapped.distinct() if name == "access_logs" else remapped)
    return union_all(reports)


def cascade_profile_ids(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Update profile ids and cascade to sessions, consumption and plays. Returns totals for each updated profile."""
    return _cascade_and_report(
        Database.for_job(spark, source, target),
        "viewer_profiles",
        _report_profile_totals,
    )


def _report_profile_totals(db: Database, id_map: DataFrame) -> DataFrame:
    join_key = F.col("profile_id").alias("old_id")
    session_counts = (
        db.table("play_sessions").groupBy(join_key).agg(row_count("session_rows"))
    )
    consumption_totals = (
        db.table("consumption")
        .groupBy(join_key)
        .agg(row_count("consumption_rows"), total("seconds"))
    )
    affected_plays = (
        db.plays()
        .select(join_key, "seq")
        .join(id_map, "old_id", "left_semi")
        .distinct()
    )
    play_counts = affected_plays.groupBy("old_id").agg(row_count("log_rows"))
    totals = (
        id_map.join(session_counts, "old_id", "left")
        .join(consumption_totals, "old_id", "left")
        .join(play_counts, "old_id", "left")
    )
    return totals.fillna(0).select(
        "old_id", "new_id", "session_rows", "consumption_rows", "log_rows", "seconds"
    )


def cascade_parent_ids(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Update subscriber, studio and episode ids in request order, and cascade to all referencing tables.

    Each request updates the row that currently has its target id and frees that id, so chained updates and swaps work.
    Returns each row with a net change to its primary or foreign key.
    """
    db = Database.for_job(spark, source, target)
    journal = Journal(db, "key_changes")
    statements = db.feed("key_changes").filter(
        (F.col("actor_role") == ADMIN) & F.col("table_name").isin(*KEYED_PARENTS)
    )
    old_id, new_id = (
        column_by_table({name: prefix + ID_NAMES[name] for name in KEYED_PARENTS})
        for prefix in ("", "new_")
    )
    requests = statements.select(
        "seq", "table_name", old_id.alias("old_id"), new_id.alias("new_id")
    )
    pending = materialize(journal.pending(requests).distinct())
    outcomes = resolve_id_moves(pending.dropna(), stored_ids(db, KEYED_PARENTS))
    verdict = F.coalesce(
        "outcome",
        first_violated_rule({"missing": F.col("old_id").isNull()}, "not_null"),
    )
    evaluated = (
        pending.join(outcomes, "seq", "left")
        .withColumn("verdict", verdict)
        .drop("outcome")
    )
    report_table = "reports/renumber_parents"
    reports = []
    with db.transaction() as txn:
        accepted_by_row = journal.record(txn, evaluated).groupBy(
            "table_name", F.col("row").alias("old_id")
        )
        net_id_changes = materialize(
            accepted_by_row.agg(F.max_by("new_id", "seq").alias("new_id")).filter(
                "old_id != new_id"
            )
        )
        for parent in KEYED_PARENTS:
            id_map = net_id_changes.filter(F.col("table_name") == parent).drop(
                "table_name"
            )
            if not id_map.isEmpty():
                cascade_key_update(txn, parent, id_map)
            reports.append(_report_remapped_rows(parent, db, id_map))
        txn.append(report_table, union_all(reports))
    return db.table(report_table)
