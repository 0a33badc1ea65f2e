"""The replay job: validate each batch of the change feed and write the resulting tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.model import ID_NAMES, SUBTYPES, TABLES
from viewledger.operators.changes import (
    remap_ids,
    union_all,
    update_rows,
    with_defaults,
)
from viewledger.operators.claims import find_blocked_claims
from viewledger.operators.ids import highest_id, ids_from_seq
from viewledger.operators.lineage import materialize
from viewledger.operators.rules import is_accepted, is_listed
from viewledger.plans.accounts import IDENTIFIERS, identifier_values, reject_blocked
from viewledger.plans.catalog_changes import removal_time
from viewledger.plans.integrity import (
    current_table,
    id_columns,
    write_tables,
    stored_ids,
)
from viewledger.plans.replay.screening import does, validate_statements
from viewledger.plans.replay.structure import (
    PARENT_COLUMN,
    check_structural_constraints,
)
from viewledger.policy import DELETE, INSERT, UPDATE
from viewledger.session import tuned
from viewledger.sources.database import Database
from viewledger.sources.journal import get_change_journal
from viewledger.sources.statements import PAYLOAD_COLUMNS, NEW_ID_COLUMN

_UNIQUE_TEXT_COLUMNS = {"subscribers": IDENTIFIERS, "studios": ("name",)}
_INSERTABLE_TABLES = [name for name in PAYLOAD_COLUMNS if name not in SUBTYPES]
# Whole-stage codegen would put the long rule expressions in one method, and the JVM does not JIT-compile methods
# above this size.
_HUGE_METHOD_LIMIT_CONF = "spark.sql.codegen.hugeMethodLimit", "8000"


def replay_change_feed(
    spark: SparkSession, source: str, target: str | None = None, stretches: int = 1
) -> DataFrame:
    """Replay the mixed change feed in order across all tables, enforcing every grant and rule.

    Pending statements are split into ``stretches`` batches that are committed sequentially, so an interrupted run
    resumes from the uncommitted batch. Return each statement's verdict and, for an accepted insert, the new row's id.
    """
    db = Database.for_job(spark, source, target)
    journal = get_change_journal(db, "replay_change_feed")
    feed = db.feed("change_feed")
    quantiles = [i / stretches for i in range(1, stretches)]
    upper_bounds = (
        journal.pending(feed).agg(F.percentile_approx("seq", quantiles)).first()[0]
        if quantiles
        else None
    )
    for batch in [
        *(feed.filter(F.col("seq") <= bound) for bound in upper_bounds or ()),
        feed,
    ]:
        pending = journal.pending(batch)
        if journal and pending.isEmpty():
            continue
        with tuned(spark, *_HUGE_METHOD_LIMIT_CONF), db.transaction() as changes:
            accepted = journal.record(
                changes, _evaluate_statements(db, pending, _ids_in_use(db, feed))
            )
            write_tables(changes, _build_table_versions(db, accepted))
    new_row_id = F.when(
        is_accepted() & does(INSERT), F.coalesce("target_id", "id")
    ).alias("new_row_id")
    return journal.entries().select(
        "seq", "actor_role", "table_name", "op", "target_id", "verdict", new_row_id
    )


def _ids_in_use(db: Database, feed: DataFrame) -> DataFrame:
    """Return the stored ids and the highest id referenced by each statement.

    New ids are allocated above these, so that no statement can reference a new row by accident.
    """
    max_referenced_id = F.greatest(*ID_NAMES.values(), *NEW_ID_COLUMN.values())
    return union_all(
        [stored_ids(db, _INSERTABLE_TABLES), feed.select(max_referenced_id.alias("id"))]
    )


def _evaluate_statements(
    db: Database, feed: DataFrame, ids_in_use: DataFrame
) -> DataFrame:
    """Return the statements with their final verdicts.

    ``id`` and the foreign keys hold stable row identities or, for a new row, its assigned id.
    """
    validated = validate_statements(feed)
    refers_to_rows = ~does(INSERT) | ~F.col("table_name").isin(*_UNIQUE_TEXT_COLUMNS)
    outcomes = check_structural_constraints(
        db, validated.filter(is_accepted() & refers_to_rows)
    )
    resolved_cols = {
        "verdict": F.coalesce("outcome", "verdict"),
        "id": F.coalesce("row", "id"),
        **{
            column: F.when(F.isnotnull(column), F.coalesce("parent", column))
            for column in PARENT_COLUMN.values()
        },
    }
    resolved = (
        ids_from_seq(validated, highest_id(ids_in_use))
        .join(outcomes, "seq", "left")
        .withColumns(resolved_cols)
    )
    return _check_unique_text(
        db, materialize(resolved.drop("outcome", "row", "parent"))
    )


def _check_unique_text(db: Database, statements: DataFrame) -> DataFrame:
    """Reject statements that violate a unique constraint on a text column.

    The structural checks do not depend on these verdicts, which affect only new rows and non-key values.
    """
    claims, existing_values = [], []
    for name, columns in _UNIQUE_TEXT_COLUMNS.items():
        table_statements = statements.filter(
            is_accepted() & (F.col("table_name") == name)
        )
        values = identifier_values(table_statements, columns, "seq", "op", "changed")
        claims.append(
            values.filter(does(DELETE) | F.array_contains("changed", F.col("slot")))
        )
        existing_values.append(identifier_values(db.table(name), columns))
    unique_cols = [
        column for columns in _UNIQUE_TEXT_COLUMNS.values() for column in columns
    ]
    return reject_blocked(
        statements,
        find_blocked_claims(union_all(claims), union_all(existing_values)),
        unique_cols,
    )


def _build_table_versions(db: Database, accepted: DataFrame) -> dict[str, DataFrame]:
    """Build the new version of each changed table. Rows are modified by stable identity, and ids are remapped last."""
    id_change_counts = dict(
        accepted.groupBy("table_name").agg(F.count("new_id")).collect()
    )
    tables: dict[str, DataFrame] = {}

    def get_table(name: str) -> DataFrame:
        return tables[name] if name in tables else current_table(db, name)

    for name in sorted(id_change_counts):
        table_statements = accepted.filter(F.col("table_name") == name)
        if name in SUBTYPES:
            column = SUBTYPES[name].column
            updates = table_statements.filter(
                does(DELETE) | is_listed(column)
            ).withColumn("changed", F.lit([column]))
            tables["titles"] = update_rows(get_table("titles"), updates, [column])
        else:
            tables[name] = _apply_statements(get_table(name), name, table_statements)
    for parent in NEW_ID_COLUMN:
        if id_change_counts.get(parent):
            id_changes = accepted.filter(
                (F.col("table_name") == parent) & F.col("new_id").isNotNull()
            )
            id_map = id_changes.groupBy(F.col("id").alias("old_id")).agg(
                F.max_by("new_id", "seq").alias("new_id")
            )
            id_map = materialize(id_map)
            tables |= {
                name: remap_ids(get_table(name), column, id_map)
                for name, column in id_columns(parent).items()
            }
    return tables


def _apply_statements(df: DataFrame, name: str, statements: DataFrame) -> DataFrame:
    remaining = df.join(statements.filter(does(DELETE)), "id", "left_anti")
    if name not in PAYLOAD_COLUMNS:
        return remaining
    columns = list(PAYLOAD_COLUMNS[name])
    inserts = statements.filter(does(INSERT)).select(
        "id", *columns, F.col("changed_at").alias("created_at")
    )
    updates = statements.filter(does(UPDATE))
    if name == "titles":
        columns.append("removed_at")
        changed_cols = F.when(
            is_listed("active"), F.array_append("changed", "removed_at")
        ).otherwise(F.col("changed"))
        updates = updates.withColumns(
            {"removed_at": removal_time(), "changed": changed_cols}
        )
    return update_rows(remaining, updates, columns).unionByName(
        with_defaults(inserts, TABLES[name]).select(*df.columns)
    )
