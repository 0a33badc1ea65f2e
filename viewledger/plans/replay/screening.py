"""Stateless, per-statement validation: grants, append-only ledgers and value rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.model import ID_NAMES, SUBTYPES, TABLES
from viewledger.operators.lineage import materialize
from viewledger.operators.rules import (
    ACCEPTED,
    first_violated_rule,
    is_accepted,
    is_listed,
    apply_rules,
    row_rules,
    normalize_enum_codes,
)
from viewledger.policy import DELETE, INSERT, UPDATE, append_only_rule, grant_rules
from viewledger.sources.statements import (
    PAYLOAD_COLUMNS,
    NEW_ID_COLUMN,
    inserted_value,
    column_by_table,
)


def does(op: str) -> Column:
    return F.col("op") == op


def validate_statements(feed: DataFrame) -> DataFrame:
    """Return each distinct statement with its preliminary verdict, ``target_id``, ``new_id`` and the values it sets.

    ``changed`` is reduced to the columns that are actually set. For an insert, these are all the payload columns.
    """
    table_name = F.col("table_name")
    payload_cols = column_by_table(
        {name: F.lit(list(columns)) for name, columns in PAYLOAD_COLUMNS.items()}
    )
    updatable_cols = F.when(
        table_name.isin(*NEW_ID_COLUMN), F.array_append(payload_cols, "id")
    ).otherwise(payload_cols)
    new_id = F.when(does(UPDATE), column_by_table(NEW_ID_COLUMN))
    format_rules = {
        "unknown_statement": ~table_name.isin(*TABLES)
        | ~F.col("op").isin(INSERT, UPDATE, DELETE),
        "unknown_column": does(UPDATE)
        & (F.size(F.array_except("changed", updatable_cols)) > 0),
        # Statements on sessions and ledgers have no payload, so the only valid operation is deleting a session.
        "no_values": payload_cols.isNull() & ~does(DELETE),
        "not_null": does(UPDATE) & is_listed("id") & new_id.isNull(),
    }
    target_id = column_by_table(ID_NAMES).otherwise(F.col("entry_id"))
    changed_cols = F.when(does(INSERT), payload_cols).when(
        does(UPDATE), F.array_intersect("changed", payload_cols)
    )
    table_by_column = {
        column: TABLES[name]
        for name, columns in PAYLOAD_COLUMNS.items()
        for column in columns
    }
    flattened = apply_rules(
        feed, grant_rules() | append_only_rule() | format_rules
    ).select(
        "seq",
        "changed_at",
        "actor_role",
        "table_name",
        "op",
        "verdict",
        F.when(~does(INSERT) | table_name.isin(*SUBTYPES), target_id).alias(
            "target_id"
        ),
        new_id.alias("new_id"),
        changed_cols.alias("changed"),
        *(
            inserted_value(table, column).alias(column)
            for column, table in table_by_column.items()
        ),
    )
    statements = flattened.distinct().withColumns(
        {column: F.when(is_listed(column), F.col(column)) for column in table_by_column}
    )
    violations = {}
    for name, columns in PAYLOAD_COLUMNS.items():
        statements = normalize_enum_codes(statements, TABLES[name])
        violations[name] = first_violated_rule(
            row_rules(TABLES[name], columns, listed_only=True)
        )
    verdict = F.when(
        is_accepted(), column_by_table(violations).otherwise(ACCEPTED)
    ).otherwise(F.col("verdict"))
    return materialize(statements.withColumn("verdict", verdict))
