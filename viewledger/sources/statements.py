"""Readers for the change feed, where each row is an attempted insert, update or delete on any table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.model import ID_NAMES, Table
from viewledger.operators.rules import (
    is_listed,
    apply_rules,
    row_rules,
    normalize_enum_codes,
)
from viewledger.policy import INSERT, UPDATE

# Updates and deletes identify their target row by the ``ID_NAMES`` column. These columns hold its new id.
NEW_ID_COLUMN = {"viewer_profiles": "new_profile_id", "titles": "new_title_id"}

# The columns of each table that a statement's payload can set.
PAYLOAD_COLUMNS = {
    "subscribers": (
        "full_name",
        "email",
        "tax_id",
        "state",
        "payment_method",
        "status",
        "balance",
    ),
    "viewer_profiles": (
        "subscriber_id",
        "display_name",
        "birth_date",
        "is_child",
        "max_rating",
    ),
    "studios": ("name", "country"),
    "titles": ("studio_id", "name", "kind", "rating", "release_year", "active"),
    "movies": ("duration_seconds",),
    "series": ("season_count",),
    "episodes": (
        "series_id",
        "season",
        "episode_number",
        "episode_name",
        "duration_seconds",
    ),
}

# Foreign keys are stored in the feed's top-level id columns; all other values are in ``new_values``.
_PARENT_COLUMN = {
    "subscriber_id": "subscriber_id",
    "studio_id": "studio_id",
    "series_id": "title_id",
}


def filter_statements(feed: DataFrame, role: str, op: str, *tables: str) -> DataFrame:
    """Filter statements by role, operation and table, without deduplicating."""
    return feed.filter(
        (F.col("actor_role") == role)
        & (F.col("op") == op)
        & F.col("table_name").isin(*tables)
    )


def column_by_table(columns: Mapping[str, Column | str]) -> Column:
    """Return the column mapped to each statement's table, or null for unmapped tables."""
    case_expr = F.when(F.lit(False), F.lit(None))
    for table, column in columns.items():
        case_expr = case_expr.when(
            F.col("table_name") == table,
            F.col(column) if isinstance(column, str) else column,
        )
    return case_expr


def payload_value(column: str) -> Column:
    """Return a statement's payload value for a column, whether or not it is listed in ``changed``."""
    return F.col(_PARENT_COLUMN.get(column, f"new_values.{column}"))


def inserted_value(table: Table, column: str) -> Column:
    """Return the value to insert, using the column default if omitted. Explicit nulls are preserved."""
    if column in _PARENT_COLUMN:
        return payload_value(column)
    return F.when(is_listed(column), payload_value(column)).otherwise(
        F.lit(table.fields[column].default)
    )


def get_inserts(feed: DataFrame, role: str, table: Table) -> DataFrame:
    """Return a role's deduplicated inserts with ``seq`` and the payload columns."""
    values = [
        inserted_value(table, column).alias(column)
        for column in PAYLOAD_COLUMNS[table.name]
    ]
    return (
        filter_statements(feed, role, INSERT, table.name)
        .select("seq", *values)
        .distinct()
    )


def validate_inserts(feed: DataFrame, role: str, table: Table) -> DataFrame:
    """Validate the rows from ``get_inserts`` against the table's row rules."""
    return normalize_enum_codes(
        apply_rules(
            get_inserts(feed, role, table),
            row_rules(table, PAYLOAD_COLUMNS[table.name]),
        ),
        table,
    )


def get_updates(
    feed: DataFrame, role: str, table: Table, columns: Sequence[str]
) -> DataFrame:
    """Return a role's deduplicated updates with ``seq``, ``changed_at``, target ``id``, ``changed`` and ``columns``."""
    target_id = F.col(ID_NAMES[table.name]).alias("id")
    values = [payload_value(column).alias(column) for column in columns]
    updates = filter_statements(feed, role, UPDATE, table.name).select(
        "seq", "changed_at", target_id, "changed", *values
    )
    return normalize_enum_codes(updates.distinct(), table)


def validate_updates(
    feed: DataFrame, role: str, table: Table, columns: Sequence[str]
) -> DataFrame:
    """Validate the rows from ``get_updates``: only ``columns`` may change, and new values must pass the row rules."""
    has_denied_columns = F.size(F.array_except("changed", F.lit(list(columns)))) > 0
    rules = {"denied_column": has_denied_columns} | row_rules(
        table, columns, listed_only=True
    )
    return apply_rules(get_updates(feed, role, table, columns), rules)


def get_column_updates(
    feed: DataFrame, role: str, table: Table, column: str
) -> DataFrame:
    """Return the updates that set ``column``, regardless of which other columns they change."""
    return get_updates(feed.filter(is_listed(column)), role, table, [column])
