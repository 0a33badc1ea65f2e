"""Role-based read and write permissions. Anything not listed here is denied by default."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewledger.model import TABLES
from viewledger.operators.rules import any_of

ADMIN = "admin"
APP = "app"
AUDITOR = "auditor"
ANALYST = "analyst"
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"

_CATALOG_TABLES = ("studios", "titles", "movies", "series", "episodes")
READ_GRANTS = {
    APP: (
        "subscribers",
        "viewer_profiles",
        "play_sessions",
        "money_ledger",
        *_CATALOG_TABLES,
    ),
    AUDITOR: ("consumption", "access_logs"),
    ANALYST: ("engagement",),
}

# The admin owns the tables and needs no grant.
WRITE_GRANTS = {
    (APP, INSERT): (
        "subscribers",
        "viewer_profiles",
        "play_sessions",
        "access_logs",
        "money_ledger",
    ),
    (APP, UPDATE): ("subscribers", "viewer_profiles", "play_sessions"),
}

# Column-level update grants. Balances change only through the ledger, and tax ids are immutable.
COLUMN_GRANTS = {
    (APP, "subscribers"): ("full_name", "email", "state", "payment_method", "status")
}

LEDGERS = tuple(name for name, table in TABLES.items() if table.append_only)


def denied_columns() -> Column:
    """Return a sorted array of the columns that a statement lists but its role may not update."""
    denied = F.array().cast("array<string>")
    for (role, table), granted in COLUMN_GRANTS.items():
        is_restricted = (
            (F.col("actor_role") == role)
            & (F.col("table_name") == table)
            & (F.col("op") == UPDATE)
        )
        denied = F.when(
            is_restricted, F.sort_array(F.array_except("changed", F.lit(list(granted))))
        ).otherwise(denied)
    return denied


def grant_rules() -> dict[str, Column]:
    """Return rules that flag statements violating operation-level or column-level grants."""
    is_granted = any_of(
        F.col("actor_role").eqNullSafe(role)
        & (F.col("op") == op)
        & F.col("table_name").isin(*tables)
        for (role, op), tables in WRITE_GRANTS.items()
    )
    return {
        "denied_operation": ~(F.col("actor_role").eqNullSafe(ADMIN) | is_granted),
        "denied_column": F.size(denied_columns()) > 0,
    }


def append_only_rule() -> dict[str, Column]:
    """Return the rule that rejects updates and deletes on ledgers for every role, including the admin."""
    return {"append_only": F.col("table_name").isin(*LEDGERS) & (F.col("op") != INSERT)}
