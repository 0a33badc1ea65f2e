"""Helpers for writing small input datasets and reading results without running Spark jobs."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timezone
from decimal import Decimal
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewledger.model import FEEDS, SUBTYPES, TABLES

NOON = datetime(2026, 6, 15, 12)
SCHEMAS = {
    name: table.schema for name, table in TABLES.items() if name not in SUBTYPES
} | FEEDS

# Default values for required columns that a test does not set. All values are synthetic.
_COLUMN_DEFAULTS = {
    "studios": {"name": "Studio", "contract_active": True},
    "titles": {
        "studio_id": 1,
        "name": "Title",
        "kind": "FILME",
        "rating": 0,
        "release_year": 2020,
        "active": True,
    },
    "episodes": {
        "season": 1,
        "episode_number": 1,
        "episode_name": "Episode",
        "duration_seconds": 1800,
    },
    "subscribers": {
        "full_name": "Account Holder",
        "email": "holder@example.test",
        "tax_id": "00000000000",
        "state": "SP",
        "payment_method": "PIX",
        "status": "ATIVA",
        "balance": Decimal(0),
        "created_at": NOON,
    },
    "viewer_profiles": {
        "subscriber_id": 1,
        "display_name": "Viewer",
        "birth_date": date(1990, 1, 1),
        "is_child": False,
        "max_rating": 18,
        "created_at": NOON,
    },
    "play_sessions": {
        "profile_id": 1,
        "position_seconds": 0,
        "completed": False,
        "started_at": NOON,
        "updated_at": NOON,
    },
    "consumption": {"profile_id": 1, "seconds": 60, "recorded_at": NOON},
    "money_ledger": {"subscriber_id": 1, "recorded_at": NOON},
    "progress": {"profile_id": 1, "completed": False, "event_time": NOON},
    "access_logs": {
        "batch_id": 1,
        "profile_id": 1,
        "ip_address": "192.0.2.1",
        "device": "WEB",
        "occurred_at": NOON.replace(tzinfo=timezone.utc),
    },
    "payment_requests": {"subscriber_id": 1, "requested_at": NOON},
    "change_feed": {"changed_at": NOON, "changed": []},
    "entry_values": {},
    "key_changes": {"changed_at": NOON, "actor_role": "admin"},
}


@cache
def _arrow_schema(name: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))


def append_to_tables(source_dir: Path | str, **tables: list[dict]) -> str:
    """Append the given rows to each table or feed as a new Parquet file."""
    for name, rows in tables.items():
        table_dir = Path(source_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(
            [_COLUMN_DEFAULTS[name] | row for row in rows], _arrow_schema(name)
        )
        pq.write_table(
            table, table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet"
        )
    return str(source_dir)


def write_source(source_dir: Path | str, **tables: list[dict]) -> str:
    """Write a complete source directory, leaving unspecified tables empty."""
    return append_to_tables(source_dir, **dict.fromkeys(SCHEMAS, []) | tables)


def read_source(source_dir: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }


def statement(
    seq: int, role: str, op: str, table: str, values: dict | None = None, **columns
) -> dict:
    """Build a change-feed row that marks exactly the columns in ``values`` as changed."""
    change_fields = {"changed": list(values or ()), "new_values": values}
    return (
        {"seq": seq, "actor_role": role, "op": op, "table_name": table}
        | change_fields
        | columns
    )


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(row.values()) for row in records(selected_df)),
        key=lambda row: [(v is not None, v) for v in row],
    )


def to_multiset(table: pa.Table) -> Counter:
    """Convert rows to a multiset for exact, order-independent comparison."""
    return Counter(map(repr, table.to_pylist()))


def run_duckdb(source_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(source_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return pa.table(connection.sql(query))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    extra_rows = to_multiset(actual) - to_multiset(expected)
    missing_rows = to_multiset(expected) - to_multiset(actual)
    assert (sorted(extra_rows)[:3], sorted(missing_rows)[:3]) == ([], [])
