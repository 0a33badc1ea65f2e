"""Plain Python reference implementation of the change feed rules, applied row by row to verify the Spark jobs."""

from __future__ import annotations

import unicodedata
from decimal import Decimal
from functools import cache

from viewledger.model import ID_NAMES, SUBTYPES, TABLES
from viewledger.sources.statements import PAYLOAD_COLUMNS, NEW_ID_COLUMN

_LEDGERS = ("consumption", "access_logs", "money_ledger")
_APP_TABLES = ("subscribers", "viewer_profiles", "play_sessions")
_APP_COLUMNS = {"full_name", "email", "state", "payment_method", "status"}
_FEED_FOREIGN_KEYS = {
    "subscriber_id": "subscriber_id",
    "studio_id": "studio_id",
    "series_id": "title_id",
}


class StatementRejected(Exception):
    pass


def _reject_if(condition: object, reason: str) -> None:
    if condition:
        raise StatementRejected(reason)


@cache
def _collation_key(value: object) -> object:
    if not isinstance(value, str):
        return value
    return "".join(
        c
        for c in unicodedata.normalize("NFD", value.lower())
        if not unicodedata.combining(c)
    ).rstrip(" ")


def deduplicate_and_sort(feed: list[dict]) -> list[dict]:
    return [row for _, row in sorted({row["seq"]: row for row in feed}.items())]


class Service:
    """In-memory copy of the stored tables, each a dictionary of rows keyed by id."""

    def __init__(self, source: dict[str, list[dict]]):
        logs = [{"id": row["seq"], **row} for row in source["access_logs"]]
        rows_by_table = {
            table: rows
            for table, rows in (source | {"access_logs": logs}).items()
            if table in TABLES
        }
        self.tables = {
            table: {row["id"]: dict(row) for row in rows}
            for table, rows in rows_by_table.items()
        }

    def run(self, statement: dict, new_row_id: object) -> str:
        try:
            self._authorise(statement)
            if statement["op"] == "delete":
                self._delete(
                    statement["table_name"],
                    statement[ID_NAMES.get(statement["table_name"], "entry_id")],
                )
            else:
                self._write(statement, new_row_id)
        except StatementRejected as exc:
            return str(exc)
        return "accepted"

    def _authorise(self, statement: dict) -> None:
        role = statement["actor_role"]
        op = statement["op"]
        table = statement["table_name"]
        app_allowed = (op in ("insert", "update") and table in _APP_TABLES) or (
            op == "insert" and table in _LEDGERS[1:]
        )
        _reject_if(
            role != "admin" and not (role == "app" and app_allowed), "denied_operation"
        )
        if (role, op, table) == ("app", "update", "subscribers"):
            _reject_if(set(statement["changed"]) - _APP_COLUMNS, "denied_column")
        _reject_if(table in _LEDGERS and op != "insert", "append_only")
        _reject_if(
            table not in TABLES or op not in ("insert", "update", "delete"),
            "unknown_statement",
        )
        _reject_if(table not in PAYLOAD_COLUMNS and op != "delete", "no_values")

    def _find(self, table: str, key: int | None) -> dict | None:
        if table not in SUBTYPES:
            return self.tables[table].get(key)
        title = self.tables["titles"].get(key)
        return title if title and title[SUBTYPES[table].column] is not None else None

    def _children(self, table: str, key: int) -> list[tuple[dict, str]]:
        foreign_keys = [
            (child, column)
            for child in TABLES
            for column, parent in TABLES[child].parents.items()
            if parent == table
        ]
        return [
            (row, column)
            for child, column in foreign_keys
            for row in self.tables[child].values()
            if row[column] == key
        ]

    def _delete(self, table: str, key: int | None) -> None:
        row = self._find(table, key)
        _reject_if(row is None, "missing")
        has_subtype = table == "titles" and any(
            self._find(subtype, key) for subtype in SUBTYPES
        )
        _reject_if(has_subtype or self._children(table, key), "restricted")
        if table in SUBTYPES:
            row[SUBTYPES[table].column] = None
        else:
            del self.tables[table][key]

    def _write(self, statement: dict, new_row_id: object) -> None:
        table = statement["table_name"]
        is_insert = statement["op"] == "insert"
        key = statement[ID_NAMES[table]]
        new_key = None if is_insert else statement.get(NEW_ID_COLUMN.get(table))
        if not is_insert:
            _reject_if(
                set(statement["changed"])
                - {*PAYLOAD_COLUMNS[table], *["id"] * (table in NEW_ID_COLUMN)},
                "unknown_column",
            )
            _reject_if("id" in statement["changed"] and new_key is None, "not_null")
        values = _validate_values(statement)

        if is_insert and table in SUBTYPES:
            row = self._find("titles", key)
            _reject_if(row is None or row["kind"] != SUBTYPES[table].kind, "subtype")
            _reject_if(self._find(table, key), "duplicate")
        elif is_insert:
            row = {
                column: field.default for column, field in TABLES[table].fields.items()
            } | {"id": new_row_id}
            row |= (
                {"created_at": statement["changed_at"]} if "created_at" in row else {}
            )
        else:
            row = self._find(table, key)
            _reject_if(row is None, "missing")
            if "active" in values:
                values["removed_at"] = (
                    None if values["active"] else statement["changed_at"]
                )

        for column, parent in TABLES[table].parents.items():
            _reject_if(
                column in values and not self._find(parent, values[column]),
                "foreign_key",
            )
        _reject_if(
            new_key not in (None, key) and self._find(table, new_key), "duplicate"
        )
        self._check_unique(table, row, values)
        if is_insert and table == "viewer_profiles":
            subscriber_ids = [
                profile["subscriber_id"] for profile in self.tables[table].values()
            ]
            _reject_if(subscriber_ids.count(values["subscriber_id"]) >= 5, "quota")

        row.update(values)
        if new_key is not None:
            for parent in SUBTYPES if table == "titles" else [table]:
                for child, column in self._children(parent, key):
                    child[column] = new_key
            self.tables[table].pop(key)["id"] = new_key
        if table not in SUBTYPES:
            self.tables[table][row["id"]] = row

    def _check_unique(self, table: str, row: dict, values: dict) -> None:
        for key in TABLES[table].unique:
            if set(key) & set(values):
                key_values = [_collation_key((row | values)[column]) for column in key]
                other_rows = (
                    other for other in self.tables[table].values() if other is not row
                )
                is_duplicate = any(
                    [_collation_key(other[column]) for column in key] == key_values
                    for other in other_rows
                )
                _reject_if(
                    is_duplicate,
                    f"duplicate_{key[0]}" if len(key) == 1 else "duplicate",
                )


def _validate_values(statement: dict) -> dict:
    fields = TABLES[statement["table_name"]].fields
    values = {}
    for column in PAYLOAD_COLUMNS[statement["table_name"]]:
        if column in _FEED_FOREIGN_KEYS and (
            column in statement["changed"] or statement["op"] == "insert"
        ):
            values[column] = statement[_FEED_FOREIGN_KEYS[column]]
        elif column in statement["changed"]:
            values[column] = (statement["new_values"] or {}).get(column)
        elif statement["op"] == "insert":
            values[column] = fields[column].default
    _reject_if(
        any(
            value is None and fields[column].required
            for column, value in values.items()
        ),
        "not_null",
    )
    for column in [column for column in values if fields[column].values]:
        values[column] = values[column].rstrip(" ").upper()
        _reject_if(values[column] not in fields[column].values, "enum")
    for column, value in values.items():
        field = fields[column]
        _reject_if(field.max_length and len(value or "") > field.max_length, "bounds")
        _reject_if(
            field.bounds and not field.bounds[0] <= value <= field.bounds[1], "bounds"
        )
    _reject_if(
        len(values.get("state", "SP")) < 2 or values.get("balance", Decimal(0)) < 0,
        "check",
    )
    return values
