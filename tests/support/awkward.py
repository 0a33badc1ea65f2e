"""Generate a small dataset of edge cases and conflicts. All names, addresses and tax ids are synthetic.

Ids come from narrow ranges so that requests conflict on the same rows. Key 1 is a hot key, timestamps tie or fall near
boundaries, ``seq`` overlaps the stored ids, and stored rows violate every constraint that the inputs do not guarantee.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from viewledger.model import EPISODE_KEY, ITEM_COLUMNS
from viewledger.sources.statements import PAYLOAD_COLUMNS, NEW_ID_COLUMN

_BASE_TIMESTAMPS = [
    datetime(2025, 11, 2, 4),
    datetime(2026, 3, 8, 2, 30),
    datetime(2026, 6, 1),
    datetime(2026, 7, 1),
]
_OFFSETS = [
    0,
    0,
    -1,
    1,
    -0.25,
    0.5,
    60,
    120,
    121,
    1800,
    1801,
    3600.5,
    3602,
    7200,
    21_600,
    21_601,
    -21_600,
    86_400,
]


class _Generator(random.Random):
    def one(self, *choices):
        return self.choice(choices)

    def mostly(self, typical, *edge_cases):
        return typical if self.random() < 0.93 else self.choice(edge_cases)

    def key(self, max_id: int) -> int:
        return 1 if self.random() < 1 / 3 else self.randint(1, max_id)

    def moment(self) -> datetime:
        return self.choice(_BASE_TIMESTAMPS) + timedelta(seconds=self.choice(_OFFSETS))

    def day(self) -> date | None:
        return self.one(None, self.moment().date())

    def spelling(self, stem: str, suffix: int) -> str:
        variant = self.one(
            stem, stem.upper(), stem.replace("a", "ã"), stem.replace("a", "a\u0301")
        )
        return f"{variant}{suffix}" + self.one("", " ")

    def item(self) -> dict:
        movie_id, episode_id = self.key(6), self.key(12)
        typical = self.one((movie_id, None), (None, episode_id))
        edge_cases = [(None, None), (movie_id, episode_id), (99, None), (None, 99)]
        return dict(zip(ITEM_COLUMNS, self.mostly(typical, *edge_cases)))

    def viewing(self) -> dict:
        return {"profile_id": self.mostly(self.key(14), 99), **self.item()}

    def amount(self) -> Decimal:
        return Decimal(self.one("0.01", "10.00", "29.90", "50.00"))

    def values(self) -> dict:
        """Generate a value, occasionally invalid, for every payload column of a statement."""
        choices_by_column = {
            "full_name": ("Name", "n" * 151, "\U0001f3ac" * 150),
            "email": (self.spelling("mail", self.key(60)), "m" * 151, " mail1"),
            "tax_id": (self.spelling("tax", self.randint(1, 60)), "1" * 12),
            "state": (self.one("SP", "sp", "RJ", "MG"), "S", "SPX"),
            "payment_method": (self.one("PIX", "boleto "), "CASH", " PIX"),
            "status": (self.one("ATIVA", "CANCELADA", "cancelada "), "GONE"),
            "balance": (self.amount(), Decimal("-0.01"), Decimal("100000000.00")),
            "display_name": (self.one("A", "B"), "d" * 81),
            "birth_date": (self.one(date(2000, 2, 29), date(2010, 5, 5)),),
            "is_child": (self.one(True, False),),
            "max_rating": (self.one(0, 12, 255), -1, 256, 70_000),
            "name": (self.spelling("label", self.randint(1, 14)), "s" * 151, "s" * 201),
            "country": ("Land", "c" * 61),
            "kind": (self.one("FILME", "SERIE", "serie "), "SHORT"),
            "rating": (self.one(0, 16), 256),
            "release_year": (2020, 65_536),
            "active": (self.one(True, False),),
            "duration_seconds": (self.one(0, 600), -1, 2**32),
            "season_count": (2, 65_536),
            "season": (self.randint(1, 2), -1),
            "episode_number": (self.randint(1, 5), 65_536),
            "episode_name": ("Part", "e" * 201),
        }
        return {
            column: self.mostly(*choices, None)
            for column, choices in choices_by_column.items()
        }

    def statement(self) -> dict:
        other_tables = (
            "play_sessions",
            "play_sessions",
            "consumption",
            "money_ledger",
            "access_logs",
            "elsewhere",
        )
        table = self.mostly(
            self.choice(
                [*PAYLOAD_COLUMNS, "titles", *["subscribers", "viewer_profiles"] * 2]
            ),
            *other_tables,
        )
        op = self.one(
            "insert", "insert", "update", "update", self.one("insert", "delete")
        )
        role = (
            self.one("app", "app", "admin")
            if table in ("subscribers", "viewer_profiles")
            else "admin"
        )
        columns = PAYLOAD_COLUMNS.get(table, ["position_seconds"])
        changed = [
            column
            for column in columns
            if self.random() < {"insert": 0.95, "update": 0.3, "delete": 0}[op]
        ]
        if (role, table, op) == ("app", "subscribers", "update"):
            changed = self.mostly(
                [column for column in changed if column not in ("balance", "tax_id")],
                changed * 2,
            )
        ids = {
            "subscriber_id": self.key(16),
            "profile_id": self.randint(1, 44),
            "studio_id": self.key(8),
        }
        ids |= {
            "title_id": self.randint(1, 22),
            "episode_id": self.randint(1, 26),
            "entry_id": self.randint(1, 90),
        }
        if op == "update" and table in NEW_ID_COLUMN and self.random() < 0.4:
            changed.append("id")
            ids |= {
                "new_profile_id": self.randint(36, 48),
                "new_title_id": self.randint(16, 26),
            }
        return {
            "changed_at": self.moment(),
            "actor_role": self.mostly(role, None, "APP", "app", "auditor"),
            "table_name": table,
            "op": self.mostly(op, op, op, "merge"),
            "changed": self.mostly(changed, changed, [*changed, "created_at"]),
            "new_values": self.mostly(self.values(), self.values(), None),
            **{
                column: self.mostly(value, None, value) for column, value in ids.items()
            },
        }

    def stored(self, count: int, make_row) -> list[dict]:
        return [{"id": row_id, **make_row(row_id)} for row_id in range(1, count + 1)]

    def feed(self, count: int, make_row) -> list[dict]:
        rows = [{"seq": 3 * i - 30, **make_row()} for i in range(count)]
        rows += self.choices(rows, k=count // 20) + [self.choice(rows)] * 40
        return self.sample(rows, len(rows))


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = _Generator(seed)
    tables = (
        _generate_catalog(rng)
        | _generate_accounts(rng)
        | _generate_history(rng)
        | _generate_feeds(rng)
    )
    return tables | {"entry_values": _generate_entry_values(rng, tables["change_feed"])}


def _generate_catalog(rng: _Generator) -> dict[str, list[dict]]:
    def make_studio(row_id: int) -> dict:
        return {
            "name": rng.spelling("label", row_id),
            "contract_start": rng.day(),
            "contract_end": rng.day(),
        }

    def make_title(row_id: int) -> dict:
        is_movie = row_id <= 5 or row_id > 14
        return {
            "studio_id": 99 if row_id == 3 else rng.key(4),
            "name": rng.one("Same", f" Title\t{row_id}"),
            "kind": "FILME" if is_movie != (row_id in (5, 10)) else "SERIE",
            "rating": rng.one(0, 12, 18),
            "active": row_id % 4 != 0,
            "removed_at": rng.one(None, rng.moment()),
            "duration_seconds": (
                rng.one(0, 80, 7200) if is_movie and row_id < 17 else None
            ),
            "season_count": rng.one(1, 2) if not is_movie and row_id < 13 else None,
        }

    episode_keys = [
        (series, season, episode)
        for series in (6, 7, 8, 10, 99)
        for season in (1, 2)
        for episode in (1, 2, 3)
    ]
    rng.shuffle(episode_keys)

    def make_episode(row_id: int) -> dict:
        return dict(
            zip(EPISODE_KEY, episode_keys[row_id]), duration_seconds=rng.mostly(1600, 0)
        )

    return {
        "studios": rng.stored(7, make_studio),
        "titles": rng.stored(20, make_title),
        "episodes": rng.stored(24, make_episode),
    }


def _generate_accounts(rng: _Generator) -> dict[str, list[dict]]:
    def make_subscriber(row_id: int) -> dict:
        return {
            "email": rng.spelling("mail", min(row_id, 13)),
            "tax_id": rng.spelling("tax", row_id),
            "state": rng.mostly(rng.one("SP", "sp", "RJ", "01"), "X", ""),
            "status": rng.one("ATIVA", "ATIVA", "INADIMPLENTE", "CANCELADA"),
            "balance": Decimal({2: "99999990.00", 3: "-20.00"}.get(row_id, "12.35")),
            "created_at": rng.moment(),
        }

    def make_profile(row_id: int) -> dict:
        birth_dates = (
            date(2008, 6, 30),
            date(2008, 7, 1),
            date(2000, 2, 29),
            date(1900, 1, 1),
            date(2031, 11, 17),
        )
        return {
            "subscriber_id": {1: 1, 4: 99}.get(row_id) or rng.key(12),
            "birth_date": rng.one(*birth_dates, date(1980, 3, 3)),
            "is_child": rng.one(True, False),
            "max_rating": rng.one(0, 12, 18),
            "created_at": rng.moment(),
        }

    return {
        "subscribers": rng.stored(14, make_subscriber),
        "viewer_profiles": rng.stored(40, make_profile),
    }


def _generate_history(rng: _Generator) -> dict[str, list[dict]]:
    def make_session(_: int) -> dict:
        state = {
            "position_seconds": rng.one(0, 23, 100, 9000),
            "completed": rng.one(True, False),
        }
        return (
            rng.viewing()
            | state
            | {"started_at": rng.moment(), "updated_at": rng.moment()}
        )

    def make_consumption_entry(_: int) -> dict:
        seconds = rng.mostly(
            rng.one(1, 60, 1800, 3600),
            0,
            86_400,
            86_401,
            9_000_000,
            18_000_000,
            18_000_000,
        )
        return rng.viewing() | {"seconds": seconds, "recorded_at": rng.moment()}

    def make_payment(_: int) -> dict:
        return {
            "subscriber_id": rng.mostly(rng.key(6), 99),
            "kind": rng.mostly(rng.one("CREDITO", "DEBITO", "DEBITO"), "credito"),
            "amount": rng.mostly(rng.amount(), Decimal(0)),
            "description": rng.one(None, "plan"),
            "recorded_at": rng.moment(),
        }

    sessions = {
        (row["profile_id"], row["movie_id"], row["episode_id"]): row
        for row in rng.stored(200, make_session)
    }
    return {
        "play_sessions": list(sessions.values()),
        "consumption": rng.stored(500, make_consumption_entry),
        "money_ledger": rng.stored(400, make_payment),
    }


def _generate_feeds(rng: _Generator) -> dict[str, list[dict]]:
    def maybe_inject_null(row: dict) -> dict:
        return row | rng.mostly({}, {rng.choice(list(row)): None})

    def make_progress_event() -> dict:
        position = rng.mostly(rng.one(0, 23, 40, 100, 161, 5000), -1, 2**32 - 1, 2**32)
        state = {"position_seconds": position, "completed": rng.one(True, False)}
        return maybe_inject_null(rng.viewing() | state) | {"event_time": rng.moment()}

    def make_access_log() -> dict:
        viewing = rng.viewing()
        home_ip = f"2001:db8::{viewing['profile_id'] + rng.one(0, 0, 20, 40)}"
        details = {
            "ip_address": rng.mostly(
                home_ip,
                f" {home_ip.upper()} ",
                "",
                " ",
                "f" * 46,
                f"192.0.2.{rng.randint(1, 3)}",
            ),
            "device": rng.mostly(
                rng.one("WEB", "tablet", "SMART_TV "), " WEB", "TOASTER"
            ),
            "occurred_at": rng.moment().replace(tzinfo=timezone.utc),
        }
        return maybe_inject_null(viewing | details) | {"batch_id": rng.key(150)}

    def make_payment_request() -> dict:
        payload = {
            "subscriber_id": rng.key(15),
            "kind": rng.mostly(
                rng.one("CREDITO", "DEBITO", "debito "), " DEBITO", "credito"
            ),
            "amount": rng.mostly(
                rng.amount(), *map(Decimal, ("0", "-5", "99999999.99", "100000000"))
            ),
            "description": rng.mostly("top-up", "d" * 201),
        }
        return maybe_inject_null(payload) | {"requested_at": rng.moment()}

    def make_key_change() -> dict:
        columns = [
            f"{prefix}{parent}_id"
            for parent in ("subscriber", "studio", "episode")
            for prefix in ("", "new_")
        ]
        statement = {
            "table_name": rng.one("subscribers", "studios", "episodes"),
            "actor_role": rng.mostly("admin", "app"),
        }
        return statement | {column: rng.mostly(rng.key(40), None) for column in columns}

    return {
        "progress": rng.feed(700, make_progress_event),
        "access_logs": rng.feed(500, make_access_log),
        "payment_requests": rng.feed(300, make_payment_request),
        "change_feed": rng.feed(1200, rng.statement),
        "key_changes": rng.feed(240, make_key_change),
    }


def _generate_entry_values(rng: _Generator, statements: list[dict]) -> list[dict]:
    def make_values() -> dict:
        return rng.viewing() | {
            "position_seconds": rng.mostly(rng.one(0, 40, 100, 5000), None, -1, 2**32),
            "completed": rng.mostly(False, True, None),
            "seconds": rng.mostly(rng.one(0, 60), None, -1),
            "subscriber_id": rng.mostly(rng.key(5), None, -1),
            "kind": rng.mostly(rng.one("CREDITO", "DEBITO"), "debito ", "OTHER", None),
            "amount": rng.amount(),
        }

    return [
        {"seq": seq} | make_values()
        for seq in sorted({row["seq"] for row in statements})
        if rng.mostly(True, False)
    ]
