"""Data model: table schemas, feed schemas and their constraints."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

# Enum values as stored by the service.
MOVIE = "FILME"
SERIES = "SERIE"
EPISODE = "EPISODIO"
CREDIT, DEBIT = "CREDITO", "DEBITO"
ACTIVE = "ATIVA"
IN_ARREARS = "INADIMPLENTE"
CANCELLED = "CANCELADA"
PAYMENT_METHODS = ("CARTAO_CREDITO", "BOLETO", "PIX", "PAYPAL")
DEVICES = ("SMART_TV", "SMARTPHONE", "TABLET", "WEB", "CONSOLE", "OUTRO")

# Business limits and the ranges of the stored numeric types.
PROFILE_QUOTA = 5
MAX_MONEY = Decimal("99999999.99")
MONEY_BOUNDS = (-MAX_MONEY, MAX_MONEY)
UINT8 = (0, 255)
UINT16 = (0, 65_535)
UINT32 = (0, 4_294_967_295)


@dataclass(frozen=True)
class Field:
    """A column and its constraints. ``check`` is a SQL predicate; ``parent`` is the table a foreign key references."""

    name: str
    type: str
    required: bool = True
    default: object = None
    values: tuple[str, ...] = ()
    max_length: int | None = None
    bounds: tuple[int, int] | tuple[Decimal, Decimal] | None = None
    check: str | None = None
    parent: str | None = None


class Table:
    """A table definition: a 64-bit ``id`` followed by the given fields.

    ``unique`` keys ignore case, accents and trailing spaces, and treat nulls as distinct.
    """

    def __init__(
        self,
        name: str,
        *fields: Field,
        unique: Sequence[list[str]] = (),
        append_only: bool = False,
    ):
        self.name = name
        self.fields = {field.name: field for field in (Field("id", "bigint"), *fields)}
        self.unique = unique
        self.append_only = append_only

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields.values())

    @property
    def parents(self) -> dict[str, str]:
        """Map each foreign-key column to its parent table."""
        return {
            field.name: field.parent for field in self.fields.values() if field.parent
        }


STUDIOS = Table(
    "studios",
    Field("name", "string", max_length=150),
    Field("country", "string", required=False, max_length=60),
    Field("contract_active", "boolean", default=True),
    Field("contract_start", "date", required=False),
    Field("contract_end", "date", required=False),
    unique=[["name"]],
)
TITLES = Table(
    "titles",
    Field("studio_id", "bigint", parent="studios"),
    Field("name", "string", max_length=200),
    Field("kind", "string", values=(MOVIE, SERIES)),
    Field("rating", "smallint", default=0, bounds=UINT8),
    Field("release_year", "int", bounds=UINT16),
    Field("active", "boolean", default=True),
    Field("removed_at", "timestamp_ntz", required=False),
    Field("duration_seconds", "bigint", required=False),
    Field("season_count", "int", required=False),
)
MOVIE_ROWS = Table("movies", Field("duration_seconds", "bigint", bounds=UINT32))
SERIES_ROWS = Table("series", Field("season_count", "int", default=1, bounds=UINT16))
EPISODE_KEY = ["series_id", "season", "episode_number"]
EPISODES = Table(
    "episodes",
    Field("series_id", "bigint", parent="series"),
    Field("season", "int", bounds=UINT16),
    Field("episode_number", "int", bounds=UINT16),
    Field("episode_name", "string", max_length=200),
    Field("duration_seconds", "bigint", bounds=UINT32),
    unique=[EPISODE_KEY],
)
SUBSCRIBERS = Table(
    "subscribers",
    Field("full_name", "string", max_length=150),
    Field("email", "string", max_length=150),
    Field("tax_id", "string", max_length=11),
    Field("state", "string", max_length=2, check="char_length(state) = 2"),
    Field(
        "payment_method", "string", default=PAYMENT_METHODS[0], values=PAYMENT_METHODS
    ),
    Field("status", "string", default=ACTIVE, values=(ACTIVE, IN_ARREARS, CANCELLED)),
    Field(
        "balance",
        "decimal(10,2)",
        default=Decimal("0.00"),
        bounds=MONEY_BOUNDS,
        check="balance >= 0",
    ),
    Field("created_at", "timestamp_ntz"),
    unique=[["email"], ["tax_id"]],
)
PROFILES = Table(
    "viewer_profiles",
    Field("subscriber_id", "bigint", parent="subscribers"),
    Field("display_name", "string", max_length=80),
    Field("birth_date", "date"),
    Field("is_child", "boolean", default=False),
    Field("max_rating", "smallint", default=18, bounds=UINT8),
    Field("created_at", "timestamp_ntz"),
)

# Foreign keys to the profile and the item watched. Exactly one of the two item ids is set, and their ranges overlap.
_VIEWING_FIELDS = (
    Field("profile_id", "bigint", parent="viewer_profiles"),
    Field("movie_id", "bigint", required=False, parent="movies"),
    Field("episode_id", "bigint", required=False, parent="episodes"),
)
ITEM_COLUMNS = ("movie_id", "episode_id")
SESSION_KEY = ("profile_id", *ITEM_COLUMNS)

SESSIONS = Table(
    "play_sessions",
    *_VIEWING_FIELDS,
    Field("position_seconds", "bigint", default=0, bounds=UINT32),
    Field("completed", "boolean", default=False),
    Field("started_at", "timestamp_ntz"),
    Field("updated_at", "timestamp_ntz"),
    unique=[["profile_id", "movie_id"], ["profile_id", "episode_id"]],
)
CONSUMPTION = Table(
    "consumption",
    *_VIEWING_FIELDS,
    Field("seconds", "bigint", bounds=UINT32),
    Field("recorded_at", "timestamp_ntz"),
    append_only=True,
)
ACCESS_LOG = Table(
    "access_logs",
    Field("seq", "bigint"),
    Field("batch_id", "bigint"),
    *_VIEWING_FIELDS,
    Field("ip_address", "string", max_length=45),
    Field("device", "string", values=DEVICES),
    Field("occurred_at", "timestamp", required=False),
    append_only=True,
)
MONEY_LEDGER = Table(
    "money_ledger",
    Field("subscriber_id", "bigint", parent="subscribers"),
    Field("kind", "string", values=(CREDIT, DEBIT)),
    Field("amount", "decimal(10,2)", bounds=MONEY_BOUNDS, check="amount > 0"),
    Field("description", "string", required=False, max_length=200),
    Field("recorded_at", "timestamp_ntz"),
    append_only=True,
)

# Tables in each level depend only on tables in earlier levels.
DEPENDENCY_LEVELS = (
    (STUDIOS, SUBSCRIBERS),
    (TITLES, PROFILES, MONEY_LEDGER),
    (MOVIE_ROWS, SERIES_ROWS),
    (EPISODES,),
    (SESSIONS, CONSUMPTION, ACCESS_LOG),
)
TABLES = {table.name: table for level in DEPENDENCY_LEVELS for table in level}


@dataclass(frozen=True)
class Subtype:
    """A one-to-one extension table for titles of one kind. A title has a subtype row when ``column`` is not null."""

    kind: str
    column: str


SUBTYPES = {
    "movies": Subtype(MOVIE, "duration_seconds"),
    "series": Subtype(SERIES, "season_count"),
}

# Column name that other tables and feeds use for each parent table's id. A subtype row shares its title's id.
ID_NAMES = {
    "subscribers": "subscriber_id",
    "viewer_profiles": "profile_id",
    "studios": "studio_id",
    "titles": "title_id",
    "movies": "title_id",
    "series": "title_id",
    "episodes": "episode_id",
}

# Raw request feed schemas. Requests are applied in ``seq`` order, and rows with the same ``seq`` are duplicates.
FEEDS = {
    "progress": """
        seq bigint, profile_id bigint, movie_id bigint, episode_id bigint,
        position_seconds bigint, completed boolean, event_time timestamp_ntz""",
    "access_logs": """
        seq bigint, batch_id bigint, profile_id bigint, movie_id bigint, episode_id bigint,
        ip_address string, device string, occurred_at timestamp""",
    "payment_requests": """
        seq bigint, subscriber_id bigint, kind string, amount decimal(12,2), description string,
        requested_at timestamp_ntz""",
    "change_feed": """
        seq bigint, changed_at timestamp_ntz, actor_role string, table_name string, op string,
        subscriber_id bigint, profile_id bigint, studio_id bigint, title_id bigint, episode_id bigint,
        entry_id bigint, new_profile_id bigint, new_title_id bigint, changed array<string>,
        new_values struct<
            full_name: string, email: string, tax_id: string, state: string, payment_method: string,
            status: string, balance: decimal(12,2),
            display_name: string, birth_date: date, is_child: boolean, max_rating: int,
            name: string, country: string, kind: string, rating: int, release_year: int, active: boolean,
            duration_seconds: bigint, season_count: int, season: int, episode_number: int, episode_name: string>""",
    "entry_values": """
        seq bigint, profile_id bigint, movie_id bigint, episode_id bigint, position_seconds bigint, completed boolean,
        seconds bigint, subscriber_id bigint, kind string, amount decimal(12,2), description string""",
    "key_changes": """
        seq bigint, changed_at timestamp_ntz, actor_role string, table_name string,
        subscriber_id bigint, studio_id bigint, episode_id bigint,
        new_subscriber_id bigint, new_studio_id bigint, new_episode_id bigint""",
}
