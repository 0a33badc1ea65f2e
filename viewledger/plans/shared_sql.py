"""DuckDB SQL fragments shared by several queries."""

# The consumption ledger with each row's title id, which is null if the referenced episode does not exist.
LEDGER = """
    ledger AS (
        SELECT c.*, coalesce(c.movie_id, e.series_id) AS title_id,
               date_trunc('month', c.recorded_at)::DATE AS month_start
        FROM consumption c LEFT JOIN episodes e ON e.id = c.episode_id
    )"""

KNOWN_PROFILE_AND_ITEM = """
    profile_id IN (SELECT id FROM viewer_profiles) AND (
        (episode_id IS NULL AND movie_id IN (SELECT id FROM titles WHERE duration_seconds IS NOT NULL))
        OR (movie_id IS NULL AND episode_id IN (SELECT id FROM episodes))
    )"""

DEVICE_LIST = "('SMART_TV', 'SMARTPHONE', 'TABLET', 'WEB', 'CONSOLE', 'OUTRO')"

VALID_WRITES = f"""
    valid_writes AS (
        SELECT DISTINCT * FROM progress
        WHERE completed IS NOT NULL AND position_seconds BETWEEN 0 AND 4294967295 AND {KNOWN_PROFILE_AND_ITEM}
    )"""

MOVES = f"""{VALID_WRITES},
    moves AS (
        SELECT w.*,
               coalesce(lag(w.position_seconds) OVER history, s.position_seconds) AS previous_position,
               coalesce(lag(w.completed) OVER history, s.completed) AS previous_completed
        FROM valid_writes w
        LEFT JOIN play_sessions s ON s.profile_id = w.profile_id
            AND s.movie_id IS NOT DISTINCT FROM w.movie_id AND s.episode_id IS NOT DISTINCT FROM w.episode_id
        WINDOW history AS (PARTITION BY w.profile_id, w.movie_id, w.episode_id ORDER BY w.seq)
    ),
    bills AS (
        SELECT seq AS id, profile_id, movie_id, episode_id,
               position_seconds - coalesce(previous_position, 0) AS seconds, event_time AS recorded_at
        FROM moves WHERE position_seconds > coalesce(previous_position, 0)
    )"""

VALID_PLAYS = f"""
    valid_plays AS (
        SELECT DISTINCT * REPLACE (upper(rtrim(device, ' ')) AS device) FROM access_logs l
        WHERE length(ip_address) <= 45 AND upper(rtrim(l.device, ' ')) IN {DEVICE_LIST} AND {KNOWN_PROFILE_AND_ITEM}
    )"""

# Profiles with an existing subscriber, including their age as of 2026-06-30 and total seconds watched.
PEOPLE = """
    people AS (
        SELECT p.id AS profile_id, p.subscriber_id, p.is_child, s.state, upper(s.state) AS region,
               trunc((20260630 - strftime(p.birth_date, '%Y%m%d')::INTEGER) / 10000)::INTEGER AS age,
               (SELECT coalesce(sum(seconds), 0) FROM consumption c WHERE c.profile_id = p.id)::BIGINT AS watched
        FROM viewer_profiles p JOIN subscribers s ON s.id = p.subscriber_id
    )"""


def statements_subquery(role: str, op: str, *tables: str) -> str:
    """Build a subquery of deduplicated change feed statements for the given role, operation and tables."""
    table_list = ", ".join(f"'{table}'" for table in tables)
    return f"""(
        SELECT DISTINCT * FROM change_feed WHERE actor_role = '{role}' AND op = '{op}' AND table_name IN ({table_list})
    )"""


def listed_or_default(column: str, default: str = "NULL") -> str:
    """Build SQL for a column's new value, falling back to ``default`` if it is not listed in ``changed``."""
    return f"CASE WHEN list_contains(changed, '{column}') THEN new_values.{column} ELSE {default} END AS {column}"


def normalize_text(text: str) -> str:
    return f"rtrim(lower(strip_accents({text})), ' ')"


def divide_half_up(
    numerator: str, denominator: str | int, precision: int = 14, scale: int = 2
) -> str:
    """Build SQL that divides two integers, rounding half away from zero. The denominator must be positive."""
    unscaled_value = f"(2 * abs({numerator})::HUGEINT * {10**scale} + ({denominator})) // nullif(2 * ({denominator}), 0)"
    return f"((sign({numerator}) * ({unscaled_value}))::DECIMAL(30, 0) * {10**-scale:.{scale}f})::DECIMAL({precision}, {scale})"


STATE_MOVES = f"""
    state_moves AS (
        SELECT seq, subscriber_id, upper(new_values.state) AS state, changed_at
        FROM {statements_subquery("app", "update", "subscribers")}
        WHERE list_contains(changed, 'state') AND length(new_values.state) = 2
    )"""
