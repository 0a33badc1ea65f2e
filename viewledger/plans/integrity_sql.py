"""DuckDB SQL equivalents of the ``integrity`` jobs."""

from viewledger.plans.shared_sql import statements_subquery

_DELETABLE = (
    "subscribers",
    "viewer_profiles",
    "studios",
    "episodes",
    "titles",
    "movies",
    "series",
)

RESTRICT_DELETE = f"""
    WITH requests AS (
        SELECT seq, table_name, CASE table_name
            WHEN 'subscribers' THEN subscriber_id WHEN 'viewer_profiles' THEN profile_id
            WHEN 'studios' THEN studio_id WHEN 'episodes' THEN episode_id ELSE title_id END AS target_id
        FROM {statements_subquery("admin", "delete", *_DELETABLE)}
    ),
    present (table_name, id) AS (
        SELECT 'subscribers', id FROM subscribers UNION ALL SELECT 'viewer_profiles', id FROM viewer_profiles
        UNION ALL SELECT 'studios', id FROM studios UNION ALL SELECT 'episodes', id FROM episodes
        UNION ALL SELECT 'titles', id FROM titles
        UNION ALL SELECT 'movies', id FROM titles WHERE duration_seconds IS NOT NULL
        UNION ALL SELECT 'series', id FROM titles WHERE season_count IS NOT NULL
    ),
    facts AS (
        SELECT id, profile_id, movie_id, episode_id FROM play_sessions
        UNION ALL SELECT id, profile_id, movie_id, episode_id FROM consumption
        UNION ALL SELECT DISTINCT seq, profile_id, movie_id, episode_id FROM access_logs
    ),
    children (table_name, id) AS (
        SELECT 'subscribers', subscriber_id FROM viewer_profiles
        UNION ALL SELECT 'subscribers', subscriber_id FROM money_ledger
        UNION ALL SELECT 'viewer_profiles', profile_id FROM facts
        UNION ALL SELECT 'movies', movie_id FROM facts
        UNION ALL SELECT 'episodes', episode_id FROM facts
        UNION ALL SELECT 'studios', studio_id FROM titles
        UNION ALL SELECT 'titles', id FROM present WHERE table_name IN ('movies', 'series')
        UNION ALL SELECT 'series', series_id FROM episodes
    )
    SELECT r.seq, r.table_name, r.target_id, count(c.id) AS child_rows,
           CASE WHEN p.id IS NULL THEN 'missing' WHEN child_rows > 0 THEN 'restricted' ELSE 'deleted' END AS verdict
    FROM requests r
    LEFT JOIN present p ON p.table_name = r.table_name AND p.id = r.target_id
    LEFT JOIN children c ON c.table_name = p.table_name AND c.id = p.id
    GROUP BY r.seq, r.table_name, r.target_id, p.id
"""


def _id_map(table: str, column: str) -> str:
    return f"""
    kept AS (
        SELECT seq, {column} AS old_id, new_{column} AS new_id FROM {statements_subquery("admin", "update", table)}
        WHERE new_{column} IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY {column})
    ),
    id_map AS (
        SELECT arg_min(old_id, seq) AS old_id, new_id FROM kept
        WHERE old_id IN (SELECT id FROM {table}) AND new_id NOT IN (SELECT id FROM {table}) GROUP BY new_id
    )"""


CASCADE_TITLE_IDS = f"""
    WITH {_id_map("titles", "title_id")},
    named (table_name, row_id, old_id) AS (
        SELECT 'titles', id, id FROM titles
        UNION ALL SELECT 'episodes', id, series_id FROM episodes
        UNION ALL SELECT 'play_sessions', id, movie_id FROM play_sessions
        UNION ALL SELECT 'consumption', id, movie_id FROM consumption
        UNION ALL SELECT DISTINCT 'access_logs', seq, movie_id FROM access_logs
    )
    SELECT * FROM named JOIN id_map USING (old_id)
"""

CASCADE_PROFILE_IDS = f"""
    WITH {_id_map("viewer_profiles", "profile_id")}
    SELECT old_id, new_id,
           (SELECT count(*) FROM play_sessions WHERE profile_id = old_id) AS session_rows,
           (SELECT count(*) FROM consumption WHERE profile_id = old_id) AS consumption_rows,
           (SELECT count(DISTINCT seq) FROM access_logs WHERE profile_id = old_id) AS log_rows,
           (SELECT coalesce(sum(c.seconds), 0)::BIGINT FROM consumption c WHERE profile_id = old_id) AS seconds
    FROM id_map
"""
