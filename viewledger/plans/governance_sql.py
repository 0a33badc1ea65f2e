"""DuckDB SQL equivalents of the ``governance`` jobs."""

from viewledger.plans.engagement_sql import PROFILE_ENGAGEMENT

SCREEN_CHANGES = """
    WITH screened AS (
        SELECT DISTINCT seq, actor_role, table_name, op,
               list_sort(list_distinct(list_filter(
                   changed, lambda name: name NOT IN ('full_name', 'email', 'state', 'payment_method', 'status')
               ))) AS others
        FROM change_feed
    )
    SELECT seq, actor_role, table_name, op, CASE
        WHEN actor_role = 'admin' THEN 'allowed'
        WHEN actor_role IS DISTINCT FROM 'app' THEN 'denied_operation'
        WHEN op = 'update' AND table_name = 'subscribers' AND len(others) > 0 THEN 'denied_column'
        WHEN op IN ('insert', 'update') AND table_name IN ('subscribers', 'viewer_profiles', 'play_sessions')
            THEN 'allowed'
        WHEN op = 'insert' AND table_name IN ('access_logs', 'money_ledger') THEN 'allowed'
        ELSE 'denied_operation' END AS verdict,
        CASE WHEN verdict = 'denied_column' THEN array_to_string(others, ',') END AS denied_columns
    FROM screened
"""

GUARD_APPEND_ONLY = """
    SELECT DISTINCT seq, table_name, op, actor_role, entry_id, if(op = 'insert', 'passed', 'append_only') AS verdict
    FROM change_feed WHERE table_name IN ('consumption', 'access_logs', 'money_ledger')
"""


def _describe_dataset_sql(role: str, dataset: str, query: str) -> str:
    return f"""
        SELECT '{role}' AS role_name, '{dataset}' AS dataset, (SELECT count(*) FROM ({query})) AS row_count,
               (SELECT string_agg(column_name, ',' ORDER BY column_name) FROM (DESCRIBE {query})) AS column_names"""


_APP_TABLES = (
    "subscribers",
    "viewer_profiles",
    "play_sessions",
    "money_ledger",
    "studios",
    "titles",
    "episodes",
)

PUBLISH_FOR_ROLES = " UNION ALL ".join(
    [
        *(
            _describe_dataset_sql("app", name, f"SELECT * FROM {name}")
            for name in _APP_TABLES
        ),
        _describe_dataset_sql(
            "app",
            "movies",
            "SELECT id, duration_seconds FROM titles WHERE duration_seconds IS NOT NULL",
        ),
        _describe_dataset_sql(
            "app",
            "series",
            "SELECT id, season_count FROM titles WHERE season_count IS NOT NULL",
        ),
        _describe_dataset_sql("auditor", "consumption", "SELECT * FROM consumption"),
        _describe_dataset_sql(
            "auditor", "access_logs", "SELECT DISTINCT * FROM access_logs"
        ),
        _describe_dataset_sql("analyst", "engagement", PROFILE_ENGAGEMENT),
    ]
)
