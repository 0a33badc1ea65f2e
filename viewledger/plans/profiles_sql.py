"""DuckDB SQL equivalents of the ``profiles`` jobs."""

from viewledger.plans.shared_sql import listed_or_default, statements_subquery

PROFILE_REQUESTS = f"""
    requests AS (
        SELECT seq, subscriber_id, {listed_or_default("display_name")}, {listed_or_default("birth_date")},
               {listed_or_default("is_child", "false")}, {listed_or_default("max_rating", "18")}
        FROM {statements_subquery("app", "insert", "viewer_profiles")}
    ),
    screened AS (
        SELECT seq, subscriber_id, CASE
            WHEN subscriber_id IS NULL OR display_name IS NULL OR birth_date IS NULL OR is_child IS NULL
                OR max_rating IS NULL THEN 'not_null'
            WHEN length(display_name) > 80 OR max_rating NOT BETWEEN 0 AND 255 THEN 'bounds'
            WHEN subscriber_id NOT IN (SELECT id FROM subscribers) THEN 'foreign_key' END AS fault,
            (SELECT count(*) FROM viewer_profiles p WHERE p.subscriber_id = r.subscriber_id) AS held
        FROM requests r
    ),
    queued AS (
        SELECT *, held + row_number() OVER (PARTITION BY subscriber_id, fault ORDER BY seq) AS wanted FROM screened
    )"""

CREATE_PROFILES = f"""
    WITH {PROFILE_REQUESTS}
    SELECT seq, subscriber_id, coalesce(fault, if(wanted > 5, 'quota', 'accepted')) AS verdict,
           CASE WHEN verdict = 'accepted' THEN wanted::INTEGER END AS slot
    FROM queued
"""


def _last_listed(column: str, value_expr: str) -> str:
    return f"coalesce(arg_max({value_expr}, seq) FILTER (list_contains(changed, '{column}')), any_value(p.{column}))"


UPDATE_PROFILES = f"""
    WITH accepted AS (
        SELECT * FROM {statements_subquery("app", "update", "viewer_profiles")}
        WHERE list_has_all(['subscriber_id', 'display_name', 'birth_date', 'is_child', 'max_rating'], changed)
          AND (NOT list_contains(changed, 'subscriber_id') OR subscriber_id IN (SELECT id FROM subscribers))
          AND (NOT list_contains(changed, 'display_name') OR length(new_values.display_name) <= 80)
          AND (NOT list_contains(changed, 'birth_date') OR new_values.birth_date IS NOT NULL)
          AND (NOT list_contains(changed, 'is_child') OR new_values.is_child IS NOT NULL)
          AND (NOT list_contains(changed, 'max_rating') OR new_values.max_rating BETWEEN 0 AND 255)
    )
    SELECT p.id,
           {_last_listed("subscriber_id", "u.subscriber_id")} AS subscriber_id,
           {_last_listed("display_name", "new_values.display_name")} AS display_name,
           {_last_listed("birth_date", "new_values.birth_date")} AS birth_date,
           {_last_listed("is_child", "new_values.is_child")} AS is_child,
           {_last_listed("max_rating", "new_values.max_rating")}::SMALLINT AS max_rating,
           count(seq) AS applied_updates
    FROM viewer_profiles p LEFT JOIN accepted u ON u.profile_id = p.id GROUP BY p.id
"""

PROFILE_QUOTA_AUDIT = """
    SELECT id AS profile_id, subscriber_id,
           row_number() OVER (PARTITION BY subscriber_id ORDER BY created_at, id) AS slot,
           count(*) OVER (PARTITION BY subscriber_id) AS account_profiles,
           (SELECT coalesce(sum(seconds), 0)::BIGINT FROM consumption c WHERE c.profile_id = p.id) AS total_seconds
    FROM viewer_profiles p QUALIFY slot > 5
"""
