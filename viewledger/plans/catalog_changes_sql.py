"""DuckDB SQL equivalents of the ``catalog_changes`` plans."""

from viewledger.plans.shared_sql import (
    LEDGER,
    normalize_text,
    listed_or_default,
    statements_subquery,
)

REGISTER_STUDIOS = f"""
    WITH requests AS (SELECT seq, {listed_or_default("name")}, {listed_or_default("country")} FROM {statements_subquery("admin", "insert", "studios")}),
    screened AS (
        SELECT *, {normalize_text("name")} AS name_key,
               CASE WHEN name IS NULL THEN 'not_null'
                    WHEN length(name) > 150 OR length(country) > 60 THEN 'bounds' END AS fault
        FROM requests
    ),
    decided AS (
        SELECT seq, name, coalesce(fault, CASE
            WHEN name_key IN (SELECT {normalize_text("s.name")} FROM studios s) THEN 'duplicate'
            WHEN seq > min(seq) OVER (PARTITION BY name_key, fault) THEN 'duplicate'
            ELSE 'accepted' END) AS verdict
        FROM screened
    )
    SELECT *, CASE WHEN verdict = 'accepted' THEN
        (SELECT coalesce(max(id), 0) FROM studios) + row_number() OVER (PARTITION BY verdict ORDER BY seq) END AS new_id
    FROM decided
"""

ADD_TITLES = f"""
    WITH requests AS (
        SELECT seq, studio_id, {listed_or_default("name")}, {listed_or_default("kind")}, {listed_or_default("rating", "0")},
               {listed_or_default("release_year")}, {listed_or_default("active", "true")}
        FROM {statements_subquery("admin", "insert", "titles")}
    )
    SELECT seq, studio_id, upper(rtrim(kind, ' ')) AS kind, rating, active, CASE
        WHEN studio_id IS NULL OR name IS NULL OR kind IS NULL OR rating IS NULL OR release_year IS NULL
            OR active IS NULL THEN 'not_null'
        WHEN upper(rtrim(kind, ' ')) NOT IN ('FILME', 'SERIE') THEN 'enum'
        WHEN length(name) > 200 OR rating NOT BETWEEN 0 AND 255 OR release_year NOT BETWEEN 0 AND 65535 THEN 'bounds'
        WHEN studio_id NOT IN (SELECT id FROM studios) THEN 'foreign_key'
        ELSE 'accepted' END AS verdict
    FROM requests
"""

ADD_TITLE_SUBTYPES = f"""
    WITH requests AS (
        SELECT seq, table_name, title_id, {listed_or_default("duration_seconds")}, {listed_or_default("season_count", "1")},
               table_name = 'movies' AS is_movie
        FROM {statements_subquery("admin", "insert", "movies", "series")}
    ),
    screened AS (
        SELECT r.seq, r.table_name, r.title_id, CASE
            WHEN t.kind IS DISTINCT FROM if(is_movie, 'FILME', 'SERIE') THEN 'subtype'
            WHEN if(is_movie, r.duration_seconds, r.season_count) IS NULL THEN 'not_null'
            WHEN is_movie AND r.duration_seconds NOT BETWEEN 0 AND 4294967295 THEN 'bounds'
            WHEN NOT is_movie AND r.season_count NOT BETWEEN 0 AND 65535 THEN 'bounds'
            WHEN if(is_movie, t.duration_seconds, t.season_count) IS NOT NULL THEN 'duplicate' END AS fault
        FROM requests r LEFT JOIN titles t ON t.id = r.title_id
    )
    SELECT seq, table_name, title_id,
           coalesce(fault, if(seq > min(seq) OVER (PARTITION BY title_id, fault), 'duplicate', 'accepted')) AS verdict
    FROM screened
"""

ADD_EPISODES = f"""
    WITH requests AS (
        SELECT seq, title_id AS series_id, {listed_or_default("season")}, {listed_or_default("episode_number")},
               {listed_or_default("episode_name")}, {listed_or_default("duration_seconds")}
        FROM {statements_subquery("admin", "insert", "episodes")}
    ),
    screened AS (
        SELECT *, CASE
            WHEN series_id IS NULL OR season IS NULL OR episode_number IS NULL OR episode_name IS NULL
                OR duration_seconds IS NULL THEN 'not_null'
            WHEN season NOT BETWEEN 0 AND 65535 OR episode_number NOT BETWEEN 0 AND 65535
                OR length(episode_name) > 200 OR duration_seconds NOT BETWEEN 0 AND 4294967295 THEN 'bounds'
            WHEN series_id NOT IN (SELECT id FROM titles WHERE season_count IS NOT NULL) THEN 'foreign_key'
            WHEN EXISTS (
                SELECT 1 FROM episodes e
                WHERE e.series_id = r.series_id AND e.season = r.season AND e.episode_number = r.episode_number
            ) THEN 'duplicate' END AS fault
        FROM requests r
    )
    SELECT seq, series_id, season, episode_number,
           coalesce(fault, if(seq > min(seq) OVER place, 'duplicate', 'accepted')) AS verdict
    FROM screened
    WINDOW place AS (PARTITION BY series_id, season, episode_number, fault)
"""

RETIRE_TITLES = f"""
    WITH {LEDGER},
    deciding AS (
        SELECT title_id, new_values.active AS active, changed_at FROM {statements_subquery("admin", "update", "titles")}
        WHERE list_contains(changed, 'active') AND new_values.active IS NOT NULL
        QUALIFY seq = max(seq) OVER (PARTITION BY title_id)
    )
    SELECT t.id AS title_id, t.active AS was_active, coalesce(d.active, t.active) AS active,
           CASE WHEN d.active IS NULL THEN t.removed_at WHEN NOT d.active THEN d.changed_at END AS removed_at,
           (SELECT coalesce(sum(seconds), 0) FROM ledger l WHERE l.title_id = t.id)::BIGINT AS kept_seconds
    FROM titles t LEFT JOIN deciding d ON d.title_id = t.id
"""
