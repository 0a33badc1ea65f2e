"""DuckDB SQL equivalents of the ``engagement`` jobs."""

from viewledger.plans.shared_sql import MOVES, PEOPLE, divide_half_up

DEIDENTIFY_PROFILES = (
    f"WITH {PEOPLE} SELECT profile_id, age, state AS region, is_child FROM people"
)

PROFILE_ENGAGEMENT = f"""
    WITH {PEOPLE}, seen AS (SELECT DISTINCT profile_id, movie_id, episode_id FROM consumption)
    SELECT profile_id, age, state AS region, is_child,
           (SELECT count(*) FROM seen WHERE seen.profile_id = p.profile_id) AS distinct_items,
           watched AS total_seconds,
           (SELECT count(*) FROM play_sessions s WHERE s.profile_id = p.profile_id AND completed) AS completed_items
    FROM people p
"""

REGIONAL_ENGAGEMENT = f"""
    WITH {PEOPLE}
    SELECT region, {divide_half_up("sum(age)", "count(*)", 18, 4)} AS avg_age,
           {divide_half_up("sum(watched)", "count(*) * 3600", 18, 4)} AS avg_hours
    FROM people GROUP BY region
"""

REFRESH_ENGAGEMENT = f"""
    WITH {MOVES},
    seen AS (
        SELECT profile_id, movie_id, episode_id, sum(seconds) AS seconds
        FROM (SELECT * FROM consumption UNION ALL SELECT * FROM bills) GROUP BY ALL
    ),
    written AS (
        SELECT profile_id, movie_id, episode_id, arg_max(completed, seq) AS completed FROM valid_writes GROUP BY ALL
    ),
    finished AS (
        SELECT coalesce(s.profile_id, w.profile_id) AS profile_id
        FROM play_sessions s FULL JOIN written w ON s.profile_id = w.profile_id
            AND s.movie_id IS NOT DISTINCT FROM w.movie_id AND s.episode_id IS NOT DISTINCT FROM w.episode_id
        WHERE coalesce(w.completed, s.completed)
    )
    SELECT id AS profile_id,
           (SELECT count(*) FROM seen WHERE seen.profile_id = p.id) AS distinct_items,
           (SELECT coalesce(sum(seconds), 0)::BIGINT FROM seen WHERE seen.profile_id = p.id) AS total_seconds,
           (SELECT count(*) FROM finished WHERE finished.profile_id = p.id) AS completed_items
    FROM viewer_profiles p
"""

REIDENTIFICATION_RISK = f"""
    WITH {PEOPLE}
    SELECT age, region, is_child, count(*) AS profiles, count(DISTINCT subscriber_id) AS accounts,
           accounts < 5 AS at_risk
    FROM people GROUP BY age, region, is_child
"""

ENGAGEMENT_CUBE = f"""
    WITH {PEOPLE},
    banded AS (
        SELECT *, if(is_child, 'child', 'adult') AS kind, CASE
            WHEN age < 18 THEN 'under_18' WHEN age < 35 THEN '18_34' WHEN age < 55 THEN '35_54'
            ELSE '55_plus' END AS band
        FROM people
    )
    SELECT coalesce(b.region, 'ALL') AS region, coalesce(band, 'ALL') AS age_band, coalesce(kind, 'ALL') AS audience,
           count(*) AS profiles, count(DISTINCT subscriber_id) AS accounts, count(*) FILTER (watched > 0) AS viewers,
           sum(watched)::BIGINT AS total_seconds, list_sort(list(watched))[(count(*) + 1) // 2] AS median_seconds
    FROM banded b GROUP BY CUBE (b.region, band, kind) HAVING count(*) > 0
"""
