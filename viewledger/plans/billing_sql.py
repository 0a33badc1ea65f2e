"""DuckDB SQL equivalents of the ``billing`` plans."""

from viewledger.plans.shared_sql import (
    LEDGER,
    MOVES,
    divide_half_up,
    statements_subquery,
)

STUDIO_BILLING = f"""
    WITH {LEDGER}
    SELECT s.name AS studio, {divide_half_up("sum(seconds)", 60)} AS minutes, {divide_half_up("sum(seconds)", 3600)} AS hours
    FROM ledger l JOIN titles t ON t.id = l.title_id JOIN studios s ON s.id = t.studio_id
    WHERE month_start = DATE '2026-06-01'
    GROUP BY s.id, s.name HAVING sum(seconds) > 18000000
"""

MONTH_CLOSE_BILLING = f"""
    WITH {MOVES},
    entries AS (SELECT *, false AS is_new FROM consumption UNION ALL SELECT *, true FROM bills)
    SELECT s.id AS studio_id, s.name AS studio,
           sum(if(is_new, 0, seconds))::BIGINT AS stored_seconds, sum(if(is_new, seconds, 0))::BIGINT AS new_seconds,
           {divide_half_up("sum(seconds)", 60)} AS minutes, {divide_half_up("sum(seconds)", 3600)} AS hours,
           sum(seconds) > 18000000 AS billable
    FROM entries c
    LEFT JOIN episodes e ON e.id = c.episode_id
    JOIN titles t ON t.id = coalesce(c.movie_id, e.series_id)
    JOIN studios s ON s.id = t.studio_id
    WHERE date_trunc('month', recorded_at) = DATE '2026-07-01'
    GROUP BY s.id, s.name
"""

STUDIO_TITLE_STATEMENT = f"""
    WITH {LEDGER},
    watched AS (
        SELECT title_id, t.name AS title, studio_id, count(DISTINCT profile_id) AS viewers,
               sum(seconds)::BIGINT AS seconds
        FROM ledger JOIN titles t ON t.id = title_id WHERE month_start = DATE '2026-06-01' GROUP BY ALL
    )
    SELECT *, {divide_half_up("seconds", 3600)} AS hours,
           {divide_half_up("100 * seconds", "sum(seconds) OVER (PARTITION BY studio_id)")} AS share_percent,
           (row_number() OVER (PARTITION BY studio_id ORDER BY seconds DESC, title_id))::INTEGER AS title_rank
    FROM watched
"""

STUDIO_MONTHLY_TREND = f"""
    WITH {LEDGER},
    months AS (
        SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
        FROM ledger
    ),
    monthly AS (
        SELECT s.id AS studio_id, m.month_start, (
            SELECT coalesce(sum(seconds), 0)::BIGINT FROM ledger l JOIN titles t ON t.id = l.title_id
            WHERE t.studio_id = s.id AND l.month_start = m.month_start
        ) AS seconds
        FROM studios s, months m
    )
    SELECT *, {divide_half_up("seconds", 3600)} AS hours, seconds > 18000000 AS billable,
           seconds - lag(seconds) OVER (PARTITION BY studio_id ORDER BY month_start) AS change_seconds,
           (sum(seconds) OVER this_year)::BIGINT AS year_to_date_seconds
    FROM monthly WINDOW this_year AS (PARTITION BY studio_id, year(month_start) ORDER BY month_start)
"""

STUDIO_TRANSFER_IMPACT = f"""
    WITH {LEDGER},
    transfers AS (
        SELECT title_id, arg_max(studio_id, seq) AS buyer FROM {statements_subquery("admin", "update", "titles")}
        WHERE list_contains(changed, 'studio_id') AND studio_id IN (SELECT id FROM studios) GROUP BY ALL
    ),
    owned AS (
        SELECT t.studio_id AS old_owner, coalesce(buyer, t.studio_id) AS new_owner,
               (SELECT sum(seconds) FROM ledger l WHERE l.title_id = t.id AND month_start = '2026-06-01') AS seconds
        FROM titles t LEFT JOIN transfers ON title_id = t.id
    ),
    impact AS (
        SELECT id AS studio_id,
               (SELECT count(*) FROM owned WHERE new_owner = id AND old_owner <> id) AS titles_gained,
               (SELECT count(*) FROM owned WHERE old_owner = id AND new_owner <> id) AS titles_lost,
               (SELECT coalesce(sum(seconds), 0) FROM owned WHERE old_owner = id)::BIGINT AS seconds_before,
               (SELECT coalesce(sum(seconds), 0) FROM owned WHERE new_owner = id)::BIGINT AS seconds_after
        FROM studios
    )
    SELECT *, seconds_before > 18000000 AS billable_before, seconds_after > 18000000 AS billable_after FROM impact
"""
