"""DuckDB SQL equivalents of the ``role_queries`` jobs."""

from viewledger.plans.shared_sql import PEOPLE

QUERY_AS_ROLE = f"""
    WITH {PEOPLE},
    granted(role_name, request) AS (
        VALUES ('analyst', 'regions'), ('auditor', 'months'), ('auditor', 'devices'), ('app', 'accounts')
    ),
    answers(request, group_key, row_count, total) AS (
        SELECT 'regions', region, count(*), sum(watched)::DECIMAL(24, 2) FROM people GROUP BY 2
        UNION ALL SELECT 'months', strftime(recorded_at, '%Y-%m'), count(*), sum(seconds)::BIGINT
        FROM consumption GROUP BY 2
        UNION ALL SELECT 'devices', device, count(DISTINCT seq), count(DISTINCT profile_id)
        FROM access_logs WHERE device IS NOT NULL GROUP BY 2
        UNION ALL SELECT 'accounts', status, count(*), sum(balance) FROM subscribers GROUP BY 2
    )
    SELECT role_name, request, group_key, 'allowed' AS verdict, row_count, total::DECIMAL(24, 2) AS total
    FROM granted JOIN answers USING (request)
    UNION ALL
    SELECT *, '', 'denied', NULL, NULL FROM (
        SELECT role_name, unnest(['regions', 'months', 'devices', 'accounts', 'kinds']) FROM granted
        EXCEPT SELECT * FROM granted
    )
"""
