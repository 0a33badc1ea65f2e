"""DuckDB SQL equivalents of the ``layouts`` jobs."""

from viewledger.plans.shared_sql import divide_half_up
from viewledger.plans.viewing_sql import OPEN_SESSIONS

OPEN_SESSIONS_LOOKUP = f"SELECT * FROM ({OPEN_SESSIONS}) WHERE profile_id = 1"

LEDGER_BY_MONTH = """
    SELECT date_trunc('month', recorded_at)::DATE AS month_start, count(*) AS ledger_rows,
           sum(seconds)::BIGINT AS seconds, min(id) AS min_id, max(id) AS max_id
    FROM consumption GROUP BY ALL
"""

SUBSCRIBERS_BY_STATE = f"""
    SELECT upper(state) AS state, status, count(*) AS accounts, sum(balance)::DECIMAL(20, 2) AS total_balance,
           {divide_half_up("sum(balance) * 100", "count(*) * 100", 10, 2)} AS avg_balance
    FROM subscribers GROUP BY upper(state), status
"""

LOGS_BY_PROFILE = """
    SELECT p.id AS profile_id, p.subscriber_id, count(DISTINCT seq) AS plays,
           min(occurred_at) AS first_play, max(occurred_at) AS last_play
    FROM viewer_profiles p LEFT JOIN access_logs l ON l.profile_id = p.id GROUP BY ALL
"""
