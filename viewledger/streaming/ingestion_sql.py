"""DuckDB SQL for the final results of ``ingestion``. The playback streams reuse their batch jobs' queries."""

from viewledger.plans.access_log_sql import STAMPED_TIME
from viewledger.plans.payments_sql import EVALUATED_REQUESTS
from viewledger.plans.playback_sql import CONSUMPTION_FROM_PROGRESS, SESSION_STATE
from viewledger.plans.profiles_sql import PROFILE_REQUESTS
from viewledger.plans.shared_sql import MOVES, VALID_PLAYS

STREAM_CONSUMPTION = CONSUMPTION_FROM_PROGRESS

STREAM_SESSION_STATE = SESSION_STATE

STREAM_BALANCES = (
    f"WITH {EVALUATED_REQUESTS} SELECT * FROM totals WHERE last_seq IS NOT NULL"
)

STREAM_ACCESS_LOGS = f"""
    WITH {VALID_PLAYS}
    SELECT seq, profile_id, movie_id, episode_id, ip_address, device, {STAMPED_TIME} AS occurred_at FROM valid_plays
"""

STREAM_EVENT_FEEDS = f"""
    WITH {EVALUATED_REQUESTS}, {MOVES}, {VALID_PLAYS},
    viewing AS (
        SELECT p.subscriber_id, sum(writes) AS writes, sum(plays) AS plays, sum(seconds) AS seconds
        FROM (
            SELECT profile_id, 1 AS writes, 0 AS plays, 0 AS seconds FROM valid_writes
            UNION ALL SELECT profile_id, 0, 1, 0 FROM valid_plays
            UNION ALL SELECT profile_id, 0, 0, seconds FROM bills
        ) JOIN viewer_profiles p ON p.id = profile_id GROUP BY ALL
    )
    SELECT subscriber_id, balance, accepted_requests AS payments, coalesce(writes, 0)::BIGINT AS writes,
           coalesce(plays, 0)::BIGINT AS plays, coalesce(seconds, 0)::BIGINT AS billed_seconds
    FROM totals LEFT JOIN viewing USING (subscriber_id)
"""

STREAM_PROFILE_QUOTA = f"""
    WITH {PROFILE_REQUESTS}
    SELECT seq, subscriber_id, held + count(*) FILTER (wanted <= 5) OVER earlier AS profiles_before,
           wanted <= 5 AS admitted
    FROM queued WHERE fault IS NULL
    WINDOW earlier AS (PARTITION BY subscriber_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
