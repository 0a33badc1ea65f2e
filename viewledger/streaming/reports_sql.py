"""DuckDB SQL for the final results of ``reports``."""

from viewledger.plans.shared_sql import LEDGER, PEOPLE, VALID_PLAYS, divide_half_up

STREAM_HOURLY_TRAFFIC = f"""
    WITH {VALID_PLAYS}, {PEOPLE}
    SELECT to_timestamp(floor(epoch(occurred_at) / 3600) * 3600) AS hour_start, region AS state, device,
           count(*) AS accesses
    FROM valid_plays JOIN people USING (profile_id) WHERE occurred_at IS NOT NULL GROUP BY ALL
"""

STREAM_STUDIO_BILLING = f"""
    WITH {LEDGER},
    running AS (
        SELECT l.*, studio_id, sum(seconds) OVER (PARTITION BY studio_id, month_start ORDER BY l.id) AS so_far
        FROM ledger l JOIN titles t ON t.id = l.title_id
    )
    SELECT studio_id, month_start, sum(seconds)::BIGINT AS seconds, {divide_half_up("sum(seconds)", 3600)} AS hours,
           min(id) FILTER (so_far > 18000000) AS crossing_id
    FROM running GROUP BY studio_id, month_start
"""

STREAM_PROFILE_ENGAGEMENT = """
    SELECT profile_id, count(DISTINCT [movie_id, episode_id]) AS distinct_items, sum(seconds)::BIGINT AS total_seconds,
           max(recorded_at) AS last_watched_at
    FROM consumption GROUP BY profile_id
"""

STREAM_UNLOGGED_PLAYBACK = """
    SELECT DISTINCT seq, profile_id, movie_id, episode_id, event_time FROM progress w
    WHERE profile_id IS NOT NULL AND (movie_id IS NULL) <> (episode_id IS NULL) AND NOT EXISTS (
        SELECT 1 FROM access_logs l
        WHERE l.profile_id = w.profile_id
          AND l.movie_id IS NOT DISTINCT FROM w.movie_id AND l.episode_id IS NOT DISTINCT FROM w.episode_id
          AND epoch_us(l.occurred_at) BETWEEN epoch_us(w.event_time - INTERVAL 6 HOUR) AND epoch_us(w.event_time)
    )
"""
