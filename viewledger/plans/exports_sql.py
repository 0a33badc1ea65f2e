"""DuckDB SQL equivalent of the ``exports`` summary."""

EXPORT_ACCOUNT_DATA = """
    WITH viewings AS (
        SELECT 'play_sessions' AS section, profile_id, movie_id, episode_id, updated_at AS moment FROM play_sessions
        UNION ALL SELECT 'consumption', profile_id, movie_id, episode_id, recorded_at FROM consumption
        UNION ALL SELECT 'access_logs', profile_id, movie_id, episode_id, make_timestamp(epoch_us(occurred_at))
        FROM (SELECT DISTINCT * FROM access_logs)
    ),
    exported AS (
        SELECT p.subscriber_id, section, t.name AS title_name, moment
        FROM viewings v JOIN viewer_profiles p ON p.id = v.profile_id
        LEFT JOIN episodes e ON e.id = v.episode_id LEFT JOIN titles t ON t.id = coalesce(v.movie_id, e.series_id)
        UNION ALL SELECT id, 'subscribers', NULL, created_at FROM subscribers
        UNION ALL SELECT subscriber_id, 'viewer_profiles', NULL, created_at FROM viewer_profiles
        UNION ALL SELECT subscriber_id, 'money_ledger', NULL, recorded_at FROM money_ledger
    )
    SELECT subscriber_id, section, count(*) AS records, count(DISTINCT title_name) AS title_names,
           min(moment) AS first_at, max(moment) AS last_at
    FROM exported WHERE subscriber_id IN (SELECT id FROM subscribers) GROUP BY ALL
"""
