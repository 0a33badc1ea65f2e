"""DuckDB SQL equivalents of the ``viewing`` queries."""

from viewledger.plans.shared_sql import divide_half_up

_EPISODE_ORDER = """
    ordered AS (
        SELECT id, series_id, row_number() OVER running AS episode_rank, lead(id) OVER running AS next_id
        FROM episodes WINDOW running AS (PARTITION BY series_id ORDER BY season, episode_number, id)
    )"""

CONTINUE_WATCHING = f"""
    WITH detailed AS (
        SELECT s.*, t.name AS title, e.season, e.episode_number, e.episode_name,
               if(s.movie_id IS NULL, e.duration_seconds, t.duration_seconds) AS duration_seconds
        FROM play_sessions s
        LEFT JOIN episodes e ON e.id = if(s.movie_id IS NULL, s.episode_id, NULL)
        LEFT JOIN titles t ON t.id = coalesce(s.movie_id, e.series_id)
        WHERE NOT s.completed
    )
    SELECT id AS session_id, profile_id,
           row_number() OVER (PARTITION BY profile_id ORDER BY updated_at DESC, id) AS list_rank,
           title, if(movie_id IS NULL, 'EPISODIO', 'FILME') AS item_kind, season, episode_number, episode_name,
           position_seconds, duration_seconds,
           {divide_half_up("100 * position_seconds", "duration_seconds", 22, 1)} AS percent_watched, updated_at
    FROM detailed
"""

PROFILE_SESSIONS = """
    SELECT id AS session_id, profile_id, movie_id, episode_id, position_seconds, completed, updated_at
    FROM play_sessions WHERE profile_id = 1
"""

OPEN_SESSIONS = """
    SELECT *, row_number() OVER (PARTITION BY profile_id ORDER BY updated_at DESC, id) AS list_rank
    FROM play_sessions WHERE NOT completed
"""

NEXT_EPISODE = f"""
    WITH {_EPISODE_ORDER},
    cards AS (
        SELECT s.profile_id, o.series_id, o.id AS last_episode_id,
               CASE WHEN NOT completed THEN 'resume' WHEN next_id IS NULL THEN 'finished' ELSE 'next' END AS suggestion,
               if(completed, next_id, o.id) AS play_episode_id
        FROM play_sessions s JOIN ordered o ON o.id = s.episode_id
        WHERE s.movie_id IS NULL
        QUALIFY row_number() OVER (PARTITION BY s.profile_id, o.series_id ORDER BY s.updated_at DESC, s.id DESC) = 1
    )
    SELECT c.*, CASE WHEN suggestion <> 'finished' THEN coalesce(s.position_seconds, 0) END AS start_seconds
    FROM cards c LEFT JOIN (SELECT * FROM play_sessions WHERE movie_id IS NULL AND NOT completed) s
        ON s.profile_id = c.profile_id AND s.episode_id = c.play_episode_id
"""

SERIES_FUNNEL = f"""
    WITH {_EPISODE_ORDER}, watched AS (SELECT * FROM play_sessions WHERE movie_id IS NULL)
    SELECT o.id AS episode_id, o.series_id, o.episode_rank::INTEGER AS episode_rank,
           count(DISTINCT s.profile_id) AS started, count(DISTINCT s.profile_id) FILTER (s.completed) AS finished,
           CASE WHEN o.next_id IS NOT NULL THEN count(DISTINCT n.profile_id) FILTER (s.completed) END AS continued
    FROM ordered o
    LEFT JOIN watched s ON s.episode_id = o.id
    LEFT JOIN watched n ON n.episode_id = o.next_id AND n.profile_id = s.profile_id
    GROUP BY o.id, o.series_id, o.episode_rank, o.next_id
"""

VIEWING_SITTINGS = """
    WITH writes AS (
        SELECT DISTINCT * FROM progress WHERE profile_id IS NOT NULL AND (movie_id IS NULL) <> (episode_id IS NULL)
    ),
    spaced AS (
        SELECT *, epoch_us(event_time) - epoch_us(lag(event_time) OVER history) AS silence
        FROM writes WINDOW history AS (PARTITION BY profile_id ORDER BY event_time, seq)
    ),
    numbered AS (
        SELECT *, 1 + count(*) FILTER (silence > 1800000000) OVER history AS sitting_number
        FROM spaced WINDOW history AS (PARTITION BY profile_id ORDER BY event_time)
    )
    SELECT profile_id, sitting_number, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS writes,
           count(DISTINCT movie_id) AS movies, count(DISTINCT episode_id) AS episodes
    FROM numbered GROUP BY ALL
"""
