"""DuckDB SQL equivalents of the ``playback`` jobs."""

from viewledger.plans.shared_sql import MOVES

CONSUMPTION_FROM_PROGRESS = f"WITH {MOVES} SELECT * FROM bills"

INGEST_PLAYBACK = f"""
    WITH {MOVES}
    SELECT w.seq, CASE
        WHEN w.profile_id IS NULL OR w.position_seconds IS NULL OR w.completed IS NULL THEN 'not_null'
        WHEN w.position_seconds NOT BETWEEN 0 AND 4294967295 THEN 'bounds'
        WHEN (w.movie_id IS NULL) = (w.episode_id IS NULL) THEN 'one_item'
        WHEN m.seq IS NULL THEN 'foreign_key'
        WHEN previous_position IS NULL THEN 'inserted'
        WHEN previous_position = w.position_seconds AND previous_completed = w.completed THEN 'unchanged'
        ELSE 'updated' END AS verdict,
        CASE WHEN m.seq IS NOT NULL THEN coalesce(b.seconds, 0) END AS billed_seconds
    FROM (SELECT DISTINCT * FROM progress) w LEFT JOIN moves m ON m.seq = w.seq LEFT JOIN bills b ON b.id = w.seq
"""

SESSION_STATE = f"""
    WITH {MOVES},
    written AS (
        SELECT profile_id, if(movie_id IS NULL, 'EPISODIO', 'FILME') AS item_kind,
               coalesce(movie_id, episode_id) AS item_id, min(seq) AS id,
               arg_max(position_seconds, seq) AS position_seconds, arg_max(completed, seq) AS completed,
               arg_min(event_time, seq) AS started_at,
               arg_max(event_time, seq) FILTER (
                   position_seconds IS DISTINCT FROM previous_position OR completed <> previous_completed
               ) AS updated_at
        FROM moves GROUP BY ALL
    ),
    kept AS (
        SELECT *, if(movie_id IS NULL, 'EPISODIO', 'FILME') AS item_kind, coalesce(movie_id, episode_id) AS item_id
        FROM play_sessions WHERE (movie_id IS NULL) <> (episode_id IS NULL)
    )
    SELECT profile_id, item_kind, item_id, coalesce(k.id, w.id) AS session_id,
           coalesce(w.position_seconds, k.position_seconds) AS position_seconds,
           coalesce(w.completed, k.completed) AS completed,
           coalesce(k.started_at, w.started_at) AS started_at, coalesce(w.updated_at, k.updated_at) AS updated_at
    FROM kept k FULL JOIN written w USING (profile_id, item_kind, item_id)
"""

RECONCILE_SESSIONS_LEDGER = """
    WITH pointers AS (
        SELECT profile_id, if(movie_id IS NULL, 'EPISODIO', 'FILME') AS item_kind,
               coalesce(movie_id, episode_id) AS item_id, max(position_seconds) AS position_seconds
        FROM play_sessions GROUP BY ALL
    ),
    billed AS (
        SELECT profile_id, if(movie_id IS NULL, 'EPISODIO', 'FILME') AS item_kind,
               coalesce(movie_id, episode_id) AS item_id, count(*) AS entries, sum(seconds)::BIGINT AS seconds
        FROM consumption GROUP BY ALL
    )
    SELECT profile_id, item_kind, item_id, position_seconds, coalesce(entries, 0) AS ledger_rows,
           coalesce(seconds, 0) AS ledger_seconds, if(position_seconds IS NULL, 'no_session', 'underbilled') AS finding
    FROM pointers FULL JOIN billed USING (profile_id, item_kind, item_id)
    WHERE item_id IS NOT NULL AND (position_seconds IS NULL OR coalesce(seconds, 0) < position_seconds)
"""
