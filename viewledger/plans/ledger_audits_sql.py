"""DuckDB SQL equivalents of the ``ledger_audits`` jobs."""

from viewledger.plans.shared_sql import LEDGER, MOVES, VALID_WRITES

LEDGER_LISTING = "SELECT id, row_number() OVER (ORDER BY id) AS line_number, * EXCLUDE (id) FROM consumption"

UNLICENSED_CONSUMPTION = f"""
    WITH {LEDGER},
    found AS (
        SELECT title_id, month_start, CASE
            WHEN recorded_at::DATE < contract_start THEN 'before_contract'
            WHEN recorded_at::DATE > contract_end THEN 'after_contract'
            WHEN NOT active AND recorded_at > removed_at THEN 'after_removal' END AS finding, studio_id, seconds
        FROM ledger JOIN titles t ON t.id = title_id JOIN studios s ON s.id = studio_id
    )
    SELECT title_id, month_start, finding, studio_id, count(*) AS ledger_rows, sum(seconds)::BIGINT AS seconds
    FROM found WHERE finding IS NOT NULL GROUP BY ALL
"""

AGE_RATING_AUDIT = f"""
    WITH {LEDGER}
    SELECT profile_id, is_child, max_rating, count(DISTINCT title_id) FILTER (rating > max_rating) AS titles_over,
           max(rating) FILTER (rating > max_rating) AS highest_rating,
           (sum(seconds) FILTER (rating > max_rating))::BIGINT AS seconds_over, sum(seconds)::BIGINT AS total_seconds
    FROM ledger JOIN titles t ON t.id = title_id JOIN viewer_profiles p ON p.id = profile_id
    GROUP BY profile_id, is_child, max_rating HAVING titles_over > 0
"""

REWATCH_BILLING = f"""
    WITH {MOVES},
    edges AS (
        SELECT profile_id, movie_id, episode_id,
               unnest([coalesce(previous_position, 0), position_seconds]) AS place, unnest([1, -1]) AS step
        FROM moves WHERE position_seconds > coalesce(previous_position, 0)
    ),
    pieces AS (
        SELECT movie_id, episode_id, sum(step) OVER video AS layers, lead(place) OVER video - place AS width
        FROM edges WINDOW video AS (PARTITION BY profile_id, movie_id, episode_id ORDER BY place)
    )
    SELECT coalesce(movie_id, series_id) AS title_id, sum(layers * width)::BIGINT AS billed_seconds,
           sum(width)::BIGINT AS unique_seconds, sum((layers - 1) * width)::BIGINT AS rewatched_seconds
    FROM pieces LEFT JOIN episodes e ON e.id = episode_id WHERE layers > 0 GROUP BY ALL
"""

SKIP_AHEAD_BILLING = f"""
    WITH {VALID_WRITES},
    pairs AS (
        SELECT profile_id, position_seconds - lag(position_seconds) OVER history AS advance,
               greatest(epoch_us(event_time) - epoch_us(lag(event_time) OVER history), 0) // 1000000 AS elapsed
        FROM valid_writes WINDOW history AS (PARTITION BY profile_id, movie_id, episode_id ORDER BY seq)
    )
    SELECT profile_id, count(*) AS forward_moves, sum(advance)::BIGINT AS advanced_seconds,
           count(*) FILTER (advance - elapsed > 60) AS skips,
           (sum(advance - elapsed) FILTER (advance - elapsed > 60))::BIGINT AS excess_seconds
    FROM pairs WHERE advance > 0 GROUP BY profile_id HAVING skips > 0
"""
