"""DuckDB SQL equivalents of the ``catalog`` plans."""

PLAYABLE_ITEMS = """
    SELECT 'FILME' AS item_kind, t.id AS item_id, t.id AS title_id, t.name AS title, t.active, t.studio_id,
           s.name AS studio, t.duration_seconds,
           NULL::INTEGER AS season, NULL::INTEGER AS episode_number, NULL::VARCHAR AS episode_name
    FROM titles t LEFT JOIN studios s ON s.id = t.studio_id
    WHERE t.duration_seconds IS NOT NULL
    UNION ALL
    SELECT 'EPISODIO', e.id, t.id, t.name, t.active, t.studio_id, s.name, e.duration_seconds,
           e.season, e.episode_number, e.episode_name
    FROM episodes e JOIN titles t ON t.id = e.series_id LEFT JOIN studios s ON s.id = t.studio_id
"""

CATALOG_CONSISTENCY_AUDIT = """
    SELECT title_id, finding, count(*) AS cases FROM (
        SELECT id AS title_id, 'no_subtype' AS finding FROM titles
        WHERE (kind = 'FILME' AND duration_seconds IS NULL) OR (kind = 'SERIE' AND season_count IS NULL)
        UNION ALL
        SELECT id, 'wrong_subtype' FROM titles
        WHERE (kind = 'FILME' AND season_count IS NOT NULL) OR (kind = 'SERIE' AND duration_seconds IS NOT NULL)
        UNION ALL
        SELECT id, 'no_episodes' FROM titles
        WHERE season_count IS NOT NULL AND id NOT IN (SELECT series_id FROM episodes)
        UNION ALL
        SELECT t.id, 'extra_season' FROM titles t JOIN episodes e ON e.series_id = t.id AND e.season > t.season_count
        UNION ALL
        SELECT series_id, 'numbering_gap' FROM episodes
        GROUP BY series_id, season HAVING list_sort(list(episode_number::BIGINT)) <> range(1, count(*) + 1)
        UNION ALL
        SELECT id, 'zero_duration' FROM titles WHERE duration_seconds = 0
        UNION ALL
        SELECT series_id, 'zero_duration' FROM episodes WHERE duration_seconds = 0
    )
    WHERE title_id IN (SELECT id FROM titles)
    GROUP BY ALL
"""
