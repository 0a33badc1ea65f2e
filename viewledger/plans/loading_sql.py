"""DuckDB SQL equivalent of the ``loading`` job."""

_VALID_VIEWING_CONDITION = """
    profile_id IN (SELECT id FROM loaded_viewer_profiles) AND (
        (episode_id IS NULL AND movie_id IN (SELECT id FROM loaded_movies))
        OR (movie_id IS NULL AND episode_id IN (SELECT id FROM loaded_episodes))
    )"""

# Maps each table to its source relation and the predicate a row must satisfy to be loaded.
_LOAD_SPECS = {
    "studios": ("studios", "true"),
    "subscribers": ("subscribers", "length(state) = 2 AND balance >= 0"),
    "titles": ("titles", "studio_id IN (SELECT id FROM loaded_studios)"),
    "viewer_profiles": (
        "viewer_profiles",
        "subscriber_id IN (SELECT id FROM loaded_subscribers)",
    ),
    "money_ledger": (
        "money_ledger",
        "amount > 0 AND subscriber_id IN (SELECT id FROM loaded_subscribers)",
    ),
    "movies": (
        "(SELECT * FROM titles WHERE duration_seconds IS NOT NULL)",
        "kind = 'FILME' AND id IN (SELECT id FROM loaded_titles)",
    ),
    "series": (
        "(SELECT * FROM titles WHERE season_count IS NOT NULL)",
        "kind = 'SERIE' AND id IN (SELECT id FROM loaded_titles)",
    ),
    "episodes": ("episodes", "series_id IN (SELECT id FROM loaded_series)"),
    "play_sessions": ("play_sessions", _VALID_VIEWING_CONDITION),
    "consumption": ("consumption", _VALID_VIEWING_CONDITION),
}
_LOADED_CTES = ", ".join(
    f"loaded_{name} AS (SELECT id FROM {source} WHERE {predicate})"
    for name, (source, predicate) in _LOAD_SPECS.items()
)
_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}', count(*), (SELECT count(*) FROM {source}) - count(*), max(id) FROM loaded_{name}"
    for name, (source, _) in _LOAD_SPECS.items()
)

LOAD_DATABASE = f"""
    WITH {_LOADED_CTES}
    SELECT 'access_logs' AS table_name, 0 AS loaded_rows, 0 AS rejected_rows, NULL AS max_id UNION ALL {_ROW_COUNTS_SQL}
"""
