"""DuckDB reference queries for ``access_log``."""

from viewledger.plans.shared_sql import DEVICE_LIST, VALID_PLAYS

STAMPED_TIME = "coalesce(occurred_at, TIMESTAMPTZ '2026-08-05 00:00:00+00')"

INGEST_ACCESS_LOGS = f"""
    WITH {VALID_PLAYS}
    SELECT seq, 'accepted' AS verdict, row_number() OVER (ORDER BY seq) AS log_id, device,
           {STAMPED_TIME} AS occurred_at
    FROM valid_plays
    UNION ALL BY NAME
    SELECT DISTINCT seq, CASE
        WHEN profile_id IS NULL OR ip_address IS NULL OR device IS NULL THEN 'not_null'
        WHEN upper(rtrim(device, ' ')) NOT IN {DEVICE_LIST} THEN 'enum'
        WHEN length(ip_address) > 45 THEN 'bounds'
        WHEN (movie_id IS NULL) = (episode_id IS NULL) THEN 'one_item'
        ELSE 'foreign_key' END AS verdict
    FROM access_logs WHERE seq NOT IN (SELECT seq FROM valid_plays)
"""

APPEND_LOG_BATCHES_STRICT = f"""
    WITH {VALID_PLAYS},
    flagged AS (SELECT DISTINCT seq, batch_id, seq NOT IN (SELECT seq FROM valid_plays) AS invalid FROM access_logs)
    SELECT batch_id, count(*) AS sent_rows, count(*) FILTER (invalid) AS invalid_rows,
           min(seq) FILTER (invalid) AS first_invalid_seq, if(bool_or(invalid), 0, count(*)) AS appended_rows
    FROM flagged GROUP BY batch_id
"""
