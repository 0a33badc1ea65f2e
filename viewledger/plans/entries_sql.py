"""DuckDB SQL equivalent of ``entries``. A CTE shadows ``payment_requests`` to reuse ``APPLY_TRANSACTIONS``."""

from viewledger.plans.payments_sql import APPLY_TRANSACTIONS

APPLY_ENTRY_STATEMENTS = f"""
    WITH sent AS MATERIALIZED (
        SELECT *, CASE
            WHEN NOT coalesce(actor_role = 'admin' OR actor_role = 'app'
                 AND (table_name = 'play_sessions' OR table_name = 'money_ledger' AND op = 'insert'), false)
                 THEN 'denied_operation'
            WHEN table_name <> 'play_sessions' AND op <> 'insert' THEN 'append_only' END AS refusal
        FROM (SELECT DISTINCT seq, actor_role, table_name, op, entry_id, changed FROM change_feed)
        LEFT JOIN entry_values USING (seq)
        WHERE table_name IN ('consumption', 'money_ledger') AND op IN ('insert', 'update', 'delete')
           OR table_name = 'play_sessions' AND op IN ('insert', 'update')
    ),
    payment_requests AS (SELECT * FROM sent WHERE refusal IS NULL AND table_name = 'money_ledger'),
    viewings AS (
        SELECT *, if(table_name = 'consumption', seconds, position_seconds) AS watched, CASE
            WHEN profile_id IS NULL OR watched IS NULL THEN 'not_null'
            WHEN table_name = 'play_sessions' AND completed IS NULL THEN 'not_null'
            WHEN watched NOT BETWEEN 0 AND 4294967295 THEN 'bounds'
            WHEN (movie_id IS NULL) = (episode_id IS NULL) THEN 'one_item'
            WHEN profile_id NOT IN (SELECT id FROM viewer_profiles)
              OR movie_id IS NOT NULL AND movie_id NOT IN (SELECT id FROM titles WHERE duration_seconds IS NOT NULL)
              OR episode_id IS NOT NULL AND episode_id NOT IN (SELECT id FROM episodes) THEN 'foreign_key' END AS fault
        FROM sent WHERE refusal IS NULL AND op = 'insert' AND table_name <> 'money_ledger'
    ),
    inserts AS (
        SELECT *, CASE
            WHEN fault IS NOT NULL THEN fault
            WHEN table_name = 'consumption' THEN 'accepted'
            WHEN seq > min(seq) OVER (PARTITION BY table_name, fault, profile_id, movie_id, episode_id) THEN 'duplicate'
            WHEN EXISTS (
                SELECT 1 FROM play_sessions s WHERE s.profile_id = v.profile_id
                AND s.movie_id IS NOT DISTINCT FROM v.movie_id AND s.episode_id IS NOT DISTINCT FROM v.episode_id
            ) THEN 'duplicate' ELSE 'accepted' END AS verdict
        FROM viewings v
    ),
    updates AS (
        SELECT seq, entry_id, s.position_seconds AS stored,
               if(list_contains(changed, 'position_seconds'), u.position_seconds, NULL) AS reached, CASE
            WHEN NOT list_has_all(['position_seconds', 'completed'], changed) THEN 'unknown_column'
            WHEN list_contains(changed, 'position_seconds') AND reached IS NULL THEN 'not_null'
            WHEN list_contains(changed, 'completed') AND u.completed IS NULL THEN 'not_null'
            WHEN reached NOT BETWEEN 0 AND 4294967295 THEN 'bounds'
            WHEN s.id IS NULL THEN 'missing' ELSE 'accepted' END AS verdict
        FROM sent u LEFT JOIN play_sessions s ON s.id = entry_id WHERE refusal IS NULL AND op = 'update'
    ),
    decided AS (
        SELECT seq, verdict, if(verdict = 'accepted', watched, NULL) AS billed_seconds FROM inserts
        UNION ALL BY NAME
        SELECT seq, verdict, if(verdict = 'accepted', greatest(0, reached - coalesce(
                   lag(reached IGNORE NULLS) OVER (PARTITION BY entry_id, verdict ORDER BY seq), stored
               )), NULL) AS billed_seconds
        FROM updates
        UNION ALL BY NAME
        SELECT seq, verdict, balance_after FROM ({APPLY_TRANSACTIONS})
    )
    SELECT seq, table_name, op, coalesce(refusal, verdict) AS verdict, billed_seconds, balance_after
    FROM sent LEFT JOIN decided USING (seq)
"""
