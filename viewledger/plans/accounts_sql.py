"""DuckDB reference queries for the ``accounts`` results that can be expressed in SQL."""

from viewledger.plans.shared_sql import (
    STATE_MOVES,
    normalize_text,
    listed_or_default,
    statements_subquery,
)

SIGNUP_DEFAULTS = f"""
    SELECT seq, (SELECT coalesce(max(id), 0) FROM subscribers) + row_number() OVER (ORDER BY seq) AS new_id,
           {listed_or_default("payment_method", "'CARTAO_CREDITO'")}, {listed_or_default("status", "'ATIVA'")}, {listed_or_default("balance", "0.00")},
           TIMESTAMP '2026-08-05 00:00:00' AS created_at
    FROM {statements_subquery("app", "insert", "subscribers")}
"""

CANCEL_SUBSCRIPTIONS = f"""
    WITH deciding AS (
        SELECT * FROM {statements_subquery("app", "update", "subscribers")} WHERE list_contains(changed, 'status')
        QUALIFY seq = max(seq) OVER (PARTITION BY subscriber_id)
    )
    SELECT s.id AS subscriber_id, s.status AS previous_status, d.changed_at AS cancelled_at, s.balance,
           (SELECT count(*) FROM viewer_profiles p WHERE p.subscriber_id = s.id) AS kept_profiles,
           (SELECT coalesce(sum(seconds), 0)::BIGINT FROM consumption c JOIN viewer_profiles p ON p.id = c.profile_id
            WHERE p.subscriber_id = s.id) AS kept_seconds,
           (SELECT count(*) FROM money_ledger m WHERE m.subscriber_id = s.id) AS kept_transactions
    FROM subscribers s JOIN deciding d ON d.subscriber_id = s.id
    WHERE upper(rtrim(d.new_values.status, ' ')) = 'CANCELADA' AND upper(rtrim(s.status, ' ')) <> 'CANCELADA'
"""

SUBSCRIBER_STATE_HISTORY = f"""
    WITH {STATE_MOVES},
    timeline AS (
        SELECT NULL::BIGINT AS seq, id AS subscriber_id, upper(state) AS state, created_at AS valid_from
        FROM subscribers
        UNION ALL
        SELECT * FROM state_moves WHERE subscriber_id IN (SELECT id FROM subscribers)
    ),
    opened AS (
        SELECT * FROM timeline
        QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY subscriber_id ORDER BY seq NULLS FIRST)
    )
    SELECT subscriber_id, row_number() OVER history AS version, state, valid_from,
           lead(valid_from) OVER history AS valid_to
    FROM opened WINDOW history AS (PARTITION BY subscriber_id ORDER BY seq NULLS FIRST)
"""

DUPLICATE_IDENTITY_CLUSTERS = f"""
    WITH RECURSIVE records AS MATERIALIZED (
        SELECT row_number() OVER () AS record, seq, {normalize_text("email")} AS email, {normalize_text("tax_id")} AS tax_id FROM (
            SELECT seq, {listed_or_default("email")}, {listed_or_default("tax_id")} FROM {statements_subquery("app", "insert", "subscribers")}
            UNION ALL
            SELECT NULL, email, tax_id FROM subscribers
        )
    ),
    links AS MATERIALIZED (
        SELECT a.record, b.record AS other FROM records a JOIN records b USING (email)
        UNION
        SELECT a.record, b.record FROM records a JOIN records b USING (tax_id)
    ),
    reached AS (
        SELECT seq, record FROM records WHERE seq IS NOT NULL
        UNION
        SELECT seq, other FROM reached JOIN links USING (record)
    )
    SELECT reached.seq, min(records.seq) AS cluster_seq, count(records.seq) AS signups,
           count(*) - count(records.seq) AS stored_accounts
    FROM reached JOIN records USING (record) GROUP BY reached.seq
"""
