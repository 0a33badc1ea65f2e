"""DuckDB SQL equivalents of the ``payments`` jobs. A recursive CTE evaluates one request per account per iteration."""

EVALUATED_REQUESTS = """
    RECURSIVE screened AS MATERIALIZED (
        SELECT seq, subscriber_id, if(upper(rtrim(kind, ' ')) = 'CREDITO', amount, -amount) AS delta, CASE
            WHEN subscriber_id IS NULL OR kind IS NULL OR amount IS NULL THEN 'not_null'
            WHEN upper(rtrim(kind, ' ')) NOT IN ('CREDITO', 'DEBITO') THEN 'enum'
            WHEN abs(amount) > 99999999.99 OR length(description) > 200 THEN 'bounds'
            WHEN amount <= 0 THEN 'check'
            WHEN subscriber_id NOT IN (SELECT id FROM subscribers) THEN 'foreign_key' END AS fault
        FROM (SELECT DISTINCT * FROM payment_requests)
    ),
    queued AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY subscriber_id ORDER BY seq) AS turn FROM screened WHERE fault IS NULL
    ),
    steps AS (
        SELECT id AS subscriber_id, 0::BIGINT AS turn, NULL::BIGINT AS seq, NULL::VARCHAR AS verdict, balance
        FROM subscribers
        UNION ALL
        SELECT q.subscriber_id, q.turn, q.seq,
               CASE WHEN balance + delta < 0 THEN 'overdraft' WHEN balance + delta > 99999999.99 THEN 'overflow'
                    ELSE 'accepted' END,
               if(balance + delta BETWEEN 0 AND 99999999.99, balance + delta, balance)::DECIMAL(10, 2)
        FROM steps s JOIN queued q ON q.subscriber_id = s.subscriber_id AND q.turn = s.turn + 1
    ),
    totals AS (
        SELECT subscriber_id, arg_max(balance, turn) AS balance,
               count(*) FILTER (verdict = 'accepted') AS accepted_requests,
               count(*) FILTER (verdict <> 'accepted') AS refused_requests, max(seq) AS last_seq
        FROM steps GROUP BY ALL
    )"""

APPLY_TRANSACTIONS = f"""
    WITH {EVALUATED_REQUESTS}
    SELECT r.seq, r.subscriber_id, coalesce(fault, verdict) AS verdict, balance AS balance_after
    FROM screened r LEFT JOIN steps USING (seq)
"""

CLOSING_BALANCES = f"""
    WITH {EVALUATED_REQUESTS}
    SELECT subscriber_id, full_name, s.balance AS opening_balance, t.balance, accepted_requests, refused_requests
    FROM subscribers s JOIN totals t ON t.subscriber_id = s.id
"""

BALANCE_LOOKUP = f"SELECT subscriber_id, full_name, balance FROM ({CLOSING_BALANCES})"

RECONCILE_BALANCES = """
    SELECT s.id AS subscriber_id, s.balance AS cached_balance,
           coalesce(sum(if(kind = 'CREDITO', amount, -amount)), 0)::DECIMAL(20, 2) AS ledger_balance,
           (s.balance - ledger_balance)::DECIMAL(20, 2) AS difference, count(m.id) AS ledger_rows
    FROM subscribers s LEFT JOIN money_ledger m ON m.subscriber_id = s.id
    GROUP BY s.id, s.balance HAVING difference <> 0
"""

ACCOUNT_STATEMENTS = """
    WITH entries AS (SELECT *, date_trunc('month', recorded_at)::DATE AS month_start FROM money_ledger),
    calendar AS (
        SELECT subscriber_id, unnest(
            generate_series(min(month_start), (SELECT max(month_start) FROM entries), INTERVAL 1 MONTH)
        )::DATE AS month_start
        FROM entries GROUP BY subscriber_id
    ),
    monthly AS (
        SELECT subscriber_id, month_start, count(id) AS entries,
               coalesce(sum(amount) FILTER (kind = 'CREDITO'), 0)::DECIMAL(20, 2) AS credits,
               coalesce(sum(amount) FILTER (kind <> 'CREDITO'), 0)::DECIMAL(20, 2) AS debits
        FROM calendar LEFT JOIN entries USING (subscriber_id, month_start) GROUP BY ALL
    )
    SELECT subscriber_id, month_start, entries,
           (sum(credits - debits) OVER history - credits + debits)::DECIMAL(20, 2) AS opening_balance, credits, debits,
           (sum(credits - debits) OVER history)::DECIMAL(20, 2) AS closing_balance
    FROM monthly WINDOW history AS (PARTITION BY subscriber_id ORDER BY month_start)
"""

REVERSE_DOUBLE_CHARGES = """
    WITH RECURSIVE doubled AS (
        SELECT id AS debit_id, lag(id) OVER charge AS previous_id, subscriber_id, amount
        FROM money_ledger WHERE kind = 'DEBITO'
        WINDOW charge AS (PARTITION BY subscriber_id, amount, description ORDER BY recorded_at, id)
        QUALIFY recorded_at <= lag(recorded_at) OVER charge + INTERVAL 120 SECOND
    ),
    queued AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY subscriber_id ORDER BY debit_id) AS turn FROM doubled
    ),
    steps AS (
        SELECT id AS subscriber_id, 0::BIGINT AS turn, false AS posted, balance::DECIMAL(20, 2) AS held FROM subscribers
        UNION ALL
        SELECT q.subscriber_id, q.turn, held + amount <= 99999999.99,
               if(held + amount <= 99999999.99, held + amount, held)::DECIMAL(20, 2)
        FROM steps s JOIN queued q ON q.subscriber_id = s.subscriber_id AND q.turn = s.turn + 1
    )
    SELECT debit_id, previous_id, subscriber_id, amount, posted, held AS balance_after
    FROM queued JOIN steps USING (subscriber_id, turn)
"""
