"""DuckDB SQL equivalents of the ``audience`` plans that can be expressed in SQL."""

from viewledger.plans.shared_sql import LEDGER, PEOPLE, divide_half_up

TOP_TITLES_BY_REGION = f"""
    WITH {LEDGER}, {PEOPLE},
    totals AS (
        SELECT region, month_start, title_id, t.name AS title, count(DISTINCT profile_id) AS viewers,
               sum(seconds)::BIGINT AS seconds
        FROM ledger JOIN titles t ON t.id = title_id JOIN people USING (profile_id) GROUP BY ALL
    )
    SELECT region, month_start, (row_number() OVER chart)::INTEGER AS chart_rank, title_id, title, viewers, seconds
    FROM totals WINDOW chart AS (PARTITION BY region, month_start ORDER BY viewers DESC, seconds DESC, title_id)
    QUALIFY chart_rank <= 10
"""

COHORT_RETENTION = f"""
    WITH cohorts AS (
        SELECT id, date_trunc('month', created_at)::DATE AS cohort_month,
               count(*) OVER (PARTITION BY date_trunc('month', created_at)) AS cohort_size
        FROM subscribers
    ),
    active AS (
        SELECT cohort_month, date_diff('month', cohort_month, recorded_at::DATE)::INTEGER AS months_since, cohort_size,
               count(DISTINCT s.id) AS active_subscribers
        FROM consumption c JOIN viewer_profiles p ON p.id = c.profile_id JOIN cohorts s ON s.id = p.subscriber_id
        WHERE recorded_at >= cohort_month GROUP BY ALL
    )
    SELECT *, {divide_half_up("100 * active_subscribers", "cohort_size", 5, 2)} AS retention_percent FROM active
"""

CO_VIEWED_TITLES = f"""
    WITH {LEDGER},
    audiences AS (
        SELECT title_id, profile_id, count(*) OVER (PARTITION BY title_id) AS viewers
        FROM ledger WHERE title_id IS NOT NULL GROUP BY title_id, profile_id
    ),
    pairs AS (
        SELECT a.title_id, b.title_id AS other_title_id, count(*) AS shared_viewers,
               count(*) / (a.viewers + b.viewers - count(*)) AS similarity
        FROM audiences a JOIN audiences b ON a.profile_id = b.profile_id AND a.title_id <> b.title_id
        GROUP BY a.title_id, b.title_id, a.viewers, b.viewers HAVING count(*) >= 2
    )
    SELECT title_id, (row_number() OVER nearest)::INTEGER AS neighbour_rank, other_title_id, shared_viewers, similarity
    FROM pairs WINDOW nearest AS (PARTITION BY title_id ORDER BY similarity DESC, other_title_id)
    QUALIFY neighbour_rank <= 5
"""
