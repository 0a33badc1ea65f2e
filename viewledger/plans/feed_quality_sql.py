"""DuckDB SQL equivalents of the ``feed_quality`` jobs."""

from viewledger.plans.shared_sql import DEVICE_LIST

_RULE_CONDITIONS = {
    (
        "progress",
        "not_null",
    ): "profile_id IS NULL OR position_seconds IS NULL OR completed IS NULL",
    ("progress", "bounds"): "position_seconds NOT BETWEEN 0 AND 4294967295",
    ("progress", "one_item"): "(movie_id IS NULL) = (episode_id IS NULL)",
    (
        "access_logs",
        "not_null",
    ): "profile_id IS NULL OR ip_address IS NULL OR device IS NULL",
    ("access_logs", "enum"): f"upper(rtrim(device, ' ')) NOT IN {DEVICE_LIST}",
    ("access_logs", "bounds"): "length(ip_address) > 45",
    ("access_logs", "one_item"): "(movie_id IS NULL) = (episode_id IS NULL)",
    (
        "payment_requests",
        "not_null",
    ): "subscriber_id IS NULL OR kind IS NULL OR amount IS NULL",
    (
        "payment_requests",
        "enum",
    ): "upper(rtrim(kind, ' ')) NOT IN ('CREDITO', 'DEBITO')",
    (
        "payment_requests",
        "bounds",
    ): "abs(amount) > 99999999.99 OR length(description) > 200",
    ("payment_requests", "check"): "amount <= 0",
}

FEED_VIOLATION_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{feed}' AS feed, '{rule}' AS rule_name, count(*) AS checked_rows,
           count(*) FILTER ({is_violated}) AS violations, min(seq) FILTER ({is_violated}) AS first_seq
    FROM (SELECT DISTINCT * FROM {feed})"""
    for (feed, rule), is_violated in _RULE_CONDITIONS.items()
)

_VIEWING_PARENTS = {
    "profile_id": "viewer_profiles",
    "movie_id": "titles WHERE duration_seconds IS NOT NULL",
    "episode_id": "episodes",
}
_PARENTS = {
    "progress": _VIEWING_PARENTS,
    "access_logs": _VIEWING_PARENTS,
    "payment_requests": {"subscriber_id": "subscribers"},
}

ORPHAN_REFERENCES = " UNION ALL ".join(
    f"""
    SELECT '{feed}' AS feed, '{column}' AS column_name, {column} AS missing_id, count(DISTINCT seq) AS orphan_rows,
           min(seq) AS first_seq, max(seq) AS last_seq
    FROM {feed} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT id FROM {parent}) GROUP BY {column}"""
    for feed, parents in _PARENTS.items()
    for column, parent in parents.items()
)

FEED_DELIVERY_REPORT = """
    WITH writes AS (
        SELECT event_time, count(*) AS deliveries,
               (max(epoch_us(event_time)) OVER (ORDER BY seq) - epoch_us(event_time)) // 1000000 AS lateness
        FROM progress GROUP BY seq, event_time
    )
    SELECT event_time::DATE AS event_date, sum(deliveries)::BIGINT AS delivered_rows, count(*) AS writes,
           count(*) FILTER (deliveries > 1) AS repeated_writes, count(*) FILTER (lateness > 3600) AS late_writes,
           max(lateness) AS max_lateness_seconds
    FROM writes GROUP BY ALL
"""
