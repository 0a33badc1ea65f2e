"""DuckDB SQL equivalents of the ``sharing`` jobs that can be expressed in SQL."""

_PLAYS_WITH_ADDRESS = """
    addressed AS (
        SELECT DISTINCT seq, profile_id, subscriber_id, lower(trim(ip_address, ' ')) AS address,
               make_timestamp(epoch_us(occurred_at)) AS moment
        FROM access_logs JOIN viewer_profiles p ON p.id = profile_id WHERE trim(ip_address, ' ') <> ''
    )"""

ACCOUNT_SHARING = f"""
    WITH {_PLAYS_WITH_ADDRESS},
    compared AS (
        SELECT *, lag(address) OVER (PARTITION BY subscriber_id, moment::DATE ORDER BY moment, seq) AS earlier
        FROM addressed WHERE moment IS NOT NULL
    )
    SELECT subscriber_id, moment::DATE AS play_date, count(*) AS plays, count(DISTINCT address) AS addresses,
           count(DISTINCT profile_id) AS profiles, count(*) FILTER (address <> earlier) AS switches
    FROM compared GROUP BY ALL HAVING addresses >= 3
"""

SHARED_ADDRESS_CLUSTERS = f"""
    WITH RECURSIVE {_PLAYS_WITH_ADDRESS},
    uses AS (
        SELECT subscriber_id, address FROM addressed WHERE subscriber_id IN (SELECT id FROM subscribers)
        GROUP BY subscriber_id, address QUALIFY count(*) OVER (PARTITION BY address) <= 20
    ),
    links AS MATERIALIZED (
        SELECT DISTINCT a.subscriber_id AS account, b.subscriber_id AS other FROM uses a JOIN uses b USING (address)
    ),
    reached AS (
        SELECT id AS subscriber_id, id AS account FROM subscribers
        UNION
        SELECT subscriber_id, other FROM reached JOIN links USING (account)
    )
    SELECT subscriber_id, min(account) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY ALL
"""
