"""DuckDB SQL equivalents of the ``traffic`` jobs."""

from viewledger.plans.shared_sql import (
    DEVICE_LIST,
    PEOPLE,
    STATE_MOVES,
    VALID_PLAYS,
    divide_half_up,
)

TRAFFIC_BY_REGION_DEVICE = f"""
    WITH {VALID_PLAYS}, {PEOPLE}
    SELECT region AS state, device, count(*) AS accesses FROM valid_plays JOIN people USING (profile_id) GROUP BY ALL
"""

TRAFFIC_BY_STATE_AT_PLAY = f"""
    WITH {VALID_PLAYS}, {PEOPLE}, {STATE_MOVES},
    located AS (
        SELECT l.device, p.region, coalesce(m.state, p.region) AS state
        FROM valid_plays l JOIN people p USING (profile_id)
        LEFT JOIN state_moves m
            ON m.subscriber_id = p.subscriber_id AND epoch_us(m.changed_at) <= epoch_us(l.occurred_at)
        WHERE l.occurred_at IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY l.seq ORDER BY m.changed_at DESC, m.seq DESC) = 1
    )
    SELECT state, device, count(*) AS accesses, count(*) FILTER (state <> region) AS moved_accesses
    FROM located GROUP BY ALL
"""

HOURS_BY_REGION_DEVICE = f"""
    WITH {PEOPLE},
    plays AS (SELECT * FROM access_logs WHERE upper(rtrim(device, ' ')) IN {DEVICE_LIST}),
    tied AS (
        SELECT c.profile_id, c.seconds, coalesce(upper(rtrim(l.device, ' ')), 'UNKNOWN') AS device
        FROM consumption c LEFT JOIN plays l ON l.profile_id = c.profile_id
            AND l.movie_id IS NOT DISTINCT FROM c.movie_id AND l.episode_id IS NOT DISTINCT FROM c.episode_id
            AND epoch_us(l.occurred_at) <= epoch_us(c.recorded_at)
        QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY l.occurred_at DESC, l.seq DESC) = 1
    )
    SELECT region, device, count(*) AS ledger_rows, sum(seconds)::BIGINT AS seconds,
           {divide_half_up("sum(seconds)", 3600)} AS hours
    FROM tied JOIN people USING (profile_id) GROUP BY region, device
"""

PEAK_CONCURRENT_PROFILES = """
    WITH spans AS (
        SELECT profile_id, recorded_at - to_seconds(seconds) AS started, recorded_at AS ended
        FROM consumption WHERE seconds BETWEEN 1 AND 86400
    ),
    daily AS (SELECT *, unnest(list_distinct([started::DATE, ended::DATE])) AS watch_date FROM spans),
    instants AS (SELECT started AS moment FROM spans UNION SELECT ended::DATE::TIMESTAMP FROM spans)
    SELECT watch_date, count(DISTINCT profile_id) AS peak_profiles, moment AS peak_at
    FROM instants JOIN daily ON watch_date = moment::DATE AND started <= moment AND moment < ended
    GROUP BY watch_date, moment
    QUALIFY row_number() OVER (PARTITION BY watch_date ORDER BY peak_profiles DESC, moment) = 1
"""
