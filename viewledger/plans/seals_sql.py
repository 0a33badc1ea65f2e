"""DuckDB SQL equivalents of the ``seals`` jobs."""


def _length_prefixed(column: str) -> str:
    return f"strlen({column}) || ':' || {column}"


def _serialize_rows_sql(ledger: str, time_column: str, *fields: str) -> str:
    serialized_row = " || '|' || ".join(
        f"coalesce(({field})::VARCHAR, '')"
        for field in (*fields, f"epoch_us({time_column})")
    )
    return f"""
        SELECT DISTINCT '{ledger}' AS ledger, {fields[0]} AS id, {serialized_row} AS line,
               coalesce(strftime(make_timestamp(epoch_us({time_column})), '%Y-%m-%d'), 'undated') AS period
        FROM {ledger}"""


_VIEWING_FIELDS = ("profile_id", "movie_id", "episode_id")
_PAYMENT_FIELDS = (
    "subscriber_id",
    _length_prefixed("kind"),
    "(amount * 100)::BIGINT",
    _length_prefixed("description"),
)

SEAL_LEDGERS = f"""
    SELECT ledger, period, count(*) AS entries, max(id) AS max_id,
           sum(('0x' || sha256(line)[:15])::BIGINT)::DECIMAL(38, 0) AS checksum
    FROM (
        {_serialize_rows_sql("consumption", "recorded_at", "id", *_VIEWING_FIELDS, "seconds")} UNION ALL
        {_serialize_rows_sql("money_ledger", "recorded_at", "id", *_PAYMENT_FIELDS)} UNION ALL
        {_serialize_rows_sql("access_logs", "occurred_at", "seq", "batch_id", *_VIEWING_FIELDS, _length_prefixed("ip_address"), _length_prefixed("device"))}
    )
    GROUP BY ALL
"""
