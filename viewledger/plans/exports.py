"""Export all data stored about each account holder, for data subject access requests.

Exports are written as JSON Lines under ``<target>/accounts``, hash-partitioned by account id. This lets a lookup read
a single partition, while a very large account can still be written by multiple tasks. Field names repeat on every
line, so full exports are gzipped; single-account exports are left uncompressed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.functions.times import from_micros
from viewledger.functions.totals import row_count
from viewledger.model import SESSION_KEY
from viewledger.operators.changes import union_all
from viewledger.plans.catalog import with_title_id
from viewledger.sources.database import Database
from viewledger.sources.files import Folder, new_scratch_path, withdraw_stale_versions

SECTIONS = (
    "subscribers",
    "viewer_profiles",
    "money_ledger",
    "play_sessions",
    "consumption",
    "access_logs",
)
MIN_FOLDERS = 8

_AUDIENCE = "accounts"
_RECORDS = "records"
_FOLDERS = "folders"
_ENVELOPE_SCHEMA = "subscriber_id bigint, section string, title_name string"
_TIMESTAMP_NTZ_COLUMNS = ("created_at", "recorded_at", "updated_at")
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def export_account_data(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    subscriber_id: int | None = None,
    accounts_per_folder: int = 10_000,
) -> DataFrame:
    """Export the records of one or all accounts, then read them back and summarise them by account and section.

    Any previous export is moved to ``<target>/_withdrawn``.
    """
    db = Database(spark, source)
    location = target or new_scratch_path(spark, "export")
    accounts = db.lookup("subscribers")
    if subscriber_id is not None:
        accounts = accounts.filter(F.col("subscriber_id") == subscriber_id)
    num_folders = max(MIN_FOLDERS, math.ceil(accounts.count() / accounts_per_folder))
    sections = {
        section: _section_records(db, section, accounts) for section in SECTIONS
    }
    with_partition_key = union_all(sections.values()).withColumn(
        "folder", _folder_index(F.col("subscriber_id"), num_folders)
    )
    # Serialize to JSON after the shuffle and sort, since the serialized records are much larger.
    sorted_records = with_partition_key.hint(
        "rebalance", "folder"
    ).sortWithinPartitions("folder", "subscriber_id")
    json_lines = sorted_records.select(
        F.coalesce(*(_format_record(name, df) for name, df in sections.items())),
        "folder",
    )
    export_db = Database.standalone(spark, f"{location}/{_AUDIENCE}")
    with export_db.transaction() as txn:
        output_path = txn.new_folder(_RECORDS)
        json_lines.write.options(
            **(_GZIP_OPTIONS if subscriber_id is None else {})
        ).partitionBy("folder").text(output_path)
        txn.mark(_RECORDS, output_path)
        txn.mark(_FOLDERS, num_folders)
    withdraw_stale_versions(
        Folder(spark, location), _AUDIENCE, [_RECORDS], [output_path]
    )

    timestamp_fields = ", ".join(
        [
            *(f"{name}: timestamp_ntz" for name in _TIMESTAMP_NTZ_COLUMNS),
            "occurred_at: timestamp",
        ]
    )
    record_time = F.coalesce(
        *(f"record.{name}" for name in _TIMESTAMP_NTZ_COLUMNS),
        from_micros(F.unix_micros("record.occurred_at")),
    )
    exported = (
        spark.read.schema(f"{_ENVELOPE_SCHEMA}, record struct<{timestamp_fields}>")
        .options(**_JSON_OPTIONS)
        .json(output_path)
    )
    return exported.groupBy("subscriber_id", "section").agg(
        row_count("records"),
        F.count_distinct("title_name").alias("title_names"),
        F.min(record_time).alias("first_at"),
        F.max(record_time).alias("last_at"),
    )


def account_records(spark: SparkSession, source: str, subscriber_id: int) -> DataFrame:
    """Return one account's records as JSON strings from the export at ``source``, reading only its partition."""
    marks = Database(spark, f"{source}/{_AUDIENCE}").version.marks
    if _RECORDS not in marks:
        raise FileNotFoundError(f"no export at {source}")
    export_folder = Folder(spark, marks[_RECORDS])
    (folder_index,) = (
        spark.range(1)
        .select(_folder_index(F.lit(subscriber_id), marks[_FOLDERS]))
        .first()
    )
    paths = [
        export_folder / name
        for name in [f"folder={folder_index}"]
        if export_folder.has(name)
    ]
    return spark.read.load(paths, "json", f"{_ENVELOPE_SCHEMA}, record string").filter(
        F.col("subscriber_id") == subscriber_id
    )


def _folder_index(subscriber_id: Column, num_folders: int) -> Column:
    return F.pmod(F.xxhash64(subscriber_id.cast("bigint")), num_folders)


def _section_records(db: Database, section: str, accounts: DataFrame) -> DataFrame:
    """Return ``subscriber_id``, ``title_name`` where applicable, and each record as a struct named for the section."""
    df = db.distinct_plays() if section == "access_logs" else db.table(section)
    record = F.struct("*").alias(section)
    if "profile_id" in df.columns:
        account_profiles = db.lookup("viewer_profiles", "subscriber_id").join(
            accounts, "subscriber_id", "semi"
        )
        viewing_records = with_title_id(
            db, df.select(*SESSION_KEY, record).join(account_profiles, "profile_id")
        )
        account_rows = viewing_records.join(
            db.lookup("titles", F.col("name").alias("title_name")), "title_id", "left"
        )
    else:
        join_key = F.col("id" if section == "subscribers" else "subscriber_id").alias(
            "subscriber_id"
        )
        account_rows = df.select(join_key, record).join(
            accounts, "subscriber_id", "semi"
        )
    return account_rows.select(
        *(
            name
            for name in ("subscriber_id", "title_name", section)
            if name in account_rows.columns
        )
    )


def _format_record(section: str, records: DataFrame) -> Column:
    """Serialize this section's records to JSON, returning null for rows from other sections."""
    title_columns = ["title_name"] if "title_name" in records.columns else []
    envelope = F.struct(
        "subscriber_id",
        F.lit(section).alias("section"),
        *title_columns,
        F.col(section).alias("record"),
    )
    return F.when(F.isnotnull(section), F.to_json(envelope, _JSON_OPTIONS))
