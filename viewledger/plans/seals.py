"""Daily checksums (seals) of the append-only ledgers, to detect rows modified, deleted or inserted outside the jobs.

A checksum is a sum of row hashes, so it is independent of row order and file layout, and each task can partially
aggregate its rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.functions.exact import to_cents
from viewledger.functions.times import from_micros, to_micros
from viewledger.functions.totals import row_count, total
from viewledger.operators.changes import union_all
from viewledger.operators.lineage import materialize
from viewledger.policy import LEDGERS
from viewledger.sources.database import Database

SEALS, ALARMS = "seals", "alarms"
_SEAL_SCHEMA = "ledger string, period string, entries bigint, max_id bigint, checksum decimal(38,0), seal int"


def seal_ledgers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Record daily checksums of the three ledgers and verify all earlier seals in the same pass. Return the new seal.

    ``target`` stores only seal data. Each run appends to its ``seals`` and ``alarms`` tables; see ``verify_seals``.
    """
    seal_db = Database.standalone(spark, target)
    checksums, alarms = _compare_with_seals(Database(spark, source), seal_db)
    aggregates = [total("entries"), F.max("max_id").alias("max_id"), total("checksum")]
    with seal_db.transaction() as changes:
        changes.append(
            SEALS,
            checksums.groupBy("ledger", "period").agg(
                *aggregates, F.lit(seal_db.number + 1).alias("seal")
            ),
        )
        changes.append(
            ALARMS, alarms.withColumn("raised_by", F.lit(seal_db.number + 1))
        )
    return seal_db.table(SEALS).filter(F.col("seal") == seal_db.number).drop("seal")


def verify_seals(spark: SparkSession, source: str, target: str) -> DataFrame:
    """List each period that no longer matches a seal in ``target``, as ``edited``, ``missing`` or ``slipped_in``.

    A seal covers ids up to the ledger's maximum id when sealed, so later entries are not flagged, whatever their date.
    """
    seal_db = Database.standalone(spark, target)
    if not seal_db.stored(SEALS):
        raise FileNotFoundError(f"no seals at {seal_db.location}")
    return _compare_with_seals(Database(spark, source), seal_db)[1]


def _compare_with_seals(db: Database, seal_db: Database) -> tuple[DataFrame, DataFrame]:
    """Return ledger checksums per period and id range between seals, and the periods that fail verification."""
    seals = (
        seal_db.table(SEALS)
        if seal_db.stored(SEALS)
        else seal_db.read_folders(_SEAL_SCHEMA, [])
    )
    high_water_marks = seals.groupBy("seal", "ledger").agg(
        F.max("max_id").alias("sealed_to")
    )
    # Small enough to collect: three ids per earlier run.
    bounds = sorted(high_water_marks.select("sealed_to", "ledger").distinct().collect())
    checksums = materialize(
        union_all(
            _compute_checksums(
                db, name, [bound for bound, ledger in bounds if ledger == name]
            )
            for name in LEDGERS
        )
    )
    sealed_ranges = checksums.join(high_water_marks, "ledger").filter(
        F.col("max_id") <= F.col("sealed_to")
    )
    join_keys = ["seal", "ledger", "period"]
    actual = sealed_ranges.groupBy(*join_keys).agg(
        total("entries", "found_entries"), total("checksum", "found_checksum")
    )
    compared = seals.join(actual, join_keys, "full").fillna(
        0, ["entries", "found_entries"]
    )
    finding = (
        F.when(F.col("found_entries") < F.col("entries"), "missing")
        .when(F.col("found_entries") > F.col("entries"), "slipped_in")
        .when(F.col("found_checksum") != F.col("checksum"), "edited")
    )
    return (
        checksums,
        compared.select(
            *join_keys, finding.alias("finding"), "entries", "found_entries"
        ).dropna(),
    )


def _compute_checksums(db: Database, ledger: str, bounds: list[int]) -> DataFrame:
    df = db.distinct_plays() if ledger == "access_logs" else db.table(ledger)
    key = F.col(df.columns[0])
    event_time = (
        from_micros(F.unix_micros("occurred_at"))
        if ledger == "access_logs"
        else F.col("recorded_at")
    )
    period = F.coalesce(event_time.cast("date").cast("string"), F.lit("undated"))
    serialized_row = F.concat_ws(
        "|",
        *(
            F.coalesce(_serialize_column(*field).cast("string"), F.lit(""))
            for field in df.dtypes
        ),
    )
    row_hash = F.conv(F.substring(F.sha2(serialized_row, 256), 1, 15), 16, 10).cast(
        "decimal(28,0)"
    )
    grouped = df.groupBy(
        period.alias("period"), _count_bounds_below(key, bounds).alias("stretch")
    )
    checksums = grouped.agg(
        row_count("entries"),
        F.max(key).alias("max_id"),
        F.sum(row_hash).alias("checksum"),
    )
    return checksums.withColumn("ledger", F.lit(ledger))


def _serialize_column(column: str, dtype: str) -> Column:
    """Serialize a column for hashing. Strings are length-prefixed so their content is never mistaken for a delimiter."""
    if dtype == "string":
        return F.concat(F.octet_length(column).cast("string"), F.lit(":"), column)
    if dtype.startswith("timestamp"):
        return to_micros(column) if dtype == "timestamp_ntz" else F.unix_micros(column)
    return to_cents(F.col(column)) if dtype.startswith("decimal") else F.col(column)


def _count_bounds_below(key: Column, bounds: list[int], offset: int = 0) -> Column:
    """Build a binary search expression that counts the sorted ``bounds`` less than ``key``."""
    if not bounds:
        return F.lit(offset).cast("long")
    mid = len(bounds) // 2
    lower = _count_bounds_below(key, bounds[:mid], offset)
    upper = _count_bounds_below(key, bounds[mid + 1 :], offset + mid + 1)
    return F.when(key <= bounds[mid], lower).otherwise(upper)
