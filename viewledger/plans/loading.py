"""Load the typed database from raw input tables and register its SQL views."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.defaults import AS_OF
from viewledger.model import ACCESS_LOG, DEPENDENCY_LEVELS, SUBTYPES, TABLES, Table
from viewledger.operators.changes import union_all
from viewledger.operators.rules import (
    check_foreign_keys,
    is_accepted,
    apply_rules,
    row_rules,
)
from viewledger.plans.engagement import ENGAGEMENT_VIEW, engagement_view
from viewledger.plans.integrity import current_table
from viewledger.session import run_in_parallel
from viewledger.sources.database import Database, Transaction

_LOAD_SOURCE_KEY = "loaded_from"


def register_views(db: Database, as_of: date = AS_OF) -> None:
    """Register every table and the engagement view as temporary views for ``spark.sql``."""
    for name in TABLES:
        current_table(db, name).createOrReplaceTempView(name)
    engagement_view(db, as_of).createOrReplaceTempView(ENGAGEMENT_VIEW)


def require_declared_schema(origin: Database, table: Table) -> None:
    """Raise if a declared column is missing or has the wrong type. Parquet would read a missing column as nulls."""
    metadata = origin.stored(table.name)
    if metadata and metadata.folders:
        actual_types = dict(origin.spark.read.parquet(metadata.folders[0]).dtypes)
        for name, field in table.fields.items():
            if actual_types.get(name) != field.type:
                mismatch = (
                    f"{name} is {actual_types.get(name, 'absent')}, not {field.type}"
                )
                raise ValueError(
                    f"{table.name} does not have its declared schema: {mismatch}"
                )


def load(origin: Database, target: str | None) -> Database:
    """Return the database at ``target``, loading it from ``origin`` in a single commit if not already loaded."""
    db = Database.standalone(origin.spark, target, origin.version.feeds)
    if _LOAD_SOURCE_KEY in db.version.marks:
        return db
    if db.number:
        raise FileExistsError(f"{db.location} already holds another database")
    run_in_parallel(
        db.spark,
        [partial(require_declared_schema, origin, table) for table in TABLES.values()],
    )
    with db.transaction() as changes:
        loaded: dict[str, DataFrame] = {}
        for level in DEPENDENCY_LEVELS:
            tables = [table for table in level if table is not ACCESS_LOG]
            written = run_in_parallel(
                db.spark,
                [
                    partial(_load_table, changes, origin, table, loaded)
                    for table in tables
                ],
            )
            loaded |= {table.name: df for table, df in zip(tables, written)}
        changes.append(ACCESS_LOG.name, db.read_folders(ACCESS_LOG.schema, []))
        changes.mark(_LOAD_SOURCE_KEY, origin.location)
    return db


def _load_table(
    changes: Transaction, origin: Database, table: Table, loaded: dict[str, DataFrame]
) -> DataFrame:
    """Load one table, quarantining rows that violate check, subtype or foreign key constraints.

    Inputs are already typed, so nullability, lengths and enum codes are not validated.
    """
    rules = {
        name: rule
        for name, rule in row_rules(table, table.fields).items()
        if name in ("check", "one_item")
    }
    validated = apply_rules(origin.table(table.name), rules)
    if table.name in SUBTYPES:
        titles = loaded["titles"].filter(F.col("kind") == SUBTYPES[table.name].kind)
        validated = check_foreign_keys(validated, {"id": titles}, verdict="subtype")
    validated = check_foreign_keys(
        validated, {column: loaded[parent] for column, parent in table.parents.items()}
    )
    return changes.append_split(
        validated, is_accepted(), table.name, f"quarantine/load_{table.name}"
    )


def load_database(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Create and load all tables in dependency order, rejecting rows that violate a check or foreign key constraint.

    The access log starts empty. Registers the tables as SQL views and returns their row counts.
    """
    db = load(Database(spark, source), target)
    register_views(db)
    return union_all(_load_report(db, name) for name in TABLES)


def _load_report(db: Database, name: str) -> DataFrame:
    ids = db.table(name).select("id")
    if db.stored(f"quarantine/load_{name}"):
        ids = ids.union(db.table(f"quarantine/load_{name}").select(F.lit(None)))
    return ids.agg(
        F.lit(name).alias("table_name"),
        F.count("id").alias("loaded_rows"),
        F.count_if(F.col("id").isNull()).alias("rejected_rows"),
        F.max("id").alias("max_id"),
    )


def run_sql(
    spark: SparkSession, source: str, query: str, as_of: date = AS_OF
) -> DataFrame:
    """Run a Spark SQL query against the tables and the engagement view."""
    register_views(Database(spark, source), as_of)
    return spark.sql(query)
