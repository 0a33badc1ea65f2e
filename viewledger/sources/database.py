"""Versioned Parquet storage with atomic multi-table commits.

A plain input folder holds one ``<name>.parquet`` per table or feed and is read-only. Jobs write new Parquet folders
under their own location, then commit by publishing a JSON manifest that lists the folders of every table. Until the
manifest exists, readers see the previous version, so a job can fail at any point and be safely rerun. Unchanged
tables and existing ledger rows are referenced in place instead of being copied.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.model import FEEDS, ID_NAMES, SUBTYPES, TABLES, Table
from viewledger.operators.changes import latest_per_key, union_all, upsert
from viewledger.operators.joins import null_safe_join
from viewledger.session import run_in_parallel
from viewledger.sources.files import Folder, unique_version_name, new_scratch_path
from viewledger.sources.versions import (
    TableLocation,
    find_latest_version_number,
    publish_version,
    read_version,
)

# Compaction thresholds for a table's patches and appends, since a stream adds a small folder per micro-batch.
MAX_PATCHES = 8
MAX_APPENDS = 64


class RejectedRowsError(ValueError):
    """Raised when rows fail validation in a strict transaction."""


class Database:
    """The tables and feeds at a location, read from a plain input folder or the latest published version."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)
        self.number = find_latest_version_number(self.folder)
        self.version = read_version(self.folder, self.number)

    @classmethod
    def for_job(cls, spark: SparkSession, source: str, target: str | None) -> Database:
        """Open a job's target database. ``source`` provides the feeds, and the initial tables of a new ``target``.

        Without a target, the job writes to a new location in the shared folder.
        """
        source_version = cls(spark, source).version
        db = cls(spark, target or new_scratch_path(spark, "database"))
        db.version = (
            replace(db.version, feeds=source_version.feeds)
            if db.number
            else source_version
        )
        return db

    @classmethod
    def standalone(
        cls, spark: SparkSession, target: str | None, feeds: str | None = None
    ) -> Database:
        """Open a database that contains only the tables written to it."""
        db = cls(spark, target or new_scratch_path(spark, "database"))
        db.version = replace(db.version, feeds=feeds or db.location)
        if not db.number:
            db.version.base = None
        return db

    def refresh(self) -> None:
        """Load the latest version if another job has published a newer one."""
        latest = find_latest_version_number(self.folder)
        if latest != self.number:
            self.number, self.version = latest, replace(
                read_version(self.folder, latest), feeds=self.version.feeds
            )

    @property
    def location(self) -> str:
        return self.folder.location

    def feed(self, name: str) -> DataFrame:
        """Read a raw feed, including duplicates."""
        return self.read_folders(FEEDS[name], [f"{self.version.feeds}/{name}.parquet"])

    def stored(self, name: str) -> TableLocation | None:
        """Return a table's storage metadata, or None if it has been neither written nor supplied as input."""
        if name in self.version.tables:
            return self.version.tables[name]
        base = self.version.base
        if (
            base
            and name in TABLES
            and name not in FEEDS
            and Folder(self.spark, base).has(f"{name}.parquet")
        ):
            return TableLocation(TABLES[name].schema, [f"{base}/{name}.parquet"])
        return None

    def table(
        self, name: str, partition: object = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read a table, optionally filtered by a null-safe semi join on all columns of the ``matching`` keys.

        For a partitioned table, ``partition`` enables partition pruning. Rows added after the partitioned write are
        not partitioned, so the caller must still apply its own filter.
        """
        metadata = self.stored(name)
        if metadata is None:
            if name in SUBTYPES:
                column = SUBTYPES[name].column
                return (
                    self.table("titles")
                    .select("id", column)
                    .filter(F.col(column).isNotNull())
                )
            raise FileNotFoundError(f"no table {name} at {self.location}")

        def filter_matching(df: DataFrame) -> DataFrame:
            return (
                df
                if matching is None
                else null_safe_join(df, matching.distinct(), matching.columns, "semi")
            )

        df = filter_matching(self._read_unpatched(metadata, partition))
        return (
            upsert(df, filter_matching(self.read_patches(metadata)), metadata.key)
            if metadata.patches
            else df
        )

    def lookup(self, name: str, *columns: Column | str) -> DataFrame:
        """Select columns from a parent table, aliasing ``id`` to its foreign-key name for use as a join key."""
        return self.table(name).select(F.col("id").alias(ID_NAMES[name]), *columns)

    def parents(self, table: Table) -> dict[str, DataFrame]:
        """Map each foreign-key column to its parent table."""
        return {column: self.table(parent) for column, parent in table.parents.items()}

    def plays(self) -> DataFrame:
        """Read play events from the stored log, falling back to the raw feed with its duplicates and invalid rows."""
        return (
            self.table("access_logs")
            if self.stored("access_logs")
            else self.feed("access_logs")
        )

    def distinct_plays(self, *columns: str) -> DataFrame:
        """Return deduplicated ``plays`` with ``seq`` and the given columns, or all columns if none are given."""
        plays = self.plays().select("seq", *columns) if columns else self.plays()
        return plays if self.stored("access_logs") else plays.distinct()

    def log_table(self) -> DataFrame:
        """Return ``distinct_plays`` with the stored log's columns, using ``seq`` as the id for raw rows."""
        plays = self.distinct_plays()
        return (
            plays
            if self.stored("access_logs")
            else plays.select(F.col("seq").alias("id"), "*")
        )

    def read_folders(self, schema: str, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*folders)

    def read_patches(self, metadata: TableLocation) -> DataFrame:
        """Return the latest patch row for each key."""
        patches = union_all(
            self.read_folders(metadata.schema, [folder]).withColumn(
                "patch", F.lit(patch_index)
            )
            for patch_index, folder in enumerate(metadata.patches)
        )
        return latest_per_key(patches, metadata.key, "patch").drop("patch")

    def _read_unpatched(self, metadata: TableLocation, partition: object) -> DataFrame:
        if not metadata.partition_by:
            return self.read_folders(metadata.schema, metadata.folders)
        partitioned = self.read_folders(
            f"{metadata.schema}, {metadata.partition_by} string", metadata.folders[:1]
        )
        if partition is not None:
            partitioned = partitioned.filter(
                F.coalesce(metadata.partition_by, F.lit("")) == str(partition)
            )
        return partitioned.drop(metadata.partition_by).union(
            self.read_folders(metadata.schema, metadata.folders[1:])
        )

    @contextmanager
    def transaction(self, strict: bool = False) -> Iterator[Transaction]:
        """Stage changes and commit them as one version. Reads see the previous version until the block exits.

        A location supports one writer at a time: the commit fails if its version has already been published. A
        ``strict`` transaction also fails, committing nothing, if it would quarantine any row.
        """
        txn = Transaction(self, strict)
        yield txn
        run_in_parallel(self.spark, txn.writes)
        if txn.version != self.version:
            publish_version(self.folder, self.number + 1, txn.version)
            self.number, self.version = self.number + 1, txn.version


class Transaction:
    """Staged changes, at most one per table. Writes are deferred until commit unless a method says otherwise."""

    def __init__(self, db: Database, strict: bool):
        self.db = db
        self.strict = strict
        self.version = replace(
            db.version, tables=dict(db.version.tables), marks=dict(db.version.marks)
        )
        self.writes: list[Callable[[], None]] = []

    def append(self, name: str, df: DataFrame) -> None:
        df = _conform_to_schema(name, df)
        self._extend(name, _schema_ddl(df), [self._write(name, df)])

    def append_split(
        self, df: DataFrame, keep: Column, kept: str, rest: str
    ) -> DataFrame:
        """Split rows between two tables in one pass. Write immediately and read back the rows matching ``keep``."""
        folder = Folder(self.db.spark, self.new_folder(kept))
        df.withColumn("kept", keep.eqNullSafe(True)).write.partitionBy("kept").parquet(
            folder.location
        )
        paths = {
            flag: [folder / f"kept={flag}"] if folder.has(f"kept={flag}") else []
            for flag in ("true", "false")
        }
        if self.strict and paths["false"]:
            raise RejectedRowsError(
                f"nothing was changed, because the rows in {paths['false'][0]} were rejected"
            )
        schema = _schema_ddl(_conform_to_schema(kept, df))
        self._extend(kept, schema, paths["true"])
        self._extend(rest, _schema_ddl(df), paths["false"])
        return self.db.read_folders(schema, paths["true"])

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace a table's contents with a new version. The table must not be append-only."""
        _require_editable(name)
        self.rewrite(name, _conform_to_schema(name, df))

    def rewrite(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Write ``df`` as is as a new version of any table. On ledgers, use only to copy, change layout or rekey."""
        schema = _schema_ddl(df.drop(partition_by) if partition_by else df)
        self.version.tables[name] = TableLocation(
            schema, [self._write(name, df, partition_by)], partition_by
        )

    def upsert(self, name: str, df: DataFrame, key: Sequence[str]) -> None:
        """Insert rows, replacing existing rows with the same key.

        The first call writes the whole table. Later calls only add a patch, so cost scales with the size of the change.
        """
        _require_editable(name)
        df = _conform_to_schema(name, df)
        metadata = self.version.tables.get(name)
        if not metadata:
            self.rewrite(
                name,
                upsert(self.db.table(name), df, key) if self.db.stored(name) else df,
            )
            return
        patches = metadata.patches
        if len(patches) >= MAX_PATCHES:
            patches = [self._write(name, self.db.read_patches(metadata))]
        self.version.tables[name] = replace(
            metadata, key=key, patches=[*patches, self._write(name, df)]
        )

    def highest_id(self, name: str) -> int:
        """Return a table's maximum id, or 0. The result is cached, so later calls scan only new appends and patches."""
        metadata = self.db.stored(name)
        if metadata is None:
            return 0
        unscanned = self.db.read_folders(
            metadata.schema, [*metadata.folders[metadata.searched :], *metadata.patches]
        )
        max_id = unscanned.agg(
            F.greatest(F.max("id"), F.lit(metadata.highest_id))
        ).first()[0]
        self.version.tables[name] = replace(
            metadata, highest_id=max_id, searched=len(metadata.folders)
        )
        return max_id or 0

    def adopt(self, name: str, metadata: TableLocation) -> None:
        """Register files that the caller has written to a ``new_folder`` as the new version of a table."""
        self.version.tables[name] = metadata

    def mark(self, name: str, progress: int | str) -> None:
        """Record a job's progress marker, committed atomically with its changes."""
        self.version.marks[name] = progress

    def new_folder(self, name: str) -> str:
        """Return a folder path unique to this write attempt, so nothing is ever overwritten."""
        return self.db.folder / f"{name}/{unique_version_name(self.db.number + 1)}"

    def _write(self, name: str, df: DataFrame, partition_by: str | None = None) -> str:
        folder = self.new_folder(name)
        self.writes.append(lambda: df.write.parquet(folder, partitionBy=partition_by))
        return folder

    def _extend(self, name: str, schema: str, folders: Sequence[str]) -> None:
        metadata = (
            self.version.tables.get(name)
            or self.db.stored(name)
            or TableLocation(schema)
        )
        if len(metadata.folders) - metadata.settled >= MAX_APPENDS:
            compacted = metadata.folders[: metadata.settled]
            uncompacted = metadata.folders[metadata.settled :]
            merged = [
                *compacted,
                self._write(name, self.db.read_folders(metadata.schema, uncompacted)),
            ]
            metadata = replace(
                metadata,
                folders=merged,
                settled=len(merged),
                searched=min(metadata.searched, len(compacted)),
            )
        self.version.tables[name] = replace(
            metadata, folders=[*metadata.folders, *folders]
        )


def _conform_to_schema(name: str, df: DataFrame) -> DataFrame:
    """Select and cast columns to match the table's declared schema, if it has one."""
    if name not in TABLES:
        return df
    casts = [
        f"cast({column.name} as {column.type})"
        for column in TABLES[name].fields.values()
    ]
    return df.selectExpr(*casts)


def _schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)


def _require_editable(name: str) -> None:
    if name in TABLES and TABLES[name].append_only:
        raise PermissionError(f"{name} is append-only; correct it with a new entry")
