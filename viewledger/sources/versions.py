"""JSON version manifests that list the Parquet folders of each table."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from viewledger.sources.files import Folder

VERSION_FILES = "_versions/*.json"


@dataclass(frozen=True)
class TableLocation:
    """Storage metadata for a table: its schema, folders and layout."""

    schema: str
    folders: Sequence[str] = ()
    # Partitioning and bucketing of the first folder. Later folders are unpartitioned appends.
    partition_by: str | None = None
    buckets: int | None = None
    # Patch folders, oldest first, whose rows are upserted by key at read time.
    patches: Sequence[str] = ()
    key: Sequence[str] = ()
    # Number of leading folders that are large enough to skip compaction.
    settled: int = 1
    # Cached maximum id across the first ``searched`` folders.
    highest_id: int | None = None
    searched: int = 0


@dataclass
class Version:
    """A published snapshot: written tables, input folders for other tables and feeds, and job progress markers."""

    base: str | None
    feeds: str
    tables: dict[str, TableLocation] = field(default_factory=dict)
    marks: dict[str, int | str] = field(default_factory=dict)


def _version_file_name(number: int) -> str:
    return VERSION_FILES.replace("*", f"{number:010d}")


def find_latest_version_number(folder: Folder) -> int:
    """Find the latest version by binary search, avoiding a full listing. Versions are contiguous and start at 1."""
    low, high = 0, 1
    while folder.has(_version_file_name(high)):
        low, high = high, high * 2
    while high - low > 1:
        mid = (low + high) // 2
        low, high = (mid, high) if folder.has(_version_file_name(mid)) else (low, mid)
    return low


def read_version(folder: Folder, number: int) -> Version:
    """Read a published version. Version 0 treats the folder as a plain input folder."""
    if not number:
        return Version(base=folder.location, feeds=folder.location)
    manifest = json.loads(folder.read_text(_version_file_name(number)))
    return Version(
        **manifest
        | {
            "tables": {
                name: TableLocation(**table)
                for name, table in manifest["tables"].items()
            }
        }
    )


def publish_version(folder: Folder, number: int, version: Version) -> None:
    folder.publish_text(
        _version_file_name(number), json.dumps(asdict(version), indent=1)
    )
