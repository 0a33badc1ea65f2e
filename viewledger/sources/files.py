"""Hadoop file system operations that DataFrame readers and writers do not provide."""

from __future__ import annotations

import re
import uuid
from collections.abc import Container, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

from viewledger.session import shared_folder


class Folder:
    """A location on the cluster's file system, which may not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark.sparkContext._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        path = self._path(str(location))
        self._fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.location = self._fs.makeQualified(path).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.location}/{name}"

    def has(self, name: str) -> bool:
        return self._fs.exists(self._path(self / name))

    def names_in(self, name: str) -> list[str]:
        statuses = (
            self._fs.listStatus(self._path(self / name)) if self.has(name) else []
        )
        return [status.getPath().getName() for status in statuses]

    def move(self, name: str, new_name: str) -> None:
        destination = self._path(self / new_name)
        self._fs.mkdirs(destination.getParent())
        if self.has(new_name) or not self._fs.rename(
            self._path(self / name), destination
        ):
            raise OSError(f"could not move {self / name} to {self / new_name}")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing and renaming a temporary file. Fail if it already exists."""
        temp_path = self._path(self / f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._path(self / name)):
            raise FileExistsError(self / name)


class ScratchFolder(Folder):
    """A uniquely named folder for intermediate data, created on construction and deleted on application exit."""

    _of_block: ContextVar[list[ScratchFolder]] = ContextVar("scratch_folders")

    def __init__(self, spark: SparkSession):
        super().__init__(spark, new_scratch_path(spark, "scratch"))
        self._made = self._path(self.location)
        self._fs.mkdirs(self._made)
        self._fs.deleteOnExit(self._made)
        self._of_block.get([]).append(self)

    @classmethod
    @contextmanager
    def short_lived(cls) -> Iterator[None]:
        """Delete scratch folders created in the block when it exits, so long-running streams do not accumulate them."""
        created_folders: list[ScratchFolder] = []
        token = cls._of_block.set(created_folders)
        try:
            yield
        finally:
            cls._of_block.reset(token)
            for folder in created_folders:
                folder._fs.delete(folder._made, True)
                folder._fs.cancelDeleteOnExit(folder._made)


def unique_version_name(version: int) -> str:
    """Return a unique name for one attempt to write a dataset version."""
    return f"v{version}-{uuid.uuid4().hex[:12]}"


def withdraw_stale_versions(
    root: Folder, audience: str, datasets: Iterable[str], current_paths: Container[str]
) -> None:
    """Move dataset versions not in ``current_paths`` from an audience's folder to the sibling ``_withdrawn`` folder.

    This revokes the audience's access to them. Nothing is deleted: retention is left to the owner.
    """
    for dataset_dir in (f"{audience}/{dataset}" for dataset in datasets):
        for name in root.names_in(dataset_dir):
            if (
                re.fullmatch(r"v\d+-[0-9a-f]{12}", name)
                and root / f"{dataset_dir}/{name}" not in current_paths
            ):
                root.move(f"{dataset_dir}/{name}", f"_withdrawn/{dataset_dir}/{name}")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    app_dir = f"{shared_folder(spark).rstrip('/')}/viewledger/{spark.sparkContext.applicationId}"
    return f"{app_dir}/{prefix}-{uuid.uuid4().hex}"
