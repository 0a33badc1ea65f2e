"""Fault injection that interrupts a job immediately before or after a commit."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from viewledger.sources import database


class FaultInjector:
    """Raises ``InterruptedError`` once at each scheduled fault point. Jobs on other locations are not affected."""

    def __init__(self):
        self._planned: set[tuple[str, int, str]] = set()

    def before(self, location: str, version: int) -> None:
        self._planned.add((location, version, "before"))

    def after(self, location: str, version: int) -> None:
        self._planned.add((location, version, "after"))

    def pass_by(self, *fault_point) -> None:
        if fault_point in self._planned:
            self._planned.remove(fault_point)
            raise InterruptedError(fault_point)


@contextmanager
def planned_stops() -> Iterator[FaultInjector]:
    injector = FaultInjector()
    original_publish = database.publish_version

    def publish_with_faults(folder, version_number, version) -> None:
        location = folder.location.removeprefix("file:")
        injector.pass_by(location, version_number, "before")
        original_publish(folder, version_number, version)
        injector.pass_by(location, version_number, "after")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(database, "publish_version", publish_with_faults)
        yield injector
