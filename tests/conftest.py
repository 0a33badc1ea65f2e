from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.support.awkward import generate_edge_case_tables
from tests.support.sessions import start_session, with_task_rows
from tests.support.stops import planned_stops
from tests.support.tables import write_source


@pytest.fixture(scope="session")
def spark():
    return start_session()


@pytest.fixture(scope="session")
def sliced(spark):
    """Return a session with a low hot-key threshold, so that small inputs exercise the skew-handling paths."""
    return with_task_rows(spark, 24)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    return write_source(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def stops():
    with planned_stops() as planned:
        yield planned


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")
