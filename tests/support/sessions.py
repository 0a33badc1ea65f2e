"""Spark sessions for tests."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from viewledger.session import TASK_ROWS_KEY, build_session

# Tests run many tiny queries, so planning, code generation and buffer allocation dominate their runtime.
_SETTINGS = {
    "spark.master": "local[*]",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.sql.shuffle.partitions": "8",
    "spark.buffer.pageSize": "1m",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "OFF",
}


def start_session() -> SparkSession:
    return build_session(_SETTINGS)


def with_task_rows(spark: SparkSession, task_rows: int) -> SparkSession:
    """Return a new session with a hot-key threshold of ``task_rows`` rows.

    The session uses an unusual time zone, which must not affect any result.
    """
    session = spark.newSession()
    session.conf.set(TASK_ROWS_KEY, str(task_rows))
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


def get_selected_params(
    request: pytest.FixtureRequest, *param_names: str
) -> list[tuple]:
    """Return the distinct values of ``param_names`` in the module's selected tests that use the requesting fixture."""
    module_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    tests = [test for test in module_tests if request.fixturename in test.fixturenames]
    return list(
        dict.fromkeys(
            tuple(test.callspec.params[name] for name in param_names) for test in tests
        )
    )


@contextmanager
def in_background(
    work: Callable, cases: Iterable[tuple[Hashable, ...]]
) -> Iterator[dict[tuple, Future]]:
    """Submit ``work`` for each case to a thread pool, because a single small Spark job leaves most cores idle."""
    pool = ThreadPoolExecutor(6)
    try:
        yield {case: pool.submit(work, *case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)
