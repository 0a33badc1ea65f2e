"""Test that each job with a reference SQL query returns the same columns, types and rows as that query."""

from __future__ import annotations

from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.support.sessions import in_background, get_selected_params
from tests.support.tables import assert_same_rows, run_duckdb
from viewledger.jobs import JOBS


def _get_reference_query(job_name: str) -> str | None:
    module_name = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(import_module(module_name), job_name.upper(), None)
        if find_spec(module_name)
        else None
    )


REFERENCE_QUERIES = {
    name: query for name in JOBS if (query := _get_reference_query(name))
}


@pytest.fixture(scope="module")
def compared(request, spark, sliced, medium, awkward, empty):
    inputs = {
        "supplied": (spark, medium),
        "awkward": (sliced, awkward),
        "empty": (spark, empty),
    }

    def run_job_and_reference(job_name: str, dataset: str):
        session, source = inputs[dataset]
        return JOBS[job_name](session, source).toArrow(), run_duckdb(
            source, REFERENCE_QUERIES[job_name]
        )

    with in_background(
        run_job_and_reference, get_selected_params(request, "name", "tables")
    ) as futures:
        yield futures


@pytest.mark.parametrize("tables", ["supplied", "awkward", "empty"])
@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_job_matches_reference_query(compared, name, tables):
    actual, expected = compared[name, tables].result()
    assert_same_rows(actual, expected)
    assert expected.num_rows or tables == "empty"
