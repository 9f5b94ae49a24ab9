"""Test each built-in query against its SQL definition on realistic, messy and empty extracts."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from matricula.catalog import get_all_queries
from matricula.definitions import definition, has_definition
from tests.comparing import assert_matches_sql

QUERIES = get_all_queries()

# Queries that cannot be expressed in SQL have dedicated tests and are only smoke-tested here.
CASES = [
    (name, extracts)
    for name in QUERIES
    for extracts in ("sample", "messy", "empty")
    if has_definition(name) or extracts != "sample"
]


@pytest.fixture(scope="module")
def checks(request, spark, sample_folder, messy_folder, empty_folder):
    """Yield a future per selected case, run concurrently because one case leaves most cores idle."""
    folders = {"sample": sample_folder, "messy": messy_folder, "empty": empty_folder}

    def check_query(name, extracts):
        result = QUERIES[name](spark, folders[extracts])
        if has_definition(name):
            assert_matches_sql(result, folders[extracts], definition(name))
        else:
            assert result.collect() or extracts == "empty"

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["extracts"])
        for item in request.session.items
        if item.function is test_query
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {case: pool.submit(check_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "extracts"), CASES)
def test_query(checks, name, extracts):
    checks[name, extracts].result()


def test_every_query_has_a_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
