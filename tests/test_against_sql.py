"""Test that every query with a plain SQL equivalent matches the result of that SQL in DuckDB."""

from itertools import product

import pytest

from closeout import rehearsals, reports, streaming
from closeout.plain_sql import get_query_sql
from tests.support.background import started
from tests.support.tables import assert_same_table, run_duckdb

QUERIES = {
    name: getattr(package, name)
    for package in (reports, rehearsals, streaming)
    for name in package.__all__
}
SQL = {name: sql for name, query in QUERIES.items() if (sql := get_query_sql(query))}
CASES = list(product(["awkward", "empty"], SQL))


@pytest.fixture(scope="module")
def folders(awkward_dir, empty_dir):
    return {"awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    with started(
        request,
        test_query,
        lambda folder, name: QUERIES[name](spark, folders[folder]).toArrow(),
    ) as futures:
        yield futures


@pytest.mark.parametrize(("folder", "name"), CASES)
def test_query(results, folders, folder, name):
    expected = run_duckdb(folders[folder], SQL[name])
    assert expected.num_rows > 0 or folder == "empty"
    assert_same_table(results[folder, name].result(), expected)


@pytest.mark.parametrize(
    "name", ["finalize_run", "run_history", "stream_receiving_sessions"]
)
def test_query_on_generated_tables(spark, generated_dir, name):
    expected = run_duckdb(generated_dir, SQL[name])
    assert expected.num_rows > 0
    assert_same_table(QUERIES[name](spark, generated_dir), expected)
