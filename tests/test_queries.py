"""Test that every query expressible in SQL matches its reference SQL."""

import re
from concurrent.futures import ThreadPoolExecutor
from importlib import resources

import pytest

from tests.support import (
    assert_rows,
    get_physical_plan,
    collect_rows,
    run_sql,
    low_hot_key_threshold,
)
from touchline.cli import get_builtin_queries
from touchline.queries import expected_sql

QUERIES = get_builtin_queries()

# Queries whose reference SQL is stored under a different name.
STATEMENT_ALIASES = {
    "export_report_csv": "channel_report",
    "sql_query": "spend_on_large_buyers",
}

SQL_FILES = (resources.files("touchline.queries") / "sql").iterdir()
STATEMENTS = {file.name.removesuffix(".sql") for file in SQL_FILES}
QUERIES_WITH_SQL = sorted(
    name for name in QUERIES if STATEMENT_ALIASES.get(name, name) in STATEMENTS
)


def run_selected(request, spark, folder):
    """Run the selected tests' queries concurrently, since one query leaves most cores idle."""

    def run_query(name):
        result = QUERIES[name](spark, folder)
        assert not re.search(
            "CartesianProduct|NestedLoop|BatchEvalPython", get_physical_plan(result)
        )
        return result.columns, collect_rows(result)

    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(run_query, name) for name in names}


@pytest.fixture(scope="module")
def sample_results(request, spark, sample_root):
    return run_selected(request, spark, f"{sample_root}/sf0.01")


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_folder):
    with low_hot_key_threshold(spark):
        return run_selected(request, spark, odd_folder)


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_folder):
    return run_selected(request, spark, empty_folder)


def assert_matches_sql(results, name, folder):
    columns, rows = results[name].result()
    statement = expected_sql(STATEMENT_ALIASES.get(name, name))
    expected_columns, expected_rows = run_sql(folder, statement)
    assert columns == expected_columns
    assert_rows(rows, expected_rows)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(sample_results, sample_root, name):
    assert_matches_sql(sample_results, name, f"{sample_root}/sf0.01")


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_hot_key_splitting(
    odd_results, odd_folder, name
):
    assert_matches_sql(odd_results, name, odd_folder)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_row_count_on_empty_tables(empty_results, name):
    summary_row_counts = {"check_constraints": 7, "event_time_bounds": 1}
    _, rows = empty_results[name].result()
    assert len(rows) == summary_row_counts.get(name, 0)
