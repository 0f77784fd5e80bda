"""Check that each query with a SQL definition returns the same rows as that SQL on small, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from rostermark.catalog import get_registered_queries, get_sql_definition, sql_files
from tests.support import assert_same_table, run_sql

QUERIES_WITH_SQL = sorted(get_registered_queries().keys() & sql_files().keys())

# Skip full_refresh on empty tables: it fails its own validation, which is covered in test_refresh.
CASES = [
    (name, tables)
    for name in QUERIES_WITH_SQL
    for tables in ("small", "awkward", "empty")
    if (name, tables) != ("full_refresh", "empty")
]


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a future per selected test case. These small queries are latency-bound, so they run concurrently."""
    queries = get_registered_queries()
    test_func = test_query_matches_its_definition
    selected = [
        item.callspec.params
        for item in request.session.items
        if getattr(item, "function", None) is test_func
    ]
    data_dirs = {
        tables: request.getfixturevalue(tables).folder
        for tables in {case["tables"] for case in selected}
    }

    def run_query(name, tables):
        return queries[name](spark, data_dirs[tables]).toArrow()

    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(run_query, **case)
            for case in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query_matches_its_definition(request, results, name, tables):
    expected = run_sql(request.getfixturevalue(tables).folder, get_sql_definition(name))
    assert_same_table(results[name, tables].result(), expected)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_sql_definition_returns_rows_on_edge_case_data(awkward, name):
    assert run_sql(awkward.folder, get_sql_definition(name)).num_rows > 0


@pytest.mark.parametrize(
    "other",
    [
        {"key": ["a", None], "value": [1.0, 2.0001]},
        {"key": ["a", ""], "value": [1.0, 2.0]},
        {"key": ["a", None], "value": [1, 2]},
        {"key": ["a", None, None], "value": [1.0, 2.0, 2.0]},
    ],
)
def test_assert_same_table_raises_on_mismatch(other):
    with pytest.raises(AssertionError):
        assert_same_table(
            pa.table({"key": ["a", None], "value": [1.0, 2.0]}), pa.table(other)
        )
