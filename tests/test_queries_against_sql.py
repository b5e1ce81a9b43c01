"""Check that each query with reference SQL matches it on sample, edge-case and empty tables."""

from importlib import import_module

import pytest

from slotcast.cli import QUERIES
from tests.compare import assert_results_equal, run_sql

SQL_BY_QUERY = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    expected = run_sql(SQL_BY_QUERY[name], data_dir)
    assert expected.num_rows or tables != "awkward_dir"
    assert_results_equal(QUERIES[name](spark, data_dir), expected)
