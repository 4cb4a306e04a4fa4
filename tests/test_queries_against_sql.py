"""Every query with reference SQL matches it exactly on sample, edge-case and empty tables."""

import pytest

from footfall.queries.index import all_queries, get_reference_sql
from tests.support import assert_matches_sql

QUERIES = all_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]


@pytest.mark.parametrize("tables", ["sample_data", "odd_data", "empty_data"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        QUERIES[name](spark, data_dir), get_reference_sql(QUERIES[name]), data_dir
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in WITH_SQL])
def test_query_without_reference_sql_returns_no_rows_for_empty_tables(
    spark, empty_data, name
):
    assert QUERIES[name](spark, empty_data).collect() == []
