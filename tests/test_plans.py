"""Check each query against its reference SQL, where one is defined."""

import inspect

import pytest

from tests.support import assert_matches_sql, only_scalable_plans
from tillhouse.plans import all_queries

WITH_SQL = {
    name: (query, sql)
    for name, query in all_queries().items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    query, sql = WITH_SQL[name]
    with only_scalable_plans() as dfs:
        dfs.append(result := query(spark, data_dir))
    assert_matches_sql(result, sql, data_dir)
