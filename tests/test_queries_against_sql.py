"""Every query that has a reference SQL statement must return exactly the same result as that statement."""

import pytest

from farelake.plans import sql
from farelake.plans.catalog import all_queries
from tests.comparing import assert_same_table, run_reference_sql

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if name in sql.names()
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql(spark, data_dir, name):
    assert_same_table(
        QUERIES_WITH_SQL[name](spark, data_dir).toArrow(),
        run_reference_sql(data_dir, name),
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_skewed_dirty_data_without_broadcasts(
    spark, messy_dir, name
):
    assert_same_table(
        QUERIES_WITH_SQL[name](spark, messy_dir).toArrow(),
        run_reference_sql(messy_dir, name),
    )
