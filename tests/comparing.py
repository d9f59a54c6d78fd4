"""Helpers for running the reference SQL in DuckDB and comparing results."""

import duckdb
import numpy as np
import pyarrow as pa

from farelake.plans import sql
from farelake.sources.schemas import SCHEMAS
from farelake.sources.tables import table_path


def connect(data_dir):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection


def run_reference_sql(data_dir, name):
    with connect(data_dir) as connection:
        return connection.sql(sql.build_statement(name)).to_arrow_table()


def to_sorted_rows(df, *columns):
    """Collect rows as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_table(actual, expected):
    """Assert equal column names, types and rows, ignoring row order. Floats are compared with a tolerance."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-12, err_msg=name
            )
        else:
            pairs = zip(
                actual[name].to_pylist(), expected[name].to_pylist(), strict=True
            )
            assert [pair for pair in pairs if pair[0] != pair[1]][:5] == [], name


def to_pandas_by_customer(table):
    """Convert a Spark DataFrame or Arrow table to a pandas DataFrame indexed and sorted by customer."""
    arrow_table = table if isinstance(table, pa.Table) else table.toArrow()
    return (
        arrow_table.to_pandas()
        .set_index("customer", verify_integrity=True)
        .sort_index()
    )


def run_customer_sql_through_val(data_dir, name):
    """Run a per-customer query over the train and val splits, with route popularity still computed from train."""
    train_clause = "FROM enriched_purchases WHERE split = 'train'"
    assert train_clause in sql.build_statement(name)
    with connect(data_dir) as connection:
        query = sql.build_statement(name).replace(
            train_clause, "FROM enriched_purchases WHERE split <> 'test'"
        )
        return to_pandas_by_customer(connection.sql(query).to_arrow_table())
