"""Helpers for comparing Spark results with DuckDB results and with each other."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ballast.schema import INPUT_TABLES
from ballast.sources.tables import table_path


def run_sql(statement: str, data_dir: str, **table_overrides: pa.Table) -> pa.Table:
    """Run a statement in DuckDB against the tables in a data folder, optionally overriding tables by name."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            if name in table_overrides:
                connection.register(name, table_overrides[name])
            else:
                connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats use a tolerance to allow for summation order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows

    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    order = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(order), expected.sort_by(order)
    for field in fields_floats_last:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            matches = np.isclose(
                actual_col.fill_null(0).to_numpy(),
                expected_col.fill_null(0).to_numpy(),
                rtol=1e-9,
                atol=1e-9,
            )
        else:
            matches = pc.equal(actual_col, expected_col).fill_null(True).to_numpy()
        mismatches = np.flatnonzero(
            ~matches
            | (actual_col.is_null().to_numpy() != expected_col.is_null().to_numpy())
        )
        assert not mismatches.size, (
            f"{field.name} differs in {mismatches.size} rows, such as\n"
            f"{actual.take(mismatches[:1]).to_pylist()}\ninstead of\n{expected.take(mismatches[:1]).to_pylist()}"
        )


def collect_column(df: DataFrame, name: str, order: str = "ein") -> list:
    """Collect the values of one column, sorted by the `order` column."""
    return [row[0] for row in df.orderBy(order).select(name).collect()]
