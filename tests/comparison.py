"""Helpers for comparing Spark results with reference SQL queries run in DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from floorwise.sources.schemas import SCHEMAS

# Values rounded to six decimals can differ in the last digit when engines sum in different orders.
TOLERANCE = {"rtol": 1e-9, "atol": 1.01e-6}


def run_sql(folder: str | Path, sql: str) -> pa.Table:
    """Run `sql` in DuckDB against the Parquet tables in `folder`."""
    with duckdb.connect(config={"threads": "2"}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, folder: str | Path, sql: str) -> None:
    """Assert that `df` has the same schema and rows as the result of `sql`, ignoring row order."""
    assert_same_tables(df.toArrow(), run_sql(folder, sql))


def assert_same_rows(actual_df: DataFrame, expected_df: DataFrame) -> None:
    assert_same_tables(actual_df.toArrow(), expected_df.toArrow())


def assert_same_tables(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls of {name} differ"
            np.testing.assert_allclose(
                actual[name], expected[name], err_msg=name, **TOLERANCE
            )
        elif not actual[name].equals(expected[name]):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                pair for pair in pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(
                f"{name} differs: found {actual_row}, expected {expected_row}"
            )


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by the non-float columns first, so that floating-point error cannot reorder rows."""
    exact_columns = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    float_columns = [
        pc.round(column, 7)
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {str(i): column for i, column in enumerate(exact_columns + float_columns)}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
