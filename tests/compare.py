"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from wattweave.sources.schemas import FEEDS, METER_CSV_LINES, STATIONS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in (*FEEDS, STATIONS, METER_CSV_LINES):
        connection.execute(
            f"CREATE VIEW {table.name} AS FROM '{data_dir}/{table.name}.parquet'"
        )
    return connection


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with connect(data_dir) as connection:
        return pa.table(connection.sql(statement))


def _normalize_type(column_type: pa.DataType) -> str:
    if pa.types.is_list(column_type):
        return f"list of {_normalize_type(column_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(column_type) else str(column_type)


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    """Convert to pandas, sorting by non-float columns first so rounding errors do not affect row order."""
    exact_cols, float_cols = {}, {}
    for field, column in zip(table.schema, table.columns, strict=True):
        if pa.types.is_floating(field.type):
            float_cols[field.name] = column.to_numpy()
            assert np.isfinite(
                column.drop_null().to_numpy()
            ).all(), f"{field.name} is not finite"
        elif pa.types.is_list(field.type):
            exact_cols[field.name] = [repr(value) for value in column.to_pylist()]
        else:
            normalized = (
                column.cast(pa.int64()) if pa.types.is_timestamp(field.type) else column
            )
            exact_cols[field.name] = pd.arrays.ArrowExtensionArray(normalized)
    pdf = pd.DataFrame(exact_cols | float_cols)
    return pdf.sort_values(list(pdf.columns), ignore_index=True)


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-7,
) -> None:
    """Assert that column names, order and types match, and that the rows are equal as multisets."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert [(f.name, _normalize_type(f.type)) for f in actual.schema] == [
        (f.name, _normalize_type(f.type)) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    left = _to_sorted_pandas(actual)
    right = _to_sorted_pandas(expected)
    for name in left.columns:
        if left[name].dtype == float:
            np.testing.assert_allclose(
                left[name],
                right[name],
                rtol=tolerance,
                atol=tolerance * 1e-3,
                err_msg=name,
            )
        else:
            assert left[name].equals(
                right[name]
            ), f"{name} differs:\n{left.compare(right).head()}"
