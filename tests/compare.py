"""Helpers for comparing results against reference SQL and expected rows."""

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from hearthgrid.sources.tables import SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"nulls of {name} differ"
        if pa.types.is_floating(actual[name].type):
            actual_values, expected_values = (
                table[name].drop_null().to_numpy() for table in (actual, expected)
            )
            np.testing.assert_allclose(
                actual_values,
                expected_values,
                1e-9,
                1e-9,
                equal_nan=False,
                err_msg=name,
            )
        else:
            assert actual[name].equals(expected[name]), f"values of {name} differ"


def assert_rows(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that `df` has exactly these rows, ignoring order and floating-point rounding."""

    def sort_key(row: tuple) -> list[str]:
        return [
            str(round(float(v), 5) + 0.0 if isinstance(v, float | int) else v)
            for v in row
        ]

    def approx_if_float(value):
        return (
            pytest.approx(value, rel=1e-6, abs=1e-8)
            if isinstance(value, float)
            else value
        )

    actual = sorted(map(tuple, df.collect()), key=sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, sorted(expected, key=sort_key)):
        assert actual_row == tuple(map(approx_if_float, expected_row))
