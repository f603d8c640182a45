"""Helpers for comparing Spark and DuckDB results over the same Parquet tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


class DataSet:
    """A folder of Parquet tables, each registered as a DuckDB view."""

    def __init__(self, folder: str):
        self.folder = folder
        self._connection = duckdb.connect()
        for table_path in Path(folder).glob("*.parquet"):
            self._connection.read_parquet(str(table_path)).create_view(table_path.stem)

    def sql(self, statement: str) -> pa.Table:
        return self._connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring order and floating-point rounding error."""
    actual_table, expected_table = (
        df.toArrow() if isinstance(df, DataFrame) else df for df in (actual, expected)
    )
    assert _types(actual_table) == _types(expected_table)
    assert actual_table.num_rows == expected_table.num_rows

    scalar_fields = [
        field for field in actual_table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    order = [(field.name, "ascending") for field in sort_fields]
    actual_table, expected_table = actual_table.sort_by(order), expected_table.sort_by(
        order
    ).select(actual_table.column_names)
    for name in actual_table.column_names:
        for row_index in _differences(actual_table[name], expected_table[name])[:1]:
            assert (
                actual_table.slice(row_index, 1).to_pylist()
                == expected_table.slice(row_index, 1).to_pylist()
            ), name


def _types(table: pa.Table) -> dict[str, str]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"list of {data_type.value_type}"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return {field.name: format_type(field.type) for field in table.schema}


def _differences(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> list[int]:
    if pa.types.is_floating(actual.type):
        is_close = np.isclose(
            actual.to_numpy(), expected.to_numpy(), rtol=1e-9, atol=1e-9, equal_nan=True
        )
        nulls_match = actual.is_null().to_numpy() == expected.is_null().to_numpy()
        return np.flatnonzero(~(is_close & nulls_match)).tolist()
    if actual.equals(expected):
        return []
    return [
        row_index
        for row_index, (a, b) in enumerate(
            zip(actual.to_pylist(), expected.to_pylist())
        )
        if a != b
    ]
