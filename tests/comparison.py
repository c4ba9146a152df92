"""Compare query results as multisets of rows, with a tolerance for floating-point numbers."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB SQL statement against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(statement))


def _sort_table(table: pa.Table) -> pa.Table:
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = {
        name: table[name] for name in table.column_names if name not in float_cols
    }
    sort_keys |= {name: pc.round(table[name], 6) for name in float_cols}
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )


def _values_match(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    nulls_match = pc.equal(actual.is_null(), expected.is_null()).to_numpy()
    if pa.types.is_floating(actual.type):
        return nulls_match & np.isclose(
            actual.to_numpy(),
            expected.to_numpy(),
            rtol=1e-9,
            atol=1e-10,
            equal_nan=True,
        )
    return nulls_match & pc.equal(actual, expected).fill_null(True).to_numpy()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual, expected = (
        _sort_table(data.toArrow() if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} instead of {expected.schema.types}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for name in actual.column_names:
        first_mismatch = np.flatnonzero(~_values_match(actual[name], expected[name]))[
            :1
        ]
        assert not len(
            first_mismatch
        ), f"{actual.take(first_mismatch).to_pylist()} instead of {expected.take(first_mismatch).to_pylist()}"
