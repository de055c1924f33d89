"""Helpers for comparing query results with each other and with DuckDB reference SQL."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rootzone.sources.schemas import SCHEMAS

TOLERANCE = 1e-9


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run ``statement`` in DuckDB against the source tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table)
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_for_comparison(actual), _sort_for_comparison(expected)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), f"nulls differ in {name}"
            np.testing.assert_allclose(
                left, right, rtol=TOLERANCE, atol=TOLERANCE, err_msg=name
            )
        elif not left.equals(right):
            assert left.to_pylist() == right.to_pylist(), name


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Sort by non-float columns, then by float columns quantized to ignore rounding error."""
    exact = {
        f.name: table[f.name] for f in table.schema if not pa.types.is_floating(f.type)
    }
    quantized = {
        name: np.floor(table[name].to_numpy() * 1e6 + np.pi)
        for name in table.column_names
        if name not in exact
    }
    keys = pa.table({**exact, **quantized, "_row": np.arange(table.num_rows)})
    return table.take(
        keys.sort_by([(name, "ascending") for name in keys.column_names])["_row"]
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (default: all) as tuples, sorted ascending with nulls first."""
    selected_df = df.select(*columns or df.columns)
    return [tuple(row) for row in selected_df.orderBy(selected_df.columns).collect()]
