"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

import io
import math
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            conn.read_parquet(str(files)).create_view(table_path.stem)
        return conn.sql(sql).to_arrow_table()


def to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    """Convert a result to an Arrow table with timezone-naive UTC timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def records(result: DataFrame | pa.Table) -> list[dict]:
    """Return the rows of a result as dictionaries."""
    return to_arrow_table(result).to_pylist()


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the selected columns (all by default) as sorted row tuples, nulls last."""
    table = to_arrow_table(result)
    values = zip(*(table[name].to_pylist() for name in columns or table.column_names))
    return sorted(
        values,
        key=lambda row: [(value is None, _round_if_float(value)) for value in row],
    )


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, with a 1e-9 relative tolerance for floats."""
    actual = to_arrow_table(actual)
    expected = to_arrow_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(rows(actual), rows(expected)):
        assert got == wanted or all(map(_is_close, got, wanted)), f"{got} != {wanted}"


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``DataFrame.explain`` as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def to_naive_utc(timestamp: datetime) -> datetime:
    """Drop the timezone from a UTC timestamp so it can be compared with collected results."""
    return timestamp.replace(tzinfo=None)


def _round_if_float(value):
    return round(value, 6) if isinstance(value, float) else value


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
