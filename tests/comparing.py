"""Helpers for comparing results regardless of row order, with a floating-point tolerance."""

import importlib
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def get_reference_sql(query) -> str | None:
    """Return the reference SQL for ``query`` from its companion ``_sql`` module, or None if it has none."""
    return getattr(
        importlib.import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        # Disable statistics propagation because it relies on Parquet statistics, which exclude NaN.
        connection.execute("SET disabled_optimizers = 'statistics_propagation'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def records(result) -> list[dict]:
    """Return the rows of a DataFrame or Arrow table as dictionaries, with timestamps in UTC."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def _to_tuples(result) -> list[tuple]:
    if isinstance(result, DataFrame | pa.Table):
        result = records(result)
    return [
        tuple(row.values()) if isinstance(row, dict) else tuple(row) for row in result
    ]


def _order(row: tuple) -> tuple:
    float_keys = [
        (math.isnan(value), 0.0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]
    return [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ], float_keys


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right


def assert_rows_equal(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both results contain the same rows, including duplicates, in any order."""
    actual = sorted(_to_tuples(actual), key=_order)
    expected = sorted(_to_tuples(expected), key=_order)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            _values_match(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(arrow_type: pa.DataType) -> str:
        return (
            f"{normalize_type(arrow_type.value_type)}[]"
            if pa.types.is_list(arrow_type)
            else str(arrow_type).split("[")[0]
        )

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the columns, types and rows of ``sql`` over the tables in ``folder``."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} is not {_columns(expected)}"
    assert_rows_equal(actual, expected)
