"""Helpers for comparing results while ignoring row order and floating-point rounding error."""

import math
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbsight.plans.statements import build_statement
from kerbsight.schemas import SCHEMAS


def collect_dicts(table: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, with timestamps converted to naive UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.schema.names, types))).to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = [
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return conn.sql(build_statement(name)).to_arrow_table()


def _sort_key(row: dict) -> list:
    exact_values = [
        (value is not None, value)
        for value in row.values()
        if isinstance(value, int | str | datetime)
    ]
    return [
        repr(exact_values),
        repr([value for value in row.values() if not isinstance(value, float)]),
    ]


def assert_same_rows(
    actual: list[dict], expected: list[dict], tolerances: dict[str, float] | None = None
) -> None:
    """Assert that two results contain the same rows, in any order.

    Rows must be distinguishable by their non-float columns. ``tolerances`` maps column names to absolute tolerances.
    """
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        for name, value in actual_row.items():
            if isinstance(value, float) and expected_row[name] is not None:
                matches = math.isclose(
                    value,
                    expected_row[name],
                    rel_tol=1e-7,
                    abs_tol=(tolerances or {}).get(name, 1e-8),
                )
            else:
                matches = value == expected_row[name]
            assert matches, f"{name} differs:\n{actual_row}\n{expected_row}"


def assert_matches_reference_sql(df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that a DataFrame matches the result of the named reference SQL.

    Speed columns get a tolerance because a value exactly halfway between two hundredths may round either way.
    """
    tolerances = {
        column: 0.0101
        for column, dtype in df.dtypes
        if column.startswith("speed_") and dtype == "float"
    }
    assert_same_rows(
        collect_dicts(df), collect_dicts(run_reference_sql(name, data_dir)), tolerances
    )


def run_checks_concurrently(
    request, check: Callable[[str], object]
) -> dict[str, Future]:
    """Run ``check`` on the ``name`` parameter of each selected test that uses the requesting fixture.

    The checks run in a thread pool because a single small query leaves cores idle.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(check, name)
            for name in {test.callspec.params["name"] for test in tests}
        }
