"""Helpers for comparing Spark results with cross-check SQL, ignoring row order."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa

TABLES = (
    "raw_gas_prices",
    "price_snapshots",
    "lookup_payloads",
    "raw_regions",
    "raw_provinces",
    "raw_municipalities",
)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the tables in a data directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            connection.read_parquet(
                str(Path(data_dir, f"{table}.parquet"))
            ).create_view(table)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and values match, within floating-point tolerance."""
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected), strict=True):
        assert left == right or all(
            map(_is_close, left, right)
        ), f"{left} is not {right}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by non-float columns first so that rounding errors cannot reorder them."""
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(
        zip(
            *(map(_strip_timezone, column.to_pylist()) for column in table.columns),
            strict=True,
        )
    )


def _strip_timezone(value: object) -> object:
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
