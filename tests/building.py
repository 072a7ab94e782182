"""Builders for small test inputs. All stations, locations and prices are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.periods import Day, as_date
from forecourt.schemas import (
    ENTRIES_FIELD,
    LOOKUP_LISTS,
    LOOKUP_PAYLOADS_SCHEMA,
    PRICE_HEADERS,
    RAW_PRICES_SCHEMA,
    SNAPSHOTS_SCHEMA,
)

SCHEMAS = {
    "raw_gas_prices": RAW_PRICES_SCHEMA,
    "price_snapshots": SNAPSHOTS_SCHEMA,
    "lookup_payloads": LOOKUP_PAYLOADS_SCHEMA,
    **{f"raw_{name}": lookup.schema for name, lookup in LOOKUP_LISTS.items()},
}
LOOKUP_ROWS = {
    "regions": [{"id": "01", "name": "Norte"}],
    "provinces": [{"id": "02", "region_id": "01", "name": " Ribera "}],
    "municipalities": [{"id": "3", "province_id": "02", "name": "Villalta"}],
}
VALID_ATTRIBUTES = {
    "region_id": "01",
    "province_id": "02",
    "municipality_id": "3",
    "restriction": "P",
    "sender": "dm",
}
FIRST_FETCH = datetime(2025, 4, 1, 18, tzinfo=UTC)


def raw_row(
    station_id: str | None, day: Day, diesel: str | None = None, **overrides
) -> dict:
    """Build a raw price row with defaults that pass every validation check."""
    key = {"station_id": station_id, "date": as_date(day)}
    return {**VALID_ATTRIBUTES, **key, "diesel_a": diesel, **overrides}


def daily_rows(
    station_id: str, first_day: Day, *diesel_prices: str | None
) -> list[dict]:
    """Build one row per price on consecutive days. A price of ``"-"`` skips that day."""
    return [
        raw_row(station_id, as_date(first_day) + timedelta(days=offset), price)
        for offset, price in enumerate(diesel_prices)
        if price != "-"
    ]


def entry(row: Mapping) -> dict:
    """Convert a raw row to an entry in the source's JSON format."""
    return {header: row.get(name) or "" for name, header in PRICE_HEADERS.items()}


def json_body(*rows: Mapping) -> str:
    return json.dumps({ENTRIES_FIELD: [entry(row) for row in rows]})


def document(document_id: int, day: Day, body: str | None, hour: float = 0) -> dict:
    fetched_at = FIRST_FETCH + timedelta(hours=hour)
    return dict(
        document_id=document_id, date=as_date(day), fetched_at=fetched_at, body=body
    )


def documents_of(*rows: Mapping) -> list[dict]:
    """Build one snapshot document per raw row."""
    return [
        document(index, row["date"], json_body(row)) for index, row in enumerate(rows)
    ]


def payload(payload_id: int, list_name: str, body: str | None, hour: float = 0) -> dict:
    fetched_at = FIRST_FETCH + timedelta(hours=hour)
    return dict(
        payload_id=payload_id, list_name=list_name, fetched_at=fetched_at, body=body
    )


def arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def frame(spark: SparkSession, rows: Iterable, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from dicts or tuples, using Arrow so no Python worker is needed."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def raw_frame(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return frame(spark, rows, RAW_PRICES_SCHEMA)


def document_frame(spark: SparkSession, documents: Iterable[Mapping]) -> DataFrame:
    return frame(spark, documents, SNAPSHOTS_SCHEMA)


def lookup_frames(spark: SparkSession, **overrides: list[dict]) -> dict[str, DataFrame]:
    lookups = LOOKUP_ROWS | overrides
    return {
        name: frame(spark, lookups[name], LOOKUP_LISTS[name].schema)
        for name in LOOKUP_LISTS
    }


def write_data_folder(data_dir: Path, **tables: list[dict]) -> str:
    """Write all six input tables as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_sorted(df: DataFrame, *columns: str) -> list:
    """Collect and sort the given columns, with dates as ISO strings and decimals as floats."""
    rows = [
        tuple(map(_normalize_value, row))
        for row in df.select(*columns or "*").collect()
    ]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [value for (value,) in rows] if len(columns) == 1 else rows


def evaluate(
    spark: SparkSession, expression: Column, texts: Iterable[str | None]
) -> dict:
    """Evaluate an expression over a ``text`` column and map each input to its result."""
    df = frame(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", expression).collect())


def fail_on_compute(df: DataFrame) -> DataFrame:
    """Inject a fault so that any job that evaluates the DataFrame fails."""
    return df.repartition(2).where(
        F.assert_true(F.rand() < 0, "made-up fault").isNull()
    )


def _normalize_value(value: object) -> object:
    if isinstance(value, Decimal):
        return float(value)
    return value.isoformat() if type(value) is date else value
