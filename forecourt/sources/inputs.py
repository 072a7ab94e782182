"""Read the input tables in a data directory using their declared schemas.

Each table is either plain Parquet (a file or directory named ``<table>.parquet``) or a table
published by the load jobs, so reports on raw tables work on both a warehouse and a plain file
extract. Source responses are stored in a landing directory, either as a Parquet table or as
``.json`` files.
"""

from collections.abc import Iterable
from datetime import date
from typing import NoReturn

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forecourt.functions.dates import in_month_window, is_in_dates, month_start
from forecourt.periods import DayRange
from forecourt.schemas import (
    LOOKUP_LISTS,
    LOOKUP_PAYLOADS_SCHEMA,
    RAW_PRICES_SCHEMA,
    SNAPSHOTS_SCHEMA,
    get_lookup_list,
)
from forecourt.sources.files import Folder
from forecourt.sources.landed import read_lookup_files, read_snapshot_files
from forecourt.sources.tables import MonthlyTable, Table, resolve_scan_window

RAW_PRICES = "raw_gas_prices"
SNAPSHOTS = "price_snapshots"
LOOKUP_PAYLOADS = "lookup_payloads"

# Raw rows are looked up by date and station. Statistics on the other string columns add overhead
# for every value, and higher compression levels only shrink the files by a few percent.
_RAW_WRITE_OPTIONS = {
    "parquet.column.statistics.enabled": "false",
    "parquet.column.statistics.enabled#date": "true",
    "parquet.column.statistics.enabled#station_id": "true",
    "parquet.size.statistics.enabled": "false",
    "parquet.compression.codec.zstd.level": "1",
}


class PlainParquetTable:
    """A read-only ``<table>.parquet`` dataset with the same read interface as a stored table."""

    def __init__(
        self, spark: SparkSession, folder: str, table: str, schema: StructType
    ) -> None:
        self.spark = spark
        self._folder = Folder(spark, folder)
        self._name = f"{table}.parquet"
        self._schema = schema
        self.path = f"{self._folder.path}/{self._name}"

    def exists(self) -> bool:
        """Return whether ``<table>.parquet`` exists in the directory."""
        return self._folder.has(self._name)

    def read(self) -> DataFrame:
        """Read all rows."""
        return self.spark.read.schema(self._schema).parquet(self.path)

    def scan(self, window: DayRange | None = None, *, full: bool = False) -> DataFrame:
        """Read the months that start within the window, or all rows if ``full`` is set."""
        window = resolve_scan_window(window, full)
        df = self.read()
        return df if full else df.filter(in_month_window("date", window))

    def read_months(self, months: Iterable[date]) -> DataFrame:
        """Read the rows for the given months."""
        return self.read().filter(is_in_dates(month_start(), months))

    def months(self) -> list[date]:
        """Return the months that have rows, oldest first."""
        return list(self.month_versions())

    def month_versions(self) -> dict[date, str]:
        """Return each month's row count as its version, since appending rows changes the count."""
        counts = self.read().groupBy(month_start()).count().collect()
        return {month: str(n_rows) for month, n_rows in sorted(counts)}

    def _refuse(self, *_: object) -> NoReturn:
        raise PermissionError(
            f"{self.path} is only read in place; import it in order to change it"
        )

    add_column = append = overwrite = replace_months = progress = _refuse


def raw_price_table(
    spark: SparkSession, data_dir: str
) -> PlainParquetTable | MonthlyTable:
    """Return the raw price table: plain Parquet if present, otherwise the stored table."""
    parquet_table = PlainParquetTable(spark, data_dir, RAW_PRICES, RAW_PRICES_SCHEMA)
    if parquet_table.exists():
        return parquet_table
    return MonthlyTable(spark, f"{data_dir}/{RAW_PRICES}", options=_RAW_WRITE_OPTIONS)


def lookup_table(
    spark: SparkSession, data_dir: str, list_name: str
) -> PlainParquetTable | Table:
    """Return a raw geography lookup table: plain Parquet if present, otherwise the stored table."""
    parquet_table = PlainParquetTable(
        spark, data_dir, f"raw_{list_name}", get_lookup_list(list_name).schema
    )
    return (
        parquet_table
        if parquet_table.exists()
        else Table(spark, f"{data_dir}/raw_{list_name}")
    )


def read_raw_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full raw price history."""
    return raw_price_table(spark, data_dir).scan(full=True)


def read_lookup(spark: SparkSession, data_dir: str, list_name: str) -> DataFrame:
    """Read one raw geography lookup."""
    return lookup_table(spark, data_dir, list_name).read()


def read_lookups(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the three raw geography lookups, keyed by name."""
    return {name: read_lookup(spark, data_dir, name) for name in LOOKUP_LISTS}


def read_snapshots(spark: SparkSession, landing: str) -> DataFrame:
    """Read landed price documents from Parquet, falling back to ``.json`` files."""
    table = PlainParquetTable(spark, landing, SNAPSHOTS, SNAPSHOTS_SCHEMA)
    return (
        table.read()
        if table.exists()
        else _require_found(read_snapshot_files(spark, landing), table)
    )


def read_lookup_payloads(spark: SparkSession, landing: str) -> DataFrame:
    """Read landed geography lookup payloads from Parquet, falling back to ``.json`` files."""
    table = PlainParquetTable(spark, landing, LOOKUP_PAYLOADS, LOOKUP_PAYLOADS_SCHEMA)
    return (
        table.read()
        if table.exists()
        else _require_found(read_lookup_files(spark, landing), table)
    )


def _require_found(files_df: DataFrame, table: PlainParquetTable) -> DataFrame:
    if files_df.isEmpty():
        raise FileNotFoundError(
            f"There is neither {table.path} nor a .json file beside it"
        )
    return files_df
