"""Catalog of the warehouse tables maintained by the jobs."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.schemas import LOOKUP_LISTS, added_measures
from forecourt.sources.exports import find_unused_exports
from forecourt.sources.inputs import lookup_table, raw_price_table
from forecourt.sources.tables import MonthlyTable, Table


class Warehouse:
    """The tables under one root folder.

    If ``raw_folder`` is set, the raw tables are read in place from that folder, so that marts
    can be built over external files without copying them.
    """

    def __init__(
        self, spark: SparkSession, root: str, raw_folder: str | None = None
    ) -> None:
        self.spark = spark
        self.root = root
        self.raw_folder = raw_folder or root
        self.export_folder = f"{root}/exports"
        self.published_folder = f"{root}/published"

        self.raw_prices = raw_price_table(spark, self.raw_folder)
        self.lookups = {
            name: lookup_table(spark, self.raw_folder, name) for name in LOOKUP_LISTS
        }
        self.quarantine = MonthlyTable(spark, f"{root}/quarantine")
        self.set_aside = MonthlyTable(spark, f"{root}/set_aside")
        self.load_report = MonthlyTable(spark, f"{root}/load_report")

        sort_keys = ["station_id", "date"]
        self.prices = MonthlyTable(spark, f"{root}/prices", sort_by=sort_keys)
        self.timestamped_prices = MonthlyTable(
            spark, f"{root}/timestamped_prices", sort_by=sort_keys
        )
        self.price_runs = MonthlyTable(
            spark, f"{root}/price_runs", time_column="superseded_on"
        )
        self.stations = Table(spark, f"{root}/stations")
        self.check_results = Table(spark, f"{root}/check_results")
        self.distinct_sketches = MonthlyTable(
            spark, f"{root}/distinct_sketches", "month_start"
        )

        # Streaming jobs write to separate tables because a table supports one writer at a time.
        self.live_entries = MonthlyTable(spark, f"{root}/live_entries")
        self.live_prices = MonthlyTable(spark, f"{root}/live_prices")
        self.live_stations = Table(spark, f"{root}/live_stations")
        self.feed_health = Table(spark, f"{root}/feed_health")
        self.reporting_sessions = MonthlyTable(
            spark, f"{root}/reporting_sessions", "last_date"
        )
        self.region_quotes = MonthlyTable(spark, f"{root}/region_quotes")
        self.region_prices = MonthlyTable(spark, f"{root}/region_prices")
        self.diesel_days = MonthlyTable(spark, f"{root}/diesel_days")
        self.diesel_edges = MonthlyTable(spark, f"{root}/diesel_edges")
        self.price_alerts = MonthlyTable(spark, f"{root}/price_alerts")

    def read_lookups(self) -> dict[str, DataFrame]:
        """Read the three raw geography lookup tables, keyed by name."""
        return {name: table.read() for name, table in self.lookups.items()}

    def added_measures(self) -> dict[str, str]:
        """Map each measure added to the raw table by schema evolution to its JSON header."""
        raw = self.raw_prices
        return added_measures(raw.read_months([]).schema) if raw.exists() else {}

    def unused_folders(self) -> list[str]:
        """List the superseded or uncommitted folders across all tables and exports."""
        candidates = (*vars(self).values(), *self.lookups.values())
        tables = [
            value for value in candidates if isinstance(value, Table | MonthlyTable)
        ]
        folders = [folder for table in tables for folder in table.unused_folders()]
        for folder in self.export_folder, self.published_folder:
            folders += find_unused_exports(self.spark, folder)
        return folders
