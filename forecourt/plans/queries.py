"""End-to-end scenarios that run the write jobs on the tables in a data directory.

Each function runs a job against a new warehouse in the cluster's scratch space, simulating a
scheduled run including interruptions and restarts, and returns the stored result. The data
directory itself is never modified.
"""

from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.dates import day_literal, month_start, in_date_range
from forecourt.models.history import RUN_COLUMNS, build_contiguous_runs
from forecourt.models.prices import price_fact, price_sets
from forecourt.models.staging import stack_lookups
from forecourt.models.stations import build_station_dimension
from forecourt.models.views import publish_marts, stations_export
from forecourt.operators.layout import small_shuffle_partitions
from forecourt.periods import DayRange
from forecourt.plans import build, housekeeping, load, marts, repairs, sampling
from forecourt.plans.publishing import publish_plain_marts
from forecourt.plans.sql_access import export_sql
from forecourt.quality.profile import distinct_estimates
from forecourt.schemas import LOOKUP_LISTS
from forecourt.sources.exports import export_query, export_rows, export_table
from forecourt.sources.inputs import (
    RAW_PRICES,
    read_lookup_payloads,
    read_lookups,
    read_raw_prices,
    read_snapshots,
)
from forecourt.sources.landed import decode_prices
from forecourt.sources.scratch import scratch_folder
from forecourt.warehouse import Warehouse

LANDED_DAYS = DayRange.of("2024-11-01", "2025-04-05")
NEW_DAYS = DayRange.of("2025-03-25", "2025-04-05")
REFETCHED_DAYS = DayRange.of("2025-03-24", "2025-04-02")
RUN_WINDOW = DayRange.of("2025-01-01", "2025-01-31")
MID_MONTH_WINDOW = DayRange.of("2024-12-15", "2025-02-10")
YEAR_END = date(2024, 12, 31)
FIRST_BUILD_END = date(2025, 1, 15)
QUARTER_END = date(2025, 3, 31)
NEW_HEADER = "Precio Aditivo Z"
NEW_MEASURE = "additive_z"
WINDOW_SUMMARY_SQL = Path(__file__).with_name("station_window_summary.sql")


def load_price_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landed snapshots to the raw prices, and return the appended rows."""
    warehouse = _warehouse_with_raw_prices(spark, data_dir)
    documents = read_snapshots(spark, data_dir)
    return load.load_prices(warehouse, documents, LANDED_DAYS.start, LANDED_DAYS.end)


def backfill_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty raw table, restarting after the first batch, and return daily counts."""
    warehouse = _create_empty_warehouse(spark)
    documents = read_snapshots(spark, data_dir)
    load.backfill_prices(
        warehouse, documents, LANDED_DAYS.start, LANDED_DAYS.end, max_batches=1
    )
    load.backfill_prices(warehouse, documents, LANDED_DAYS.start, LANDED_DAYS.end)
    batch_no = (
        F.floor(F.datediff("date", day_literal(LANDED_DAYS.start)) / load.BATCH_DAYS)
        + 1
    )
    return (
        warehouse.raw_prices.scan(full=True)
        .groupBy("date", batch_no.alias("batch_no"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("station_id").alias("n_stations"),
        )
    )


def repair_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load days missing from the raw table, rebuild their fact partitions, and report per day."""
    warehouse = _warehouse_with_fact(spark, data_dir)
    documents = read_snapshots(spark, data_dir)
    return repairs.repair_missing_days(
        warehouse, documents, LANDED_DAYS.start, LANDED_DAYS.end
    )


def adopt_new_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a new header as a 17th measure, load the new days, and return the fact table."""
    warehouse = _warehouse_with_fact(spark, data_dir)
    documents = read_snapshots(spark, data_dir)
    date_bounds = NEW_DAYS.start, NEW_DAYS.end
    repairs.add_measure(warehouse, documents, NEW_HEADER, NEW_MEASURE, *date_bounds)
    return warehouse.prices.scan(full=True)


def quarantine_snapshot_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid entries of all documents, and return the quarantined rows with reasons."""
    rejected = load.load_with_quarantine(
        _create_empty_warehouse(spark), read_snapshots(spark, data_dir)
    )
    return rejected.drop("content")


def reload_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the three geography lookups from their latest landed payloads, and return them."""
    warehouse = _create_empty_warehouse(spark)
    payloads = read_lookup_payloads(spark, data_dir)
    housekeeping.import_lookups(warehouse, data_dir)
    for lookup_name in LOOKUP_LISTS:
        load.reload_lookup(warehouse, payloads, lookup_name)
    return stack_lookups(warehouse.read_lookups())


def bounded_raw_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the raw table with a window that starts and ends mid-month, and return daily counts."""
    raw = _warehouse_with_raw_prices(spark, data_dir).raw_prices.scan(MID_MONTH_WINDOW)
    return raw.groupBy("date").agg(
        month_start().alias("month"),
        F.count("*").alias("n_rows"),
        in_date_range("date", MID_MONTH_WINDOW).alias("in_day_range"),
    )


def compact_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the raw table without exact duplicates, and return it."""
    warehouse = _warehouse_with_raw_prices(spark, data_dir)
    housekeeping.compact_raw_prices(warehouse)
    return warehouse.raw_prices.scan(full=True)


def price_fact_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the price fact table from the full raw history, and return it."""
    warehouse = _warehouse_with_external_raw(spark, data_dir)
    marts.refresh_prices(warehouse, full_refresh=True)
    return warehouse.prices.scan(full=True)


def price_fact_replace_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table, load all landed documents, refresh one month, and return the table."""
    warehouse = _warehouse_with_fact(spark, data_dir)
    warehouse.raw_prices.append(decode_prices(read_snapshots(spark, data_dir)))
    marts.refresh_prices(warehouse, RUN_WINDOW.start, RUN_WINDOW.end)
    return warehouse.prices.scan(full=True)


def price_fact_replace_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table, overwrite a date range with refetched data, and return the table."""
    warehouse = _warehouse_with_external_raw(spark, data_dir)
    marts.refresh_prices(warehouse, full_refresh=True)
    refetched = decode_prices(read_snapshots(spark, data_dir))
    marts.replace_price_days(warehouse, refetched, REFETCHED_DAYS)
    return warehouse.prices.scan(full=True)


def price_fact_interval_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamped fact table after two overlapping backfills and one restated month."""
    warehouse = _warehouse_with_external_raw(spark, data_dir)
    marts.backfill_timestamped_prices(warehouse, end=YEAR_END)
    marts.backfill_timestamped_prices(warehouse, end=QUARTER_END)
    marts.restate_timestamped_prices(warehouse, RUN_WINDOW)
    return warehouse.timestamped_prices.scan(full=True)


def station_dimension_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station dimension from the full raw history, and return it."""
    warehouse = _warehouse_with_external_raw(spark, data_dir)
    marts.refresh_stations(warehouse, full_refresh=True)
    return warehouse.stations.read()


def station_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension through year end, upsert the next month, and return the result."""
    warehouse = _warehouse_with_external_raw(spark, data_dir)
    marts.upsert_stations(warehouse, DayRange(date.min, YEAR_END))
    marts.refresh_stations(warehouse, RUN_WINDOW.start, RUN_WINDOW.end)
    return warehouse.stations.read()


def station_dimension_monthly_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert stations month by month, restarting after two months, and return the dimension."""
    warehouse = _warehouse_with_external_raw(spark, data_dir)
    marts.replay_stations(warehouse, max_months=2)
    marts.replay_stations(warehouse)
    return warehouse.stations.read()


def price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each station's runs of unchanged prices, and return them."""
    warehouse = _warehouse_with_external_raw(spark, data_dir)
    marts.refresh_price_runs(warehouse)
    return warehouse.price_runs.scan(full=True).select(*RUN_COLUMNS)


def extend_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the price runs, merge in all landed documents, and return the updated runs."""
    warehouse = _warehouse_with_external_raw(spark, data_dir)
    marts.refresh_price_runs(warehouse)
    marts.extend_price_runs(warehouse, decode_prices(read_snapshots(spark, data_dir)))
    return warehouse.price_runs.scan(full=True).select(*RUN_COLUMNS)


def export_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export prices joined to stations using the export SQL file, and return the exported rows."""
    _publish_unstored_marts(spark, data_dir)
    # With more than 200 shuffle partitions, each map task buffers its entire input split.
    with small_shuffle_partitions(spark, n_tasks=1):
        path = export_query(spark, build.PRICES_EXPORT_SQL, scratch_folder(spark))
    return spark.read.parquet(path)


def export_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each station with its first and last new price set; return the exported rows."""
    _publish_unstored_marts(spark, data_dir)
    return spark.read.parquet(
        export_table(spark, "stations_export", scratch_folder(spark))
    )


def export_stations_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each station with its first and last reporting dates; return the exported rows."""
    models = _publish_unstored_marts(spark, data_dir)
    stations = stations_export(models["stations"], models["prices"])
    return spark.read.parquet(
        export_rows(stations, scratch_folder(spark), "stations_last_seen")
    )


def export_compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full price history as contiguous runs, and return the exported rows."""
    runs = build_contiguous_runs(price_sets(read_raw_prices(spark, data_dir)))
    return spark.read.parquet(
        export_rows(runs, scratch_folder(spark), "compact_history")
    )


def export_table_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export raw public-sale prices for the two main fuels, and return the exported rows."""
    read_raw_prices(spark, data_dir).createOrReplaceTempView(RAW_PRICES)
    columns = ["date", "station_id", "province_id", "gasoline_95e5", "diesel_a"]
    path = export_table(
        spark, RAW_PRICES, scratch_folder(spark), columns, "restriction = 'P'"
    )
    return spark.read.parquet(path)


def export_windowed_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a 31-day SQL summary that scans two month partitions; return the exported rows."""
    return spark.read.parquet(
        export_sql(_warehouse_with_fact(spark, data_dir), WINDOW_SUMMARY_SQL)
    )


def publish_readable_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both marts as plain Parquet, refresh twice, and count published rows and stations."""
    warehouse = _warehouse_with_external_raw(spark, data_dir)
    initial_raw = read_raw_prices(spark, data_dir).filter(
        F.col("date") <= FIRST_BUILD_END
    )
    warehouse.prices.overwrite(price_fact(initial_raw, by_month=True))
    warehouse.stations.overwrite(
        build_station_dimension(initial_raw, warehouse.read_lookups())
    )
    paths = publish_plain_marts(warehouse)
    for _ in range(2):
        marts.refresh_prices(warehouse, RUN_WINDOW.start, QUARTER_END)
        marts.refresh_stations(warehouse, RUN_WINDOW.start, QUARTER_END)
        publish_plain_marts(warehouse)

    counts = F.count("*").alias("n_rows"), F.count_distinct("station_id").alias(
        "n_stations"
    )
    reader = spark.read.schema("station_id bigint, month date")
    prices = reader.parquet(paths.prices).groupBy(
        F.lit("prices").alias("mart"), "month"
    )
    stations = reader.parquet(paths.stations).agg(
        F.lit("stations"), F.lit(None), *counts
    )
    return prices.agg(*counts).union(stations)


def build_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all nine models, restarting after the price fact, and return their row counts."""
    warehouse = _warehouse_with_external_raw(spark, data_dir)
    build.build_models(warehouse, "rehearsal", stop_after="prices")
    return build.build_models(warehouse, "rehearsal").models


def daily_load_and_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both marts, run the daily pipeline on the newly landed days, and return its export."""
    warehouse = _warehouse_with_raw_prices(spark, data_dir)
    housekeeping.import_lookups(warehouse, data_dir)
    marts.refresh_prices(warehouse, full_refresh=True)
    marts.refresh_stations(warehouse, full_refresh=True)
    documents = read_snapshots(spark, data_dir)
    return spark.read.parquet(
        build.run_daily(warehouse, documents, NEW_DAYS.start, NEW_DAYS.end)
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly sketches; estimate distinct stations and price sets per month and overall."""
    warehouse = _warehouse_with_external_raw(spark, data_dir)
    housekeeping.refresh_distinct_sketches(warehouse)
    return distinct_estimates(warehouse.distinct_sketches.scan(full=True))


def stratified_station_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 10% of stations per province, write their history, and return the sampled stations."""
    raw = read_raw_prices(spark, data_dir)
    target = _create_empty_warehouse(spark).raw_prices
    return sampling.write_station_sample(raw, target, share=0.1, seed=1)


def _create_empty_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch_folder(spark))


def _warehouse_with_external_raw(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse without marts that reads its raw tables directly from ``data_dir``."""
    return Warehouse(spark, scratch_folder(spark), raw_folder=data_dir)


def _warehouse_with_raw_prices(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse with its own copy of the raw prices, for jobs that modify them."""
    warehouse = _create_empty_warehouse(spark)
    housekeeping.import_raw_prices(warehouse, data_dir)
    return warehouse


def _warehouse_with_fact(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = _warehouse_with_raw_prices(spark, data_dir)
    marts.refresh_prices(warehouse, full_refresh=True)
    return warehouse


def _publish_unstored_marts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    raw = read_raw_prices(spark, data_dir)
    fact = price_fact(raw, by_station=True)
    return publish_marts(
        fact, build_station_dimension(raw, read_lookups(spark, data_dir))
    )
