"""Replay the tables in a data directory through the streaming jobs into a scratch warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.models.history import RUN_COLUMNS
from forecourt.sources.inputs import RAW_PRICES, SNAPSHOTS, read_snapshots
from forecourt.sources.scratch import scratch_folder
from forecourt.streaming import documents, rows
from forecourt.streaming.feeds import Feed
from forecourt.warehouse import Warehouse

Job = Callable[[Feed, Warehouse], None]


def stream_ingest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the documents into a raw table, with a restart midway, and return the table."""
    warehouse = _replay_with_restart(spark, data_dir, documents.ingest_snapshots)
    return warehouse.live_entries.scan(full=True)


def stream_price_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest fetched prices into a fact table, with a restart midway, and return it."""
    warehouse = _replay_with_restart(spark, data_dir, documents.maintain_price_fact)
    return warehouse.live_prices.scan(full=True).drop("fetched_at", "entry_no")


def stream_station_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into the current stations table, with a restart midway, and return it."""
    warehouse = _replay_with_restart(spark, data_dir, documents.maintain_stations)
    return warehouse.live_stations.read().drop(*documents.ORIGIN_COLUMNS)


def stream_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain runs of equal prices as documents arrive, with a restart midway, and return them."""
    warehouse = _replay_with_restart(spark, data_dir, documents.maintain_price_runs)
    return warehouse.price_runs.scan(full=True).select(*RUN_COLUMNS)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count empty, malformed and late documents per hour as they arrive."""
    return _replay(
        spark, data_dir, SNAPSHOTS, documents.monitor_feed
    ).feed_health.read()


def stream_daily_region_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily diesel statistics per region as raw rows arrive, and return them."""
    warehouse = _replay(spark, data_dir, RAW_PRICES, rows.maintain_region_prices)
    return warehouse.region_prices.scan(full=True)


def stream_price_change_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on large diesel price changes as raw rows arrive, and return the unretracted alerts."""
    warehouse = _replay(spark, data_dir, RAW_PRICES, rows.maintain_price_alerts)
    return warehouse.price_alerts.scan(full=True)


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each station's reports as raw rows arrive, and return the sessions."""
    warehouse = _replay(spark, data_dir, RAW_PRICES, rows.maintain_reporting_sessions)
    return warehouse.reporting_sessions.scan(full=True)


def _replay(spark: SparkSession, data_dir: str, table: str, job: Job) -> Warehouse:
    """Run the job on the table's files in place. The glob matches either a file or a folder."""
    warehouse = Warehouse(spark, scratch_folder(spark), raw_folder=data_dir)
    job(
        Feed(spark, f"{data_dir}/{{{table}.parquet}}", scratch_folder(spark)), warehouse
    )
    return warehouse


def _replay_with_restart(spark: SparkSession, data_dir: str, job: Job) -> Warehouse:
    """Land the documents in two batches split by fetch time, and run the job after each."""
    warehouse = Warehouse(spark, scratch_folder(spark), raw_folder=data_dir)
    snapshots = read_snapshots(spark, data_dir)
    feed = Feed(spark, scratch_folder(spark), scratch_folder(spark))
    fetch_time = F.unix_seconds("fetched_at")
    (median,) = snapshots.agg(F.percentile_approx(fetch_time, 0.5)).first()
    for batch in (
        snapshots.filter(fetch_time <= median),
        snapshots.filter(fetch_time > median),
    ):
        batch.write.parquet(feed.landing, mode="append")
        job(feed, warehouse)
    return warehouse
