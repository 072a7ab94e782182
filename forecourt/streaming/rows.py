"""Streaming jobs that process incoming files of raw price rows."""

from collections.abc import Container
from contextlib import ExitStack
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.dates import is_in_dates, month_start
from forecourt.functions.numbers import (
    to_billionths,
    mean_as_double,
    measure,
    abs_price_difference,
    readable_id,
)
from forecourt.models.history import with_previous_price
from forecourt.models.prices import DIESEL, diesel_prices, is_positive
from forecourt.models.staging import filter_valid_station_ids
from forecourt.models.stations import with_place_names
from forecourt.operators.layout import small_shuffle_partitions, estimate_partitions
from forecourt.operators.sets import union_all
from forecourt.periods import DayRange, months_of
from forecourt.schemas import RAW_PRICES_SCHEMA
from forecourt.sources.scratch import ScratchSpace
from forecourt.sources.tables import MonthlyTable, Progress
from forecourt.streaming.feeds import Feed
from forecourt.warehouse import Warehouse

# A change of at least 1/50 (2 percent) of the old price raises an alert.
ALERT_THRESHOLD_DIVISOR = 50
MAX_DAYS_BETWEEN_REPORTS = 4


def maintain_region_prices(feed: Feed, warehouse: Warehouse) -> None:
    """Maintain daily diesel statistics per region in ``region_prices``.

    Quotes are deduplicated in ``region_quotes``, so a repeated quote is counted only once.
    """
    aggregations = {
        "n_quotes": F.count("*"),
        "min_price": F.min("price"),
        "max_price": F.max("price"),
        "mean_price": mean_as_double("price"),
    }

    def process_batch(batch: DataFrame, _: int) -> None:
        days = warehouse.region_quotes.upsert(batch, batch.columns)
        statistics = (
            warehouse.region_quotes.read_months(months_of(days))
            .filter(is_in_dates("date", days))
            .groupBy("date", "region_id")
            .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        )
        enriched = with_place_names(
            statistics, {"regions": warehouse.lookups["regions"].read()}
        )
        keys = ["date", "region_id"]
        warehouse.region_prices.upsert(
            enriched.select(*keys, "region_name", *aggregations), keys
        )

    quotes = filter_valid_station_ids(feed.read(RAW_PRICES_SCHEMA)).select(
        "station_id",
        "date",
        readable_id("region_id").alias("region_id"),
        measure(DIESEL).alias("price"),
    )
    feed.run(quotes.filter(is_positive(F.col("price"))), process_batch)


def maintain_price_alerts(feed: Feed, warehouse: Warehouse) -> None:
    """Record diesel price changes of at least 2% in ``price_alerts``, correcting for late data.

    Station state is stored in two tables. ``diesel_days`` has every daily price, and a batch reads
    only the months that it affects. ``diesel_edges`` has the first and last price of each month,
    which link those months to the preceding and following prices across gaps of any length.
    """
    raw = feed.read(RAW_PRICES_SCHEMA).select("station_id", "date", DIESEL)
    feed.run(raw, lambda batch, _: _update_alerts(warehouse, diesel_prices(batch)))


def _update_alerts(warehouse: Warehouse, new_prices: DataFrame) -> None:
    """Upsert the new prices and recompute the potentially affected alerts for their stations."""
    daily_prices = warehouse.diesel_days
    boundaries = warehouse.diesel_edges
    alerts = warehouse.price_alerts
    keys = ["station_id", "date"]
    with ScratchSpace(warehouse.spark) as scratch, ExitStack() as stack:
        new_prices = scratch.store(new_prices)
        n_partitions = estimate_partitions(new_prices)
        # The micro-batch has its own SparkSession, so configure both.
        for session in warehouse.spark, new_prices.sparkSession:
            stack.enter_context(small_shuffle_partitions(session, n_partitions))
        stations = scratch.store(new_prices.select("station_id").distinct())
        batch_months = months_of(
            daily_prices.upsert(new_prices, keys, [F.asc("price")])
        )
        prices = _read_station_rows(stations, daily_prices, batch_months)
        boundaries.amend(
            _read_station_rows(stations, boundaries, batch_months),
            _monthly_boundary_prices(prices),
            keys,
        )

        # In later months, the previous price can only have changed for a station's first row.
        affected_months = {
            month
            for month in boundaries.months()
            if month >= min(batch_months, default=date.max)
        }
        is_first_in_month = F.col("previous_date") < month_start()
        needs_recompute = is_in_dates(month_start(), batch_months) | (
            is_in_dates(month_start(), affected_months) & is_first_in_month
        )
        prior_prices = _read_latest_boundary_prices(
            stations, boundaries, sorted(set(boundaries.months()) - affected_months)
        )
        series = union_all(
            [
                prior_prices,
                prices,
                _read_station_rows(
                    stations, boundaries, affected_months - batch_months
                ),
            ]
        )
        recomputed = with_previous_price(series, ["station_id"]).filter(
            needs_recompute & _is_large_price_change()
        )
        existing = _read_station_rows(stations, alerts, affected_months)
        alerts.amend(
            None if existing is None else existing.filter(needs_recompute),
            recomputed,
            keys,
        )


def _read_station_rows(
    stations: DataFrame, table: MonthlyTable, months: Container[date]
) -> DataFrame | None:
    """Return the stations' rows for the given months, or None if the table does not exist yet."""
    if not table.exists():
        return None
    return table.read_months(months).join(stations, "station_id", "left_semi")


def _read_latest_boundary_prices(
    stations: DataFrame, boundaries: MonthlyTable, months: list[date]
) -> DataFrame:
    """Read the last month's boundary prices, falling back to older months for missing stations."""
    recent = _read_station_rows(stations, boundaries, months[-1:])
    missing_stations = stations.join(recent, "station_id", "left_anti")
    return recent.unionByName(
        _read_station_rows(missing_stations, boundaries, months[:-1])
    )


def _monthly_boundary_prices(prices: DataFrame) -> DataFrame:
    """Return the first and last price per station and month."""
    first = F.struct(
        F.min("date").alias("date"), F.min_by("price", "date").alias("price")
    )
    last = F.struct(
        F.max("date").alias("date"), F.max_by("price", "date").alias("price")
    )
    boundaries = prices.groupBy("station_id", month_start()).agg(
        F.array(first, last).alias("edges")
    )
    return boundaries.select("station_id", F.inline(F.array_distinct("edges")))


def _is_large_price_change() -> Column:
    # try_multiply returns null on overflow, in which case the product exceeds any price.
    scaled_change = F.try_multiply(
        abs_price_difference("new_price", "old_price"), F.lit(ALERT_THRESHOLD_DIVISOR)
    )
    meets_threshold = F.coalesce(
        scaled_change >= to_billionths("old_price"), F.lit(True)
    )
    return (F.col("new_price") != F.col("old_price")) & meets_threshold


def maintain_reporting_sessions(feed: Feed, warehouse: Warehouse) -> None:
    """Sessionize each station's reports into ``reporting_sessions``, with a four-day maximum gap.

    A late row can merge two sessions. Each batch is merged only with sessions within the gap of its
    date range. The batch id is committed with them, so no row is double-counted after a restart.
    """
    table = warehouse.reporting_sessions

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if progress := feed.receipt(table, batch_id):
            _update_sessions(table, batch, progress)

    feed.run(
        filter_valid_station_ids(feed.read(RAW_PRICES_SCHEMA)).select(
            "station_id", "date"
        ),
        process_batch,
    )


def _update_sessions(
    table: MonthlyTable, reports: DataFrame, progress: Progress
) -> None:
    date_bounds = [F.col("date").alias(bound) for bound in ("first_date", "last_date")]
    daily_counts = reports.groupBy("station_id", *date_bounds).agg(
        F.count("*").alias("n_rows")
    )
    with ScratchSpace(table.spark) as scratch:
        intervals, affected_sessions = scratch.store(daily_counts), None
        if table.exists():
            merge_bounds = scratch.store(
                intervals.groupBy("station_id").agg(
                    F.date_sub(F.min("first_date"), MAX_DAYS_BETWEEN_REPORTS).alias(
                        "since"
                    ),
                    F.date_add(F.max("last_date"), MAX_DAYS_BETWEEN_REPORTS).alias(
                        "until"
                    ),
                )
            )
            (start_month,) = merge_bounds.agg(month_start(F.min("since"))).first()
            existing = table.scan(DayRange(start_month or date.max, date.max)).join(
                merge_bounds, "station_id"
            )
            overlapping = existing.filter("last_date >= since AND first_date <= until")
            affected_sessions = scratch.store(overlapping.select(daily_counts.columns))
            intervals = intervals.unionByName(affected_sessions)
        table.amend(
            affected_sessions,
            _merge_into_sessions(intervals),
            ["station_id", "first_date"],
            progress,
        )


def _merge_into_sessions(intervals: DataFrame) -> DataFrame:
    """Merge each station's intervals into sessions. A station has at most two intervals per day."""
    window = Window.partitionBy("station_id").orderBy("first_date")
    previous_end = F.max("last_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "is_apart",
            F.datediff("first_date", previous_end) > MAX_DAYS_BETWEEN_REPORTS,
        )
        .withColumn("session", F.count_if("is_apart").over(window))
        .groupBy("station_id", "session")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("n_rows").alias("n_rows"),
        )
        .drop("session")
    )
