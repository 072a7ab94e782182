"""Full and incremental refreshes of the price fact table, station dimension and price runs.

A run *window* selects the months whose first day falls within it. Only those raw partitions are
read, so the cost of an incremental run does not grow with the history. By default, a window ends
today and starts on the first day of its end month.
"""

import logging
from datetime import date
from itertools import dropwhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.dates import in_month_window, in_date_range
from forecourt.models.history import price_runs, runs_to_price_sets
from forecourt.models.prices import (
    deduplicate_price_sets,
    price_fact,
    price_sets,
    build_raw_price_sets,
)
from forecourt.models.staging import with_timestamps
from forecourt.models.stations import build_station_dimension
from forecourt.operators.daysets import first_day
from forecourt.operators.layout import (
    small_input_splits,
    small_shuffle_partitions,
    estimate_partitions,
)
from forecourt.periods import Day, DayRange, as_date
from forecourt.plans.progress import get_finished_ranges, build_progress_update
from forecourt.sources.scratch import ScratchSpace
from forecourt.sources.tables import Progress
from forecourt.warehouse import Warehouse

logger = logging.getLogger(__name__)

# The first day for which the source has prices.
HISTORY_START = date(2007, 1, 1)

_REPLAYED_MONTHS_KEY = "replayed_months"
# When estimating partition counts, one price set counts as this many daily rows.
_DAY_SET_WEIGHT = 5


def refresh_prices(
    warehouse: Warehouse,
    start: Day | None = None,
    end: Day | None = None,
    *,
    full_refresh: bool = False,
) -> None:
    """Rebuild the window's months of the price fact, or the whole table if requested or missing."""
    if full_refresh or not warehouse.prices.exists():
        with small_input_splits(warehouse.spark):
            warehouse.prices.overwrite(build_full_price_fact(warehouse))
    else:
        window = _resolve_run_window(start, end)
        replace_price_months(warehouse, warehouse.raw_prices.scan(window), window)


def build_full_price_fact(warehouse: Warehouse) -> DataFrame:
    """Build the price fact from the full raw history, partitioned by month for writing."""
    return price_fact(warehouse.raw_prices.scan(full=True), by_month=True)


def replace_price_months(
    warehouse: Warehouse, raw: DataFrame, window: DayRange
) -> None:
    """Overwrite the window's month partitions with fact rows built from ``raw``.

    The partitions are determined by the window rather than the data, so a month that was deleted
    from the source is cleared.
    """
    months = window.dates("month")
    if not months:
        logger.warning(
            "The window %s holds no first day of a month; nothing to do", window
        )
        return
    fact = price_fact(raw.filter(in_month_window("date", window)), by_month=True)
    warehouse.prices.replace_months(months, fact)


def replace_price_days(
    warehouse: Warehouse, raw: DataFrame, date_range: DayRange
) -> None:
    """Overwrite a date range with fact rows built from ``raw``, for example after a refetch."""
    fact = price_fact(raw.filter(in_date_range("date", date_range)), by_month=True)
    warehouse.prices.replace_days(date_range, fact)


def backfill_timestamped_prices(
    warehouse: Warehouse, start: Day = HISTORY_START, end: Day | None = None
) -> list[DayRange]:
    """Backfill the unfinished date ranges of the timestamped fact table, and return them."""
    missing_ranges = DayRange.of(start, end).without(
        get_finished_ranges(warehouse.timestamped_prices)
    )
    for date_range in missing_ranges:
        restate_timestamped_prices(warehouse, date_range)
    return missing_ranges


def restate_timestamped_prices(warehouse: Warehouse, date_range: DayRange) -> None:
    """Unconditionally rebuild a date range of the timestamped fact table and mark it finished."""
    raw = warehouse.raw_prices
    table = warehouse.timestamped_prices
    window = date_range.whole_months()
    fact = price_fact(
        raw.scan(window).filter(in_date_range("date", date_range)), by_month=True
    )
    table.replace_days(
        date_range, with_timestamps(fact), build_progress_update(table, date_range)
    )


def refresh_stations(
    warehouse: Warehouse,
    start: Day | None = None,
    end: Day | None = None,
    *,
    full_refresh: bool = False,
) -> None:
    """Upsert the stations in the window's months, or rebuild the table if requested or missing.

    A station's attributes come from the earliest row that the run reads, so an upsert yields
    newer attributes than a full refresh.
    """
    if full_refresh or not warehouse.stations.exists():
        raw = warehouse.raw_prices.scan(full=True)
        warehouse.stations.overwrite(
            build_station_dimension(raw, warehouse.read_lookups())
        )
    else:
        upsert_stations(warehouse, _resolve_run_window(start, end))


def upsert_stations(
    warehouse: Warehouse, window: DayRange, progress: Progress = None
) -> None:
    """Upsert the stations seen in the window, overwriting all columns of matched rows."""
    stations = build_station_dimension(
        warehouse.raw_prices.scan(window), warehouse.read_lookups()
    )
    warehouse.stations.upsert(stations, ["station_id"], progress=progress)


def replay_stations(warehouse: Warehouse, max_months: int | None = None) -> list[date]:
    """Upsert stations month by month from the first unfinished month; return the months replayed.

    A month stays finished until its raw rows change. If a month changes or arrives late, all later
    months are replayed too, so that newer data still takes precedence.
    """
    versions = warehouse.raw_prices.month_versions()
    if not versions and not warehouse.stations.exists():
        refresh_stations(warehouse, full_refresh=True)
    checkpoints = {month: f"{month} {version}" for month, version in versions.items()}
    finished = warehouse.stations.progress(_REPLAYED_MONTHS_KEY, [])
    months_to_replay = list(
        dropwhile(lambda month: checkpoints[month] in finished, checkpoints)
    )[:max_months]
    for month in months_to_replay:
        finished = [
            checkpoint
            for raw_month, checkpoint in checkpoints.items()
            if raw_month <= month
        ]
        upsert_stations(
            warehouse, DayRange(month, month), {_REPLAYED_MONTHS_KEY: finished}
        )
        logger.info("Replayed the stations of %s", f"{month:%Y-%m}")
    return months_to_replay


def refresh_price_runs(warehouse: Warehouse) -> None:
    """Rebuild the price runs from the full raw history."""
    raw = warehouse.raw_prices
    table = warehouse.price_runs
    table.overwrite(table.regrouped(price_runs(price_sets(raw.scan(full=True)))))


def extend_price_runs(warehouse: Warehouse, new_raw: DataFrame) -> None:
    """Merge newly landed raw rows into the stored runs, without reading the raw history.

    New dates extend or close runs; late-arriving and revised data can split or merge them. Only
    stations in ``new_raw`` are recomputed, each from the run active before its earliest new date.
    """
    table = warehouse.price_runs
    with ScratchSpace(warehouse.spark) as scratch:
        input_sets, reopened = scratch.store(build_raw_price_sets(new_raw)), None
        if table.exists():
            start_dates = scratch.store(
                input_sets.groupBy("station_id").agg(F.min(first_day()).alias("since"))
            )
            (min_month,) = input_sets.agg(F.min("month")).first()
            stored = table.scan(DayRange(min_month or date.max, date.max))
            runs = stored.join(start_dates, "station_id")
            with small_shuffle_partitions(
                warehouse.spark, estimate_partitions(stored, _DAY_SET_WEIGHT)
            ):
                reopened = scratch.store(
                    runs.filter("superseded_on >= since").drop("since")
                )
            input_sets = input_sets.unionByName(runs_to_price_sets(reopened))
        n_tasks = estimate_partitions(input_sets, _DAY_SET_WEIGHT)
        merged = price_runs(deduplicate_price_sets(input_sets, n_tasks))
        # A streaming micro-batch has its own SparkSession, so configure both sessions.
        with small_shuffle_partitions(
            warehouse.spark, n_tasks
        ), small_shuffle_partitions(input_sets.sparkSession, n_tasks):
            table.amend(reopened, merged, ["station_id", "first_date"])


def _resolve_run_window(start: Day | None, end: Day | None) -> DayRange:
    return DayRange.of(start or as_date(end).replace(day=1), end)
