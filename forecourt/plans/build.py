"""End-to-end pipelines: the full build and the daily update."""

import logging
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.models.staging import stage_all
from forecourt.models.stations import build_station_dimension
from forecourt.models.views import publish_marts, publish_staged
from forecourt.operators.sets import union_all
from forecourt.periods import Day, DayRange
from forecourt.plans.load import load_prices
from forecourt.plans.marts import (
    refresh_prices,
    refresh_stations,
    build_full_price_fact,
)
from forecourt.quality.checks import CheckReport, evaluate_checks, build_check_report
from forecourt.sources.exports import export_query
from forecourt.warehouse import Warehouse

logger = logging.getLogger(__name__)

PRICES_EXPORT_SQL = Path(__file__).with_name("prices_export.sql")
STORED_STEPS = ("prices", "stations", "check_results")


@dataclass(frozen=True)
class BuildReport:
    """The result of a completed build."""

    models: DataFrame
    """One row per model: ``model``, ``kind`` and ``n_rows``."""
    checks: CheckReport


def build_models(
    warehouse: Warehouse, build_id: str, stop_after: str | None = None
) -> BuildReport | None:
    """Build all models in dependency order, run the data quality checks, and return a report.

    Each materialised step is tagged with ``build_id``, so a rerun with the same id skips completed
    steps. Set ``stop_after`` to one of :data:`STORED_STEPS` to return ``None`` after that step.
    Failing checks are reported but do not fail the build.
    """
    if stop_after not in (None, *STORED_STEPS):
        raise ValueError(
            f"Unknown step {stop_after!r}; expected one of {', '.join(STORED_STEPS)}"
        )
    raw = warehouse.raw_prices.scan(full=True)
    lookups = warehouse.read_lookups()
    staged = stage_all(raw, lookups)
    models = publish_staged(staged)
    steps = (
        (warehouse.prices, lambda: build_full_price_fact(warehouse)),
        (warehouse.stations, lambda: build_station_dimension(raw, lookups)),
        (warehouse.check_results, lambda: evaluate_checks(staged)),
    )
    for name, (table, build) in zip(STORED_STEPS, steps, strict=True):
        if table.progress("build_id") == build_id:
            logger.info("Skipping %s, which build %s has finished", name, build_id)
        else:
            table.overwrite(build(), {"build_id": build_id})
        if name == stop_after:
            return None
    models |= publish_stored_marts(warehouse)
    return BuildReport(
        _count_model_rows(models), build_check_report(warehouse.check_results.read())
    )


def publish_stored_marts(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Publish the currently stored marts and the views derived from them."""
    return publish_marts(warehouse.prices.scan(full=True), warehouse.stations.read())


def run_daily(
    warehouse: Warehouse,
    documents: DataFrame,
    start: Day | None = None,
    end: Day | None = None,
) -> str:
    """Load a date range, refresh its months in both marts, export, and return the export path.

    Both bounds default to today. At worst, a retry appends exact duplicates to the raw table.
    These do not affect the marts and are removed by compaction.
    """
    date_range = DayRange.of(start, end)
    month_range = date_range.whole_months()
    load_prices(warehouse, documents, date_range.start, date_range.end)
    refresh_prices(warehouse, month_range.start, month_range.end)
    refresh_stations(warehouse, month_range.start, month_range.end)
    publish_stored_marts(warehouse)
    return export_query(warehouse.spark, PRICES_EXPORT_SQL, warehouse.export_folder)


def _count_model_rows(models: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        df.agg(
            F.lit(name).alias("model"),
            F.lit("table" if name in STORED_STEPS else "view").alias("kind"),
            F.count("*").alias("n_rows"),
        )
        for name, df in models.items()
    )
