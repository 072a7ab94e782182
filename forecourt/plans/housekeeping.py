"""Raw table maintenance jobs: imports, compaction and distinct-count sketches."""

import logging

from pyspark.sql import DataFrame

from forecourt.operators.daysets import pack_days, unpack_days
from forecourt.operators.layout import (
    small_input_splits,
    small_shuffle_partitions,
    estimate_partitions_per_month,
)
from forecourt.operators.sets import union_all
from forecourt.periods import DayRange
from forecourt.quality.profile import distinct_sketches
from forecourt.sources.inputs import read_lookups, read_raw_prices
from forecourt.warehouse import Warehouse

logger = logging.getLogger(__name__)


def import_raw_prices(warehouse: Warehouse, data_dir: str) -> None:
    """Overwrite the month-partitioned raw table with the raw prices in ``data_dir``."""
    with small_input_splits(warehouse.spark):
        warehouse.raw_prices.overwrite(read_raw_prices(warehouse.spark, data_dir))


def import_lookups(warehouse: Warehouse, data_dir: str) -> None:
    """Overwrite the geography lookup tables with those in ``data_dir``."""
    for lookup_name, lookup in read_lookups(warehouse.spark, data_dir).items():
        warehouse.lookups[lookup_name].overwrite(lookup)


def compact_raw_prices(warehouse: Warehouse, window: DayRange | None = None) -> None:
    """Remove exact duplicates left by repeated loads from the window's months (default: all).

    Each month is shuffled separately, which keeps its rows co-located for writing. Each year is
    committed separately, which limits the work lost if the job is interrupted.
    """
    table = warehouse.raw_prices
    months = [month for month in table.months() if window is None or month in window]
    for year in sorted({month.year for month in months}):
        year_months = [month for month in months if month.year == year]
        compacted = union_all(
            _drop_exact_duplicates(table.read_months([month])) for month in year_months
        )
        partition_counts = estimate_partitions_per_month(table.read_months(year_months))
        with small_shuffle_partitions(
            warehouse.spark, max(partition_counts.values(), default=1)
        ):
            table.replace_months(year_months, compacted)
        logger.info("Compacted %d months of %d", len(year_months), year)


def _drop_exact_duplicates(raw: DataFrame) -> DataFrame:
    """Deduplicate via day sets, so rows that differ only by date are shuffled as one record."""
    # Prefix the columns, since an added measure's name could collide with a day set column.
    aliases = {name: f"_text_{name}" for name in raw.columns if name != "date"}
    renamed = raw.withColumnsRenamed(aliases)
    # A station's rows are nearly identical, so sorting by station improves compression.
    day_sets = pack_days(renamed, list(aliases.values())).sortWithinPartitions(
        aliases["station_id"]
    )
    return unpack_days(day_sets).select(renamed.columns).toDF(*raw.columns)


def refresh_distinct_sketches(
    warehouse: Warehouse, window: DayRange | None = None
) -> None:
    """Write mergeable distinct-count sketches for each month in the window (default: all)."""
    sketches = distinct_sketches(warehouse.raw_prices.scan(window, full=window is None))
    if window is None:
        warehouse.distinct_sketches.overwrite(sketches)
    else:
        warehouse.distinct_sketches.replace_months(window, sketches)
