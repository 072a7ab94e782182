"""Jobs that load landed documents into the raw tables."""

import logging
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.dates import in_date_range
from forecourt.periods import Day, DayRange
from forecourt.plans.progress import get_finished_ranges, build_progress_update
from forecourt.quality.landing import QUARANTINE_COLUMNS, screen_entries
from forecourt.schemas import RAW_COLUMNS
from forecourt.sources.landed import decode_latest_list, decode_prices
from forecourt.sources.scratch import ScratchSpace
from forecourt.warehouse import Warehouse

logger = logging.getLogger(__name__)

BATCH_DAYS = 100


class EmptyLoadError(RuntimeError):
    """Raised when a date range yields no rows, which indicates a failed fetch."""


def load_prices(
    warehouse: Warehouse,
    documents: DataFrame,
    start: Day | None = None,
    end: Day | None = None,
) -> DataFrame:
    """Append the entries dated ``start`` to ``end`` to the raw table, and return them as stored.

    Both bounds default to today. Repeated loads are deduplicated in the marts, not here.
    """
    date_range = DayRange.of(start, end)
    return warehouse.raw_prices.append(_rows_to_load(warehouse, documents, date_range))


def backfill_prices(
    warehouse: Warehouse,
    documents: DataFrame,
    start: Day,
    end: Day | None = None,
    *,
    batch_days: int = BATCH_DAYS,
    max_batches: int | None = None,
) -> list[DayRange]:
    """Backfill a date range in batches, and return the batches loaded by this call.

    Each batch's progress is committed together with its rows, so a rerun loads exactly the days
    that are still missing. ``max_batches`` limits the number of batches per call.
    """
    table = warehouse.raw_prices
    finished = get_finished_ranges(table)
    batches = DayRange.of(start, end).batches(batch_days)
    missing_ranges = (gap for batch in batches for gap in batch.without(finished))
    ranges_to_load = list(islice(missing_ranges, max_batches))
    for date_range in ranges_to_load:
        table.append(
            _rows_to_load(warehouse, documents, date_range),
            build_progress_update(table, date_range),
        )
        logger.info("Loaded %s", date_range)
    return ranges_to_load


def load_with_quarantine(warehouse: Warehouse, documents: DataFrame) -> DataFrame:
    """Append valid entries to the raw table, and quarantine the rest with a rejection reason.

    Returns the newly quarantined rows. Malformed input never fails the load.
    """
    added_measures = warehouse.added_measures()
    with ScratchSpace(warehouse.spark) as scratch:
        validated = scratch.store(screen_entries(documents, added_measures))
        warehouse.raw_prices.append(
            validated.filter(F.isnull("reason")).select(*RAW_COLUMNS, *added_measures)
        )
        rejected = validated.filter(F.isnotnull("reason")).select(*QUARANTINE_COLUMNS)
        return warehouse.quarantine.append(rejected)


def reload_lookup(warehouse: Warehouse, payloads: DataFrame, lookup_name: str) -> bool:
    """Overwrite a geography lookup with its latest valid payload; return whether one was found."""
    lookup = decode_latest_list(payloads, lookup_name)
    if lookup.isEmpty():
        logger.warning("No usable payload for %s; keeping the stored list", lookup_name)
        return False
    warehouse.lookups[lookup_name].overwrite(lookup)
    return True


def _rows_to_load(
    warehouse: Warehouse, documents: DataFrame, date_range: DayRange
) -> DataFrame:
    decoded = decode_prices(
        documents.filter(in_date_range("date", date_range)), warehouse.added_measures()
    )
    if decoded.isEmpty():
        raise EmptyLoadError(f"The documents dated {date_range} hold no entry")
    return decoded
