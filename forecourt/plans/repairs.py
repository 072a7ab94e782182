"""Backfill jobs for missing days and newly added price columns."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from forecourt.functions.dates import day_literal, is_in_dates, month_start
from forecourt.functions.numbers import readable_id
from forecourt.models.prices import price_fact
from forecourt.operators.layout import small_input_splits
from forecourt.operators.sets import distinct_dates, union_all
from forecourt.periods import Day, DayRange, months_of
from forecourt.plans.load import load_prices
from forecourt.schemas import MEASURE_TYPE, make_measure_field
from forecourt.sources.landed import decode_entries
from forecourt.sources.scratch import ScratchSpace, materialize
from forecourt.warehouse import Warehouse

# Progress key recorded with each append and cleared once the fact table has been rebuilt.
_STALE_MONTHS_KEY = "months_to_rebuild"
_ENTRY_KEY = ("document_id", "entry_no")


def repair_missing_days(
    warehouse: Warehouse, documents: DataFrame, start: Day, end: Day | None = None
) -> DataFrame:
    """Backfill days in the range that have no raw rows and rebuild the affected fact months.

    Entries with a malformed station id are quarantined in ``set_aside``. The job is safe to rerun
    after an interruption at any step. Returns one row per missing day, with a ``status`` of
    ``repaired``, ``unusable`` (documents but no valid entries) or ``not_fetched`` (no documents).
    """
    date_range = DayRange.of(start, end)
    raw_table = warehouse.raw_prices
    loaded_dates = distinct_dates(raw_table.scan(date_range.whole_months()), "date")
    missing_dates = sorted(set(date_range.dates()) - set(loaded_dates))
    documents = documents.filter(is_in_dates("date", missing_dates))
    is_malformed = F.isnotnull("station_id") & F.isnull(readable_id("station_id"))
    with ScratchSpace(warehouse.spark) as scratch:
        entries = decode_entries(
            documents, "document_id", added=warehouse.added_measures()
        )
        entries = scratch.store(entries)
        valid = entries.filter(~is_malformed)
        malformed = entries.filter(is_malformed)
        warehouse.set_aside.upsert(malformed, ["date", *_ENTRY_KEY])
        if affected_months := distinct_dates(valid, month_start()):
            stale_months = {
                *raw_table.progress(_STALE_MONTHS_KEY, []),
                *map(date.isoformat, affected_months),
            }
            raw_table.append(
                valid.drop(*_ENTRY_KEY), {_STALE_MONTHS_KEY: sorted(stale_months)}
            )
        if stale_months := raw_table.progress(_STALE_MONTHS_KEY):
            _rebuild_fact(
                warehouse, [date.fromisoformat(month) for month in stale_months]
            )
            raw_table.note({_STALE_MONTHS_KEY: []})

        fact = warehouse.prices.read_months(months_of(missing_dates))
        metric_dfs = {
            "n_documents": documents,
            "n_appended": valid,
            "n_set_aside": malformed,
        }
        return materialize(
            _build_repair_report(missing_dates, {**metric_dfs, "n_fact_rows": fact})
        )


def add_measure(
    warehouse: Warehouse,
    documents: DataFrame,
    header: str,
    name: str,
    start: Day | None = None,
    end: Day | None = None,
) -> None:
    """Append a measure column for a new source header, load the days and rebuild their months.

    Adding the column rewrites no files: existing rows read it as null. The raw table stores the
    header mapping, so later loads and refreshes keep the column. If the measure already exists,
    the schema change is skipped.
    """
    warehouse.raw_prices.add_column(make_measure_field(name, header))
    for fact in warehouse.prices, warehouse.timestamped_prices:
        if fact.exists():
            fact.add_column(StructField(name, MEASURE_TYPE))
    with small_input_splits(warehouse.spark):
        appended = load_prices(warehouse, documents, start, end)
        _rebuild_fact(warehouse, distinct_dates(appended, month_start()))


def _rebuild_fact(warehouse: Warehouse, months: list[date]) -> None:
    fact = price_fact(warehouse.raw_prices.read_months(months), by_month=True)
    warehouse.prices.replace_months(months, fact)


def _build_repair_report(
    dates: list[date], metric_dfs: dict[str, DataFrame]
) -> DataFrame:
    rows = union_all(
        df.select("date", F.lit(name).alias("of")) for name, df in metric_dfs.items()
    )
    counts = rows.groupBy("date").agg(
        *(F.count_if(F.col("of") == n).alias(n) for n in metric_dfs)
    )
    date_array = F.array(*map(day_literal, dates)).cast("array<date>")
    calendar = rows.sparkSession.range(1).select(F.explode(date_array).alias("date"))
    status = (
        F.when(F.col("n_appended") > 0, "repaired")
        .when(F.col("n_documents") > 0, "unusable")
        .otherwise("not_fetched")
    )
    report = calendar.join(counts, "date", "left").fillna(0)
    return report.select("date", status.alias("status"), *metric_dfs)
