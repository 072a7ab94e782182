"""Change-only price history and point-in-time lookups.

Most stations report the same prices as the day before, so storing only changes makes the history
several times smaller. Daily prices are reconstructed by forward filling.

``price_sets`` arguments are the output of ``models.prices.price_sets``.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.dates import day_literal
from forecourt.operators.daysets import (
    day_count,
    days_before,
    last_day,
    split_into_runs,
)
from forecourt.operators.series import as_of_join, window_by_date, collapse_runs
from forecourt.schemas import MEASURES

RUN_COLUMNS = ("station_id", "first_date", "last_date", "n_days", *MEASURES)


def price_runs(price_sets: DataFrame) -> DataFrame:
    """Return one row per run of unchanged prices at a station. Reporting gaps do not end a run.

    In addition to :data:`RUN_COLUMNS`, each run has two columns for incremental updates: the days
    it was ``reported``, and ``superseded_on``, which is 9999-12-31 for a station's current run.
    """
    runs = collapse_runs(
        split_into_runs(price_sets, ["station_id"]),
        ["station_id"],
        MEASURES,
        F.max(last_day()).alias("last_date"),
        F.sum(day_count()).alias("n_days"),
        F.collect_list(F.struct("month", "days")).alias("reported"),
    )
    superseded_on = F.coalesce("superseded_on", day_literal(date.max))
    return runs.select(*RUN_COLUMNS, "reported", superseded_on.alias("superseded_on"))


def build_contiguous_runs(price_sets: DataFrame) -> DataFrame:
    """Build price runs that also end at reporting gaps, with only :data:`RUN_COLUMNS`.

    The date ranges cover exactly the reported days, which suits consumers outside Spark.
    """
    preceding_window = window_by_date(["station_id"]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Gaps-and-islands key: constant as long as the station reports every day.
    island_id = F.unix_date("date") - F.zeroifnull(
        F.sum(day_count()).over(preceding_window)
    )
    runs = collapse_runs(
        split_into_runs(price_sets, ["station_id"], at_gaps=True).withColumn(
            "streak", island_id
        ),
        ["station_id"],
        ["streak", *MEASURES],
        F.max(last_day()).alias("last_date"),
        F.sum(day_count()).alias("n_days"),
    )
    return runs.select(*RUN_COLUMNS)


def runs_to_price_sets(runs: DataFrame) -> DataFrame:
    """Convert the output of :func:`price_runs` back to price sets."""
    return runs.select("station_id", F.inline("reported"), *MEASURES)


def forward_fill(runs: DataFrame) -> DataFrame:
    """Expand runs to one row per station and calendar day, from its first report to its last.

    Prices carry forward until the next run starts. ``valid_from`` is the run's start date.
    """
    is_current = F.col("superseded_on") == day_literal(date.max)
    end_date = F.when(is_current, F.col("last_date")).otherwise(
        F.date_sub("superseded_on", 1)
    )
    return runs.select(
        "station_id",
        F.explode(F.sequence("first_date", end_date)).alias("date"),
        F.col("first_date").alias("valid_from"),
        *MEASURES,
    )


def prices_as_of(requests: DataFrame, price_sets: DataFrame) -> DataFrame:
    """Return the latest prices for each requested ``station_id`` on or before its ``date``.

    ``price_date`` is the date of the matched report. If there is none, it and the prices are null.
    """
    matched = as_of_join(
        requests, split_into_runs(price_sets, ["station_id"]), ["station_id"], "since"
    )
    price_date = last_day(days_before(F.date_add("date", 1)))
    return matched.select(
        "station_id", "date", price_date.alias("price_date"), *MEASURES
    )


def with_previous_price(prices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each price as ``new_price``, with ``previous_date`` and ``old_price`` lagged by key."""
    window = window_by_date(keys)
    return prices.select(
        *keys,
        "date",
        F.lag("date").over(window).alias("previous_date"),
        F.lag("price").over(window).alias("old_price"),
        F.col("price").alias("new_price"),
    )


def day_over_day_prices(prices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of :func:`with_previous_price` that compare consecutive calendar days."""
    return with_previous_price(prices, keys).filter(
        F.datediff("date", "previous_date") == 1
    )
