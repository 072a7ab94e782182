"""Price movements over time.

``segments`` are rows of ``models.prices.fuel_price_segments``. There is at most one per station,
fuel and day, so every window partition here is bounded by the number of calendar days.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from forecourt.functions.dates import days_spanned, iso_weekday
from forecourt.functions.numbers import (
    from_billionths,
    mean_as_double,
    abs_price_difference,
)
from forecourt.models.prices import DIESEL, FUEL_SERIES_KEYS, PETROL
from forecourt.operators.daysets import (
    day_count,
    days_before,
    last_day,
    split_into_runs,
    with_each_date,
)
from forecourt.operators.dedupe import first_per_key
from forecourt.operators.series import window_by_date, collapse_runs, is_run_start
from forecourt.schemas import MEASURES

_CORRELATION_EPSILON = 1e-9


def price_changes(segments: DataFrame) -> DataFrame:
    """Return every price change per station and fuel, with its direction."""
    old_price = F.col("old_price")
    new_price = F.col("new_price")
    changes = _with_previous_price(segments).filter(new_price != old_price)
    direction = F.when(new_price > old_price, "up").otherwise("down").alias("direction")
    return changes.select(
        *FUEL_SERIES_KEYS, "date", "previous_date", old_price, new_price, direction
    )


def weekday_changes(segments: DataFrame) -> DataFrame:
    """Compute the count and mean size of day-over-day price rises and cuts per fuel and weekday."""
    old_price = F.col("old_price")
    new_price = F.col("new_price")
    abs_change = from_billionths(abs_price_difference(new_price, old_price))
    change = F.col("step")
    return (
        _compute_daily_changes(
            segments,
            F.when(new_price > old_price, abs_change).when(
                new_price < old_price, -abs_change
            ),
        )
        .filter(F.datediff("date", "previous_date") == 1)
        .groupBy("fuel", iso_weekday("date").alias("weekday"))
        .agg(
            F.count("*").alias("n_pairs"),
            F.count_if(change > 0).alias("n_rises"),
            F.count_if(change < 0).alias("n_cuts"),
            F.avg(F.when(change > 0, change)).alias("mean_rise"),
            F.avg(F.when(change < 0, -change)).alias("mean_cut"),
        )
    )


def stale_prices(segments: DataFrame, min_days: int = 30) -> DataFrame:
    """Return the runs in which a station's fuel price was unchanged for at least ``min_days``."""
    runs = collapse_runs(
        segments,
        FUEL_SERIES_KEYS,
        ["price"],
        F.max(last_day()).alias("last_date"),
        F.sum(day_count()).alias("n_reported"),
    )
    return runs.select(
        *FUEL_SERIES_KEYS,
        "first_date",
        "last_date",
        "price",
        days_spanned("first_date", "last_date").alias("n_days"),
        "n_reported",
        F.isnull("superseded_on").alias("is_current"),
    ).filter(F.col("n_days") >= min_days)


def time_weighted_monthly_prices(segments: DataFrame) -> DataFrame:
    """Compute the mean price per station, fuel and month, weighted by days in effect.

    Each price is forward-filled until the next one, across gaps and month boundaries. The final
    price is not extended past its last reported day.
    """
    end_date = F.coalesce(
        F.date_sub(F.lead("date").over(window_by_date(FUEL_SERIES_KEYS)), 1), last_day()
    )
    max_month_offset = (
        (F.year("until") - F.year("date")) * 12 + F.month("until") - F.month("date")
    )
    effective_days = days_spanned(
        F.greatest("date", "month"), F.least("until", F.last_day("month"))
    )
    weighted_sum = F.sum(F.col("price").cast("double") * F.col("in_force"))
    return (
        segments.withColumn("until", end_date)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), max_month_offset)))
        .withColumn("month", F.add_months("month", "offset"))
        .withColumn("in_force", effective_days)
        .groupBy(*FUEL_SERIES_KEYS, "month")
        .agg(
            F.sum("in_force").alias("n_days"),
            F.sum(F.when(F.col("offset") == 0, day_count()).otherwise(0)).alias(
                "n_reported"
            ),
            (weighted_sum / F.sum("in_force")).alias("mean_price"),
        )
    )


def chained_index(segments: DataFrame) -> DataFrame:
    """Compute a daily chained index per fuel (base 100), unaffected by stations joining or leaving.

    Each day's ``link`` is the geometric mean of the price ratios of those stations that were also
    priced on the fuel's previous date.
    """
    ratio = F.col("new_price").cast("double") / F.col("old_price").cast("double")
    cohorts = (
        _compute_daily_changes(segments, F.log(ratio))
        .groupBy("fuel", "date", "previous_date")
        .agg(F.count("*").alias("size"), F.exp(F.avg("step")).alias("ratio"))
    )
    # Only the cohort with each day's latest previous_date can match the fuel's previous date.
    latest_cohorts = first_per_key(cohorts, ["fuel", "date"], [F.desc("previous_date")])
    fuel_window = window_by_date(["fuel"])
    is_matched = F.col("previous_date") == F.lag("date").over(fuel_window)
    links = latest_cohorts.select(
        "fuel",
        "date",
        F.when(is_matched, F.col("size")).otherwise(0).alias("n_matched"),
        F.when(is_matched, F.col("ratio")).otherwise(1.0).alias("link"),
    )
    return links.withColumn("price_index", 100 * F.product("link").over(fuel_window))


def rolling_statistics(prices: DataFrame) -> DataFrame:
    """Compute each station's rolling price statistics for one fuel over 7 and 28 calendar days."""

    def trailing_window(days: int) -> WindowSpec:
        return window_by_date(["station_id"], "day_no").rangeBetween(
            1 - days, Window.currentRow
        )

    window_7d = trailing_window(7)
    window_28d = trailing_window(28)
    return prices.withColumns(
        {"day_no": F.unix_date("date"), "value": F.col("price").cast("double")}
    ).select(
        "station_id",
        "date",
        "price",
        F.count("value").over(window_7d).alias("n_7d"),
        F.avg("value").over(window_7d).alias("mean_7d"),
        F.count("value").over(window_28d).alias("n_28d"),
        F.avg("value").over(window_28d).alias("mean_28d"),
        F.min("price").over(window_28d).alias("min_28d"),
        F.max("price").over(window_28d).alias("max_28d"),
    )


def petrol_diesel_correlation(daily_prices: DataFrame, min_days: int = 30) -> DataFrame:
    """Compute the Pearson correlation of petrol and diesel per station; null if either is constant.

    ``daily_prices`` are rows of ``models.prices.lowest_prices`` with both fuels.
    """
    petrol = F.col(PETROL).cast("double")
    diesel = F.col(DIESEL).cast("double")
    both_vary = (F.min(petrol) < F.max(petrol)) & (F.min(diesel) < F.max(diesel))
    pearson = F.try_divide(
        F.covar_pop(petrol, diesel), F.stddev_pop(petrol) * F.stddev_pop(diesel)
    )
    correlation = F.when(F.abs(pearson) <= _CORRELATION_EPSILON, 0.0).otherwise(pearson)
    return (
        daily_prices.dropna(subset=[PETROL, DIESEL])
        .groupBy("station_id")
        .agg(
            F.count("*").alias("n_days"),
            mean_as_double(PETROL).alias("mean_petrol"),
            mean_as_double(DIESEL).alias("mean_diesel"),
            F.when(both_vary, correlation).alias("correlation"),
        )
        .filter(F.col("n_days") >= min_days)
    )


def run_compression(day_sets: DataFrame) -> DataFrame:
    """Report monthly row savings of run-length encoding ``models.prices.price_sets`` vs daily rows.

    ``n_returns`` counts reversions to earlier prices, which would be lost by keeping only each
    station's distinct price sets.
    """
    return (
        split_into_runs(day_sets, ["station_id"])
        .withColumn("prices", F.struct(*MEASURES))
        .withColumn("is_start", is_run_start(["station_id"], F.col("prices")))
        .withColumn(
            "visit", F.row_number().over(window_by_date(["station_id", "prices"]))
        )
        .groupBy("month")
        .agg(
            F.sum(day_count()).alias("n_station_days"),
            F.count_if("is_start").alias("n_run_starts"),
            F.count_if(F.col("visit") == 1).alias("n_first_seen"),
        )
        .withColumn("n_returns", F.col("n_run_starts") - F.col("n_first_seen"))
        .withColumn("kept_share", F.col("n_run_starts") / F.col("n_station_days"))
    )


def _with_previous_price(segments: DataFrame) -> DataFrame:
    """Add the prior segment's ``old_price`` and ``previous_date``; rename price ``new_price``."""
    series_window = window_by_date(FUEL_SERIES_KEYS)
    return segments.withColumns(
        {
            "previous_date": F.lag(last_day()).over(series_window),
            "old_price": F.lag("price").over(series_window),
        }
    ).withColumnRenamed("price", "new_price")


def _compute_daily_changes(segments: DataFrame, change_expr: Column) -> DataFrame:
    """Explode segments into daily rows of ``fuel``, ``date``, ``previous_date`` and ``step``.

    ``previous_date`` is the series' previous priced date. ``step`` is ``change_expr``, computed
    from ``old_price`` and ``new_price``, on a segment's first day, and zero on its other days.
    """
    return with_each_date(
        _with_previous_price(segments).withColumn("step", change_expr)
    ).select(
        "fuel",
        "date",
        F.coalesce(last_day(days_before("date")), "previous_date").alias(
            "previous_date"
        ),
        F.when(days_before("date") == 0, F.col("step")).otherwise(0.0).alias("step"),
    )
