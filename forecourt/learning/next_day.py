"""Predict the probability and size of each station's next-day price change.

To avoid data leakage, both models compute features from windows ending on the current day, and
only the label comes from the next day. The models are linear, so training takes a few passes over
the data and does not depend on partitioning.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from forecourt.functions.dates import day_literal, iso_weekday
from forecourt.functions.numbers import clamp
from forecourt.models.prices import PLAUSIBLE_DIESEL_RANGE
from forecourt.operators.layout import repartition_by_keys
from forecourt.operators.series import window_by_date
from forecourt.sources.scratch import materialize

# Prior change rate for a station with no history, and its weight in pseudo-observations.
_PRIOR_CHANGE_RATE = 0.2
_PRIOR_WEIGHT = 2
# Larger deltas are usually data entry errors and must not dominate a signal.
_MAX_PRICE_DELTA = 0.1
_RIDGE_PENALTY = 1e-6
# Round predictions so that floating-point summation order does not affect the output.
_DECIMALS = 6
_SATURDAY = 6


def forecast_prices(prices: DataFrame, cutoff: date, n_tasks: int = 1) -> DataFrame:
    """Train on dates before ``cutoff`` and forecast the remaining prices one day ahead.

    Prices are unchanged on most days, so the predicted delta is the probability of a change times
    a learned combination of price signals. Station histories are processed in at least
    ``n_tasks`` tasks.
    """
    prices = repartition_by_keys(prices, n_tasks, "station_id")
    days = _with_change_rates(
        _with_price_signals(_with_market_features(_with_price_deltas(prices)))
    )
    features = F.transform("signals", lambda signal: signal * F.col("weekday_rate"))
    price_delta = F.col("next_price").cast("double") - F.col("price").cast("double")
    train_df, test_df = _split_train_test(days, features, price_delta, cutoff)
    if train_df.isEmpty():
        scored_df = test_df.withColumn("prediction", F.lit(0.0))
    else:
        scored_df = (
            LinearRegression(solver="normal", regParam=_RIDGE_PENALTY)
            .fit(train_df)
            .transform(test_df)
        )
    predicted = F.col("previous_price").cast("double") + F.col("prediction")
    return scored_df.select(
        "station_id",
        "date",
        "previous_price",
        "actual_price",
        F.round(clamp(predicted, *PLAUSIBLE_DIESEL_RANGE), _DECIMALS).alias(
            "predicted_price"
        ),
    )


def predict_changes(prices: DataFrame, cutoff: date, n_tasks: int = 1) -> DataFrame:
    """Train on dates before ``cutoff`` and predict the change probability for the remaining dates.

    See :func:`forecast_prices` for ``n_tasks``.
    """

    def log_odds(rate_col: str) -> Column:
        return F.log(F.col(rate_col) / (1 - F.col(rate_col)))

    prices = repartition_by_keys(prices, n_tasks, "station_id")
    next_day_is_weekend = (iso_weekday(F.date_add("date", 1)) >= _SATURDAY).cast(
        "double"
    )
    features = F.array(log_odds("weekday_rate"), log_odds("rate"), next_day_is_weekend)
    train_df, test_df = _split_train_test(
        _with_change_rates(prices), features, F.col("changes"), cutoff
    )
    if train_df.isEmpty():
        scored_df = test_df.withColumn("probability", F.col("weekday_rate"))
    else:
        scored_df = (
            LogisticRegression(regParam=_RIDGE_PENALTY)
            .fit(train_df)
            .transform(test_df)
            .withColumn("probability", vector_to_array(F.col("probability"))[1])
        )
    return scored_df.select(
        "station_id",
        "date",
        (F.col("actual_price") != F.col("previous_price")).alias("changed"),
        F.round("probability", _DECIMALS).alias("probability"),
    )


def _split_train_test(
    days: DataFrame, features: Column, label: Column, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split rows with a next-day price into train (before ``cutoff``) and test sets.

    ``date`` is shifted to the day being predicted before the split.
    """
    examples = materialize(
        days.filter(F.isnotnull("next_price")).select(
            "station_id",
            F.date_add("date", 1).alias("date"),
            F.col("price").alias("previous_price"),
            F.col("next_price").alias("actual_price"),
            "weekday_rate",
            features.alias("features"),
            label.cast("double").alias("label"),
        )
    ).withColumn("features", array_to_vector(F.col("features")))
    is_train = F.col("date") < day_literal(cutoff)
    return examples.filter(is_train), examples.filter(~is_train)


def _with_change_rates(prices: DataFrame) -> DataFrame:
    """Add the next day's ``next_price``, a ``changes`` flag and smoothed historical change rates.

    ``rate`` covers all previous days, and ``weekday_rate`` the same weekday in previous weeks.
    """

    def smoothed_rate(window: WindowSpec, prior: Column) -> Column:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        n_changes = F.count_if("changes").over(preceding)
        n_pairs = F.count("changes").over(preceding)
        return (n_changes + _PRIOR_WEIGHT * prior) / (n_pairs + _PRIOR_WEIGHT)

    station_window = window_by_date(["station_id"])
    weekday_window = window_by_date(["station_id", "weekday"])
    has_next_day = F.datediff(F.lead("date").over(station_window), "date") == 1
    return (
        prices.withColumn(
            "next_price", F.when(has_next_day, F.lead("price").over(station_window))
        )
        .withColumn("changes", F.col("next_price") != F.col("price"))
        .withColumn("weekday", iso_weekday("date"))
        .withColumn("rate", smoothed_rate(station_window, F.lit(_PRIOR_CHANGE_RATE)))
        .withColumn("weekday_rate", smoothed_rate(weekday_window, F.col("rate")))
    )


def _with_price_deltas(prices: DataFrame) -> DataFrame:
    """Add ``step``, the clamped delta from the station's previous price (null on its first row)."""
    price = F.col("price").cast("double")
    price_delta = price - F.lag(price).over(window_by_date(["station_id"]))
    return prices.withColumn(
        "step", clamp(price_delta, -_MAX_PRICE_DELTA, _MAX_PRICE_DELTA)
    )


def _with_market_features(steps: DataFrame) -> DataFrame:
    """Add the daily ``market_level``, 7-day ``trend`` and mean non-zero delta ``movers_step``."""
    date_window = Window.orderBy("date")
    mean_delta = F.coalesce(F.avg("step"), F.lit(0.0))
    # One row per calendar day regardless of table size, so it is safe to sort and broadcast.
    market_features = steps.groupBy("date").agg(
        F.sum(mean_delta).over(date_window).alias("market_level"),
        F.avg(mean_delta)
        .over(date_window.rowsBetween(-6, Window.currentRow))
        .alias("trend"),
        F.coalesce(F.avg(F.nullifzero("step")), F.lit(0.0)).alias("movers_step"),
    )
    return steps.join(F.broadcast(market_features), "date")


def _with_price_signals(days: DataFrame) -> DataFrame:
    """Add ``signals``, an array of predictors of the station's next price delta."""
    expanding_window = window_by_date(["station_id"]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def value_at_last_change(value: Column) -> Column:
        is_new_price = F.isnull("step") | (F.col("step") != 0)
        return F.last(F.when(is_new_price, value), ignorenulls=True).over(
            expanding_window
        )

    market_level = F.col("market_level")
    premium = F.col("price").cast("double") - market_level
    return days.withColumn(
        "signals",
        F.array(
            # Mean reversion: how far the station's premium is below its historical average.
            clamp(
                F.avg(premium).over(expanding_window) - premium,
                -_MAX_PRICE_DELTA,
                _MAX_PRICE_DELTA,
            ),
            # Market movement since the station's last price change.
            market_level - value_at_last_change(market_level),
            # The station's last price change, which is often reversed.
            value_at_last_change(F.coalesce("step", F.lit(0.0))),
            "movers_step",
            "trend",
        ),
    )
