"""Station network reports: turnover, fuel availability and opening hours."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.dates import month_start
from forecourt.functions.schedules import weekly_open_minutes
from forecourt.functions.text import label
from forecourt.models.prices import is_positive
from forecourt.models.staging import filter_valid_station_ids, cast_measures
from forecourt.models.stations import get_latest_place_ids, distinct_station_records
from forecourt.operators.dedupe import first_per_key
from forecourt.schemas import FUELS


def station_turnover(raw: DataFrame) -> DataFrame:
    """Count active, opened and closed stations per month and province.

    Activity outside the table's date range is unknown, so ``n_opened`` is null in the first month
    and ``n_closed`` is null in the last.
    """
    station_window = Window.partitionBy("station_id")
    active_months = (
        filter_valid_station_ids(raw.select("station_id", month_start().alias("month")))
        .distinct()
        .withColumn("opens", F.col("month") == F.min("month").over(station_window))
        .withColumn("closes", F.col("month") == F.max("month").over(station_window))
    )

    def null_if_boundary_month(boundary_date: Column, count_col: str) -> Column:
        return F.when(
            F.col("month") != raw.agg(month_start(boundary_date)).scalar(),
            F.col(count_col),
        )

    return (
        active_months.join(get_latest_place_ids(raw, "province_id"), "station_id")
        .groupBy("month", "province_id")
        .agg(
            F.count("*").alias("n_active"),
            F.count_if("opens").alias("n_opened"),
            F.count_if("closes").alias("n_closed"),
        )
        .withColumn("n_opened", null_if_boundary_month(F.min("date"), "n_opened"))
        .withColumn("n_closed", null_if_boundary_month(F.max("date"), "n_closed"))
    )


def fuel_availability(raw: DataFrame) -> DataFrame:
    """Count stations per month and region, in total and by fuel sold (one column per fuel)."""
    fuels_sold = (
        filter_valid_station_ids(raw)
        .select("station_id", "date", *cast_measures(FUELS))
        .groupBy("station_id", month_start().alias("month"))
        .agg(*(F.bool_or(is_positive(F.col(fuel))).alias(fuel) for fuel in FUELS))
    )
    return (
        fuels_sold.join(get_latest_place_ids(raw, "region_id"), "station_id")
        .groupBy("month", "region_id")
        .agg(
            F.count("*").alias("n_stations"),
            *(F.count_if(fuel).alias(fuel) for fuel in FUELS)
        )
    )


def opening_hours(raw: DataFrame) -> DataFrame:
    """Return each station's latest non-blank schedule and its weekly opening minutes."""
    schedules = filter_valid_station_ids(
        distinct_station_records(raw, ["schedule"])
    ).withColumn("schedule", label("schedule"))
    order = [F.isnull("schedule"), F.desc("date"), "schedule"]
    return first_per_key(schedules, ["station_id"], order).select(
        "station_id",
        "schedule",
        weekly_open_minutes(F.col("schedule")).alias("open_minutes"),
    )
