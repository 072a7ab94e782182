"""Coverage and duplicate reports for the raw history, by date and station."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.dates import days_spanned
from forecourt.models.staging import filter_valid_station_ids, cast_measures
from forecourt.operators.daysets import (
    day_count,
    first_day,
    last_day,
    pack_days,
    split_into_runs,
    unpack_days,
)
from forecourt.operators.dedupe import distinct_with_aggregates
from forecourt.operators.series import window_by_date
from forecourt.schemas import RAW_COLUMNS
from forecourt.sources.scratch import materialize


def find_missing_days(raw: DataFrame) -> DataFrame:
    """Return the row count, station count and ``status`` for every calendar day in the history.

    A failed fetch shows up only as missing data. A day is ``missing`` if it has no rows, and
    ``incomplete`` if it has fewer than half as many stations as the previous loaded day.
    """
    # This window is not partitioned, but its input has only one row per calendar day.
    date_window = Window.orderBy("date")
    station_counts = unpack_days(_reported_days(raw)).groupBy("date").count()
    loaded_days = (
        raw.groupBy("date")
        .agg(F.count("*").alias("n_rows"))
        .join(station_counts, "date", "left")
        .withColumn("n_stations", F.zeroifnull("count"))
        .withColumn(
            "halved", F.col("n_stations") * 2 < F.lag("n_stations").over(date_window)
        )
        .withColumn(
            "until", F.coalesce(F.date_sub(F.lead("date").over(date_window), 1), "date")
        )
    )
    is_missing = F.col("day") > F.col("date")
    status = (
        F.when(is_missing, "missing")
        .when(F.col("halved"), "incomplete")
        .otherwise("ok")
    )
    return loaded_days.withColumn("day", F.explode(F.sequence("date", "until"))).select(
        F.col("day").alias("date"),
        F.when(is_missing, 0).otherwise(F.col("n_rows")).alias("n_rows"),
        F.when(is_missing, 0).otherwise(F.col("n_stations")).alias("n_stations"),
        status.alias("status"),
    )


def find_reporting_gaps(raw: DataFrame) -> DataFrame:
    """Find gaps between a station's reports during which the source delivered other rows."""
    # One row per calendar day regardless of table size, so it is safe to sort and broadcast.
    day_index = F.row_number().over(Window.orderBy("date")).cast("bigint")
    loaded_days = F.broadcast(
        raw.select("date").distinct().withColumn("loaded_no", day_index)
    )
    return (
        split_into_runs(_reported_days(raw), ["station_id"], at_gaps=True)
        .withColumn(
            "previous_date", F.lag(last_day()).over(window_by_date(["station_id"]))
        )
        .join(loaded_days, "date")
        .join(loaded_days.toDF("previous_date", "previous_no"), "previous_date")
        .select(
            "station_id",
            F.date_add("previous_date", 1).alias("gap_start"),
            F.date_sub("date", 1).alias("gap_end"),
            (days_spanned("previous_date", "date") - 2).alias("n_days"),
            (F.col("loaded_no") - F.col("previous_no") - 1).alias("n_loaded_days"),
        )
        .filter(F.col("n_loaded_days") > 0)
    )


def first_last_seen(raw: DataFrame) -> DataFrame:
    """Return each station's first and last date, and counts of days, rows and raw id variants."""
    date_stats = (
        _reported_days(raw)
        .groupBy("station_id")
        .agg(
            F.min(first_day()).alias("first_date"),
            F.max(last_day()).alias("last_date"),
            F.sum(day_count()).alias("n_days"),
        )
    )
    id_stats = (
        filter_valid_station_ids(raw.groupBy("station_id").count())
        .groupBy("station_id")
        .agg(F.sum("count").alias("n_rows"), F.count("*").alias("n_id_spellings"))
    )
    return date_stats.join(id_stats, "station_id")


def find_duplicate_loads(raw: DataFrame) -> DataFrame:
    """Count duplicated station ids per date, and how many of them have conflicting prices.

    A key-only scan finds the duplicate keys, so only their rows need to be compared in full.
    """
    # Wrapping the join key in a struct makes the join null-safe for station_id.
    keyed = raw.withColumn("key", F.struct("station_id", "date"))
    counts = raw.groupBy("station_id", "date").count()
    duplicate_keys = counts.filter(F.col("count") > 1).select(
        F.struct("station_id", "date").alias("key")
    )
    duplicate_rows = keyed.join(materialize(duplicate_keys), "key", "left_semi")
    variants = distinct_with_aggregates(duplicate_rows, RAW_COLUMNS, count=F.count("*"))
    duplicate_stats = (
        variants.select(
            "station_id", "date", "count", F.struct(*cast_measures()).alias("prices")
        )
        .groupBy("station_id", "date")
        .agg(
            (F.sum("count") - 1).alias("extra_rows"),
            F.sum(F.col("count") - 1).alias("exact_copies"),
            (F.min("prices") != F.max("prices")).alias("conflicts"),
        )
    )
    daily_counts = raw.groupBy("date").count()
    return (
        daily_counts.unionByName(duplicate_stats, allowMissingColumns=True)
        .fillna(0)
        .groupBy("date")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(F.col("count") - F.col("extra_rows")).alias("n_keys"),
            F.count("conflicts").alias("n_repeated_keys"),
            F.count_if("conflicts").alias("n_conflicting_keys"),
            F.sum("exact_copies").alias("n_exact_copies"),
        )
    )


def _reported_days(raw: DataFrame) -> DataFrame:
    """Return the days on which each station has rows, packed into one day set per month."""
    return pack_days(filter_valid_station_ids(raw), ["station_id"])
