"""Reconciliation of refetched data against previously loaded data.

Only dates with rows on both sides are compared. They are collected first so that the audit reads
just those dates instead of the full history.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.dates import is_in_dates
from forecourt.functions.numbers import readable_id
from forecourt.models.prices import build_station_days
from forecourt.models.staging import cast_measures
from forecourt.operators.sets import compare_relations, distinct_dates
from forecourt.schemas import MEASURES

STATUSES = ("both", "only_loaded", "only_refetched")


def audit_rows(loaded: DataFrame, refetched: DataFrame) -> DataFrame:
    """Return each distinct typed row with a ``status`` showing which sides contain it."""
    is_common_date = is_in_dates("date", _common_dates(loaded, refetched))
    columns = ["date", readable_id("station_id").alias("station_id"), *cast_measures()]
    compared = compare_relations(
        loaded.filter(is_common_date).select(columns),
        refetched.filter(is_common_date).select(columns),
    )
    status = (
        F.when(~F.col("in_right"), "only_loaded")
        .when(~F.col("in_left"), "only_refetched")
        .otherwise("both")
    )
    return compared.withColumn("status", status).drop("in_left", "in_right")


def status_shares(audited: DataFrame) -> DataFrame:
    """Return the count and share of each status in the result of :func:`audit_rows`."""
    counts = audited.agg(
        F.count("*").alias("total"),
        *(F.count_if(F.col("status") == status).alias(status) for status in STATUSES),
    )
    share = F.coalesce(F.try_divide("n_rows", "total"), F.lit(0.0))
    return counts.unpivot("total", list(STATUSES), "status", "n_rows").select(
        "status", "n_rows", share.alias("share")
    )


def audit_columns(loaded: DataFrame, refetched: DataFrame) -> DataFrame:
    """Count stations with equal, different or null values, or no match, per date and measure."""
    dates = _common_dates(loaded, refetched)

    def pack_measures(raw: DataFrame, alias: str) -> DataFrame:
        station_days = build_station_days(raw.filter(is_in_dates("date", dates)))
        return station_days.select(
            "station_id", "date", F.array(*MEASURES).alias(alias)
        )

    # Placeholder rows keep each date in the output even if it has no valid station ids.
    date_spine = loaded.sparkSession.range(1).select(
        F.explode(F.lit(dates).cast("array<date>")).alias("date")
    )
    measure_rows = (
        pack_measures(loaded, "old")
        .join(pack_measures(refetched, "new"), ["station_id", "date"], "full")
        .unionByName(date_spine, allowMissingColumns=True)
        .select("*", F.posexplode(F.lit(list(MEASURES))).alias("index", "measure"))
    )
    was_loaded = F.isnotnull("old")
    was_refetched = F.isnotnull("new")
    is_matched = was_loaded & was_refetched
    old = F.get("old", "index")
    new = F.get("new", "index")
    return measure_rows.groupBy("date", "measure").agg(
        F.count_if(old == new).alias("n_equal"),
        F.count_if(old != new).alias("n_different"),
        F.count_if(is_matched & old.isNull() & new.isNull()).alias("n_both_null"),
        F.count_if(is_matched & old.isNull() & new.isNotNull()).alias("n_null_loaded"),
        F.count_if(is_matched & old.isNotNull() & new.isNull()).alias(
            "n_null_refetched"
        ),
        F.count_if(was_loaded & ~was_refetched).alias("n_only_loaded"),
        F.count_if(was_refetched & ~was_loaded).alias("n_only_refetched"),
    )


def _common_dates(loaded: DataFrame, refetched: DataFrame) -> list[date]:
    return distinct_dates(
        loaded.filter(is_in_dates("date", distinct_dates(refetched, "date"))), "date"
    )
