"""Stratified sampling of stations by province, with their full history, for development."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.numbers import readable_id
from forecourt.models.stations import get_latest_place_ids
from forecourt.operators.ranks import with_running_count
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import MonthlyTable

_HASH_BAND_BITS = 10


def sample_stations(raw: DataFrame, share: float, seed: int) -> DataFrame:
    """Sample ``share`` of each province's stations, rounded up, and add ``n_province_stations``.

    The stations with the lowest hash of the seed and station id are selected. The sample is
    therefore independent of row order, and a larger sample is a superset of every smaller one.
    """
    if not 0 < share <= 1:
        raise ValueError("The share must be above 0 and at most 1")
    station_hash = F.xxhash64(F.lit(seed), "station_id")
    stations = materialize(get_latest_place_ids(raw, "province_id")).withColumn(
        "lot", station_hash
    )
    band = F.shiftright("lot", 64 - _HASH_BAND_BITS)
    ranked = with_running_count(
        stations, ["province_id"], band, ["lot", "station_id"], F.lit(1)
    )
    sample_size = F.ceil(F.col("group_count") * Decimal(str(share)))
    return ranked.filter(F.col("running_count") <= sample_size).select(
        "station_id", "province_id", F.col("group_count").alias("n_province_stations")
    )


def write_station_sample(
    raw: DataFrame, target: MonthlyTable, share: float, seed: int
) -> DataFrame:
    """Write all raw rows for the sampled stations and return the stations with their ``n_rows``."""
    sampled = materialize(sample_stations(raw, share, seed))
    sampled_ids = sampled.select(F.col("station_id").alias("drawn_id"))
    station_id = readable_id("station_id")
    target.overwrite(
        raw.join(sampled_ids, station_id == F.col("drawn_id"), "left_semi")
    )
    by_station = target.scan(full=True).groupBy(station_id.alias("station_id"))
    return sampled.join(by_station.agg(F.count("*").alias("n_rows")), "station_id")
