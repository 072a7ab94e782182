"""Data quality reports on station place names, place hierarchies and coordinates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.geo import great_circle_km, is_valid_position
from forecourt.functions.numbers import coordinate, readable_id
from forecourt.functions.text import trimmed
from forecourt.models.staging import Lookups, filter_valid_station_ids
from forecourt.models.stations import get_latest_place_ids, distinct_station_records
from forecourt.operators.dedupe import first_per_key, ascending_nulls_last
from forecourt.operators.ranks import exact_percentiles, value_counts
from forecourt.operators.sets import union_all
from forecourt.operators.skew import salted_join
from forecourt.schemas import COORDINATES, LOOKUP_LISTS, PLACE_IDS, get_lookup_list
from forecourt.sources.landed import decode_latest_list
from forecourt.sources.scratch import materialize

MAX_KM_FROM_CENTRE = 100
MIN_STATIONS_FOR_CENTRE = 3

_BANDS_PER_DEGREE = 1000


def lookup_reload_impact(
    raw: DataFrame, lookups: Lookups, payloads: DataFrame
) -> DataFrame:
    """Return place names that loading the latest payloads would change, per station and level."""
    renames = union_all(
        _find_renamed_places(
            lookup, decode_latest_list(payloads, list_name)
        ).withColumn("level", F.lit(get_lookup_list(list_name).level))
        for list_name, lookup in lookups.items()
    )
    levels = {spec.id_column: spec.level for spec in LOOKUP_LISTS.values()}
    station_places = (
        get_latest_place_ids(raw, *PLACE_IDS)
        .withColumnsRenamed(levels)
        .unpivot("station_id", list(levels.values()), "level", "place_id")
    )
    return station_places.join(renames, ["level", "place_id"]).select(
        "station_id", "level", "place_id", "old_name", "new_name"
    )


def _find_renamed_places(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Return ids whose name differs between two raw lookups, or no rows if ``landed`` is empty."""

    def select_names(lookup: DataFrame, alias: str) -> DataFrame:
        name = F.nullif(trimmed("name"), F.lit(""))
        return lookup.select(readable_id("id").alias("place_id"), name.alias(alias))

    return (
        select_names(stored, "old_name")
        .unionByName(select_names(landed, "new_name"), allowMissingColumns=True)
        .groupBy("place_id")
        .agg(F.min("old_name").alias("old_name"), F.min("new_name").alias("new_name"))
        .filter(~F.col("old_name").eqNullSafe(F.col("new_name")) & landed.exists())
    )


def find_hierarchy_conflicts(raw: DataFrame, lookups: Lookups) -> DataFrame:
    """Find station-reported parent ids that conflict with a place's parents in the lookup.

    ``lookups`` are the raw lookup tables to check against: provinces, municipalities or both.
    """

    def build_hierarchy_columns(list_name: str, child_column: str) -> list[Column]:
        spec = get_lookup_list(list_name)
        return [
            F.lit(spec.level).alias("level"),
            readable_id(child_column).alias("child_id"),
            readable_id(spec.parent_column).alias("stated_parent_id"),
        ]

    lookup_pairs = union_all(
        df.select(build_hierarchy_columns(name, "id")) for name, df in lookups.items()
    )
    min_parent_ids = (
        lookup_pairs.dropna()
        .groupBy("level", "child_id")
        .agg(F.min("stated_parent_id").alias("listed_parent_id"))
    )
    reported_pairs = F.array(
        *(
            F.struct(build_hierarchy_columns(name, get_lookup_list(name).id_column))
            for name in lookups
        )
    )
    conflicts = (
        raw.select("station_id", "date", F.inline(reported_pairs))
        .filter(F.isnotnull("stated_parent_id"))
        .join(lookup_pairs, lookup_pairs.columns, "left_anti")
        .join(min_parent_ids, ["level", "child_id"])
    )
    return (
        filter_valid_station_ids(conflicts)
        .groupBy(
            "station_id", "level", "child_id", "stated_parent_id", "listed_parent_id"
        )
        .agg(F.count_distinct("date").alias("n_days"))
    )


def find_coordinate_anomalies(raw: DataFrame) -> DataFrame:
    """Find stations whose latest position is ``missing``, ``impossible`` or ``far``.

    Distance is measured from the municipality's centre, defined as the median position of its
    stations so that it is robust to outliers.
    """
    location_columns = ["municipality_id", "latitude", "longitude"]
    candidates = filter_valid_station_ids(
        distinct_station_records(raw, location_columns)
    ).withColumns(
        {"municipality_id": readable_id("municipality_id")}
        | {name: coordinate(name) for name in COORDINATES}
    )
    order = [F.desc("date"), *ascending_nulls_last(location_columns)]
    stations = materialize(first_per_key(candidates, ["station_id"], order))
    is_valid = is_valid_position(F.col("latitude"), F.col("longitude"))
    distance = great_circle_km(F.struct(*COORDINATES), F.col("centre"))
    anomaly_type = (
        F.when(F.isnull("latitude") | F.isnull("longitude"), "missing")
        .when(~is_valid, "impossible")
        .when(F.col("distance_km") > MAX_KM_FROM_CENTRE, "far")
    )
    centres = _municipality_centres(
        stations.filter(is_valid & F.isnotnull("municipality_id"))
    )
    return (
        salted_join(
            stations, centres, "municipality_id", spread_by="station_id", how="left"
        )
        .withColumn("distance_km", F.when(is_valid, distance))
        .select(
            "station_id",
            "municipality_id",
            anomaly_type.alias("problem"),
            "distance_km",
        )
        .filter(F.isnotnull("problem"))
    )


def _municipality_centres(stations: DataFrame) -> DataFrame:
    def get_axis_median(axis: str) -> Column:
        return F.min(F.when(F.col("axis") == axis, F.col("median"))).alias(axis)

    keys = ["municipality_id", "axis"]
    degrees = stations.unpivot("municipality_id", list(COORDINATES), "axis", "degrees")
    band = F.floor(F.col("degrees") * _BANDS_PER_DEGREE)
    counts = value_counts(degrees, keys, "degrees")
    return (
        exact_percentiles(counts, keys, "degrees", band, {"median": 50})
        .filter(F.col("group_count") >= MIN_STATIONS_FOR_CENTRE)
        .groupBy("municipality_id")
        .agg(F.struct(*map(get_axis_median, COORDINATES)).alias("centre"))
    )
