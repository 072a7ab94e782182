"""The station dimension and related per-station models.

Stations report the same attributes every day, so these models deduplicate the raw strings first
and clean and rank only the distinct records.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions import SqlExpressionRule
from forecourt.functions.geo import is_valid_position
from forecourt.functions.numbers import coordinate, readable_id, strict_id
from forecourt.models.staging import (
    Lookups,
    clean_attributes,
    filter_valid_station_ids,
    stage_lookup,
)
from forecourt.operators.daysets import keep_min_per_day, pack_days, split_into_runs
from forecourt.operators.dedupe import (
    distinct_with_aggregates,
    first_per_key,
    ascending_nulls_last,
)
from forecourt.operators.series import window_by_date, change_points
from forecourt.schemas import (
    ATTRIBUTE_TIEBREAK_ORDER,
    COORDINATES,
    STATION_ATTRIBUTES,
    get_lookup_list,
)

PLACE_NAMES = ("municipality_name", "province_name", "region_name")
STATION_COLUMNS = ("station_id", *STATION_ATTRIBUTES, *PLACE_NAMES)


def distinct_station_records(
    raw: DataFrame, columns: Sequence[str], date_agg: Callable[[str], Column] = F.max
) -> DataFrame:
    """Deduplicate raw rows on ``station_id`` and ``columns``, keeping the latest ``date``.

    Pass ``date_agg=F.min`` to keep the earliest date instead.
    """
    return distinct_with_aggregates(
        raw, ["station_id", *columns], date=date_agg("date")
    )


def with_place_names(
    df: DataFrame, lookups: Lookups, parse_id: SqlExpressionRule = readable_id
) -> DataFrame:
    """Add a ``<level>_name`` column from each raw lookup table.

    Unmatched ids get null, and duplicate lookup ids resolve to the minimum name. The lookup tables
    are small, so Spark broadcasts them automatically based on their size.
    """
    for lookup_name, raw_lookup in lookups.items():
        lookup_spec = get_lookup_list(lookup_name)
        name_column = f"{lookup_spec.level}_name"
        names = (
            stage_lookup(raw_lookup, parse_id)
            .groupBy(F.col("id").alias(lookup_spec.id_column))
            .agg(F.min("name").alias(name_column))
        )
        df = df.join(names, lookup_spec.id_column, "left").select(
            *df.columns, name_column
        )
    return df


def build_station_dimension(raw: DataFrame, lookups: Lookups) -> DataFrame:
    """Return each station's earliest record with place names. Null ids count as one station."""
    candidates = distinct_station_records(raw, STATION_ATTRIBUTES, F.min).select(
        strict_id("station_id").alias("station_id"),
        "date",
        *clean_attributes(strict_id),
    )
    order = ascending_nulls_last(["date", *ATTRIBUTE_TIEBREAK_ORDER])
    stations = first_per_key(candidates, ["station_id"], order)
    return with_place_names(stations, lookups, strict_id).select(*STATION_COLUMNS)


def current_stations(raw: DataFrame, lookups: Lookups) -> DataFrame:
    """Return each station's latest record with place names and the record date as ``as_of``."""
    candidates = filter_valid_station_ids(
        distinct_station_records(raw, STATION_ATTRIBUTES)
    ).select("station_id", F.col("date").alias("as_of"), *clean_attributes(readable_id))
    order = [F.desc("as_of"), *ascending_nulls_last(ATTRIBUTE_TIEBREAK_ORDER)]
    stations = first_per_key(candidates, ["station_id"], order)
    return with_place_names(stations, lookups).select(*STATION_COLUMNS, "as_of")


def attribute_history(raw: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of station attributes over ``[valid_from, valid_to)`` ranges."""
    keys = ["station_id"]
    day_sets = filter_valid_station_ids(
        pack_days(raw, [*keys, *STATION_ATTRIBUTES])
    ).select(*keys, "month", "days", *clean_attributes(readable_id))
    runs = split_into_runs(
        keep_min_per_day(day_sets, keys, ATTRIBUTE_TIEBREAK_ORDER), keys
    )
    version = F.row_number().over(window_by_date(keys, "valid_from"))
    return change_points(runs, keys, STATION_ATTRIBUTES).select(
        "station_id",
        version.cast("bigint").alias("version"),
        "valid_from",
        "valid_to",
        *STATION_ATTRIBUTES,
    )


def get_latest_place_ids(raw: DataFrame, *id_columns: str) -> DataFrame:
    """Return each station's latest parseable id in each column, breaking ties by lowest id."""

    def get_latest_id(name: str) -> Column:
        sort_key = F.struct((-F.unix_date("date")).alias("age"), name)
        return F.min(F.when(F.isnotnull(name), sort_key))[name].alias(name)

    return (
        filter_valid_station_ids(distinct_station_records(raw, id_columns))
        .withColumns({name: readable_id(name) for name in id_columns})
        .groupBy("station_id")
        .agg(*map(get_latest_id, id_columns))
    )


def get_latest_positions(raw: DataFrame) -> DataFrame:
    """Return each station's latest valid position as a point, omitting stations without one."""
    positions = (
        filter_valid_station_ids(distinct_station_records(raw, COORDINATES))
        .withColumns({name: coordinate(name) for name in COORDINATES})
        .withColumn(
            "is_valid", is_valid_position(F.col("latitude"), F.col("longitude"))
        )
    )
    # Rank invalid positions last instead of filtering first. Otherwise predicate pushdown would
    # make Spark parse the coordinates of every raw row.
    order = [F.desc("is_valid"), F.desc("date"), "latitude", "longitude"]
    return (
        first_per_key(positions, ["station_id"], order)
        .filter("is_valid")
        .select(F.col("station_id").alias("id"), "latitude", "longitude")
    )
