"""Type casting and cleaning of raw rows.

The marts parse ids strictly: a malformed id fails the run rather than silently merging stations.
Reports and streams parse them leniently and skip rows with an invalid station id.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions import SqlExpressionRule
from forecourt.functions.dates import utc_midnight
from forecourt.functions.numbers import coordinate, measure, readable_id, strict_id
from forecourt.functions.text import code, surrogate_key, trimmed
from forecourt.operators.sets import union_all
from forecourt.schemas import (
    CODE_VALUES,
    COORDINATES,
    MEASURES,
    PLACE_IDS,
    STATION_ATTRIBUTES,
    get_lookup_list,
)

Lookups = Mapping[str, DataFrame]


def cast_measures(names: Sequence[str] = MEASURES) -> list[Column]:
    """Cast the given measures (all 16 by default) to decimals."""
    return [measure.in_place(name) for name in names]


def clean_attributes(parse_id: SqlExpressionRule) -> list[Column]:
    """Clean the 13 station attributes: trim strings, uppercase codes, and cast numbers and ids."""
    cleaners = {
        **dict.fromkeys(COORDINATES, coordinate),
        **dict.fromkeys(CODE_VALUES, code),
        **dict.fromkeys(PLACE_IDS, parse_id),
    }
    return [cleaners.get(name, trimmed).in_place(name) for name in STATION_ATTRIBUTES]


def filter_valid_station_ids(raw: DataFrame) -> DataFrame:
    """Cast ``station_id`` to an integer and drop rows where it cannot be parsed."""
    return raw.withColumn("station_id", readable_id("station_id")).filter(
        F.isnotnull("station_id")
    )


def stage_prices(raw: DataFrame) -> DataFrame:
    """Cast and clean every raw row and add its surrogate key.

    ``price_id`` is derived from the raw station id, so ``007`` and ``7`` get different keys.
    """
    return raw.select(
        "date",
        strict_id("station_id").alias("station_id"),
        surrogate_key("date", "station_id").alias("price_id"),
        *clean_attributes(strict_id),
        *cast_measures(),
    )


def with_timestamps(df: DataFrame) -> DataFrame:
    """Convert ``date`` to midnight UTC, for consumers that key their intervals by timestamp."""
    return df.withColumn("date", utc_midnight("date"))


def stage_lookup(raw: DataFrame, parse_id: SqlExpressionRule = strict_id) -> DataFrame:
    """Cast a geography lookup's ids to integers and trim its names. Duplicates are kept."""
    return raw.select(
        [
            (trimmed(name) if name == "name" else parse_id(name)).alias(name)
            for name in raw.columns
        ]
    )


def stage_lookups(lookups: Lookups) -> dict[str, DataFrame]:
    """Return the staged geography lookups, keyed by name."""
    return {name: stage_lookup(lookup) for name, lookup in lookups.items()}


def stage_all(raw: DataFrame, lookups: Lookups) -> dict[str, DataFrame]:
    """Return the staged ``prices`` and geography lookups, keyed by name."""
    return {"prices": stage_prices(raw), **stage_lookups(lookups)}


def stack_lookups(lookups: Lookups) -> DataFrame:
    """Union the lookups into one table of ``list_name``, ``id``, ``parent_id`` and ``name``."""

    def align_schema(list_name: str, lookup: DataFrame) -> DataFrame:
        parent_col = get_lookup_list(list_name).parent_column
        parent_id = (
            F.col(parent_col)
            if parent_col
            else F.lit(None).cast(lookup.schema["id"].dataType)
        )
        return lookup.select(
            F.lit(list_name).alias("list_name"),
            "id",
            parent_id.alias("parent_id"),
            "name",
        )

    return union_all(
        align_schema(list_name, lookup) for list_name, lookup in lookups.items()
    )
