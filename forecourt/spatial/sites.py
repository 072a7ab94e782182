"""Entity resolution for station ids that refer to the same physical site."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.geo import is_valid_position
from forecourt.functions.numbers import coordinate
from forecourt.functions.text import label
from forecourt.models.staging import filter_valid_station_ids
from forecourt.operators.components import with_component
from forecourt.operators.skew import salted_join
from forecourt.schemas import COORDINATES
from forecourt.sources.scratch import materialize

_ADDRESS_COLUMNS = ("zip_code", "address")


def link_sites(raw: DataFrame) -> DataFrame:
    """Map stations to sites: connected components of ids that share an address or position.

    A station gets a new id when its owner changes. The site's date range spans all of its ids, so
    its price history can be read as a single series.
    """
    raw_locations = raw.groupBy("station_id", *_ADDRESS_COLUMNS, *COORDINATES).agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    locations = materialize(
        filter_valid_station_ids(raw_locations).withColumns(
            {name: label(name) for name in _ADDRESS_COLUMNS}
            | {name: coordinate(name) for name in COORDINATES}
        )
    )
    valid_positions = locations.filter(
        is_valid_position(F.col("latitude"), F.col("longitude"))
    )
    edges = _link_by_shared_columns(locations, _ADDRESS_COLUMNS).union(
        _link_by_shared_columns(valid_positions, COORDINATES)
    )
    stations = locations.groupBy("station_id").agg(
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date")
    )
    stations = materialize(with_component(stations, "station_id", edges, "site_id"))
    sites = stations.groupBy("site_id").agg(
        F.count("*").alias("n_ids"),
        F.min("first_date").alias("site_first_date"),
        F.max("last_date").alias("site_last_date"),
    )
    members = stations.select("station_id", "site_id")
    return salted_join(members, sites, "site_id", spread_by="station_id", size="n_ids")


def _link_by_shared_columns(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Link each station to the lowest id with the same non-null key, avoiding an all-pairs join."""
    match_keys = df.dropna(subset=list(columns)).select(
        "station_id", F.struct(*columns).alias("mark")
    )
    min_ids = match_keys.groupBy("mark").agg(
        F.min("station_id").alias("least"), F.count("*").alias("n")
    )
    edges = salted_join(match_keys, min_ids, "mark", spread_by="station_id", size="n")
    return edges.select("station_id", "least")
