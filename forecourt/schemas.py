"""Explicit schemas for the landed documents and raw tables. Schema inference is never used."""

import re
from dataclasses import dataclass

from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The field of a price document that holds its array of entries.
ENTRIES_FIELD = "ListaEESSPrecio"

# Raw price columns in table order, mapped to their source JSON headers.
STATION_HEADERS = {
    "municipality": "Municipio",
    "municipality_id": "IDMunicipio",
    "province": "Provincia",
    "province_id": "IDProvincia",
    "region_id": "IDCCAA",
    "town": "Localidad",
    "address": "Dirección",
    "longitude": "Longitud (WGS84)",
    "latitude": "Latitud",
    "road_side": "Margen",
    "name": "Rótulo",
    "restriction": "Tipo Venta",
    "sender": "Remisión",
    "schedule": "Horario",
    "zip_code": "C.P.",
    "station_id": "IDEESS",
}
MEASURE_HEADERS = {
    "gasoline_95e5": "Precio Gasolina 95 E5",
    "gasoline_95e10": "Precio Gasolina 95 E10",
    "gasoline_95e5_premium": "Precio Gasolina 95 E5 Premium",
    "gasoline_98e5": "Precio Gasolina 98 E5",
    "gasoline_98e10": "Precio Gasolina 98 E10",
    "diesel_a": "Precio Gasoleo A",
    "diesel_b": "Precio Gasoleo B",
    "diesel_premium": "Precio Gasoleo Premium",
    "bioetanol": "Precio Bioetanol",
    "biodiesel": "Precio Biodiesel",
    "perc_bioetanol": "% BioEtanol",
    "perc_methyl_ester": "% Éster metílico",
    "lpg": "Precio Gases licuados del petróleo",
    "cng": "Precio Gas Natural Comprimido",
    "lng": "Precio Gas Natural Licuado",
    "hydrogen": "Precio Hidrogeno",
}
PRICE_HEADERS = STATION_HEADERS | MEASURE_HEADERS

MEASURE_TYPE = DecimalType(38, 9)
MEASURES = tuple(MEASURE_HEADERS)
BLEND_SHARES = ("perc_bioetanol", "perc_methyl_ester")
FUELS = tuple(name for name in MEASURES if name not in BLEND_SHARES)

PLACE_IDS = ("region_id", "province_id", "municipality_id")
ID_COLUMNS = ("station_id", *PLACE_IDS)
COORDINATES = ("longitude", "latitude")
REQUIRED_COLUMNS = (*ID_COLUMNS, "restriction", "sender")

# Accepted values for each code column.
CODE_VALUES = {
    "road_side": ("D", "I", "N"),
    "restriction": ("P", "A", "R"),
    "sender": ("DM", "OM"),
}

STATION_ATTRIBUTES = (
    "name",
    "address",
    "town",
    "zip_code",
    *COORDINATES,
    *CODE_VALUES,
    "schedule",
    *PLACE_IDS,
)
# Break ties between rows for the same station and date by their attributes, in raw column order.
ATTRIBUTE_TIEBREAK_ORDER = tuple(
    name for name in STATION_HEADERS if name in STATION_ATTRIBUTES
)

RAW_PRICES_SCHEMA = StructType(
    [
        *(StructField(name, StringType()) for name in STATION_HEADERS),
        StructField("date", DateType(), nullable=False),
        *(StructField(name, StringType()) for name in MEASURES),
    ]
)
RAW_COLUMNS = tuple(RAW_PRICES_SCHEMA.names)

# Column metadata key that stores the JSON header of a measure added through schema evolution.
_HEADER_METADATA_KEY = "header"

SNAPSHOTS_SCHEMA = StructType(
    [
        StructField("document_id", LongType(), nullable=False),
        StructField("date", DateType(), nullable=False),
        StructField("fetched_at", TimestampType(), nullable=False),
        StructField("body", StringType()),
    ]
)

LOOKUP_PAYLOADS_SCHEMA = StructType(
    [
        StructField("payload_id", LongType(), nullable=False),
        StructField("list_name", StringType(), nullable=False),
        StructField("fetched_at", TimestampType(), nullable=False),
        StructField("body", StringType()),
    ]
)


@dataclass(frozen=True)
class LookupList:
    """A level of the geography hierarchy, with its column-to-header mapping and parent key."""

    level: str
    headers: dict[str, str]
    parent_column: str | None = None

    @property
    def id_column(self) -> str:
        """The foreign key column that other tables use to reference this lookup."""
        return f"{self.level}_id"

    @property
    def schema(self) -> StructType:
        """The schema of the raw lookup table."""
        return StructType([StructField(name, StringType()) for name in self.headers])


# The three geography lookups and their JSON headers. "IDPovincia" is misspelled in the source.
LOOKUP_LISTS = {
    "regions": LookupList("region", {"id": "IDCCAA", "name": "CCAA"}),
    "provinces": LookupList(
        "province",
        {"id": "IDPovincia", "region_id": "IDCCAA", "name": "Provincia"},
        parent_column="region_id",
    ),
    "municipalities": LookupList(
        "municipality",
        {"id": "IDMunicipio", "province_id": "IDProvincia", "name": "Municipio"},
        parent_column="province_id",
    ),
}


def get_lookup_list(list_name: str) -> LookupList:
    """Return a geography lookup's definition, or raise ``ValueError`` if the name is unknown."""
    if list_name not in LOOKUP_LISTS:
        raise ValueError(
            f"Unknown list {list_name!r}; expected one of {', '.join(LOOKUP_LISTS)}"
        )
    return LOOKUP_LISTS[list_name]


def make_measure_field(name: str, header: str) -> StructField:
    """Build the raw schema field for a new measure header in the source."""
    if not re.fullmatch("[a-z][a-z0-9_]*", name) or name in ("month", "write"):
        raise ValueError(f"{name!r} cannot name a measure")
    if header in PRICE_HEADERS.values():
        raise ValueError(f"The header {header!r} has a column already")
    return StructField(name, StringType(), metadata={_HEADER_METADATA_KEY: header})


def added_measures(raw_schema: StructType) -> dict[str, str]:
    """Map each raw column created by :func:`make_measure_field` to its JSON header."""
    return {
        field.name: field.metadata[_HEADER_METADATA_KEY]
        for field in raw_schema
        if _HEADER_METADATA_KEY in field.metadata
    }
