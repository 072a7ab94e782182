"""Parse the source's JSON responses into raw rows.

Values are kept as unmodified strings, except that missing and blank values become null. Casting is
deferred to staging so that an invalid value never blocks a day's load.
"""

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from forecourt.functions.dates import utc_date
from forecourt.functions.documents import parse_strict_json
from forecourt.functions.text import blank_to_null
from forecourt.schemas import (
    ENTRIES_FIELD,
    LOOKUP_LISTS,
    PRICE_HEADERS,
    RAW_COLUMNS,
    get_lookup_list,
)

Headers = Mapping[str, str]

#: Reader options that load ``.json`` files recursively, with one row per file.
JSON_READ_OPTIONS = {
    "wholetext": "true",
    "pathGlobFilter": "*.json",
    "recursiveFileLookup": "true",
}
_FILE_PATH = "_metadata.file_path"
_FILE_TIME = "_metadata.file_modification_time"
_NO_ADDED_HEADERS: Headers = MappingProxyType({})


def extract_entry_json() -> Column:
    """Extract entries as JSON strings, or null if ``body`` is malformed or lacks the array."""
    return _parse_entries_as(StringType())


def is_malformed_body() -> Column:
    """Check whether ``body`` is null or is not a single valid JSON object."""
    return parse_strict_json(
        "body", StructType().add(ENTRIES_FIELD, StringType())
    ).isNull()


def parse_entry(entry_json: Column, added: Headers = _NO_ADDED_HEADERS) -> Column:
    """Parse an entry's JSON into a struct with only the standard and ``added`` headers."""
    return F.from_json(entry_json, _struct_type_for({**PRICE_HEADERS, **added}))


def raw_columns(added: Headers = _NO_ADDED_HEADERS) -> list[Column | str]:
    """Build the raw table's columns from a parsed ``entry`` and its document's ``date``."""
    entry_cols = _extract_fields("entry", {**PRICE_HEADERS, **added})
    return [entry_cols.get(name, name) for name in (*RAW_COLUMNS, *added)]


def decode_entries(
    documents_df: DataFrame, *passthrough_cols: str, added: Headers = _NO_ADDED_HEADERS
) -> DataFrame:
    """Explode documents into rows of ``passthrough_cols``, 1-based ``entry_no`` and raw columns."""
    # A single non-object entry makes the whole array fail to parse, so fall back to parsing
    # each entry individually.
    parsed_entries = F.coalesce(
        _parse_entries_as(_struct_type_for({**PRICE_HEADERS, **added})),
        F.transform(
            extract_entry_json(), lambda entry_json: parse_entry(entry_json, added)
        ),
    )
    entries_df = documents_df.select(
        "date", *passthrough_cols, F.posexplode(parsed_entries).alias("index", "entry")
    )
    entry_no = (F.col("index").cast("bigint") + 1).alias("entry_no")
    return entries_df.select(*passthrough_cols, entry_no, *raw_columns(added))


def decode_prices(
    documents_df: DataFrame, added: Headers = _NO_ADDED_HEADERS
) -> DataFrame:
    """Return one raw row per entry with its document's date, skipping empty or malformed bodies."""
    return decode_entries(documents_df, added=added).drop("entry_no")


def decode_latest_list(payloads_df: DataFrame, list_name: str) -> DataFrame:
    """Parse a lookup's latest valid payload (a non-empty JSON array of objects) into raw rows."""
    headers = get_lookup_list(list_name).headers
    latest_df = (
        payloads_df.filter(F.col("list_name") == list_name)
        .withColumn(
            "places", parse_strict_json("body", ArrayType(_struct_type_for(headers)))
        )
        .filter((F.size("places") > 0) & F.forall("places", F.isnotnull))
        .orderBy(F.desc("fetched_at"), F.desc("payload_id"))
        .limit(1)
    )
    places_df = latest_df.select(F.explode("places").alias("place"))
    return places_df.select(*_extract_fields("place", headers).values())


def files_as_documents(files_df: DataFrame, *, strict: bool = True) -> DataFrame:
    """Convert price response files read with :data:`JSON_READ_OPTIONS` into documents.

    Each file name contains the requested date, as ``2025-03-24`` or ``24-03-2025``, optionally
    followed by a fetch timestamp and an ID, as in ``2025-03-24_20250325T180000Z_id17.json``. These
    default to the file's modification time and a hash of its path. A name without a date fails the
    job if ``strict`` is set; otherwise it yields a document with a null body and the UTC fetch date.
    """

    def extract_from_file_name(pattern: str) -> Column:
        return F.regexp_extract("_metadata.file_name", pattern, 1)

    snapshot_date = F.coalesce(
        F.try_to_date(extract_from_file_name(r"(\d{4}-\d\d-\d\d)"), "yyyy-MM-dd"),
        F.try_to_date(extract_from_file_name(r"(\d\d-\d\d-\d{4})"), "dd-MM-yyyy"),
    )
    raw_timestamp = extract_from_file_name(r"_(\d{8}T\d{6}(?:\.\d+)?Z)")
    formatted_timestamp = F.regexp_replace(
        raw_timestamp, r"^(....)(..)(..)T(..)(..)", "$1-$2-$3 $4:$5:"
    )
    fetched_at = F.coalesce(formatted_timestamp.try_cast("timestamp"), _FILE_TIME)
    missing_date_error = F.raise_error(
        F.concat(F.lit("No day in the file name "), "_metadata.file_name")
    )
    parsed_id = extract_from_file_name(r"_id(-?\d+)\.json$").try_cast("bigint")
    return files_df.select(
        F.coalesce(parsed_id, F.xxhash64(_FILE_PATH)).alias("document_id"),
        F.coalesce(
            snapshot_date, missing_date_error if strict else utc_date(fetched_at)
        ).alias("date"),
        fetched_at.alias("fetched_at"),
        F.when(snapshot_date.isNotNull(), F.col("value")).alias("body"),
    )


def read_snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``.json`` price responses as documents; see :func:`files_as_documents`."""
    return files_as_documents(_read_files(spark, folder))


def read_lookup_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``.json`` lookup responses as payloads. Each file name must contain its lookup name."""
    return _read_files(spark, folder).select(
        F.xxhash64(_FILE_PATH).alias("payload_id"),
        F.regexp_extract("_metadata.file_name", "|".join(LOOKUP_LISTS), 0).alias(
            "list_name"
        ),
        F.col(_FILE_TIME).alias("fetched_at"),
        F.col("value").alias("body"),
    )


def _struct_type_for(headers: Headers) -> StructType:
    return StructType(
        [StructField(header, StringType()) for header in headers.values()]
    )


def _extract_fields(struct_col: str, headers: Headers) -> dict[str, Column]:
    """Extract each header's struct field under its column name, converting blanks to null."""
    field_paths = {
        name: f"{struct_col}.`{header.replace('`', '``')}`"
        for name, header in headers.items()
    }
    return {
        name: blank_to_null.in_place(name, field_path)
        for name, field_path in field_paths.items()
    }


def _parse_entries_as(entry_type: DataType) -> Column:
    return parse_strict_json(
        "body", StructType().add(ENTRIES_FIELD, ArrayType(entry_type))
    )[ENTRIES_FIELD]


def _read_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.load(folder, "text", **JSON_READ_OPTIONS)
