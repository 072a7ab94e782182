from pyspark.sql import DataFrame

from forecourt.periods import as_date
from forecourt.schemas import PRICE_HEADERS, RAW_COLUMNS
from forecourt.sources.inputs import read_lookup_payloads, read_snapshots
from forecourt.sources.landed import (
    decode_entries,
    decode_prices,
    read_snapshot_files,
)
from forecourt.streaming.queries import stream_feed_health
from tests.building import (
    json_body,
    document,
    document_frame,
    documents_of,
    collect_sorted,
    raw_row,
)

DAY = "2025-03-24"
BODY = json_body(raw_row("1", DAY, "1,5"), raw_row("2", DAY))


def decode_bodies(spark, *bodies: str | None) -> DataFrame:
    documents = [
        document(document_id, DAY, body) for document_id, body in enumerate(bodies)
    ]
    return decode_entries(document_frame(spark, documents), "document_id")


def test_maps_each_header_to_its_column(spark):
    row = {name: f" {name}\n" for name in PRICE_HEADERS} | {"date": as_date(DAY)}
    decoded_df = decode_prices(document_frame(spark, documents_of(row)))
    assert decoded_df.columns == list(RAW_COLUMNS)
    assert decoded_df.first().asDict() == row


def test_decodes_escapes_and_treats_blank_or_missing_values_as_null(spark):
    entries = r'[{"Rótulo": "Ñ \"x\"", "C.P.": " ", "Margen": null, "ideess": "1"}]'
    df = decode_bodies(
        spark, f'{{"Fecha": "01/01/2001", "ListaEESSPrecio": {entries}}}'
    )
    actual = collect_sorted(df, "date", "name", "zip_code", "road_side", "station_id")
    assert actual == [(DAY, 'Ñ "x"', None, None, None)]


def test_malformed_or_empty_body_yields_no_rows(spark):
    # Synthetic documents, deliberately corrupted.
    malformed = [
        BODY[:-2],
        BODY[:-40],
        BODY + "]",
        f"{BODY},{BODY}",
        BODY.replace('"', "'"),
    ]
    empty = [None, "", "{}", "[]", f"[{BODY}]", '{"ListaEESSPrecio": {"IDEESS": "1"}}']
    assert collect_sorted(
        decode_bodies(spark, BODY, *malformed, *empty), "document_id"
    ) == [0, 0]


def test_non_object_entries_keep_position_without_affecting_valid_entries(spark):
    body = '{"ListaEESSPrecio": [{"IDEESS": "1"}, 5, null, [], {"IDEESS": 2}]}'
    actual = collect_sorted(decode_bodies(spark, body), "entry_no", "station_id")
    assert actual == [(1, "1"), (2, None), (3, None), (4, None), (5, "2")]


def test_parses_snapshot_date_from_json_filename(spark, tmp_path):
    for filename in ("prices-2025-03-24.json", "25-03-2025.json", "2025-03-26.txt"):
        (tmp_path / filename).write_text(BODY)
    documents_df = read_snapshot_files(spark, str(tmp_path))
    assert collect_sorted(documents_df, "date") == ["2025-03-24", "2025-03-25"]
    assert decode_prices(documents_df).count() == 4
