"""Synthetic input tables with frequent invalid values, ties and duplicates."""

import json
from datetime import date
from random import Random

from forecourt.periods import DayRange
from forecourt.schemas import (
    CODE_VALUES,
    COORDINATES,
    ENTRIES_FIELD,
    ID_COLUMNS,
    LOOKUP_LISTS,
    MEASURES,
    PLACE_IDS,
)
from tests.building import document, entry, payload

HISTORY_DAYS = DayRange.of("2024-11-20", "2025-03-26").dates()
LANDED_DAYS = [
    date(2024, 11, 17),
    date(2025, 1, 31),
    *DayRange.of("2025-03-24", "2025-04-03").dates(),
]
N_STATIONS = 24

# Synthetic values, deliberately malformed for the tests.
BAD_NUMBERS = (
    *(
        None,
        "n/d",
        "1.459,00",
        "1,459 €",
        "40,1f",
        "NaN",
        "Infinity",
        "0x1p3",
        "١,٥",
        ",",
        "+",
    ),
    *(
        "0",
        "0,000",
        "-0",
        "-1,459",
        "14,59",
        "1.459",
        " 1,459\xa0",
        "　1,5\t",
        "+1,5",
        "1,",
    ),
    *(",9", "1459e-3", "1,5E0", "1,4590000005", "1,4590000004", "9" * 30, "1,5\x00"),
)
BAD_CODES = (None, "p", " d ", "X", "\tom\xa0", "ñ", "")
BAD_PLACE_IDS = (None, "099", "-1", " 2 ", "+1", " 1")
SIGNS = (
    "ALFA",
    "Alfa",
    "ALFA\xa0",
    "BETA OIL",
    "E.S. ÑANDÚ",
    "Ángel",
    "😀 24H",
    "～",
    " ",
    None,
)
SCHEDULES = (
    *("L-D: 24H", "l-v: 07:00-22:00; s: 08:00-14:00", "D: 22:00-06:00; L: 05:00-09:00"),
    *(
        "L-S: 06:00-14:00 Y 13:00-21:00",
        "X: 09:00-09:00",
        " M-J: 00:00-23:59\n",
        "L-L: 24H",
    ),
    *("V-L: 24H", "L: 24:00-06:00", "L-D: 24H;", "abierto siempre", "", None),
)


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all six input tables."""
    rng = Random(seed)
    return {
        "raw_gas_prices": raw_prices(
            rng, [day for day in HISTORY_DAYS if day.day != 13]
        ),
        "price_snapshots": generate_snapshots(rng),
        **_geography_tables(),
    }


def generate_extreme_tables(seed: int = 12) -> dict[str, list[dict]]:
    """Generate tables that also contain malformed IDs and boundary values for IDs and prices."""
    rng, tables = Random(seed), generate_tables(seed)
    corruptions = [
        *({name: text} for name in ID_COLUMNS for text in ("7x", "", "1.0", "9" * 20)),
        *(
            {"station_id": str(station_id)}
            for station_id in (0, -5, -(2**63), 2**63 - 1)
        ),
        *(
            {"diesel_a": text}
            for text in ("9" * 29, "8" * 25 + ",123456789", "0,000000001")
        ),
    ]
    for row in rng.sample(tables["raw_gas_prices"], 250):
        row.update(rng.choice(corruptions))
    tables["raw_provinces"].append({"id": "x", "region_id": "y", "name": "Rara"})
    return tables


def raw_prices(rng: Random, days: list[date]) -> list[dict]:
    """Generate shuffled price rows, skewed so that one station has about a third of them."""
    rows = []
    for station in range(1, N_STATIONS + 1):
        rows += _generate_station_rows(rng, station, days)
    rows += [{**row, "station_id": "5"} for row in rng.sample(rows, len(rows) // 2)]
    rows += rng.sample(rows, len(rows) // 20)
    rng.shuffle(rows)
    return rows


def generate_snapshots(rng: Random) -> list[dict]:
    """Generate snapshots with repeated fetches, schema drift, bad entries and malformed bodies."""
    bodies = []
    rows = raw_prices(rng, LANDED_DAYS)
    for day in LANDED_DAYS:
        entries = [entry(row) for row in rows if row["date"] == day]
        entries[0]["Precio Nuevo"] = "1,0"
        del entries[1]["Precio Hidrogeno"]
        entries[2]["Margen"] = None
        if day == LANDED_DAYS[0]:
            entries[3]["IDEESS"] = "12a"
        for batch in (entries[:20], entries[15:], entries[:5] + [None, {}]):
            text = json.dumps(
                {"Nota": "x", ENTRIES_FIELD: batch}, ensure_ascii=day.day % 2 == 0
            )
            bodies.append((day, text))
        malformed = (
            None,
            "",
            "{}",
            "[]",
            "null",
            text[:-9],
            text + "x",
            f"[{text}]",
            text + text,
        )
        bodies += [(day, body) for body in rng.sample(malformed, 3)]
    return [
        document(document_id, day, body, hour=rng.randrange(-120, 60, 3) / 2)
        for document_id, (day, body) in enumerate(bodies)
    ]


def _generate_station_rows(rng: Random, station: int, days: list[date]) -> list[dict]:
    group = station // 4
    attributes = {
        "station_id": str(station if station % 11 else station + 2**40),
        "region_id": f"0{1 + group % 2}",
        "province_id": f"0{1 + group % 3}",
        "municipality_id": str(1 + group % 4),
        "name": rng.choice(SIGNS),
        "address": f"CALLE {station % 21}, s/n",
        "zip_code": "01001",
        "latitude": f"{40 + group * 0.02 + station % 3 * 0.0041:.6f}".replace(".", ","),
        "longitude": f"{-3 - station % 3 * group * 0.0013:.6f}".replace(".", ","),
        "schedule": SCHEDULES[station % len(SCHEDULES)],
        "road_side": "D",
        "restriction": "P",
        "sender": "dm",
    }
    rows, gap_start = [], rng.randrange(len(days))
    for day_index, day in enumerate(days[: len(days) - station % 5 * len(days) // 9]):
        if rng.random() < 0.05 or (
            station % 7 == 0 and gap_start <= day_index < gap_start + 40
        ):
            continue
        # Neighbouring stations follow the same price changes with a one-day lag.
        level = (day.toordinal() - station % 2) // (3 + group) % 4
        row = {
            **attributes,
            "date": day,
            "diesel_a": f"1,{400 + 2 * station + 14 * level}",
            "gasoline_95e5": f"1,{550 + station + 9 * level * (station % 3)}",
            "lpg": "0,999" if station % 2 else None,
            "perc_bioetanol": "0,0",
        }
        rows.append(_corrupt_row(rng, row) if rng.random() < 0.15 else row)
        if rng.random() < 0.15:
            rows.append(_corrupt_row(rng, row))
    return rows


def _corrupt_row(rng: Random, row: dict) -> dict:
    corruptions = (
        {
            "station_id": rng.choice(
                [None, "00" + row["station_id"], f" {row['station_id']} "]
            )
        },
        {rng.choice(MEASURES): rng.choice(BAD_NUMBERS)},
        {"diesel_a": rng.choice(BAD_NUMBERS)},
        dict.fromkeys(MEASURES),
        {rng.choice(COORDINATES): rng.choice(BAD_NUMBERS)},
        {"latitude": "0,0", "longitude": "0"},
        {rng.choice(list(CODE_VALUES)): rng.choice(BAD_CODES)},
        {rng.choice(PLACE_IDS): rng.choice(BAD_PLACE_IDS)},
        {"name": rng.choice(SIGNS), "schedule": rng.choice(SCHEDULES)},
    )
    return row | rng.choice(corruptions) | rng.choice(corruptions)


def _geography_tables() -> dict[str, list[dict]]:
    def build_lookup_rows(list_name: str, *rows: tuple) -> list[dict]:
        return [
            dict(zip(LOOKUP_LISTS[list_name].headers, row, strict=True)) for row in rows
        ]

    regions_json = (
        '[{"IDCCAA": "1", "CCAA": "NORTE", "Orden": "1"}, {"IDCCAA": "2", "CCAA": " "}]'
    )
    municipalities_json = '[{"IDMunicipio": "01", "IDProvincia": "1", "Municipio": " Alta"}, {"Municipio": "X"}]'
    return {
        "raw_regions": build_lookup_rows(
            "regions", ("01", "Norte"), ("1", " Nord"), ("2", "Sur"), (None, None)
        ),
        "raw_provinces": build_lookup_rows(
            "provinces", ("01", "01", "Ribera"), ("2", None, "Ribera"), ("3", "9", None)
        ),
        "raw_municipalities": build_lookup_rows(
            "municipalities",
            *(
                ("1", "01", "Alta"),
                ("1", "01", "Alta"),
                ("2", "2", ""),
                ("2", "3", "Baja"),
            ),
            *(("3", "77", "\xa0Media"), (None, None, "Perdida")),
        ),
        "lookup_payloads": [
            payload(1, "regions", '[{"IDCCAA": "1", "CCAA": "Antes"}]'),
            payload(2, "regions", regions_json),
            payload(3, "regions", regions_json[:-3], hour=1),
            payload(4, "provinces", "[]"),
            payload(5, "provinces", '[{"IDPovincia": "1"}, 5]'),
            payload(6, "provinces", '{"IDPovincia": "1"}'),
            payload(7, "Provinces", '[{"IDPovincia": "1"}]'),
            payload(8, "municipalities", municipalities_json),
            payload(9, "municipalities", "[null]", hour=1),
            payload(10, "municipalities", None, hour=2),
        ],
    }
