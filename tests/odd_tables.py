"""Generate edge-case tables with nulls, NaN, blanks, duplicates and skew (a third of the rows share the same values).

All data, including the corrupted text, is synthetic.
"""

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow
import pyarrow.parquet

from tests.rows import FACT_ROW, FEED_LINE, NAN, QUOTE, STAGED_RECORD, make_records

_ROW_COUNT = 240
_RUN_DATES = [
    date(2024, 12, 31),
    date(2025, 1, 1),
    date(2025, 2, 27),
    date(2025, 3, 3),
    date(2025, 3, 9),
]
_NAMES = {
    "airline": [
        None,
        "",
        " ",
        "Air B",
        "air b",
        "\tAir B\xa0",
        "Unknown",
        "NA",
        "Aéro",
        "Ae\u0301ro",
        'C, "D"',
    ],
    "source": [None, "", "BBB", "CCC", "ccc", "Unknown", "\U0001f6eb", "\uff5e"],
    "destination": [None, "", "AAA", "CCC", " DDD", "Unknown"],
    "cabin": [None, "", "First"],
    "remarks": [
        None,
        "",
        "null",
        "two\nlines",
        'a "quote", a comma and a \\',
        "x" * 40_000,
    ],
}
_TEXT_AMOUNTS = [
    None,
    "",
    "N/A",
    "1.#IND",
    "0",
    "-0",
    "BDT -1,250.5",
    "500/-",
    "(7)",
    "1e3",
    "1.2.3",
    ".",
    "৫",
]
_TEXT_TIMES = [
    None,
    "",
    "NULL",
    "2025-04-30",
    "2025-12-15T00:00",
    "2025-02-30",
    "01/02/2025",
    "2025-06-01 24:00",
    "x",
]
_AMOUNTS = [None, NAN, 0.0, -0.0, -35.5, 0.01, 80.25, 120.01, 120.02, 7500.0, 1e9]
_TIMES = [
    None,
    *(
        datetime(2025, month, day, 23, 59)
        for month, day in ((1, 15), (1, 16), (4, 1), (6, 30), (12, 15))
    ),
]
_EVENT_TIMESTAMPS = [
    datetime(2025, 3, 3, 23, 59, 59, 999_999) + timedelta(hours=hours)
    for hours in (-30, 0, 1, 200)
]
_FARE_COLUMNS = ("base_fare", "tax_and_surcharge", "total_fare")
_TIME_COLUMNS = ("departure_date_and_time", "arrival_date_and_time")

_TYPED_VALUES = {
    **_NAMES,
    **dict.fromkeys(_FARE_COLUMNS, _AMOUNTS),
    **dict.fromkeys(_TIME_COLUMNS, _TIMES),
    **dict.fromkeys(("processed_at", "requested_at", "received_at"), _EVENT_TIMESTAMPS),
    "run_date": _RUN_DATES,
    "season": [None, "", "Off-Peak", "Unknown", "Eid_ul_Fitr", "Winter_Holiday"],
    "is_peak_season": [None, True],
}
_TEXT_VALUES = (
    _TYPED_VALUES
    | dict.fromkeys(_FARE_COLUMNS, _TEXT_AMOUNTS)
    | dict.fromkeys(_TIME_COLUMNS, _TEXT_TIMES)
)

_HEADERS = [
    "Airline,Source,Destination,Base Fare (BDT),Tax & Surcharge (BDT),Total Fare (BDT),Departure Date & Time",
    '\ufeff"Total Fare (BDT, all in)", SOURCE ,Booking Date,Base (net) Fare(BDT),Departure Date',
    "Departure Date,a.b,`c`,,Two  Spaces,file_id,cells",
    "Airline,airline (again)",
    'Airline,"Source',
    "   ",
    "",
    None,
]
_LINES = [
    "Air A,AAA,BBB,100,20,0,2025-04-01 08:00",
    '"Air ""B""","A,A",2025-06-01,"1,000.5",NA,,',
    '2025-12-31,"two\nlines"',
    " ,\t,,,,,",
    "1,2,3,4,5,6,7,",
    'stray"quote,AAA',
    '"unclosed,AAA',
    '"text"after,AAA',
    "  ",
    "",
]


def write_edge_case_tables(output_dir: Path) -> None:
    """Write all six tables as Parquet, using a fixed seed for deterministic output."""
    rng = random.Random(7)
    tables = {
        "raw_fares": _make_edge_case_rows(FEED_LINE, _TEXT_VALUES, rng)
        + [FEED_LINE | {"line_id": 0}] * (_ROW_COUNT // 2),
        "staged_fares": _make_edge_case_rows(
            STAGED_RECORD, _TYPED_VALUES, rng, faultless=_ROW_COUNT // 2
        ),
        "fare_facts": _with_duplicates(
            _make_edge_case_rows(FACT_ROW, _TYPED_VALUES, rng)
        )
        + [FACT_ROW] * (_ROW_COUNT // 2),
        "fare_quotes": _with_duplicates(
            _make_edge_case_rows(
                QUOTE, _TYPED_VALUES | {"airline": [None, "New Air", "air a"]}, rng
            )
        ),
        # File 0 has no lines, and the last file_id in fare_file_lines has no matching row in fare_files.
        "fare_files": [
            {
                "file_id": file_id,
                "file_name": "desk.csv",
                "run_date": _RUN_DATES[file_id % 2],
                "header_text": header,
            }
            for file_id, header in enumerate([_HEADERS[0], *_HEADERS])
        ],
        "fare_file_lines": [
            {"file_id": file_id, "line_no": line_no, "line_text": text}
            for file_id in range(1, len(_HEADERS) + 2)
            for line_no, text in enumerate([*_LINES, _LINES[0], _HEADERS[0]], 1)
        ],
    }
    for table_name, rows in tables.items():
        pyarrow.parquet.write_table(
            pyarrow.Table.from_pylist(rows), output_dir / f"{table_name}.parquet"
        )


def _make_edge_case_rows(
    template: Mapping,
    edge_cases: Mapping[str, Sequence],
    rng: random.Random,
    faultless: int = 0,
) -> list[dict]:
    overrides = [
        {
            column: rng.choice(edge_cases[column])
            for column in template
            if column in edge_cases and rng.random() < 0.4
        }
        for _ in range(_ROW_COUNT)
    ]
    return make_records(template, overrides + [{}] * faultless)


def _with_duplicates(rows: list[dict]) -> list[dict]:
    return rows + rows[::7]
