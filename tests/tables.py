"""Test input tables. All data, including the malformed lines, is synthetic."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_type

from feedwharf.feeds import CARS, MOVIES, STOCKS, Feed

TEXT = pa.string()
LONG = pa.int64()
DAY = pa.date32()
TIME = pa.timestamp("us")


def _arrow_types(feed: Feed) -> dict[str, pa.DataType]:
    return {
        name: to_arrow_type(field.dataType)
        for name, field in zip(feed.columns, feed.schema)
    }


_LINE_SCHEMA = {
    "line_id": LONG,
    "file_name": TEXT,
    "line_no": LONG,
    "landed_at": TIME,
    "line": TEXT,
}
SCHEMAS = {
    "car_lines": _LINE_SCHEMA,
    "movie_lines": _LINE_SCHEMA,
    "stock_lines": _LINE_SCHEMA,
    "text_files": {"file_id": LONG, "file_name": TEXT, "landed_at": TIME, "body": TEXT},
    "expected_files": {"file_name": TEXT, "dataset": TEXT, "due_date": DAY},
    "cars": _arrow_types(CARS),
    "more_cars": _arrow_types(CARS),
    "movies": _arrow_types(MOVIES),
    "stocks": _arrow_types(STOCKS),
    "employees": {
        "emp_no": LONG,
        "first_name": TEXT,
        "last_name": TEXT,
        "department": TEXT,
        "hire_date": DAY,
        "salary": LONG,
        "manager_no": LONG,
        "updated_at": TIME,
    },
}


def write_tables(data_dir: Path, **rows: Sequence[tuple]) -> str:
    """Write one Parquet file per table to `data_dir`. Tables omitted from `rows` are empty."""
    data_dir.mkdir(exist_ok=True)
    for table in SCHEMAS:
        write_table(data_dir / f"{table}.parquet", table, rows.get(table, ()))
    return str(data_dir)


def write_table(path: Path, table: str, rows: Sequence[tuple]) -> None:
    records = [dict(zip(SCHEMAS[table], row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(SCHEMAS[table])), path)


def line_rows(
    files: Mapping[str, Sequence[str | None]], first_id: int = 1
) -> list[tuple]:
    """Build one archive row per line. Files land 40 days apart, with the third on 2024-07-01."""
    line_ids = count(first_id)
    return [
        (
            next(line_ids),
            file_name,
            line_no,
            datetime(2024, 7, 1) + timedelta(40 * (file_index - 2)),
            line,
        )
        for file_index, (file_name, lines) in enumerate(files.items())
        for line_no, line in enumerate(lines, start=1)
    ]


def row(table: str, **values: object) -> tuple:
    """Build a row for `table`, setting unspecified columns to null."""
    assert set(values) <= set(SCHEMAS[table])
    return tuple(values.get(column) for column in SCHEMAS[table])


EDGE_CASE_TEXTS = [
    "",
    " ",
    " padded ",
    "tab\tinside",
    "line\nfeed",
    "lone\rreturn",
    "both\r\nends\r\n",
    'say "when"',
    '"',
    '""',
    "it's",
    "back\\slash\\",
    '\\"',
    "comma, inside",
    "#not a comment",
    "null",
    "caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    "cafe\N{COMBINING ACUTE ACCENT}",
    "\N{AUTOMOBILE}",
    "\N{FULLWIDTH LATIN SMALL LETTER Z}",
    "line\N{LINE SEPARATOR}separator\x85\f",
    'zero\0"byte',
    "long " * 10_000,
]

_WELL_FORMED_CARS = [
    '{"Name":"a","Miles_per_Gallon":18,"Cylinders":8,"Displacement":307.5,"Horsepower":151,'
    '"Weight_in_lbs":3504,"Acceleration":1.2e1,"Year":"1981-02-03","Origin":"USA"}',
    "{'Origin':'Japan','Name':'it\\'s \"b\"','Year':'2000-02-29'}",
    ' { "Name" : null , "Year" : null }\t',
    "{}",
    "",
    " \t",
    '{"Name":1.50,"Origin":true,"Cylinders":-9223372036854775808,"Year":"0999-12-31"}',
    '{"Name":"7 up","Doors":4,"Turbo":true,"Body_Style":"coupe","Never":null}',
    '{"Name":"c","Doors":"","Turbo":"true","Body_Style":2.50,"Share":1.0}',
    '{"Name":"c","Doors":4.0,"Turbo":1,"Share":2,"Seats":5}',
    '{"Seats":"","with space":1,"with.dot":false,"_corrupt_record":"x"}',
    '{"\N{AUTOMOBILE}":1,"\N{FULLWIDTH LATIN SMALL LETTER Z}":1}',
    *(json.dumps({"Name": text}) for text in EDGE_CASE_TEXTS),
    *(json.dumps({"Origin": text}, ensure_ascii=False) for text in EDGE_CASE_TEXTS),
]

_CORRUPT_JSON = [
    '{"Name":"cut","Title":"cut","Cylinders":4',
    '{"Cylinders":4,"US_Gross":4,"Name":"cut',
    '{"Cylinders":4,"Name":"bad escape\\q,"Horsepower":1}',
    '{"Name":"a",}',
    '{"Name" "a"}',
    '{Name:"a"}',
    '{"Cylinders":04}',
    "null",
    "42",
    '"text"',
    "-- end --",
    "\f",
    "\N{NO-BREAK SPACE}",
    "\0\0\0{",
    '\N{BYTE ORDER MARK}{"Name":"a","Title":"a"}',
]

_MISMATCHED_YEARS = [
    "1900-02-29",
    "1981-13-01",
    "03-02-1981",
    "04-02-1981",
    "",
    1981,
    "1981-02-03\n",
]
_MISMATCHED_CARS = [
    '{"Name":"m","Cylinders":"4","Origin":"USA"}',
    '{"Name":"m","Cylinders":4.0,"Origin":"USA"}',
    '{"Name":"m","Horsepower":1e2}',
    '{"Name":"m","Miles_per_Gallon":"18.5"}',
    '{"Name":"m","Acceleration":true}',
    '{"Name":"m","Weight_in_lbs":""}',
    *(
        json.dumps({"Name": "m", "Year": year, "Origin": "Europe"})
        for year in _MISMATCHED_YEARS
    ),
]


def _movie_json(title: object, release_date: object, **extra_fields: object) -> str:
    return json.dumps({"Title": title, "Release_Date": release_date, **extra_fields})


_WELL_FORMED_MOVIES = [
    _movie_json("a", "7-Aug-98", US_Gross=5, Worldwide_Gross=2**40, US_DVD_Sales=-3),
    _movie_json("a", "07-AUG-98", Major_Genre="Comedy", IMDB_Rating=6.1),
    _movie_json(
        "b", "31-dec-30", Major_Genre="COMEDY", IMDB_Rating=7, IMDB_Votes=2**31 - 1
    ),
    _movie_json("c", "1-Jan-31", Major_Genre="Comedy", IMDB_Rating=6),
    _movie_json("d", "29-Feb-00", Major_Genre="Comedy ", IMDB_Rating=9),
    _movie_json(1776, None, Major_Genre="comedy", IMDB_Rating=8, US_Gross=None),
    _movie_json(None, "1-Jan-99", Major_Genre="Comedy\n", IMDB_Rating=8),
    '{"Title":1e3,"Release_Date":"2-Jan-99","Screens":100000000000000000000}',
    "{}",
    *(_movie_json(text, "3-Mar-03", Director=text) for text in EDGE_CASE_TEXTS),
]

_MISMATCHED_MOVIES = [
    _movie_json("m", "1-Jan-99", IMDB_Votes=2**31, Major_Genre="Comedy", IMDB_Rating=8),
    _movie_json("m", "1-Jan-99", Running_Time_min=97.5),
    _movie_json("m", "1-Jan-99", IMDB_Rating="7.4"),
    *(
        _movie_json("m", release_date)
        for release_date in [
            "31-Feb-94",
            "07 Aug 98",
            "7 Aug 98",
            "1925-08-07",
            "Aug-98",
            1998,
        ]
    ),
    *(
        _movie_json("m", release_date)
        for release_date in ["007-Aug-98", "7-August-98", "7-Aug-1998", ""]
    ),
]

_HEADER = "symbol,date,price"
_WELL_FORMED_QUOTES = [
    _HEADER,
    "AAA,Mar 7 2022,10.5",
    '"AAA","mar 07 2022","11"',
    "AAA,Mar 8 2022,-1e-2",
    " AAA ,Feb 29 2024,+.5",
    '"A,A",Dec 31 2023,0',
    "#A,Jan 1 2024,3.",
    "",
    "\t ",
    ",,",
    '"",Jan 1 2024,1',
    "BBB,,1",
    'BBB,Jan 1 2024,""',
]
_MALFORMED_QUOTES = [
    _HEADER,
    "AAA,Mar 7 2022",
    "AAA,Mar 7 2022,1,",
    "AAA,Mar 7 2022,1,revised",
    "AAA;Mar 7 2022;1",
    ",Feb 30 2024,",
    "AAA,Feb 30 2024,",
    "AAA,2024-02-03,1",
    "AAA,,n/a",
    *(
        f"AAA,Mar 7 2022,{price}"
        for price in ["n/a", '"1,204.50"', "$5", "5f", "0x1p3", "1e", "."]
    ),
    "\f",
    "\0",
]

_FULL_CAR = ("a", 18.0, 8, 307.5, 151, 3504, 12.0, date(1981, 2, 3), "USA")
_NOON = datetime(2024, 3, 10, 12)

EDGE_CASE_ROWS = {
    "car_lines": line_rows(
        {
            "b sound": _WELL_FORMED_CARS,
            "a sent again": _WELL_FORMED_CARS,
            "reversed": _WELL_FORMED_CARS[::-1],
            "broken": [_WELL_FORMED_CARS[0], *_CORRUPT_JSON],
            "misfits": [*_WELL_FORMED_CARS[:2], *_MISMATCHED_CARS],
            "unreadable": [_WELL_FORMED_CARS[0], None],
            "unreadable again": [_WELL_FORMED_CARS[0], None],
            "odd/name=*.json": [""],
        }
    ),
    "movie_lines": line_rows(
        {
            "sound": _WELL_FORMED_MOVIES,
            "broken": [*_CORRUPT_JSON, _WELL_FORMED_MOVIES[2]],
            "restated": [_movie_json("a", "7-Aug-98"), _movie_json("new", "1-Jul-24")],
            "misfits": _MISMATCHED_MOVIES,
            "unreadable": [None],
        }
    ),
    "stock_lines": line_rows(
        {
            "sound": _WELL_FORMED_QUOTES,
            "bad": [_HEADER, *_MALFORMED_QUOTES, "CCC,Jan 2 2024,2"],
            "no header": [
                "AAA,Mar 9 2022,99",
                "AAA,Mar 8 2022,12",
                "AAA,Mar 1 2022,13",
            ],
            "header only": [_HEADER],
            "header again": [_HEADER],
            "unreadable": [None, None, "CCC,Jan 2 2024,2"],
        }
    )
    + [
        (1000, "gapped", 3, _NOON, "DDD,Jan 2 2024,2"),
        (1001, "gapped", 300_000, datetime(2024, 12, 1), "DDD,Jan 3 2024,2"),
        (1002, "not gapped", 1, _NOON, "DDD,Jan 2 2024,2"),
        (1003, "not gapped", 2, _NOON, "DDD,Jan 3 2024,2"),
    ],
    "text_files": [
        (file_id, f"text {file_id // 2}", _NOON + timedelta(file_id), body)
        for file_id, body in enumerate(
            [
                None,
                "\n",
                "\r",
                "\r\n",
                "\na",
                "a\n\n",
                "a\r\r",
                "a\n\r",
                "a\r\r\nb",
                *EDGE_CASE_TEXTS,
            ]
        )
    ],
    "expected_files": [
        ("sound", "movies", date(2024, 2, 1)),
        ("sound", "movies", date(2024, 1, 1)),
        ("sound", "movies", None),
        ("sound", "cars", None),
        ("Sound", "stocks", date(2024, 1, 1)),
        ("unreadable", "cars", date(2024, 1, 1)),
        ("text 0", "text", None),
        ("text 1", "text", None),
        ("x", "unheard of", None),
    ],
    "cars": [
        *[_FULL_CAR, row("cars")] * 2,
        row("cars", name="a", year=date(1981, 2, 3), horsepower=150, origin="USA"),
        row(
            "cars",
            name="a",
            weight_in_lbs=-3000,
            origin="Europe",
            miles_per_gallon=2.0**31,
        ),
        row(
            "cars",
            year=date(1981, 2, 3),
            weight_in_lbs=0,
            origin="EUROPE",
            cylinders=2**31,
        ),
        row("cars", weight_in_lbs=2**50, origin="Europe ", displacement=-(2.0**31)),
        *(
            row("cars", name=text, origin=text, year=date(1970, 1, 1))
            for text in EDGE_CASE_TEXTS
        ),
    ],
    "more_cars": [
        *[_FULL_CAR, row("cars")] * 2,
        row("cars", name="a", year=date(1981, 2, 3)),
        row("cars", name="a"),
        row("cars", year=date(1981, 2, 3)),
        *(
            row("cars", name=text, year=date(1970, 1, 1))
            for text in EDGE_CASE_TEXTS[::2]
        ),
    ],
    "movies": [
        *[row("movies")] * 2,
        *[row("movies", title="old", release_date=date(1925, 2, 28), us_gross=-1)] * 2,
        row("movies", title="old", release_date=date(2025, 2, 28), us_gross=-1),
        row(
            "movies",
            release_date=date(1928, 2, 29),
            production_budget=0,
            worldwide_gross=1,
        ),
        row("movies", production_budget=10**7, worldwide_gross=1),
        row(
            "movies",
            production_budget=2**33,
            worldwide_gross=2**40,
            us_gross=0,
            us_dvd_sales=1,
        ),
        row("movies", production_budget=2**33, major_genre="Comedy", imdb_rating=9.0),
        *(
            row(
                "movies",
                title=title,
                distributor=distributor,
                major_genre="cOMEDY",
                imdb_rating=6.1,
            )
            for title in [None, *EDGE_CASE_TEXTS[-7:]]
            for distributor in ["", "d", "d"]
        ),
        *(
            row("movies", title=text, major_genre=text, director=text)
            for text in EDGE_CASE_TEXTS
        ),
    ],
    "stocks": [
        *[row("stocks"), ("AAA", date(2022, 3, 7), 100.0), ("AAA", None, 1.0)] * 2,
        ("AAA", date(2022, 3, 7), 100.01),
        ("AAA", date(2022, 3, 31), 1e10),
        ("AAA", date(2022, 4, 5), 0.0001),
        ("AAA", date(2022, 4, 6), 7.0),
        ("AAA", date(2022, 4, 7), 0.0),
        ("AAA", date(2022, 4, 8), None),
        ("aaa", date(2019, 1, 1), -5.0),
        (None, date(2022, 12, 31), 101.0),
        *((text, date(2022, 1, 1), 200.0) for text in EDGE_CASE_TEXTS),
    ],
    "employees": [
        row("employees", emp_no=-(2**63)),
        row(
            "employees",
            emp_no=2**63 - 1,
            manager_no=-(2**63),
            updated_at=datetime(2024, 7, 1),
        ),
        row("employees", emp_no=1, manager_no=1, department="Assembly", salary=60_000),
        row("employees", emp_no=2, manager_no=3, department="Assembly ", salary=70_000),
        row("employees", emp_no=3, manager_no=2, department="assembly", salary=70_000),
        row("employees", emp_no=4, manager_no=2, department="Assembly"),
        row(
            "employees", emp_no=5, updated_at=datetime(2024, 6, 30, 23, 59, 59, 999_999)
        ),
        row("employees", emp_no=6, updated_at=datetime(2024, 11, 3, 5, 30, 0, 1)),
        *(
            (
                emp_no,
                text,
                text,
                "Assembly",
                date(1970, 1, 1),
                60_001,
                emp_no - 1,
                _NOON,
            )
            for emp_no, text in enumerate(EDGE_CASE_TEXTS, start=100)
        ),
    ],
}
