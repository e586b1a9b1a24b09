"""A dataset small enough to verify by hand, with the expected output rows for each job.

All data is synthetic, including the malformed lines.
"""

from __future__ import annotations

from datetime import date, datetime

from tests.tables import SCHEMAS, row

MARCH, APRIL, AUGUST = (datetime(2024, month, 10) for month in (3, 4, 8))
LAUNCH = date(1981, 2, 3)
RELEASE = date(1998, 8, 7)
NEW_YEAR, JAN_2, JAN_31 = (date(2022, 1, day) for day in (1, 2, 31))
MAR_7 = date(2024, 3, 7)


def car(**values: object) -> tuple:
    return row("cars", **values)


def movie(**values: object) -> tuple:
    return row("movies", **values)


def file(
    first_id: int, name: str, landed_at: datetime, *lines: str | None
) -> list[tuple]:
    return [
        (first_id + i, name, i + 1, landed_at, line) for i, line in enumerate(lines)
    ]


BIG_CAR = ("big", 10.0, 8, 300.0, 151, 4400, 9.5, LAUNCH, "USA")
REVISED_CAR = ("big", 20.5, 8, 300.0, 150, 2200, 9.5, LAUNCH, "USA")
SMALL_CAR = car(
    name="small", miles_per_gallon=30.5, weight_in_lbs=3000, origin="Europe"
)
PADDED_CAR = car(name="padded", horsepower=2**31, year=LAUNCH, origin="Europe ")
NEW_CAR = car(name="fresh", year=LAUNCH)
CARS = [BIG_CAR, BIG_CAR, SMALL_CAR, PADDED_CAR]
MORE_CARS = [REVISED_CAR, SMALL_CAR, PADDED_CAR, NEW_CAR]

WELL_FORMED_CAR = '{"Name":"a","Weight_in_lbs":2200,"Year":"1981-02-03","Doors":4}'
DAY_FIRST_CAR = '{"Name":"c","Year":"03-02-1981"}'
CAR_A = car(name="a", weight_in_lbs=2200, year=LAUNCH)
CAR_B = car(name="b")

COMEDY = {"major_genre": "Comedy", "distributor": "D", "release_date": RELEASE}
HIT_VALUES = {
    "title": "Hit",
    "us_gross": 10,
    "worldwide_gross": 50_000_000,
    "us_dvd_sales": -3,
}
HIT = movie(**HIT_VALUES, **COMEDY, production_budget=20_000_000, imdb_rating=6.5)
FLOP_VALUES = {
    "title": "Flop",
    "production_budget": 10_000_000,
    "imdb_rating": 6.0,
    **COMEDY,
}
FLOP = movie(**FLOP_VALUES, us_gross=5)
SILENT_VALUES = {"title": "", "release_date": date(1925, 1, 1)}
SILENT = movie(**SILENT_VALUES)
SILENT_AS_TEXT = movie(release_date=date(2025, 1, 1))

MOVIE_LINE = (
    '{"Title":"F","Release_Date":"7-Aug-98","US_Gross":%d,"Major_Genre":"COMEDY",'
)
MOVIE_LINE += '"IMDB_Rating":%s}'
MOVIE_VALUES = {"title": "F", "release_date": RELEASE, "major_genre": "COMEDY"}
ORIGINAL_MOVIE = movie(**MOVIE_VALUES, us_gross=1, imdb_rating=6.5)
REVISED_MOVIE = movie(**MOVIE_VALUES, us_gross=2, imdb_rating=7.0)
NUMERIC_TITLE_MOVIE = movie(title="300", worldwide_gross=7, us_dvd_sales=-2)

HEADER = "symbol,date,price"
FIRST_QUOTES = [HEADER, "A,Mar 7 2024,1", '"A",Mar 7 2024,3']
STOCKS = [
    *[("A", NEW_YEAR, 100.0)] * 2,
    ("A", NEW_YEAR, 200.0),
    ("A", JAN_2, 7500.0),
    ("A", JAN_31, 75.0),
    ("B", JAN_2, 0.0),
    (None, None, 500.0),
]

BOSS = (1, "", "Boss", "Assembly", LAUNCH, 60_001, None, MARCH.replace(microsecond=1))
CLERK = (2, "C", "Clerk", "Assembly ", None, 70_000, 1, AUGUST)
TRAINEE = (3, "T", "Trainee", "Assembly", None, 60_000, 2, None)
SELF_MANAGED_EMPLOYEE = (9, "L", "Loner", None, None, None, 9, AUGUST)

TABLES = {
    "cars": CARS,
    "more_cars": MORE_CARS,
    "movies": [HIT, HIT, FLOP, SILENT],
    "stocks": STOCKS,
    "employees": [BOSS, CLERK, TRAINEE, SELF_MANAGED_EMPLOYEE],
    "car_lines": [
        *file(10, "clean", MARCH, WELL_FORMED_CAR, " ", "{'Name':'b'}"),
        *file(20, "day first", MARCH, DAY_FIRST_CAR),
        *file(30, "cut off", AUGUST, '{"Name":"b"}', '{"Name":'),
    ],
    "movie_lines": [
        *file(10, "clean", MARCH, MOVIE_LINE % (1, "6.5")),
        *file(
            20, "numbers", MARCH, '{"Title":300,"Worldwide_Gross":7,"US_DVD_Sales":-2}'
        ),
        *file(
            30, "misfit", AUGUST, MOVIE_LINE % (2, "7"), '{"Release_Date":"1998-08-07"}'
        ),
    ],
    "stock_lines": [
        *file(10, "first", MARCH, *FIRST_QUOTES),
        *file(20, "resent", APRIL, *FIRST_QUOTES),
        *file(
            30,
            "late",
            AUGUST,
            HEADER,
            "A,Jan 1 2022,50",
            "B,2024-03-07,$2",
            "B;1",
            None,
        ),
    ],
    "text_files": [(1, "mixed", MARCH, "a\r\n\nb\rc"), (2, "unreadable", AUGUST, None)],
    "expected_files": [
        ("clean", "cars", date(2024, 3, 10)),
        ("clean", "cars", date(2024, 5, 1)),
        ("day first", "cars", date(2024, 3, 8)),
        ("never", "cars", date(2024, 3, 1)),
        ("unreadable", "text", date(2024, 8, 31)),
    ],
}

UNLISTED_FILES = {
    ("cars", "cut off"): AUGUST,
    ("movies", "clean"): MARCH,
    ("movies", "numbers"): MARCH,
    ("movies", "misfit"): AUGUST,
    ("stocks", "first"): MARCH,
    ("stocks", "resent"): APRIL,
    ("stocks", "late"): AUGUST,
    ("text", "mixed"): MARCH,
}

# (null count, distinct count, max string length) for each populated movie column.
POPULATED_MOVIE_COLUMNS = {
    "title": (0, 3, 4),
    "us_gross": (1, 2, None),
    "worldwide_gross": (2, 1, None),
    "us_dvd_sales": (2, 1, None),
    "production_budget": (1, 2, None),
    "release_date": (0, 2, None),
    "distributor": (1, 1, 1),
    "major_genre": (1, 1, 6),
    "imdb_rating": (1, 2, None),
}
TYPE_NAMES = {"int64": "bigint", "int32": "int", "date32[day]": "date"}

MOVIE_FIELDS = [("Title", "string"), ("US_Gross", "integer"), ("Major_Genre", "string")]
NUMBER_FIELDS = [
    (name, "integer") for name in ("Title", "Worldwide_Gross", "US_DVD_Sales")
]

STREAM_JOBS = {
    "stream_cars_json_ingest": [
        (10, "clean", *CAR_A),
        (12, "clean", *CAR_B),
        (30, "cut off", *CAR_B),
    ],
    "stream_cars_union_distinct": [BIG_CAR, *MORE_CARS],
    "stream_feed_health": [
        ("cars", MARCH.date(), 3, 1, 0, 1 / 3),
        ("cars", AUGUST.date(), 2, 1, 0, 0.5),
        ("movies", MARCH.date(), 2, 0, 0, 0.0),
        ("movies", AUGUST.date(), 2, 1, 0, 0.5),
        ("stocks", MARCH.date(), 2, 0, 0, 0.0),
        ("stocks", APRIL.date(), 2, 0, 0, 0.0),
        ("stocks", AUGUST.date(), 3, 2, 1, 2 / 3),
    ],
    "stream_movies_comedy_profit": [
        (10, "F", RELEASE, 6.5, 1),
        (30, "F", RELEASE, 7.0, 2),
    ],
    "stream_stocks_daily_summary": [
        ("A", MAR_7, 4, 1.0, 3.0, 2.0),
        ("A", NEW_YEAR, 1, 50.0, 50.0, 50.0),
    ],
    "stream_stocks_latest_price": [("A", MAR_7, 3.0, APRIL, 22)],
}
