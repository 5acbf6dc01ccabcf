"""Edge-case and invalid rows for every table. All are synthetic test data, including the malformed lines."""

from datetime import date, datetime

from faremill.schema import END, START, TAXI, TRIP_COLUMNS
from tests.builders import HEADER, make_export_line, make_trip

_BIG_ID = 2**40

TRIPS = [
    dict.fromkeys(TRIP_COLUMNS) | {TAXI: 900},
    *[make_trip(901, company=None)] * 3,
    make_trip(901, company=""),
    make_trip(901, company="Cafe\N{COMBINING ACUTE ACCENT} Cab"),
    make_trip(901, company="Caf\N{LATIN SMALL LETTER E WITH ACUTE} Cab"),
    # Year boundaries, a DST gap and overlap, daytime boundaries and a leap day.
    *(
        make_trip(_BIG_ID, start, 20.0 + index)
        for index, start in enumerate(
            (
                "2014-12-31 23:59:59",
                "2015-01-01 00:00:00",
                "2015-03-08 02:30:00",
                "2015-07-03 06:00:00",
                "2015-07-06 06:00:00.000001",
                "2015-11-01 01:30:00",
                "2015-12-31 00:00:00",
                "2015-12-31 00:00:01",
                "2016-02-29 19:00:00",
                "2016-12-31 00:00:00",
            )
        )
    ),
    # New Year's Day observed on December 31 of the previous year. Also predates all other trips by years.
    make_trip(-5, "2010-12-31 12:00"),
    # One month whose revenue sums to zero, and one with only a null total.
    make_trip(902, "2016-05-02 10:00", 10.1),
    make_trip(902, "2016-05-07 22:00", -10.1),
    make_trip(902, "2016-06-01 10:00", None),
    make_trip(903, total=0.1),
    make_trip(903, trip_miles=1000.0),
    make_trip(903, extras=100.0),
    make_trip(903, trip_seconds=None),
    make_trip(904, trip_seconds=-972.0, trip_miles=0.0),
    make_trip(904, trip_seconds=1e9, trip_miles=None, extras=None, fare=None),
    make_trip(
        904, "2015-01-06 09:00", 0.0, trip_seconds=5e5, **{END: datetime(1970, 1, 1)}
    ),
    make_trip(
        904,
        pickup_centroid_latitude=0.0,
        pickup_centroid_longitude=0.0,
        dropoff_centroid_latitude=41.9,
    ),
]

BATCHES = [
    row | {"batch_date": batch_date}
    for batch_date, batch in {
        date(2017, 2, 6): [
            TRIPS[0],
            TRIPS[4],
            make_trip(905, None),
            make_trip(906, "2017-02-01 10:00"),
            make_trip(907),
        ],
        date(2017, 2, 13): [
            make_trip(905, None),
            make_trip(906, "2017-02-01 10:00"),
            make_trip(902, "2016-05-09 10:00"),
        ],
        date(2017, 2, 20): [
            make_trip(906, "2017-02-01 10:00"),
            make_trip(908, "2016-03-01 00:00", None),
        ],
    }.items()
    for row in batch
]

_VALID_LINE = make_export_line("odd-cab")
_COMPANIES = ('"A, ""B"" \\"', '"open', 'in"side', '"a"b', '""""', " x ")
_FARES = ("-$9.25", "$-9$", "$", '"$1,200.00"', "1e3", ".5", "5.", "NaN")
_FILES = {
    "odd lines [1].csv": [
        HEADER,
        _VALID_LINE,
        _VALID_LINE,
        "",
        " ",
        HEADER,
        _VALID_LINE + ",",
        _VALID_LINE.rpartition(",")[0],
        *(
            make_export_line(raw_id)
            for raw_id in (
                "twice-coded",
                '"odd-cab"',
                "ODD-CAB",
                " odd-cab",
                "",
                '""',
                '"a,""b"',
            )
        ),
        *(make_export_line("odd-cab", company=text) for text in _COMPANIES),
        *(
            make_export_line("odd-cab", **{START: text})
            for text in (
                "",
                "3/8/2015 2:30:00 AM",
                "01/01/2015 12:00:00 AM",
                "02/29/2016 12:12:12 PM",
                "02/29/2015 01:00:00 PM",
                "01/01/2015 00:15:00 AM",
                "01/01/2015 01:15:60 AM",
                "01/01/2015 01:15:00 am",
                "2015-01-01T08:15:00",
            )
        ),
        *(make_export_line("odd-cab", fare=text) for text in _FARES),
        make_export_line("odd-cab", trip_miles="$2"),
    ],
    "_underscore.csv": [HEADER, _VALID_LINE],
    "doubled.csv": [HEADER + ",Fare", _VALID_LINE + ",1"],
    "empty_header.csv": ["", _VALID_LINE],
    "only_bad_header.csv": ["Taxi ID"],
    "packed.csv.gz": [HEADER, _VALID_LINE],
}
EXPORT_LINES = [
    *(
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in _FILES.items()
        for line_no, text in enumerate(lines, start=1)
    ),
    {"file_name": "no_first_line.csv", "line_no": 3, "line_text": HEADER},
    {"file_name": "no_first_line.csv", "line_no": 7, "line_text": _VALID_LINE},
]

TABLES = {
    "trips": TRIPS,
    "trip_batches": BATCHES,
    "export_lines": EXPORT_LINES,
    "taxi_codes": [
        {TAXI: _BIG_ID, "raw_id": "odd-cab"},
        {TAXI: -1, "raw_id": "twice-coded"},
        {TAXI: -2, "raw_id": "twice-coded"},
        {TAXI: -3, "raw_id": None},
        {TAXI: -4, "raw_id": ""},
    ],
    "taxi_exclusions": [
        {TAXI: None},
        {TAXI: _BIG_ID},
        {TAXI: _BIG_ID},
        {TAXI: 123_456},
    ],
    "fare_rules": [
        {
            "rule_id": 101,
            "rule_set": "typo",
            "max_total": None,
            "metric": "Fare",
            "min_value": 0.0,
        },
        {
            "rule_id": 102,
            "rule_set": "typo",
            "max_total": None,
            "metric": "taxi_id",
            "min_value": 0.0,
        },
        {
            "rule_id": 103,
            "rule_set": "Tight",
            "max_total": 13.75,
            "metric": "fare",
            "min_value": 13.75,
        },
    ],
    "local_holidays": [
        {"holiday_date": None},
        *[{"holiday_date": date(2015, 1, 5)}] * 2,
    ],
}
