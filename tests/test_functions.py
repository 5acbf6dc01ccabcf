from datetime import date, datetime, timedelta

import pytest
from pandas.tseries.holiday import USFederalHolidayCalendar
from pyspark.sql import functions as F

from faremill.functions.calendar import federal_holiday, is_daytime, is_federal_holiday
from faremill.functions.durations import bucket_label, bucket_start
from faremill.functions.geo import great_circle_miles
from faremill.functions.parsing import (
    parse_dollars,
    parse_number,
    parse_time,
    split_fields,
    unquote,
)
from faremill.functions.periods import (
    FREQUENCIES,
    hours_between,
    period_index,
    period_start,
    periods_of_year,
)
from faremill.session import literal_table
from tests.builders import values


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(column_fn, sql_type, inputs):
        df = literal_table(spark, enumerate(inputs), f"number int, value {sql_type}")
        return values(
            df.withColumn("result", column_fn(F.col("value"))), "result", "number"
        )

    return evaluate_expression


def test_parse_time_preserves_wall_clock_time(evaluate):
    cases = {
        "01/01/2015 12:00:00 AM": datetime(2015, 1, 1),
        "01/01/2015 12:30:00 PM": datetime(2015, 1, 1, 12, 30),
        "12/12/2015 11:12:12 PM": datetime(2015, 12, 12, 23, 12, 12),
        "3/8/2015 2:30:00 AM": datetime(2015, 3, 8, 2, 30),
    }
    assert evaluate(parse_time, "string", cases) == list(cases.values())


def test_parse_time_returns_null_for_malformed_input(evaluate):
    inputs = [
        "02/30/2015 01:00:00 AM",
        "13/01/2015 01:00:00 AM",
        "01/01/2015 13:00:00 PM",
        "01/01/0000 01:00:00 AM",
    ]
    inputs += [
        "2015-01-01 01:00:00",
        " 01/01/2015 01:00:00 AM",
        "01/01/2015 01:00:00 AM\N{LINE SEPARATOR}",
        "",
        None,
    ]
    assert set(evaluate(parse_time, "string", inputs)) == {None}


def test_parses_numbers_and_dollar_amounts(evaluate):
    inputs = [
        "13.75",
        "-0.5",
        "$13.75",
        "-$9.25",
        "$1,200.00",
        " 1",
        "1d",
        "\N{ARABIC-INDIC DIGIT ONE}",
        None,
    ]
    assert evaluate(parse_number, "string", inputs) == [13.75, -0.5, *[None] * 7]
    assert evaluate(parse_dollars, "string", inputs) == [
        13.75,
        -0.5,
        13.75,
        -9.25,
        *[None] * 5,
    ]


def test_split_fields_enforces_strict_csv_quoting(evaluate):
    cases = {
        "a,,b ,": ["a", None, "b ", None],
        '"a,b","","""",c\\': ["a,b", None, '"', "c\\"],
        '"' + 'x""' * 50_000 + '"': ['x"' * 50_000],
        '"open,b': None,
        'a"b,c': None,
        '"a" ,b': None,
    }
    assert evaluate(
        lambda line: F.transform(split_fields(line), unquote), "string", cases
    ) == list(cases.values())


def test_great_circle_distance(evaluate):
    def compute_miles(coords):
        return great_circle_miles([coords[0], coords[1]], [coords[2], coords[3]])

    point_pairs = [
        [41.0, -87.0, 42.0, -87.0],
        [41.0, None, 42.0, -87.0],
        [2.5, 0.0, -2.5, 180.0],
    ]
    assert evaluate(compute_miles, "array<double>", point_pairs) == pytest.approx(
        [69.097585, 0.0, 12437.5653]
    )


def test_duration_buckets(evaluate):
    seconds = [0.0, 599.9, 600.0, 3599.0, 3600.0, 7200.0, -0.1, None]
    assert evaluate(bucket_start, "double", seconds) == [
        0,
        0,
        600,
        3000,
        3600,
        7200,
        None,
        None,
    ]
    labels = [
        "00 min ~ 10 min",
        "50 min ~ 00 min",
        "01 hr ~ 02 hr",
        "23 hr ~ 00 hr",
        "01 hr ~ 02 hr",
    ]
    assert evaluate(bucket_label, "long", [0, 3000, 3600, 82_800, 90_000]) == labels


def test_federal_holidays_match_pandas_over_four_decades(spark):
    start_date = date(1980, 1, 1)
    end_date = date(2020, 12, 31)
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start_date), F.lit(end_date))).alias("day")
    )
    holidays_by_date = dict(
        days.where(is_federal_holiday(F.col("day")))
        .select("day", federal_holiday(F.col("day")))
        .collect()
    )
    assert set(holidays_by_date) == set(
        USFederalHolidayCalendar().holidays(start_date, end_date).date
    )
    assert [
        holidays_by_date[day]
        for day in (date(2010, 12, 31), date(2015, 7, 3), date(2016, 5, 30))
    ] == [
        "new_year",
        "independence",
        "memorial",
    ]


def test_daytime_bounds_are_exclusive(evaluate):
    timestamps = [
        datetime.fromisoformat(f"2015-03-08 {time}")
        for time in ("06:00:00", "06:00:01", "18:59:59", "19:00:00")
    ]
    assert evaluate(is_daytime, "timestamp_ntz", [*timestamps, None]) == [
        False,
        True,
        True,
        False,
        None,
    ]
    assert evaluate(lambda ts: is_daytime(ts, 5, 18), "timestamp_ntz", timestamps) == [
        True,
        True,
        False,
        False,
    ]


def test_hours_between_ignores_daylight_saving(evaluate):
    interval = [datetime(2015, 3, 8, 1), datetime(2015, 3, 8, 4, 30)]
    assert evaluate(
        lambda pair: hours_between(pair[0], pair[1]), "array<timestamp_ntz>", [interval]
    ) == [3.5]


@pytest.mark.parametrize("frequency", FREQUENCIES)
def test_periods_of_year_are_consecutive_and_contain_their_timestamps(
    evaluate, frequency
):
    for year in (1969, 2016):
        hours = (datetime(year + 1, 1, 1) - datetime(year, 1, 1)).days * 24
        timestamps = [
            datetime(year, 1, 1, 0, 30) + timedelta(hours=hour) for hour in range(hours)
        ]
        indexes = evaluate(
            lambda ts: period_index(ts, frequency), "timestamp_ntz", timestamps
        )
        assert list(dict.fromkeys(indexes)) == list(periods_of_year(year, frequency))
        bounds = evaluate(
            lambda index: F.array(
                *(period_start(index + n, frequency) for n in (0, 1))
            ),
            "long",
            indexes,
        )
        assert all(start <= ts < end for ts, (start, end) in zip(timestamps, bounds))
        assert frequency != "week" or {start.weekday() for start, _ in bounds} == {0}


def test_unknown_frequency_raises():
    with pytest.raises(ValueError, match="fortnight"):
        periods_of_year(2015, "fortnight")
