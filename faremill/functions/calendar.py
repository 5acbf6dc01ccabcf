"""Column expressions for US federal holidays and day/night classification.

A holiday is identified by its month, day and weekday. These are encoded as an integer key and checked against
a set, so flagging trips needs neither a join nor a range of years.
"""

from calendar import FRIDAY, MONDAY, THURSDAY
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from faremill.functions.logic import any_of, first_match

# Federal holidays on a fixed date: (month, day).
FIXED_HOLIDAYS = {
    "new_year": (1, 1),
    "independence": (7, 4),
    "veterans": (11, 11),
    "christmas": (12, 25),
}
# Federal holidays on a weekday: (month, weekday, earliest day of the month on which it can fall).
FLOATING_HOLIDAYS = {
    "mlk": (1, MONDAY, 15),
    "presidents": (2, MONDAY, 15),
    "memorial": (5, MONDAY, 25),
    "labor": (9, MONDAY, 1),
    "columbus": (10, MONDAY, 8),
    "thanksgiving": (11, THURSDAY, 22),
}
# First year of observance, for holidays that have one.
OBSERVED_SINCE = {"mlk": 1986}
HOLIDAYS = (*FIXED_HOLIDAYS, *FLOATING_HOLIDAYS)


def is_weekday(day: Column) -> Column:
    """Return whether a date falls on Monday to Friday."""
    return F.weekday(day) <= int(FRIDAY)


def is_federal_holiday(day: Column, names: Sequence[str] = HOLIDAYS) -> Column:
    """Return whether one of the named federal holidays is observed on a date.

    Fixed-date holidays move to the preceding Friday if on a Saturday, or the following Monday if on a Sunday.
    """
    date_key = _encode_date_key(F.month(day), F.dayofmonth(day), F.weekday(day))
    is_always_observed = date_key.isin(
        [
            key
            for name in names
            if name not in OBSERVED_SINCE
            for key in _get_observed_date_keys(name)
        ]
    )
    names_with_start_year = (name for name in names if name in OBSERVED_SINCE)
    return is_always_observed | any_of(
        date_key.isin(_get_observed_date_keys(name))
        & (F.year(day) >= OBSERVED_SINCE[name])
        for name in names_with_start_year
    )


def federal_holiday(day: Column) -> Column:
    """Return the name of the federal holiday observed on a date, or null."""
    return first_match({name: is_federal_holiday(day, [name]) for name in HOLIDAYS})


def is_daytime(moment: Column, night_end: int = 6, night_start: int = 19) -> Column:
    """Return whether the time of day is between the hours ``night_end`` and ``night_start``, both exclusive."""
    time_of_day = moment - F.to_date(moment).cast("timestamp_ntz")
    day_start, day_end = (
        F.make_dt_interval(hours=F.lit(hour)) for hour in (night_end, night_start)
    )
    return (time_of_day > day_start) & (time_of_day < day_end)


def _encode_date_key[T: (int, Column)](month: T, day: T, weekday: T) -> T:
    return month * 1000 + day * 10 + weekday


def _get_observed_date_keys(name: str) -> list[int]:
    if name in FLOATING_HOLIDAYS:
        month, weekday, earliest_day = FLOATING_HOLIDAYS[name]
        return [
            _encode_date_key(month, day, weekday)
            for day in range(earliest_day, earliest_day + 7)
        ]
    holiday_date = date(2001, *FIXED_HOLIDAYS[name])
    one_day = timedelta(days=1)
    unshifted_dates = [(holiday_date, weekday) for weekday in range(MONDAY, FRIDAY + 1)]
    observed_dates = [
        (holiday_date - one_day, FRIDAY),
        *unshifted_dates,
        (holiday_date + one_day, MONDAY),
    ]
    return [
        _encode_date_key(day.month, day.day, weekday) for day, weekday in observed_dates
    ]
