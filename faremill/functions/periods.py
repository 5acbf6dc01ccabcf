"""Calendar periods, numbered so that consecutive periods have consecutive indexes.

All values are derived from date and hour fields. ``date_trunc`` would convert wall-clock timestamps through the
session time zone and shift those that fall in a daylight saving gap.
"""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

FREQUENCIES = ("hour", "day", "week", "month", "quarter", "year")

_MONTHS_PER_PERIOD = {"month": 1, "quarter": 3, "year": 12}
_EPOCH = date(1970, 1, 1)
_DAYS_FROM_MONDAY_TO_EPOCH = _EPOCH.weekday()


@dataclass(frozen=True)
class Every:
    """A frequency of ``count`` calendar units, anchored at the unit containing 1 January of ``year``."""

    count: int
    unit: str
    year: int = _EPOCH.year

    def __post_init__(self):
        _validate_frequency(self.unit)
        if self.count < 1:
            raise ValueError(
                f"a period needs at least one {self.unit}, not {self.count}"
            )

    @property
    def first_unit(self) -> int:
        """The index of the first unit in period 0."""
        return periods_of_year(self.year, self.unit).start

    def within(self, year: int) -> tuple[range, "Every"]:
        """Anchor a copy of this frequency at ``year``, and return that year's period indexes and the copy."""
        anchored = replace(self, year=year)
        return periods_of_year(year, anchored), anchored


# One of ``FREQUENCIES``, or a multiple of one.
type Frequency = str | Every


def period_index(timestamp: Column | str, frequency: Frequency) -> Column:
    """Return the index of the period containing ``timestamp``. Weeks begin on Monday."""
    if isinstance(frequency, Every):
        return F.floor(
            (period_index(timestamp, frequency.unit) - frequency.first_unit)
            / frequency.count
        )
    _validate_frequency(frequency)
    day = F.to_date(timestamp)
    if frequency in _MONTHS_PER_PERIOD:
        return F.floor(
            (F.year(day) * 12 + F.month(day) - 1) / _MONTHS_PER_PERIOD[frequency]
        )
    epoch_days = F.unix_date(day).cast("long")
    if frequency == "week":
        return F.floor((epoch_days + _DAYS_FROM_MONDAY_TO_EPOCH) / 7)
    return epoch_days if frequency == "day" else epoch_days * 24 + F.hour(timestamp)


def period_first_day(index: Column, frequency: Frequency) -> Column:
    """Return the start date of the period with this index."""
    index, unit = _period_offset_and_unit(index, frequency)
    if unit in _MONTHS_PER_PERIOD:
        epoch_months = index * _MONTHS_PER_PERIOD[unit] - _EPOCH.year * 12
        return F.add_months(F.lit(_EPOCH), epoch_months.cast("int"))
    if unit == "week":
        return F.date_from_unix_date(index * 7 - _DAYS_FROM_MONDAY_TO_EPOCH)
    return F.date_from_unix_date(index if unit == "day" else F.floor(index / 24))


def period_start(index: Column, frequency: Frequency) -> Column:
    """Return the start timestamp of the period with this index."""
    index, unit = _period_offset_and_unit(index, frequency)
    midnight = period_first_day(index, unit).cast("timestamp_ntz")
    if unit != "hour":
        return midnight
    return midnight + F.make_dt_interval(hours=F.pmod(index, F.lit(24)).cast("int"))


def periods_of_year(year: int, frequency: Frequency) -> range:
    """Return the indexes of all periods that overlap a calendar year."""
    if isinstance(frequency, Every):
        units = periods_of_year(year, frequency.unit)
        first, last = (
            (unit - frequency.first_unit) // frequency.count
            for unit in (units[0], units[-1])
        )
        return range(first, last + 1)
    _validate_frequency(frequency)
    if frequency in _MONTHS_PER_PERIOD:
        periods_per_year = 12 // _MONTHS_PER_PERIOD[frequency]
        return range(year * periods_per_year, (year + 1) * periods_per_year)
    first, last = (
        (day - _EPOCH).days for day in (date(year, 1, 1), date(year, 12, 31))
    )
    if frequency == "week":
        return range(
            (first + _DAYS_FROM_MONDAY_TO_EPOCH) // 7,
            (last + _DAYS_FROM_MONDAY_TO_EPOCH) // 7 + 1,
        )
    periods_per_day = 1 if frequency == "day" else 24
    return range(first * periods_per_day, (last + 1) * periods_per_day)


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional wall-clock hours between two ``timestamp_ntz`` values."""
    return (end - start).cast("decimal(18, 6)").cast("double") / 3600


def _period_offset_and_unit(index: Column, frequency: Frequency) -> tuple[Column, str]:
    if isinstance(frequency, Every):
        return index * frequency.count + frequency.first_unit, frequency.unit
    _validate_frequency(frequency)
    return index, frequency


def _validate_frequency(frequency: str) -> None:
    if frequency not in FREQUENCIES:
        raise ValueError(f"frequency must be one of {FREQUENCIES}, not {frequency!r}")
