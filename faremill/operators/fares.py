"""Tariff-based fare model, and rules that flag trips whose actual fare deviates from it."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faremill.functions.geo import great_circle_miles
from faremill.functions.logic import any_of, flag
from faremill.schema import AMOUNTS, DROPOFF, MILES, PICKUP, SECONDS, TOTAL

FARE_MODEL_COLUMNS = ("model_miles", "model_fare", "abs_fare_diff", "abs_pct_diff")
FARE_FLAG = "model_outliers"
RULE_METRICS = (SECONDS, MILES, *AMOUNTS, *PICKUP, *DROPOFF, *FARE_MODEL_COLUMNS)


@dataclass(frozen=True)
class Tariff:
    """Meter rates in dollars. Defaults to the city's rates, with a flat allowance for surcharges."""

    flag_pull: float = 3.25
    per_mile: float = 2.25
    per_tick: float = 0.25
    tick_seconds: float = 36.0
    allowance: float = 3.5

    def price(self, miles: Column, seconds: Column) -> Column:
        """Return the expected fare for a distance and duration."""
        time_charge = self.per_tick * seconds / self.tick_seconds
        return self.flag_pull + self.per_mile * miles + time_charge + self.allowance


@dataclass(frozen=True)
class FareRule:
    """Matches trips whose ``metric`` is at least ``min_value`` and whose total is at most ``max_total``."""

    metric: str
    min_value: float
    max_total: float | None = None

    def hits(self) -> Column:
        """Return whether the rule matches a trip with fare model columns. An unknown metric never matches."""
        if self.metric not in RULE_METRICS:
            return F.lit(False)
        applies = (
            F.col(TOTAL).isNotNull()
            if self.max_total is None
            else F.col(TOTAL) <= self.max_total
        )
        return applies & (F.col(self.metric) >= self.min_value)


# Flag fares that deviate from the model by at least $50 on a trip of up to $200, or by at least 100% on any trip.
STANDARD_RULES = (
    FareRule("abs_fare_diff", 50.0, max_total=200.0),
    FareRule("abs_pct_diff", 1.0),
)


def add_modelled_fares(trips: DataFrame, tariff: Tariff = Tariff()) -> DataFrame:
    """Add the great-circle distance, the modelled fare and the actual fare's deviation from it.

    Meters often under-report mileage, so the model uses the greater of the metered and great-circle distances.
    """
    model_fare = F.col("model_fare")
    return (
        trips.withColumn("model_miles", great_circle_miles(PICKUP, DROPOFF))
        .withColumn(
            "model_fare", tariff.price(F.greatest(MILES, "model_miles"), F.col(SECONDS))
        )
        .withColumn("abs_fare_diff", F.abs(F.col("fare") - model_fare))
        .withColumn("abs_pct_diff", F.abs(F.try_divide("abs_fare_diff", model_fare)))
    )


def flag_fare_outliers(
    trips: DataFrame,
    rules: Iterable[FareRule] = STANDARD_RULES,
    tariff: Tariff = Tariff(),
) -> DataFrame:
    """Add the fare model columns and ``model_outliers``, which is 1 where any rule matches."""
    return add_modelled_fares(trips, tariff).withColumn(
        FARE_FLAG, flag(any_of(rule.hits() for rule in rules))
    )
