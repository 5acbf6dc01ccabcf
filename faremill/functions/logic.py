"""Conditional and aggregate expressions with explicit handling of null or empty inputs."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Return false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Return true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def first_match(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none is true."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items())
    )


def map_lookup(mapping: Mapping, key: Column) -> Column:
    """Look up ``key`` in a small mapping, returning null if it is not found."""
    return F.coalesce(
        *(F.when(key == map_key, value) for map_key, value in mapping.items()),
        F.lit(None)
    )


def sum_or_zero(values: Column | str) -> Column:
    """Return the sum of the non-null values in a group, or 0 if there are none."""
    return F.coalesce(F.sum(values), F.lit(0))
