"""Arithmetic on short series stored in array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_sum(values: Column | str) -> Column:
    """Return the sum of an array's elements as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def array_mean(values: Column | str) -> Column:
    """Return the mean of an array's elements, or null if it is empty."""
    return F.try_divide(array_sum(values), F.array_size(values))


def array_dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two arrays of equal length."""
    return array_sum(F.zip_with(left, right, lambda x, y: x * y))
