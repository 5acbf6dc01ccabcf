"""Trip duration buckets: 10-minute buckets for the first hour, then 1-hour buckets."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
TEN_MINUTES = 600


def bucket_start(seconds: Column) -> Column:
    """Return the lower bound of a duration's bucket, or null if the duration is null or negative."""
    width = _bucket_width(seconds)
    return F.when(seconds >= 0, F.try_multiply(F.floor(seconds / width), width))


def bucket_end(start: Column) -> Column:
    """Return the exclusive upper bound of the bucket that begins at ``start``."""
    return start + _bucket_width(start)


def bucket_label(start: Column) -> Column:
    """Format a bucket's bounds as a label such as ``50 min ~ 00 min``. Minutes wrap at 60 and hours at 24."""
    bounds = (start, bucket_end(start))
    minute_label = F.format_string(
        "%02d min ~ %02d min", *(F.floor(bound % HOUR / 60) for bound in bounds)
    )
    hour_label = F.format_string(
        "%02d hr ~ %02d hr", *(F.floor(bound % (24 * HOUR) / HOUR) for bound in bounds)
    )
    return F.when(start < HOUR, minute_label).otherwise(hour_label)


def _bucket_width(seconds: Column) -> Column:
    return F.when(seconds < HOUR, TEN_MINUTES).otherwise(HOUR)
