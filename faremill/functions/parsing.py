"""Strict parsers for CSV exports. Malformed input returns null so that a bad line cannot fail a job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear in the length of a line.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_RECORD = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
_NUMBER = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
# Month/day/year on a 12-hour clock, such as 03/07/2015 08:15:00 PM or 3/7/2015 8:15:00 PM.
_TIME = r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4}) ((?:0?[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9]) [AP]M\z"


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, keeping quotes. Return null if a quote is unclosed or in an unquoted field.

    Spark's CSV reader is unsuitable here because it silently repairs malformed quotes.
    """
    regex_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD), regex_fields
    )


def unquote(field: Column) -> Column:
    """Unquote and unescape a field from ``split_fields``. Return null if it is empty."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def parse_number(text: Column) -> Column:
    """Parse a plain decimal number with no exponent, separators or padding."""
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def parse_dollars(text: Column) -> Column:
    """Parse a dollar amount such as ``$9.25``, ``-$9.25`` or ``9.25``."""
    return parse_number(F.replace(text, F.lit("$")))


def parse_time(text: Column) -> Column:
    """Parse an export timestamp as ``timestamp_ntz``, with no time zone conversion. Return null if it is invalid."""
    iso_text = F.regexp_replace(text, rf"(?s){_TIME}|.+", "$3-$1-$2 $4")
    hour_offset = F.when(text.endswith("PM"), 12).otherwise(0) - F.when(
        text.contains(" 12:"), 12
    ).otherwise(0)
    return iso_text.try_cast("timestamp_ntz") + F.expr("INTERVAL 1 HOUR") * hour_offset
