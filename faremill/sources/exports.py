"""Parsing and line-level validation of raw CSV exports, using each file's own header.

Validated lines have the sixteen trip columns and a rejection ``reason``, which is null for valid lines:

- ``blank``: the line is empty. It is skipped, but not reported.
- ``header``: the file's first line does not name each of the sixteen columns exactly once.
- ``fields``: a quote is unclosed or misplaced, or the line has more or fewer fields than the header.
- ``time``, ``number``: a non-empty field cannot be parsed.
- ``unknown_taxi``: the dictionary has no code for the line's raw ID.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faremill.functions.logic import any_of, first_match
from faremill.functions.parsing import (
    parse_dollars,
    parse_number,
    parse_time,
    split_fields,
    unquote,
)
from faremill.operators.joins import (
    broadcast_if_small,
    is_broadcastable,
    skew_join_with_sampling,
)
from faremill.schema import (
    AMOUNTS,
    DROPOFF,
    END,
    MILES,
    PICKUP,
    SECONDS,
    START,
    TAXI,
    TRIP_COLUMNS,
)
from faremill.session import materialize
from faremill.sources.dictionary import RAW_ID
from faremill.sources.lines import FILE, TEXT

# CSV header names of the sixteen trip columns, in trip table order.
HEADERS = (
    "Taxi ID",
    "Trip Start Timestamp",
    "Trip End Timestamp",
    "Trip Seconds",
    "Trip Miles",
    "Fare",
    "Tips",
    "Tolls",
    "Extras",
    "Trip Total",
    "Payment Type",
    "Company",
    "Pickup Centroid Latitude",
    "Pickup Centroid Longitude",
    "Dropoff Centroid Latitude",
    "Dropoff Centroid Longitude",
)
LINE_NO = "line_no"
REASON = "reason"
WAITING = "waiting_trip"
REJECT_COLUMNS = (FILE, LINE_NO, REASON, TEXT)
MALFORMED = ("fields", "time", "number")

_SUFFIX = ".csv"
_PARSERS = {
    **dict.fromkeys((START, END), parse_time),
    **dict.fromkeys((SECONDS, MILES, *PICKUP, *DROPOFF), parse_number),
    **dict.fromkeys(AMOUNTS, parse_dollars),
}


def is_export(name: str) -> bool:
    """Return whether a file is an export: a ``.csv``, in lower case, directly in the export folder."""
    return name.endswith(_SUFFIX) and "/" not in name


def validate_files(lines: DataFrame, codes: DataFrame) -> DataFrame:
    """Validate the output of ``read_lines``. Headers of any length are extracted on the executors.

    A raw ID with multiple codes produces one row per code. The result has no line numbers; save it, then call
    ``number_lines`` to add them.
    """
    first_splits = lines.where(_is_export_file() & (F.col("_split") == 0))
    layouts = materialize(
        _parse_headers(
            first_splits.groupBy(FILE).agg(F.min_by(TEXT, "_serial").alias("_header"))
        )
    )
    # Safe to broadcast: one small row per file.
    return _parse_and_validate(
        lines.join(F.broadcast(layouts), FILE, "left"), codes, "_serial"
    )


def number_lines(saved_lines: DataFrame) -> DataFrame:
    """Add ``line_no`` to the saved output of ``validate_files``, using the line count of each file split."""
    split_line_count = F.max("_serial") - F.min("_serial") + 1
    cumulative_count = F.sum(split_line_count).over(
        Window.partitionBy(FILE).orderBy("_split")
    )
    offsets = saved_lines.groupBy(FILE, "_split").agg(
        (cumulative_count - F.max("_serial")).alias("_shift")
    )
    joined = saved_lines.join(broadcast_if_small(offsets), [FILE, "_split"])
    return joined.withColumn(LINE_NO, F.col("_serial") + F.col("_shift")).drop(
        "_split", "_serial", "_shift"
    )


def validate_lines(lines: DataFrame, codes: DataFrame) -> DataFrame:
    """Validate exports given as a DataFrame of ``file_name``, ``line_no`` and ``line_text``."""
    lines = lines.where(_is_export_file())
    layouts = _parse_headers(
        lines.where(F.col(LINE_NO) == 1).select(FILE, F.col(TEXT).alias("_header"))
    )
    return _parse_and_validate(
        lines.join(broadcast_if_small(layouts), FILE, "left"), codes, LINE_NO
    )


def accepted_trips(validated_lines: DataFrame) -> DataFrame:
    """Return the trips from lines that passed validation."""
    return validated_lines.where(F.col(REASON).isNull()).select(*TRIP_COLUMNS)


def rejected_lines(numbered_lines: DataFrame) -> DataFrame:
    """Return the export data lines that failed validation, with their original text and rejection reason.

    Lines rejected only for a missing taxi code also include the parsed trip in ``waiting_trip``.
    """
    is_rejected = _is_export_file() & (F.col(LINE_NO) > 1) & (F.col(REASON) != "blank")
    pending_trip = F.when(
        F.col(REASON) == "unknown_taxi", F.struct(RAW_ID, *TRIP_COLUMNS[1:])
    )
    return numbered_lines.where(is_rejected).select(
        *REJECT_COLUMNS, pending_trip.alias(WAITING)
    )


def unknown_taxis(validated_lines: DataFrame) -> DataFrame:
    """Count the lines rejected only for a missing taxi code, as ``lost_lines`` per raw ID."""
    unmatched = validated_lines.where(
        (F.col(REASON) == "unknown_taxi") & F.col(RAW_ID).isNotNull()
    )
    return unmatched.groupBy(RAW_ID).agg(F.count("*").alias("lost_lines"))


def file_report(numbered_lines: DataFrame) -> DataFrame:
    """Return one row per file with its line counts and its ``status`` under all-or-nothing loading."""
    reason, line_no = F.col(REASON), F.col(LINE_NO)
    is_malformed = reason.isin(*MALFORMED) & (line_no > 1)
    status = first_match(
        {
            "skipped": ~_is_export_file(),
            "bad_header": ~F.bool_and("_header_valid"),
            "malformed": F.count_if(is_malformed) > 0,
            "loaded": F.lit(True),
        }
    )
    return numbered_lines.groupBy(FILE).agg(
        status.alias("status"),
        (F.max(line_no) - 1 - F.count_if((reason == "blank") & (line_no > 1))).alias(
            "data_lines"
        ),
        F.count_if(is_malformed).alias("malformed_lines"),
        F.min(F.when(is_malformed, line_no)).alias("first_malformed_line"),
        F.count_if(reason == "unknown_taxi").alias("unknown_taxi_lines"),
        F.when(status == "loaded", F.count_if(reason.isNull()))
        .otherwise(0)
        .alias("stored_rows"),
    )


def _is_export_file() -> Column:
    return F.col(FILE).endswith(_SUFFIX) & ~F.col(FILE).contains("/")


def _parse_headers(headers: DataFrame) -> DataFrame:
    """Replace ``_header`` with its field count, the position of each trip column and a validity flag."""
    names = F.col("_names")
    required_names = F.lit(list(HEADERS))
    positions = F.transform(
        required_names, lambda header: F.array_position(names, header).cast("int")
    )
    match_count = F.array_size(F.filter(names, lambda name: name.isin(*HEADERS)))
    is_valid = (F.array_min(positions) > 0) & (match_count == len(HEADERS))
    return (
        headers.withColumn(
            "_names", F.transform(split_fields(F.col("_header")), unquote)
        )
        .withColumns(
            {
                "_width": F.array_size(names),
                "_positions": positions,
                "_header_valid": is_valid.eqNullSafe(True),
            }
        )
        .drop("_header", "_names")
    )


def _parse_and_validate(
    lines: DataFrame, codes: DataFrame, salt_column: str
) -> DataFrame:
    columns = [RAW_ID, *TRIP_COLUMNS[1:]]
    raw_values = {
        f"_text_{name}": unquote(F.get("_fields", F.col("_positions")[index] - 1))
        for index, name in enumerate(columns)
    }
    parsed_values = [
        _PARSERS.get(name, F.lit)(F.col(f"_text_{name}")).alias(name)
        for name in columns
    ]

    def has_parse_error(*names: str) -> Column:
        return any_of(
            F.col(f"_text_{name}").isNotNull() & F.col(name).isNull() for name in names
        )

    reason = first_match(
        {
            "blank": F.col(TEXT) == "",
            "header": ~F.col("_header_valid").eqNullSafe(True),
            "fields": ~F.array_size("_fields").eqNullSafe(F.col("_width")),
            "time": has_parse_error(START, END),
            "number": has_parse_error(*_PARSERS),
        }
    )
    # The generators (explode, inline) block predicate pushdown, which would repeat parsing for every field reference.
    fields = F.explode(F.array(split_fields(F.col(TEXT))))
    parsed = (
        lines.withColumn("_fields", fields)
        .withColumns(raw_values)
        .select("*", F.inline(F.array(F.struct(*parsed_values))))
        .withColumn(REASON, reason)
        .drop("_fields", "_width", "_positions", *raw_values)
        .withColumn(RAW_ID, F.when(F.col(REASON).isNull(), F.col(RAW_ID)))
    )
    return (
        _join_taxi_codes(parsed, codes.select(RAW_ID, TAXI), salt_column)
        .withColumn(
            REASON, F.coalesce(REASON, F.when(F.col(TAXI).isNull(), "unknown_taxi"))
        )
        .withColumn(TEXT, F.when(F.col(REASON).isNotNull(), F.col(TEXT)))
    )


def _join_taxi_codes(
    parsed: DataFrame, codes: DataFrame, salt_column: str
) -> DataFrame:
    """Left-join the taxi codes, salting hot and null join keys if the dictionary is too large to broadcast."""
    if is_broadcastable(codes):
        return parsed.join(F.broadcast(codes), RAW_ID, "left")
    return skew_join_with_sampling(
        parsed, codes, [RAW_ID], spread_by=[salt_column], how="left"
    )
