"""Builders for small synthetic trips, exports and training sets used in tests."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from faremill.schema import (
    BATCH_DATE,
    BATCH_SCHEMA,
    END,
    START,
    TAXI,
    TRIP_COLUMNS,
    TRIP_SCHEMA,
)
from faremill.sources.exports import HEADERS

HEADER = ",".join(HEADERS)


def make_trip(
    taxi: int = 1,
    start: str | None = "2015-01-05 08:15",
    total: float | None = 13.75,
    **columns,
) -> dict:
    """Return a two-mile, six-minute trip with a modelled fare of $13.75, applying any column overrides."""
    start_time = start and datetime.fromisoformat(start)
    defaults = {
        TAXI: taxi,
        START: start_time,
        END: start_time and start_time + timedelta(minutes=6),
        "trip_seconds": 360.0,
        "trip_miles": 2.0,
        "fare": total,
        "extras": 0.0,
        "trip_total": total,
        "payment_type": "Cash",
    }
    return dict.fromkeys(TRIP_COLUMNS) | defaults | columns


def make_trip_table(trips: list[dict]) -> pa.Table:
    """Return trips as an Arrow table, including ``batch_date`` if present."""
    schema = BATCH_SCHEMA if trips and BATCH_DATE in trips[0] else TRIP_SCHEMA
    return pa.Table.from_pylist(trips, to_arrow_schema(schema))


def make_trip_df(spark: SparkSession, trips: list[dict]) -> DataFrame:
    """Return trips as a DataFrame, including ``batch_date`` if present."""
    table = make_trip_table(trips)
    return spark.createDataFrame(
        table, BATCH_SCHEMA if BATCH_DATE in table.column_names else TRIP_SCHEMA
    )


def make_export_line(raw_id: str = "cab-a", **fields: str) -> str:
    """Return a valid CSV line matching ``HEADER``, applying any field overrides."""
    default_line = (
        f"{raw_id},01/05/2015 08:15:00 AM,01/05/2015 08:21:00 AM,360,2.0,$13.75,$2.00,$0.00,$1.00,$16.75,"
        "Credit Card,Fleet 3,41.881,-87.633,41.900,-87.626"
    )
    return ",".join(
        (dict(zip(TRIP_COLUMNS, default_line.rsplit(",", 15))) | fields).values()
    )


def write_lines(path: Path, *lines: str, end: str = "\n") -> None:
    """Write lines to a text file, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + end for line in lines).encode())


def write_codes(path: Path, codes: dict[int, str | None]) -> str:
    """Write the taxi code dictionary as JSON and return its path."""
    path.write_text(json.dumps({TAXI: codes}, indent=2))
    return str(path)


def make_taxi_df(
    spark: SparkSession, features: np.ndarray, labels: np.ndarray
) -> tuple[DataFrame, list[str]]:
    """Return a per-taxi DataFrame with features ``x0``, ``x1``, ... and label ``y``, plus the feature column names."""
    feature_cols = [f"x{index}" for index in range(features.shape[1])]
    columns = {
        TAXI: np.arange(len(labels)),
        **dict(zip(feature_cols, features.T.astype(float))),
        "y": labels.astype(float),
    }
    return spark.createDataFrame(pa.table(columns)), feature_cols


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in ascending order."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def values(df: DataFrame, column: str, order_by: str = TAXI) -> list:
    """Collect the values of ``column``, sorted by ``order_by``."""
    return [value for (value,) in df.orderBy(order_by).select(column).collect()]
