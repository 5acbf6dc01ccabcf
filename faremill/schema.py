"""Column names and schema of the trip table."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TAXI = "taxi_id"
START = "trip_start_timestamp"
END = "trip_end_timestamp"
SECONDS = "trip_seconds"
MILES = "trip_miles"
TOTAL = "trip_total"
BATCH_DATE = "batch_date"

AMOUNTS = ("fare", "tips", "tolls", "extras", TOTAL)
PICKUP = ("pickup_centroid_latitude", "pickup_centroid_longitude")
DROPOFF = ("dropoff_centroid_latitude", "dropoff_centroid_longitude")

TRIP_SCHEMA = StructType(
    [
        StructField(TAXI, LongType()),
        *(StructField(name, TimestampNTZType()) for name in (START, END)),
        *(StructField(name, DoubleType()) for name in (SECONDS, MILES, *AMOUNTS)),
        *(StructField(name, StringType()) for name in ("payment_type", "company")),
        *(StructField(name, DoubleType()) for name in (*PICKUP, *DROPOFF)),
    ]
)
TRIP_COLUMNS = tuple(TRIP_SCHEMA.fieldNames())

# Trips that arrive after the initial load also include their batch's delivery date.
BATCH_SCHEMA = StructType([*TRIP_SCHEMA, StructField(BATCH_DATE, DateType())])
