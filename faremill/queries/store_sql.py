"""DuckDB SQL equivalents of the queries in ``queries.store``."""

from faremill.queries.cleaning_sql import TRIP, screened_trips_sql
from faremill.queries.periods_sql import period_stats_sql
from faremill.schema import TRIP_SCHEMA
from faremill.sources.exports import HEADERS

_WITH_BATCHES = f"(SELECT {TRIP} FROM trips UNION ALL SELECT {TRIP} FROM trip_batches)"

LOAD_TRIP_RANGE = f"SELECT {TRIP} FROM trips WHERE trip_start_timestamp BETWEEN '2015-01-01' AND '2015-02-01'"

LOAD_TRIP_YEAR = f"SELECT {TRIP} FROM trips WHERE year(trip_start_timestamp) = 2015"

TRIP_HEALTH_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{field.name}' AS column_name, {position} AS column_no,
        '{field.dataType.simpleString()}' AS data_type, count(*) AS row_count,
        count(*) FILTER ({field.name} IS NULL) AS null_count,
        null_count / nullif(row_count, 0) AS null_share, null_count > 0 AS has_nulls
    FROM trips WHERE trip_start_timestamp BETWEEN '2015-01-01' AND '2015-12-31'"""
    for position, field in enumerate(TRIP_SCHEMA, start=1)
)

PREVIEW_TRIP_ROWS = """
SELECT row_number() OVER (ORDER BY trip_start_timestamp, taxi_id, trip_seconds, trip_miles, fare) - 1 AS row_no,
    trip_start_timestamp, taxi_id, trip_seconds, trip_miles, fare
FROM trips QUALIFY row_no < 10 OR row_no BETWEEN 7180 AND 7190"""

REPEATED_TRIP_REPORT = (
    f"SELECT {TRIP}, count(*) AS copies FROM trips GROUP BY ALL HAVING copies > 1"
)

# Parse each export data line into sixteen fields in schema order, with a rejection reason if it is invalid.
CHECKED_LINES = rf"""
WITH split AS (
    SELECT *, if(regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+'), list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)), NULL) AS fields
    FROM export_lines WHERE file_name LIKE '%.csv' AND file_name NOT LIKE '%/%'
), arranged AS (
    SELECT line.*, header.fields AS titles,
        list_transform({list(HEADERS)},
            lambda title: nullif(line.fields[list_position(header.fields, title)], '')) AS texts
    FROM split AS line LEFT JOIN (FROM split WHERE line_no = 1) AS header USING (file_name)
    WHERE line.line_no > 1 AND line.line_text <> ''
)
SELECT file_name, line_no, line_text, texts, CASE
    WHEN list_sort(list_filter(titles, lambda title: title IN {HEADERS})) IS DISTINCT FROM {sorted(HEADERS)}
        THEN 'header'
    WHEN len(fields) IS DISTINCT FROM len(titles) THEN 'fields'
    WHEN list_bool_or(list_transform(texts[2:3], lambda text: text IS NOT NULL AND (
        NOT regexp_full_match(text, '\d\d?/\d\d?/\d{{4}} (0?[1-9]|1[0-2]):\d\d:[0-5]\d [AP]M')
        OR text LIKE '%/0000 %' OR try_strptime(text, '%m/%d/%Y %I:%M:%S %p') IS NULL))) THEN 'time'
    WHEN list_bool_or(list_transform(
        texts[4:5] || list_transform(texts[6:10], lambda text: replace(text, '$', '')) || texts[13:16],
        lambda text: NOT regexp_full_match(text, '-?\d+(\.\d+)?'))) THEN 'number'
    WHEN NOT EXISTS (FROM taxi_codes WHERE raw_id = texts[1]) THEN 'unknown_taxi' END AS reason
FROM arranged"""

EXPORT_LINE_REJECTS = f"SELECT file_name, line_no, reason, line_text FROM ({CHECKED_LINES}) WHERE reason IS NOT NULL"

MERGE_TRIP_BATCHES = f"""
SELECT {TRIP}, min(batch_date) AS batch_date
FROM (FROM trip_batches UNION ALL BY NAME FROM trips) GROUP BY {TRIP} HAVING count(batch_date) = count(*)"""

REFRESH_CLEAN_TRIPS = f"""
WITH earlier AS (SELECT {TRIP}, trip_year FROM ({screened_trips_sql("trips")}) WHERE dropped_at = 8),
later AS (SELECT {TRIP}, trip_year FROM ({screened_trips_sql(_WITH_BATCHES)}) WHERE dropped_at = 8)
SELECT *, 'added' AS change_kind FROM (FROM later EXCEPT FROM earlier)
UNION ALL SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later)"""

UPSERT_MONTHLY_STATS = f"""
SELECT * FROM ({period_stats_sql(_WITH_BATCHES)}) LEFT JOIN (
    SELECT taxi_id, date_trunc('month', trip_start_timestamp)::DATE AS month_start,
        max(batch_date) AS last_batch_date
    FROM trip_batches GROUP BY ALL
) USING (taxi_id, month_start)"""
