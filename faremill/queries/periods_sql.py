"""DuckDB SQL equivalents of the queries in ``queries.periods``."""

_HOLIDAYS = """
    WITH years AS (
        SELECT unnest(range(min(year(trip_start_timestamp)), max(year(trip_start_timestamp)) + 2)) AS y FROM trips
    ), fixed AS (
        SELECT unnest(['new_year', 'independence', 'veterans', 'christmas']) AS holiday_name,
            unnest([make_date(y, 1, 1), make_date(y, 7, 4), make_date(y, 11, 11), make_date(y, 12, 25)]) AS d
        FROM years
    ), floating AS (
        SELECT y, unnest(['mlk', 'presidents', 'memorial', 'labor', 'columbus', 'thanksgiving']) AS holiday_name,
            make_date(y, unnest([1, 2, 6, 9, 10, 11]), 1) AS first_day, unnest([1, 1, 1, 1, 1, 4]) AS day_of_week,
            unnest([3, 3, 0, 1, 2, 4]) AS nth
        FROM years
    )
    SELECT d + CASE isodow(d) WHEN 6 THEN -1 WHEN 7 THEN 1 ELSE 0 END AS holiday_date, holiday_name FROM fixed
    UNION ALL
    SELECT first_day + ((day_of_week - isodow(first_day) + 7) % 7 + 7 * (nth - 1))::INT, holiday_name
    FROM floating WHERE holiday_name <> 'mlk' OR y >= 1986"""


def _calendar_flags_sql(trips: str, holidays: str = _HOLIDAYS) -> str:
    return f"""
    SELECT *,
        (isodow(trip_start_timestamp) <= 5 AND trip_start_timestamp::DATE NOT IN (
            SELECT holiday_date FROM ({holidays}) WHERE holiday_date IS NOT NULL))::INT AS workday,
        (trip_start_timestamp::TIME > '06:00:00' AND trip_start_timestamp::TIME < '19:00:00')::INT AS daytime
    FROM {trips}"""


def _period_start_sql(trips: str, unit: str = "month") -> str:
    return f"""(
    SELECT *, date_trunc('{unit}', trip_start_timestamp)::DATE AS {unit}_start
    FROM {trips} WHERE trip_start_timestamp IS NOT NULL)"""


def _share_columns_sql(*flags: str) -> str:
    return ", ".join(
        f"if(abs(sum(trip_total)) > 0.005, sum(if({flag} = {value}, coalesce(trip_total, 0), 0))"
        f" / sum(trip_total), 0) AS total_{flag}{value}"
        for flag in flags
        for value in (0, 1)
    )


def period_stats_sql(trips: str, unit: str = "month") -> str:
    """Return SQL that computes the eight trip statistics per taxi and month or week."""
    return f"""
    SELECT taxi_id, {unit}_start, count(trip_total) AS trip_count, coalesce(sum(trip_total), 0) AS total_sum,
        coalesce(avg(trip_total), 0) AS total_mean, coalesce(quantile_cont(trip_total, 0.25), 0) AS total_25p,
        coalesce(quantile_cont(trip_total, 0.5), 0) AS total_50p,
        coalesce(quantile_cont(trip_total, 0.75), 0) AS total_75p,
        coalesce(avg(trip_seconds), 0) AS seconds_mean, coalesce(avg(trip_miles), 0) AS miles_mean
    FROM {_period_start_sql(trips, unit)} GROUP BY ALL"""


def revenue_shares_sql(trips: str, unit: str = "month") -> str:
    """Return SQL that computes the four revenue shares per taxi and period."""
    flagged = _calendar_flags_sql(_period_start_sql(trips, unit))
    return f"SELECT taxi_id, {unit}_start, {_share_columns_sql('daytime', 'workday')} FROM ({flagged}) GROUP BY ALL"


def period_breaks_sql(trips: str, unit: str = "month") -> str:
    """Return SQL that computes active hours and break durations per taxi and period."""
    return f"""
    SELECT taxi_id, {unit}_start, count(*) AS active_hours, coalesce(max(gap), 360) AS max_break_hrs,
        coalesce(sum(gap) // nullif(count(gap), 0), 360)::BIGINT AS avg_break_hrs
    FROM (
        SELECT *,
            date_diff('hour', lag(active) OVER (PARTITION BY taxi_id, {unit}_start ORDER BY active), active) AS gap
        FROM (
            SELECT DISTINCT taxi_id, {unit}_start, date_trunc('hour', trip_start_timestamp) AS active
            FROM {_period_start_sql(trips, unit)})
    ) GROUP BY ALL"""


FEDERAL_HOLIDAYS = f"""
SELECT holiday_date, holiday_name, count(taxi_id) AS row_count, coalesce(sum(trip_total), 0) AS revenue
FROM ({_HOLIDAYS}) LEFT JOIN trips ON trip_start_timestamp::DATE = holiday_date
WHERE holiday_date BETWEEN (SELECT min(trip_start_timestamp)::DATE FROM trips)
    AND (SELECT max(trip_start_timestamp)::DATE FROM trips)
GROUP BY ALL"""

CALENDAR_FLAGS = _calendar_flags_sql("trips")

MONTHLY_TRIP_STATS = period_stats_sql("trips")

REVENUE_SHARES = revenue_shares_sql("trips")

LOCAL_WORKDAY_SHARES = f"""
SELECT taxi_id, month_start, {_share_columns_sql("workday")},
    count(*) FILTER (trip_start_timestamp::DATE IN (SELECT holiday_date FROM local_holidays)) AS holiday_rows
FROM ({_calendar_flags_sql(_period_start_sql("trips"), "FROM local_holidays")}) GROUP BY taxi_id, month_start"""

BREAK_HOURS = f"""
WITH active AS ({period_breaks_sql("trips")}), every_month AS (
    SELECT taxi_id, unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH))::DATE AS month_start
    FROM (SELECT DISTINCT taxi_id, min(month_start) OVER () AS first_month, max(month_start) OVER () AS last_month
        FROM active)
)
SELECT taxi_id, month_start, coalesce(max_break_hrs, 720) AS max_break_hrs,
    coalesce(avg_break_hrs, 720) AS avg_break_hrs
FROM every_month LEFT JOIN active USING (taxi_id, month_start)"""

IDLE_TIME_BETWEEN_TRIPS = f"""
SELECT taxi_id, month_start, count(*) AS timed_trips, max(if(gap < 0, 0, gap)) AS max_idle_hrs,
    avg(if(gap < 0, 0, gap)) AS avg_idle_hrs
FROM (
    SELECT *, epoch(trip_start_timestamp - lag(trip_end_timestamp) OVER (
        PARTITION BY taxi_id, month_start ORDER BY trip_start_timestamp, trip_end_timestamp)) / 3600 AS gap
    FROM {_period_start_sql("trips")} WHERE trip_end_timestamp >= trip_start_timestamp
) GROUP BY ALL"""

WORKING_AREA_FEATURES = f"""
SELECT taxi_id, month_start, count(*) AS located_trips, count(DISTINCT (lat, lon)) AS pickup_points,
    any_value(mid_lat) AS centre_latitude, any_value(mid_lon) AS centre_longitude,
    avg(7918 * asin(sqrt(pow(sin(radians(mid_lat - lat) / 2), 2)
        + cos(radians(lat)) * cos(radians(mid_lat)) * pow(sin(radians(mid_lon - lon) / 2), 2)))) AS radius_miles
FROM (
    SELECT taxi_id, month_start, pickup_centroid_latitude AS lat, pickup_centroid_longitude AS lon,
        avg(lat) OVER own_month AS mid_lat, avg(lon) OVER own_month AS mid_lon
    FROM {_period_start_sql("trips")} WHERE lat IS NOT NULL AND lon IS NOT NULL
    WINDOW own_month AS (PARTITION BY taxi_id, month_start)
) GROUP BY ALL"""

REVENUE_BY_FREQUENCY = " UNION ALL ".join(
    f"""
    SELECT '{unit}' AS frequency, taxi_id, period_start,
        1 + date_diff('{unit}', min(period_start) OVER (), period_start) AS period_no, trip_count, revenue
    FROM (
        SELECT taxi_id, date_trunc('{unit}', trip_start_timestamp)::TIMESTAMP AS period_start,
            count(trip_total) AS trip_count, coalesce(sum(trip_total), 0) AS revenue
        FROM trips WHERE trip_start_timestamp IS NOT NULL GROUP BY ALL)"""
    for unit in ("hour", "day", "week", "month", "quarter", "year")
)

MERGE_FEATURE_BLOCKS = f"""
SELECT *, len(list_filter([trip_count, total_daytime0, max_break_hrs, timed_trips, located_trips],
    lambda value: value IS NOT NULL))::INT AS blocks_present
FROM ({MONTHLY_TRIP_STATS})
FULL JOIN ({REVENUE_SHARES}) USING (taxi_id, month_start)
FULL JOIN ({BREAK_HOURS}) USING (taxi_id, month_start)
FULL JOIN ({IDLE_TIME_BETWEEN_TRIPS}) USING (taxi_id, month_start)
FULL JOIN ({WORKING_AREA_FEATURES}) USING (taxi_id, month_start)"""
