"""DuckDB reference SQL for ``queries.cleaning``."""

from faremill.operators.fares import RULE_METRICS
from faremill.schema import TRIP_COLUMNS

TRIP = ", ".join(TRIP_COLUMNS)


def fare_flags_sql(trips: str) -> str:
    """Return SQL that adds the fare model columns and outlier flag to a relation of trips."""
    return f"""
    SELECT *,
        coalesce(7918 * asin(sqrt(
            pow(sin((radians(dropoff_centroid_latitude) - radians(pickup_centroid_latitude)) / 2), 2)
            + cos(radians(pickup_centroid_latitude)) * cos(radians(dropoff_centroid_latitude))
            * pow(sin((radians(dropoff_centroid_longitude) - radians(pickup_centroid_longitude)) / 2), 2)
        )), 0) AS model_miles,
        3.25e0 + 2.25e0 * greatest(model_miles, trip_miles) + 0.25e0 * trip_seconds / 36 + 3.5e0 AS model_fare,
        abs(fare - model_fare) AS abs_fare_diff,
        abs(abs_fare_diff / nullif(model_fare, 0)) AS abs_pct_diff,
        if(trip_total <= 200 AND abs_fare_diff >= 50 OR trip_total IS NOT NULL AND abs_pct_diff >= 1, 1, 0)
            AS model_outliers
    FROM {trips}"""


def _duration_buckets_sql(trips: str) -> str:
    return f"""
    SELECT *, CASE WHEN trip_seconds >= 3600 THEN floor(trip_seconds / 3600) * 3600
                   WHEN trip_seconds >= 0 THEN floor(trip_seconds / 600) * 600 END::BIGINT AS bucket_start
    FROM {trips}"""


def fence_flags_sql(trips: str, training_trips: str, key: str = "bucket_start") -> str:
    """Return SQL that adds the duration bucket, log-scale IQR fences (``low``, ``high``) and outlier flag to trips."""
    return f"""
    SELECT trip.*, low, high,
        CASE WHEN low IS NULL THEN 0 WHEN trip_total <= 0 THEN 1
             WHEN ln(trip_total) < low OR ln(trip_total) > high THEN 1 ELSE 0 END AS iqr_outlier
    FROM ({_duration_buckets_sql(trips)}) AS trip
    LEFT JOIN (
        SELECT {key}, quantile_cont(ln(trip_total), 0.25) AS q1, quantile_cont(ln(trip_total), 0.75) AS q3,
            q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
        FROM ({_duration_buckets_sql(training_trips)}) WHERE trip_total > 0 GROUP BY {key}
    ) USING ({key})"""


def screened_trips_sql(trips: str) -> str:
    """Return SQL for both years' distinct trips with the number of the step that drops each (8 if retained)."""
    return f"""
    WITH checked AS (
        SELECT {TRIP}, year(trip_start_timestamp)::INT AS trip_year, count(*) AS copies,
            CASE WHEN count(*) > 1 THEN 1 WHEN trip_total <= 0.1 THEN 2 WHEN trip_miles >= 1000 THEN 3
                 WHEN extras >= 100 THEN 4 WHEN trip_seconds IS NULL THEN 5 WHEN trip_total IS NULL THEN 6
            END AS failed
        FROM {trips}
        WHERE trip_start_timestamp BETWEEN '2015-01-01' AND '2015-12-31'
            OR trip_start_timestamp BETWEEN '2016-01-01' AND '2016-12-31'
        GROUP BY {TRIP}
    ), plausible AS (FROM checked WHERE failed IS NULL), priced AS ({fare_flags_sql("checked")})
    SELECT *, coalesce(failed, if(model_outliers + iqr_outlier = 2, 7, 8)) AS dropped_at
    FROM ({fence_flags_sql("priced", "plausible", "trip_year, bucket_start")})"""


_SCREENED = screened_trips_sql("trips")
_METRIC_CASES = " ".join(f"WHEN '{metric}' THEN {metric}" for metric in RULE_METRICS)
_RULE_HITS = f"trip_total <= coalesce(max_total, 'infinity') AND CASE metric {_METRIC_CASES} END >= min_value"

CLEAN_TRIPS = f"""
SELECT {TRIP}, model_miles, model_fare, abs_fare_diff, abs_pct_diff, model_outliers, iqr_outlier, trip_year
FROM ({_SCREENED}) WHERE dropped_at = 8"""

CLEANING_AUDIT = f"""
SELECT trip_year, step_no, step_name,
    coalesce(sum(copies) FILTER (dropped_at >= step_no), 0)::BIGINT AS rows_before,
    coalesce(sum(copies) FILTER (dropped_at > step_no), 0)::BIGINT AS rows_after,
    (rows_before - rows_after) / nullif(rows_before, 0) AS drop_ratio
FROM (
    SELECT unnest([2015, 2016]) AS trip_year, *
    FROM (VALUES (1, 'repeats'), (2, 'low_total'), (3, 'long_miles'), (4, 'high_extras'), (5, 'null_seconds'),
        (6, 'null_total'), (7, 'both_flags')) AS steps(step_no, step_name)
) LEFT JOIN ({_SCREENED}) USING (trip_year)
GROUP BY trip_year, step_no, step_name"""

CLEAN_MONTHLY_REVENUE = f"""
SELECT taxi_id, date_trunc('month', trip_start_timestamp)::DATE AS month_start,
    sum(copies)::BIGINT AS stored_rows, count(*) FILTER (dropped_at = 8) AS trip_count,
    stored_rows - trip_count AS removed_rows, coalesce(sum(trip_total) FILTER (dropped_at = 8), 0) AS revenue
FROM ({_SCREENED}) GROUP BY taxi_id, month_start"""

OUTLIER_FLAG_AGREEMENT = f"""
SELECT trip_year, model_outliers, iqr_outlier, count(taxi_id) AS row_count,
    count(taxi_id) / nullif(sum(count(taxi_id)) OVER (PARTITION BY trip_year), 0) AS row_share,
    coalesce(sum(trip_total), 0) AS revenue
FROM (
    SELECT unnest([2015, 2016]) AS trip_year, *
    FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS flags(model_outliers, iqr_outlier)
) LEFT JOIN (FROM ({_SCREENED}) WHERE dropped_at >= 7) USING (trip_year, model_outliers, iqr_outlier)
GROUP BY trip_year, model_outliers, iqr_outlier"""


def histograms_sql(relation: str, key: str, count: str) -> str:
    """Return SQL for equal-width histograms of a relation with the columns ``key``, ``bins`` and ``x``."""
    return f"""
    WITH points AS (FROM {relation} WHERE x IS NOT NULL), spans AS (
        SELECT {key}, bins, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
        FROM points GROUP BY {key}, bins
    ), counts AS (
        SELECT {key}, least(floor((x - lo) / (hi - lo) * bins), bins - 1)::INT AS bin_no, count(*) AS n
        FROM points JOIN spans USING ({key}, bins) GROUP BY ALL
    )
    SELECT {key}, bin_no, lo + (hi - lo) * bin_no / bins AS bin_low,
        lo + (hi - lo) * (bin_no + 1) / bins AS bin_high, coalesce(n, 0) AS {count}
    FROM (SELECT *, unnest(range(bins))::INT AS bin_no FROM spans) LEFT JOIN counts USING ({key}, bin_no)"""


_MILES_AND_EXTRAS = f"""(
    SELECT metric, stage, 50 AS bins, if(metric = 'extras', extras, trip_miles) AS x
    FROM ({_SCREENED})
    JOIN (VALUES ('trip_miles', 'before', 3), ('trip_miles', 'after', 4), ('extras', 'before', 4),
        ('extras', 'after', 5)) AS stages(metric, stage, next_step) ON dropped_at >= next_step
    WHERE trip_year = 2015)"""
TRIP_HISTOGRAMS = histograms_sql(_MILES_AND_EXTRAS, "metric, stage", "row_count")

DROP_ZERO_VALUES = f"SELECT {TRIP} FROM trips WHERE trip_miles <> 0"

DROP_REPEATED_TRIPS = (
    f"SELECT {TRIP} FROM trips QUALIFY count(*) OVER (PARTITION BY {TRIP}) = 1"
)

DROP_IMPOSSIBLE_TRIPS = f"""
SELECT {TRIP} FROM trips
WHERE trip_total > 0.1 AND coalesce(trip_miles, 0) < 1000 AND coalesce(extras, 0) < 100 AND trip_seconds IS NOT NULL"""

FARE_RULE_FLAGS = fare_flags_sql("trips")

DROP_CONSENSUS_OUTLIERS = f"""
SELECT {TRIP} FROM ({fence_flags_sql(f"({FARE_RULE_FLAGS})", "trips")}) WHERE model_outliers + iqr_outlier < 2"""

FARE_RULE_HIT_RATES = f"""
SELECT rule_id, rule_set, count(taxi_id) AS hits, hits / (SELECT nullif(count(*), 0) FROM trips) AS hit_share
FROM fare_rules LEFT JOIN ({FARE_RULE_FLAGS}) ON {_RULE_HITS}
GROUP BY rule_id, rule_set"""

CLEAN_WITH_RULE_SETS = f"""
WITH flagged AS (FROM ({_SCREENED}) WHERE dropped_at >= 7),
years AS (SELECT trip_year, count(*) AS trips, sum(trip_total) AS revenue FROM flagged GROUP BY ALL),
hits AS (
    SELECT trip_year, rule_set, count(*) AS hit, sum(iqr_outlier) AS dropped, sum(iqr_outlier * trip_total) AS lost
    FROM (SELECT DISTINCT flagged.*, rule_set FROM flagged JOIN fare_rules ON {_RULE_HITS}) GROUP BY ALL
)
SELECT trip_year, rule_set, coalesce(trips, 0) AS rows_checked, coalesce(hit, 0) AS rule_flagged,
    coalesce(dropped, 0)::BIGINT AS rows_dropped, coalesce(revenue, 0) - coalesce(lost, 0) AS revenue_kept
FROM (SELECT DISTINCT unnest([2015, 2016]) AS trip_year, rule_set FROM fare_rules)
LEFT JOIN years USING (trip_year) LEFT JOIN hits USING (trip_year, rule_set)"""

DURATION_FENCE_FLAGS = (
    f"SELECT * EXCLUDE (low, high) FROM ({fence_flags_sql('trips', 'trips')})"
)

DURATION_FENCE_REPORT = f"""
SELECT bucket_start, bucket_start + if(bucket_start < 3600, 600, 3600) AS bucket_end,
    if(bucket_start < 3600, printf('%02d min ~ %02d min', bucket_start // 60, bucket_end // 60 % 60),
        printf('%02d hr ~ %02d hr', bucket_start // 3600 % 24, bucket_end // 3600 % 24)) AS time_label,
    exp(low) AS lower_fence, exp(high) AS upper_fence, avg(fare) AS avg_fare, avg(model_fare) AS avg_model_fare,
    count(*) AS row_count, sum(iqr_outlier)::BIGINT AS outside_rows, outside_rows / row_count AS outside_share
FROM ({fence_flags_sql(f"({FARE_RULE_FLAGS})", "trips")})
WHERE bucket_start IS NOT NULL GROUP BY bucket_start, low, high"""
