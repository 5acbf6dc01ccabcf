"""DuckDB SQL equivalents of the queries in ``queries.taxis``."""

from faremill.operators.matrix import SERIES_COLUMNS
from faremill.operators.panel import FAMILIES
from faremill.queries.cleaning_sql import CLEAN_TRIPS, histograms_sql
from faremill.queries.periods_sql import (
    period_breaks_sql,
    revenue_shares_sql,
    period_stats_sql,
)


def _format_columns(template: str, names=FAMILIES) -> str:
    return ", ".join(template.format(name) for name in names)


def _panel_sql(unit: str, years: str) -> str:
    """Return SQL for the fourteen feature families, for every period of each year in which a taxi has cleaned trips."""
    filled_columns = ", ".join(
        f"coalesce({name}, {720 if 'break' in name else 0}) AS {name}"
        for name in FAMILIES
    )
    return f"""
    WITH cleaned AS MATERIALIZED (FROM ({CLEAN_TRIPS}) WHERE trip_year IN ({years}))
    SELECT taxi_id, trip_year, {unit}_start, {filled_columns}
    FROM (
        SELECT *, unnest(generate_series(date_trunc('{unit}', make_date(trip_year, 1, 1)),
            make_date(trip_year, 12, 31), INTERVAL 1 {unit}))::DATE AS {unit}_start
        FROM (SELECT DISTINCT taxi_id, trip_year FROM cleaned))
    LEFT JOIN ({period_stats_sql("cleaned", unit)}) USING (taxi_id, {unit}_start)
    LEFT JOIN ({revenue_shares_sql("cleaned", unit)}) USING (taxi_id, {unit}_start)
    LEFT JOIN ({period_breaks_sql("cleaned", unit)}) USING (taxi_id, {unit}_start)"""


_MONTHS = _panel_sql("month", "2015, 2016")
_SERIES = _format_columns("list({0} ORDER BY month_start) AS {0}", SERIES_COLUMNS)
_COHORTS = "unnest(if(taxi_id IN (SELECT taxi_id FROM taxi_exclusions), ['all'], ['all', 'kept'])) AS cohort"

REVENUE_LABELS = f"""
SELECT taxi_id, trip_year, sum(trip_total) AS y_total,
    {_format_columns("sum(if(month(trip_start_timestamp) = {0}, trip_total, 0)) AS y_{0}", range(1, 13))}
FROM ({CLEAN_TRIPS}) GROUP BY ALL"""

QUARTERLY_REVENUE_LABELS = f"""
SELECT taxi_id, trip_year, sum(trip_total) AS y_total,
    {_format_columns("sum(if(quarter(trip_start_timestamp) = {0}, trip_total, 0)) AS y_{0}", range(1, 5))}
FROM ({CLEAN_TRIPS}) GROUP BY ALL"""

FEATURE_MATRIX = f"SELECT taxi_id, trip_year, {_SERIES} FROM ({_MONTHS}) GROUP BY ALL"

WEEKLY_FEATURE_PANEL = f"""
SELECT taxi_id, ((week_start - DATE '2014-12-29') // 7 + 1)::INT AS week_no, * EXCLUDE (taxi_id, trip_year)
FROM ({_panel_sql("week", "2015")})"""

LABELS_WITH_LEAVERS = f"""
SELECT taxi_id, coalesce(earned, 0) AS y_total, earned IS NOT NULL AS has_label, {_format_columns("{0}", SERIES_COLUMNS)}
FROM ({FEATURE_MATRIX})
LEFT JOIN (SELECT taxi_id, y_total AS earned FROM ({REVENUE_LABELS}) WHERE trip_year = 2016) USING (taxi_id)
WHERE trip_year = 2015"""

ATTRITION_REPORT = f"""
SELECT count(*) AS taxis, count(*) FILTER (last_year = 2015) AS leavers, leavers / nullif(taxis, 0) AS leaver_share
FROM (SELECT max(trip_year) AS last_year FROM ({CLEAN_TRIPS}) GROUP BY taxi_id HAVING min(trip_year) = 2015)"""

YEAR_OVER_YEAR_REVENUE = f"""
SELECT taxi_id, arg_min(y_total, trip_year) AS revenue_2015, arg_max(y_total, trip_year) AS revenue_2016,
    flatten(list([{_format_columns("y_{0}", range(1, 13))}] ORDER BY trip_year)) AS monthly_revenue
FROM ({REVENUE_LABELS}) GROUP BY taxi_id HAVING count(*) = 2"""

YEAR_OVER_YEAR_FIT = f"""
SELECT cohort, count(taxi_id) AS taxis,
    covar_pop(revenue_2015, revenue_2016) / nullif(var_pop(revenue_2015), 0) AS slope,
    avg(revenue_2016) - slope * avg(revenue_2015) AS intercept
FROM (VALUES ('all'), ('kept')) AS cohorts(cohort)
LEFT JOIN (SELECT *, {_COHORTS} FROM ({YEAR_OVER_YEAR_REVENUE})) USING (cohort) GROUP BY cohort"""

ROLLING_FEATURE_WINDOWS = f"""
SELECT taxi_id, step, total_sum[step + 12] AS label, {_format_columns("{0}[step:step + 11] AS {0}", SERIES_COLUMNS)}
FROM (SELECT taxi_id, unnest(range(1, 13))::INT AS step, {_SERIES} FROM ({_MONTHS})
    GROUP BY taxi_id HAVING count(*) = 24)"""

FLEET_MONTHLY_TREND = f"""
SELECT trip_year, month(month_start)::INT AS month_no, count(*) AS taxis, {_format_columns("avg({0}) AS {0}")}
FROM ({_MONTHS}) GROUP BY ALL"""

TAXI_FEATURE_MEANS = f"SELECT taxi_id, trip_year, {_format_columns('sum({0}) / 12 AS {0}')} FROM ({_MONTHS}) GROUP BY ALL"

_TAXI_VALUES = f"""(
    SELECT {_COHORTS}, metric, x,
        CASE WHEN metric = 'y_total' THEN 50 WHEN metric IN ('miles_mean', 'seconds_mean') THEN 30 ELSE 10 END AS bins
    FROM (
        SELECT taxi_id, 'y_total' AS metric, y_total AS x FROM ({REVENUE_LABELS}) WHERE trip_year = 2016
        UNION ALL
        SELECT taxi_id, metric, x FROM ({TAXI_FEATURE_MEANS})
        UNPIVOT (x FOR metric IN (miles_mean, seconds_mean, trip_count, total_sum, max_break_hrs, avg_break_hrs))
        WHERE trip_year = 2015))"""
TAXI_HISTOGRAMS = histograms_sql(_TAXI_VALUES, "cohort, metric", "taxis")

SHARE_BOX_STATS = f"""
SELECT family, count(*) AS taxis, q[1] AS q1, q[2] AS q2, q[3] AS q3, min(x) FILTER (inside) AS whisker_low,
    max(x) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outside_taxis
FROM (
    SELECT family, x, quantile_cont(x, [0.25, 0.5, 0.75]) OVER (PARTITION BY family) AS q,
        x BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM ({TAXI_FEATURE_MEANS})
    UNPIVOT (x FOR family IN (total_workday0, total_workday1, total_daytime0, total_daytime1))
    WHERE trip_year = 2015
) GROUP BY family, q"""
