"""DuckDB reference SQL for the queries in ``queries.forecasts`` that have a closed-form solution."""

from faremill.queries.taxis_sql import REVENUE_LABELS, YEAR_OVER_YEAR_REVENUE

_MONTHS = f"[{', '.join(f'y_{month}' for month in range(1, 13))}]"


def lag1_forecast_sql(windows: str) -> str:
    """Return SQL that adds AR(1) coefficients and a forecast to distinct rows with a ``window_revenue`` column."""
    return f"""
    SELECT * EXCLUDE (mean_x, mean_y), mean_y - slope * mean_x AS intercept,
        intercept + slope * window_revenue[12] AS raw_forecast, greatest(raw_forecast, 0) AS forecast
    FROM (
        SELECT * EXCLUDE (x, y), if(max(x) - min(x) > 1e-6, regr_slope(y, x), 0) AS slope,
            avg(x) AS mean_x, avg(y) AS mean_y
        FROM (SELECT *, unnest(window_revenue[1:11]) AS x, unnest(window_revenue[2:12]) AS y FROM {windows})
        GROUP BY ALL)"""


LAG1_AR_BACKTEST = f"""
WITH windows AS (
    SELECT taxi_id, step, monthly_revenue[step:step + 11] AS window_revenue, monthly_revenue[step + 12] AS actual
    FROM (SELECT *, unnest(range(1, 13))::INT AS step FROM ({YEAR_OVER_YEAR_REVENUE}))
)
SELECT taxi_id, step, intercept, slope, raw_forecast, forecast, actual, abs(forecast - actual) AS abs_error
FROM ({lag1_forecast_sql("windows")})"""

RECURSIVE_YEAR_FORECAST = f"""
WITH RECURSIVE yearly AS MATERIALIZED ({REVENUE_LABELS}),
windows AS (SELECT taxi_id, {_MONTHS} AS window_revenue FROM yearly WHERE trip_year = 2015),
paths AS (
    SELECT taxi_id, intercept, slope, 0 AS step, window_revenue[12] AS forecast FROM ({lag1_forecast_sql("windows")})
    UNION ALL
    SELECT taxi_id, intercept, slope, step + 1, greatest(intercept + slope * forecast, 0) FROM paths WHERE step < 12
)
SELECT taxi_id, step, forecast, sum(forecast) OVER (PARTITION BY taxi_id ORDER BY step) AS forecast_to_date,
    coalesce(actuals[step], 0) AS actual
FROM paths LEFT JOIN (SELECT taxi_id, {_MONTHS} AS actuals FROM yearly WHERE trip_year = 2016) USING (taxi_id)
WHERE step > 0"""
