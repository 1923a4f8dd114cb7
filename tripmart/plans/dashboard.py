"""Statistics behind the demand dashboard, computed from the gold tables.

Every statistic uses the complete hourly series (gold hourly rows with no missing value) or
the complete daily series, as the panels do: a moving average, a correlation matrix, a
least-squares trend of trips on temperature, an hour-of-day profile, borough shares and a run
summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import hour_of_day, share_label
from tripmart.operators.aggregates import count_and_total, group_totals, max_value, percent_of_total
from tripmart.operators.stats import correlation_matrix, ols_fit, ols_trendline
from tripmart.operators.windows import centered_moving_average

# The five hourly measures correlated with each other.
HOURLY_MEASURES = ["total_trips", "avg_fare", "avg_distance", "temperature", "precipitation"]

# Rows in the centred moving average: one week of hourly rows.
MOVING_AVERAGE_ROWS = 168

# Headroom the borough chart leaves above its largest bar.
AXIS_HEADROOM = 1.15


def hourly_moving_average(series: DataFrame, size: int = MOVING_AVERAGE_ROWS) -> DataFrame:
    """Centred `size`-row moving average of total_trips over the series, in hour order."""
    out = centered_moving_average(series.select("hour", "total_trips"), "hour", "total_trips", size)
    return out.select("hour", "total_trips", "moving_avg")


def hourly_correlation_matrix(series: DataFrame) -> DataFrame:
    """Pearson correlation of every ordered pair of the hourly measures, two decimals."""
    return correlation_matrix(series, HOURLY_MEASURES, digits=2)


def trips_fit(series: DataFrame, x: str) -> DataFrame:
    """Least-squares line of total_trips on `x`: `(n, slope, intercept, r2)`."""
    return ols_fit(series, x, "total_trips")


def trips_temperature_trendline(series: DataFrame) -> DataFrame:
    """Each complete hour as a (temperature, total_trips) point with its fitted value."""
    points = series.select("hour", "temperature", "total_trips")
    return ols_trendline(points, "temperature", "total_trips", "fitted")


def hour_of_day_profile(series: DataFrame) -> DataFrame:
    """Mean total_trips per hour of the day, over the hours present in the series."""
    return series.groupBy(hour_of_day("hour").alias("hour_of_day")).agg(
        F.avg("total_trips").alias("total_trips")
    )


def borough_share(daily_series: DataFrame) -> DataFrame:
    """Month total per pickup borough with its percentage of all trips and a display label,
    in ascending total (ties by borough)."""
    totals = group_totals(daily_series, ["pickup_borough"], "total_trips")
    shared = percent_of_total(totals, "total_trips")
    return shared.withColumn("label", share_label("total_trips", "percentage"))


def dashboard_summary(series: DataFrame) -> DataFrame:
    """Total trips and number of complete hourly records."""
    return count_and_total(series, "total_trips", "total_trips", "hourly_records")


def max_borough_total(shares: DataFrame) -> DataFrame:
    """Largest borough total and the chart's axis limit derived from it."""
    top = max_value(shares, "total_trips", "max_total")
    return top.withColumn("axis_limit", F.col("max_total").cast("double") * AXIS_HEADROOM)


def dashboard_datasets(series: DataFrame, daily_series: DataFrame) -> dict[str, DataFrame]:
    """Every dataset behind the six panels plus the run summary, by name."""
    shares = borough_share(daily_series)
    return {
        "hourly_series": series,
        "hourly_moving_average": hourly_moving_average(series),
        "hourly_correlation_matrix": hourly_correlation_matrix(series),
        "trips_temperature_trendline": trips_temperature_trendline(series),
        "hour_of_day_profile": hour_of_day_profile(series),
        "borough_share": shares,
        "max_borough_total": max_borough_total(shares),
        "dashboard_summary": dashboard_summary(series),
    }


def stack_datasets(datasets: dict[str, DataFrame]) -> DataFrame:
    """The datasets in one long table `(dataset, row)`, each row as JSON text."""
    parts = [
        df.select(F.lit(name).alias("dataset"), F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row"))
        for name, df in datasets.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Expected results as DuckDB SQL for the dashboard, over the gold views.
HOURLY_SERIES_VIEW = """
SELECT * FROM gold_hourly
WHERE hour IS NOT NULL AND total_trips IS NOT NULL
  AND avg_fare IS NOT NULL AND NOT isnan(avg_fare)
  AND avg_distance IS NOT NULL AND NOT isnan(avg_distance)
  AND temperature IS NOT NULL AND NOT isnan(temperature)
  AND precipitation IS NOT NULL AND NOT isnan(precipitation)
"""

DAILY_SERIES_VIEW = """
SELECT * FROM gold_daily
WHERE day IS NOT NULL AND pickup_borough IS NOT NULL AND total_trips IS NOT NULL
  AND total_fare IS NOT NULL AND NOT isnan(total_fare)
"""

HOURLY_MOVING_AVERAGE_QUERY = """
SELECT hour, total_trips,
       CASE WHEN count(total_trips) OVER w = 168 THEN avg(total_trips) OVER w END AS moving_avg
FROM hourly_series
WINDOW w AS (ORDER BY hour ROWS BETWEEN 84 PRECEDING AND 83 FOLLOWING)
ORDER BY hour
"""

HOURLY_CORRELATION_MATRIX_QUERY = """
WITH m AS (SELECT * FROM hourly_series),
pairs AS (
  SELECT x.name AS col_x, y.name AS col_y FROM
    (VALUES ('total_trips', 1), ('avg_fare', 2), ('avg_distance', 3), ('temperature', 4), ('precipitation', 5)) x(name, i),
    (VALUES ('total_trips', 1), ('avg_fare', 2), ('avg_distance', 3), ('temperature', 4), ('precipitation', 5)) y(name, i)
),
long AS (
  SELECT hour, 'total_trips' AS name, CAST(total_trips AS DOUBLE) AS v FROM m
  UNION ALL SELECT hour, 'avg_fare', avg_fare FROM m
  UNION ALL SELECT hour, 'avg_distance', avg_distance FROM m
  UNION ALL SELECT hour, 'temperature', temperature FROM m
  UNION ALL SELECT hour, 'precipitation', precipitation FROM m
),
c AS (
  SELECT p.col_x, p.col_y,
         covar_samp(a.v, b.v) / (stddev_samp(a.v) * stddev_samp(b.v)) AS r
  FROM pairs p JOIN long a ON a.name = p.col_x JOIN long b ON b.name = p.col_y AND b.hour = a.hour
  GROUP BY 1, 2
)
SELECT col_x, col_y,
       CASE WHEN r IS NULL OR isnan(r) OR isinf(r) THEN NULL ELSE round_even(r * 100, 0) / 100 END AS corr
FROM pairs LEFT JOIN c USING (col_x, col_y)
"""


def trips_fit_query(x: str) -> str:
    """Expected SQL of the least-squares fit of total_trips on `x`."""
    return f"""
WITH s AS (
  SELECT count(*) AS n, covar_samp({x}, total_trips) AS sxy, var_samp({x}) AS sxx,
         var_samp(total_trips) AS syy, avg({x}) AS mx, avg(total_trips) AS my
  FROM hourly_series
),
f AS (SELECT *, CASE WHEN sxx > 0 THEN sxy / sxx END AS slope FROM s)
SELECT n, slope, my - slope * mx AS intercept,
       CASE WHEN sxx > 0 AND syy > 0 THEN sxy * sxy / (sxx * syy) END AS r2
FROM f
"""


TRIPS_TEMPERATURE_TRENDLINE_QUERY = f"""
WITH fit AS ({trips_fit_query('temperature')})
SELECT hour, temperature, total_trips, fit.intercept + fit.slope * temperature AS fitted
FROM hourly_series, fit
ORDER BY hour
"""

HOUR_OF_DAY_PROFILE_QUERY = """
SELECT CAST(hour(hour) AS INTEGER) AS hour_of_day, avg(total_trips) AS total_trips
FROM hourly_series GROUP BY 1 ORDER BY 1
"""

BOROUGH_SHARE_VIEW = """
WITH t AS (SELECT pickup_borough, CAST(sum(total_trips) AS BIGINT) AS total_trips
           FROM daily_series GROUP BY 1)
SELECT pickup_borough, total_trips,
       total_trips / (SELECT sum(total_trips) FROM t) * 100 AS percentage
FROM t
"""

BOROUGH_SHARE_QUERY = """
SELECT pickup_borough, total_trips, percentage,
       format('{:,} ({:.1f}%)', total_trips, percentage) AS label
FROM borough_share ORDER BY total_trips, pickup_borough
"""

DASHBOARD_SUMMARY_QUERY = """
SELECT CAST(coalesce(sum(total_trips), 0) AS BIGINT) AS total_trips, count(*) AS hourly_records
FROM hourly_series
"""

MAX_BOROUGH_TOTAL_QUERY = """
SELECT max(total_trips) AS max_total, CAST(max(total_trips) AS DOUBLE) * 1.15 AS axis_limit
FROM borough_share
"""
