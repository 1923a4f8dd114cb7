"""Expected SQL (DuckDB dialect) stating what each job returns, over the raw tables
`yellow_trips`, `zone_lookup` and `weather_responses` registered as views. Results that build on
cleaned trips also read `silver_trips`, the stored result of that job. The tests run the SQL with
DuckDB and compare the results with the Spark jobs."""

from __future__ import annotations

from tripmart.plans import analytics as A
from tripmart.plans import audits as U
from tripmart.plans import bronze as B
from tripmart.plans import dashboard as D
from tripmart.plans import gold as G
from tripmart.plans import quality as Q
from tripmart.plans.sqltext import with_views

BRONZE = [
    ("bronze_trips", B.BRONZE_TRIPS_VIEW),
    ("bronze_zones", B.BRONZE_ZONES_VIEW),
    ("bronze_weather", B.BRONZE_WEATHER_VIEW),
    ("hourly_weather", B.HOURLY_WEATHER_VIEW),
]
GOLD = BRONZE + [("gold_hourly", G.GOLD_HOURLY_VIEW), ("gold_daily", G.GOLD_DAILY_VIEW)]
SERIES = GOLD + [("hourly_series", D.HOURLY_SERIES_VIEW), ("daily_series", D.DAILY_SERIES_VIEW)]
SHARES = SERIES + [("borough_share", D.BOROUGH_SHARE_VIEW)]

BRONZE_TRIPS_SQL = with_views(BRONZE, "SELECT * FROM bronze_trips")
BRONZE_ZONES_SQL = with_views(BRONZE, "SELECT * FROM bronze_zones")
ZONE_DIMENSION_SQL = with_views(
    BRONZE, "SELECT LocationID AS location_id, Borough AS borough, Zone AS zone FROM bronze_zones"
)
BRONZE_WEATHER_SQL = with_views(BRONZE, "SELECT * FROM bronze_weather")
HOURLY_WEATHER_SQL = with_views(BRONZE, "SELECT * FROM hourly_weather")

WEATHER_RESPONSE_ROOT_SQL = """
SELECT landing_id, fetched_at, latitude, longitude, elevation, timezone, utc_offset_seconds,
       CAST(len(hourly.time) AS INTEGER) AS time_count,
       CAST(len(hourly.temperature_2m) AS INTEGER) AS temperature_count,
       CAST(len(hourly.precipitation) AS INTEGER) AS precipitation_count,
       coalesce(error, false) AS is_error
FROM weather_responses
"""

RAW_ZONE_DUPLICATES_SQL = with_views(BRONZE, """
SELECT g.LocationID AS location_id, lookup_rows, distinct_zones, distinct_boroughs,
       b.Zone AS kept_zone, b.Borough AS kept_borough
FROM (SELECT LocationID, count(*) AS lookup_rows, count(DISTINCT Zone) AS distinct_zones,
             count(DISTINCT Borough) AS distinct_boroughs
      FROM zone_lookup WHERE LocationID IS NOT NULL GROUP BY 1 HAVING count(*) >= 2) g
LEFT JOIN bronze_zones b ON g.LocationID = b.LocationID
""")

TRIPS_OUTSIDE_PERIOD_SQL = f"""
SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS TIMESTAMP) AS month, count(*) AS rows
FROM yellow_trips
WHERE tpep_pickup_datetime IS NULL
   OR NOT (tpep_pickup_datetime >= TIMESTAMP '{B.PERIOD_START}' AND tpep_pickup_datetime < TIMESTAMP '{B.PERIOD_END}')
GROUP BY 1
"""

SILVER_REJECTS_SQL = with_views(BRONZE, """
SELECT reason, count(*) AS rows FROM (
  SELECT CASE WHEN t.total_amount IS NULL THEN 'amount_null'
              WHEN t.total_amount < 0 THEN 'amount_negative'
              WHEN z.LocationID IS NULL THEN 'pickup_zone_unknown'
              WHEN z.Borough IS NULL THEN 'pickup_borough_null' END AS reason
  FROM bronze_trips t LEFT JOIN bronze_zones z ON t.PULocationID = z.LocationID)
WHERE reason IS NOT NULL GROUP BY 1
""")

UNMATCHED_DROPOFF_ZONES_SQL = with_views(BRONZE, """
SELECT t.DOLocationID AS dolocationid, count(*) AS rows
FROM bronze_trips t
JOIN bronze_zones pz ON t.PULocationID = pz.LocationID
LEFT JOIN bronze_zones dz ON t.DOLocationID = dz.LocationID
WHERE t.total_amount >= 0 AND pz.Borough IS NOT NULL AND dz.LocationID IS NULL
GROUP BY 1
""")

TRIPS_WITHOUT_WEATHER_SQL = with_views(BRONZE, """
SELECT count(*) AS trips,
       count(*) FILTER (WHERE w.observation_time IS NULL) AS no_weather_hour,
       count(*) FILTER (WHERE w.temperature IS NULL) AS null_temperature,
       count(*) FILTER (WHERE w.precipitation IS NULL) AS null_precipitation
FROM bronze_trips t
JOIN bronze_zones pz ON t.PULocationID = pz.LocationID
LEFT JOIN hourly_weather w ON date_trunc('hour', t.tpep_pickup_datetime) = w.observation_time
WHERE t.total_amount >= 0 AND pz.Borough IS NOT NULL
""")

GOLD_HOURLY_METRICS_SQL = with_views(GOLD, "SELECT * FROM gold_hourly")
GOLD_DAILY_BOROUGH_METRICS_SQL = with_views(GOLD, "SELECT * FROM gold_daily")

CHECK_TRIP_DISTANCE_SQL = with_views(BRONZE, Q.CHECK_TRIP_DISTANCE_QUERY)
CHECK_ZONE_IDS_UNIQUE_SQL = with_views(BRONZE, Q.CHECK_ZONE_IDS_UNIQUE_QUERY)
CHECK_SILVER_NOT_NULL_SQL = with_views(BRONZE, Q.CHECK_SILVER_NOT_NULL_QUERY)
CHECK_WEATHER_HOURS_UNIQUE_SQL = with_views(BRONZE, Q.CHECK_WEATHER_HOURS_UNIQUE_QUERY)
CHECK_TRIPS_FRESHNESS_SQL = with_views(BRONZE, Q.CHECK_TRIPS_FRESHNESS_QUERY)
QUALITY_REPORT_SQL = with_views(
    BRONZE,
    f"""
SELECT * FROM ({Q.CHECK_TRIP_DISTANCE_QUERY})
UNION ALL SELECT * FROM ({Q.CHECK_ZONE_IDS_UNIQUE_QUERY})
UNION ALL SELECT * FROM ({Q.CHECK_SILVER_NOT_NULL_QUERY})
UNION ALL SELECT * FROM ({Q.CHECK_WEATHER_HOURS_UNIQUE_QUERY})
UNION ALL SELECT check_name, failures, passed FROM ({Q.CHECK_TRIPS_FRESHNESS_QUERY})
""",
)
REFRESH_LAYERS_SQL = with_views(
    BRONZE,
    f"""
SELECT * FROM ({Q.CHECK_TRIP_DISTANCE_QUERY})
UNION ALL SELECT 'zone_ids_unique', count(LocationID) - count(DISTINCT LocationID),
       count(LocationID) - count(DISTINCT LocationID) = 0 FROM bronze_zones
UNION ALL SELECT * FROM ({Q.CHECK_SILVER_NOT_NULL_QUERY})
""",
)

HOURLY_SERIES_SQL = with_views(SERIES, "SELECT * FROM hourly_series ORDER BY hour")
DAILY_SERIES_SQL = with_views(SERIES, "SELECT * FROM daily_series ORDER BY day, pickup_borough")
HOURLY_MOVING_AVERAGE_SQL = with_views(SERIES, D.HOURLY_MOVING_AVERAGE_QUERY)
HOURLY_CORRELATION_MATRIX_SQL = with_views(SERIES, D.HOURLY_CORRELATION_MATRIX_QUERY)
TRIPS_TEMPERATURE_FIT_SQL = with_views(SERIES, D.trips_fit_query("temperature"))
TRIPS_PRECIPITATION_FIT_SQL = with_views(SERIES, D.trips_fit_query("precipitation"))
TRIPS_TEMPERATURE_TRENDLINE_SQL = with_views(SERIES, D.TRIPS_TEMPERATURE_TRENDLINE_QUERY)
HOUR_OF_DAY_PROFILE_SQL = with_views(SERIES, D.HOUR_OF_DAY_PROFILE_QUERY)
BOROUGH_SHARE_SQL = with_views(SHARES, D.BOROUGH_SHARE_QUERY)
DASHBOARD_SUMMARY_SQL = with_views(SERIES, D.DASHBOARD_SUMMARY_QUERY)
MAX_BOROUGH_TOTAL_SQL = with_views(SHARES, D.MAX_BOROUGH_TOTAL_QUERY)

ZONE_HOURLY_METRICS_SQL = with_views(BRONZE, A.ZONE_HOURLY_METRICS_QUERY)
BOROUGH_HOURLY_METRICS_SQL = with_views(BRONZE, A.BOROUGH_HOURLY_METRICS_QUERY)
BOROUGH_FLOWS_SQL = with_views(BRONZE, A.BOROUGH_FLOWS_QUERY)
ZONE_FLOWS_SQL = with_views(BRONZE, A.ZONE_FLOWS_QUERY)
DEMAND_CUBE_SQL = with_views(BRONZE, A.DEMAND_CUBE_QUERY)
TOP_PICKUP_ZONES_SQL = with_views(BRONZE, A.TOP_PICKUP_ZONES_QUERY)
BOROUGH_DAILY_SHARE_SQL = with_views(GOLD, A.BOROUGH_DAILY_SHARE_QUERY)
BOROUGH_DAILY_MOVING_AVERAGE_SQL = with_views(GOLD, A.BOROUGH_DAILY_MOVING_AVERAGE_QUERY)
BOROUGH_TOTALS_SQL = with_views(GOLD, A.BOROUGH_TOTALS_QUERY)
WEEKDAY_HOUR_PROFILE_SQL = with_views(SERIES, A.WEEKDAY_HOUR_PROFILE_QUERY)
RAIN_EFFECT_SQL = with_views(SERIES, A.RAIN_EFFECT_QUERY)
TEMPERATURE_BAND_PROFILE_SQL = with_views(SERIES, A.TEMPERATURE_BAND_PROFILE_QUERY)
PEAK_HOUR_PER_DAY_SQL = with_views(GOLD, A.PEAK_HOUR_PER_DAY_QUERY)
DAILY_METRICS_SQL = with_views(BRONZE, A.DAILY_METRICS_QUERY)
BOROUGH_HOUR_OF_DAY_PROFILE_SQL = with_views(BRONZE, A.BOROUGH_HOUR_OF_DAY_PROFILE_QUERY)
ZONE_DAILY_METRICS_SQL = with_views(BRONZE, A.ZONE_DAILY_METRICS_QUERY)

WEATHER_COVERAGE_SQL = with_views(BRONZE, U.WEATHER_COVERAGE_QUERY)
HOURLY_TRIP_GAPS_SQL = with_views(GOLD, U.HOURLY_TRIP_GAPS_QUERY)
TRIP_RECORD_DUPLICATES_SQL = U.TRIP_RECORD_DUPLICATES_QUERY
FARE_COMPONENT_AUDIT_SQL = with_views(BRONZE, U.FARE_COMPONENT_AUDIT_QUERY)
TRIP_DURATION_PROFILE_SQL = with_views(BRONZE, U.TRIP_DURATION_PROFILE_QUERY)
WEATHER_REVISIONS_SQL = with_views(BRONZE, U.WEATHER_REVISIONS_QUERY)

STREAM_QUALITY_COUNTS_SQL = with_views(BRONZE, """
SELECT r.n AS rows_read, b.n AS bronze_rows, r.n - b.n AS quarantined_rows,
       b.neg AS negative_distance, s.n AS silver_rows
FROM (SELECT count(*) AS n FROM yellow_trips) r,
     (SELECT count(*) AS n, count(*) FILTER (WHERE trip_distance < 0) AS neg FROM bronze_trips) b,
     (SELECT count(*) AS n FROM silver_trips) s
""")
