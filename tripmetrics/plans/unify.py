"""Build the ``trips`` table from the three raw layouts.

Order of steps: normalize each layout, union, drop negative durations,
deduplicate on ``trip_id``, attach weather (hour rule, or observations when
given), flag peak hours, and conform to the 21 declared columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripmetrics.operators.clean import DEDUPE_TRIPS_SQL, dedupe_trips, union_sources
from tripmetrics.operators.normalize import (
    PROXY_YEAR,
    normalize_gps_dated,
    normalize_gps_monthly,
    normalize_passengers,
)
from tripmetrics.operators.peak import PEAK_QUANTILE, flag_peak_hours
from tripmetrics.operators.weather import (
    BUCKETED_TRIPS_SQL,
    UNIQUE_WEATHER_OBSERVATIONS_SQL,
    enrich_weather_fallback,
    enrich_weather_observed,
    unique_weather_observations,
)
from tripmetrics.schemas import TRIPS, conform


def normalized_trips(
    dated: DataFrame | None = None,
    monthly: DataFrame | None = None,
    passengers: DataFrame | None = None,
    proxy_year: int = PROXY_YEAR,
) -> DataFrame:
    """All layouts given, normalized and stacked (before filtering and dedup)."""
    frames = []
    if dated is not None:
        frames.append(normalize_gps_dated(dated))
    if monthly is not None:
        frames.append(normalize_gps_monthly(monthly, proxy_year))
    if passengers is not None:
        frames.append(normalize_passengers(passengers))
    return union_sources(*frames)


def finish_trips(
    deduped: DataFrame,
    observations: DataFrame | None = None,
    quantile: float = PEAK_QUANTILE,
) -> DataFrame:
    """Weather, delay reason and peak flags over deduplicated trips."""
    # Hours are counted before weather is attached, so that counting needs no weather.
    flagged = flag_peak_hours(deduped, quantile)
    if observations is None:
        enriched = enrich_weather_fallback(flagged)
    else:
        enriched = enrich_weather_observed(flagged, unique_weather_observations(observations))
    return conform(enriched, TRIPS)


def unify_trips(
    dated: DataFrame | None = None,
    monthly: DataFrame | None = None,
    passengers: DataFrame | None = None,
    observations: DataFrame | None = None,
    proxy_year: int = PROXY_YEAR,
    quantile: float = PEAK_QUANTILE,
) -> DataFrame:
    """The trips table: one row per trip id, 21 columns in declared order."""
    deduped = dedupe_trips(normalized_trips(dated, monthly, passengers, proxy_year))
    return finish_trips(deduped, observations, quantile)


# Equivalent SQL (DuckDB dialect) over the raw tables: the trips table with the
# hour rule for weather.  Other SQL statements select from it as ``trips``.

UNIFY_TRIPS_SQL = f"""
WITH deduped AS ({DEDUPE_TRIPS_SQL}),
hourly AS (
  SELECT hour, count(*) AS trip_count FROM deduped WHERE hour IS NOT NULL GROUP BY hour
),
threshold AS (
  SELECT CASE WHEN count(*) > 0
    THEN list_sort(list(trip_count))[CAST(floor(0.75 * (count(*) - 1)) AS BIGINT) + 1] END AS t
  FROM hourly
),
peak AS (SELECT hour FROM hourly, threshold WHERE trip_count >= t),
weathered AS (
  SELECT d.*,
    CASE WHEN hour BETWEEN 16 AND 20 THEN 'Rain' WHEN hour BETWEEN 7 AND 9 THEN 'Clouds'
         ELSE 'Clear' END AS weather_main,
    CASE WHEN hour BETWEEN 16 AND 20 THEN 'light rain' WHEN hour BETWEEN 7 AND 9 THEN 'broken clouds'
         ELSE 'clear sky' END AS weather_description
  FROM deduped d
)
SELECT source, trip_id, route_id, operating_day, start_ts, end_ts, start_lat, start_lon,
  end_lat, end_lon, distance_km, duration_min, avg_speed_kmh, passenger_count, delay_min,
  CASE WHEN delay_min > 0 THEN
    CASE WHEN weather_main IN ('Rain', 'Thunderstorm', 'Snow', 'Drizzle') THEN 'Weather'
         ELSE 'Traffic' END END AS delay_reason,
  weather_main, weather_description, w.hour, day_of_week,
  (p.hour IS NOT NULL) AS is_peak_hour
FROM weathered w LEFT JOIN peak p ON w.hour = p.hour
"""


def over_trips(select_sql: str) -> str:
    """Equivalent SQL that reads the trips table as ``trips``."""
    return f"WITH trips AS ({UNIFY_TRIPS_SQL})\n{select_sql}"


UNIFY_TRIPS_OBSERVED_SQL = f"""
WITH deduped AS ({BUCKETED_TRIPS_SQL}),
obs AS ({UNIQUE_WEATHER_OBSERVATIONS_SQL}),
hourly AS (
  SELECT hour, count(*) AS trip_count FROM deduped WHERE hour IS NOT NULL GROUP BY hour
),
threshold AS (
  SELECT CASE WHEN count(*) > 0
    THEN list_sort(list(trip_count))[CAST(floor(0.75 * (count(*) - 1)) AS BIGINT) + 1] END AS t
  FROM hourly
),
peak AS (SELECT hour FROM hourly, threshold WHERE trip_count >= t)
SELECT d.trip_id, d.source, d.hour, d.delay_min, o.weather_main, o.weather_description,
  CASE WHEN d.delay_min > 0 THEN
    CASE WHEN o.weather_main IN ('Rain', 'Thunderstorm', 'Snow', 'Drizzle') THEN 'Weather'
         ELSE 'Traffic' END END AS delay_reason,
  (p.hour IS NOT NULL) AS is_peak_hour
FROM deduped d
LEFT JOIN obs o ON d.w_lat = o.w_lat AND d.w_lon = o.w_lon AND d.w_epoch_hour = o.w_epoch_hour
LEFT JOIN peak p ON d.hour = p.hour
"""
