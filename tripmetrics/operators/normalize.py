"""Normalize the three raw layouts to the 17 common trip columns.

Each function is one ``select`` of Column expressions, so Catalyst collapses it
with the scan below and the union above into a single code-generated stage.

Raw column names are those of the landed tables:

- layout A (dated GPS trips): ``trip_date, beginning_time, end_time, mileage,
  initial_latitude, initial_longitude, final_latitude, final_longitude``
- layout B (monthly GPS trips): ``day_of_week, time_range, beginning_time,
  end_time, mileage, <four coordinates>, total_time, avg_speed, month``
- layout P (passenger records): ``operating_day, line_id, stop_id,
  trip_departure, trip_arrival, departure, arrival, passengers, ...``

CSV files use other header names; ``sources.files.as_layout`` maps them to these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmetrics.functions import measures, timeparse
from tripmetrics.functions.keys import content_key
from tripmetrics.schemas import GPS_SOURCE, NORMALIZED_TRIP, PASSENGER_SOURCE, conform

# Layout B has no date; trips are placed on the 1st of their month in this year.
PROXY_YEAR = 2026


def _num(name: str, to: str = "double"):
    return F.col(name).try_cast(to)


def normalize_gps_dated(raw: DataFrame) -> DataFrame:
    """Layout A rows to normalized trips, one output row per input row.

    Each derived value is computed once in its own projection and referenced
    by name afterwards, so parsing never repeats per use.
    """
    date_text = F.col("trip_date").cast("string")
    begin_text = F.col("beginning_time").cast("string")
    end_text = F.col("end_time").cast("string")
    lat0, lon0 = _num("initial_latitude"), _num("initial_longitude")
    lat1, lon1 = _num("final_latitude"), _num("final_longitude")

    parsed = raw.select(
        content_key(date_text, begin_text, end_text, lat0, lon0, lat1, lon1).alias("trip_id"),
        timeparse.parse_gps_date(date_text).alias("operating_day"),
        begin_text.alias("_begin"),
        end_text.alias("_end"),
        lat0.alias("start_lat"),
        lon0.alias("start_lon"),
        lat1.alias("end_lat"),
        lon1.alias("end_lon"),
        measures.miles_to_km(_num("mileage")).alias("distance_km"),
    )
    day = F.col("operating_day")
    timed = parsed.select(
        "*",
        timeparse.combine_date_time(day, F.col("_begin")).alias("start_ts"),
        timeparse.combine_date_time(day, F.col("_end")).alias("_end_ts"),
    )
    rolled = timed.select(
        "*",
        timeparse.midnight_rollover(F.col("start_ts"), F.col("_end_ts")).alias("end_ts"),
    ).drop("_begin", "_end", "_end_ts")
    staged = rolled.withColumn(
        "duration_min", measures.minutes_between(F.col("start_ts"), F.col("end_ts"))
    )
    measured = staged.select(
        "*",
        measures.average_speed(F.col("distance_km"), F.col("duration_min")).alias("avg_speed_kmh"),
        measures.baseline_delay(F.col("distance_km"), F.col("duration_min")).alias("delay_min"),
        timeparse.hour_of_day(F.col("start_ts")).alias("hour"),
        timeparse.iso_weekday(day).alias("day_of_week"),
    )
    return conform(measured, NORMALIZED_TRIP, source=GPS_SOURCE)


def normalize_gps_monthly(raw: DataFrame, proxy_year: int = PROXY_YEAR) -> DataFrame:
    """Layout B rows to normalized trips dated on the 1st of their month.

    ``month`` outside 1..12 gives a NULL day and NULL timestamps (no error).
    All trips start at midnight, so their hour is 0 (or NULL).
    """
    month = _num("month").cast("int")
    hours = _num("total_time")
    lat0, lon0 = _num("initial_latitude"), _num("initial_longitude")
    lat1, lon1 = _num("final_latitude"), _num("final_longitude")

    dated = raw.select(
        timeparse.proxy_month_day(month, proxy_year).alias("operating_day"),
        F.col("beginning_time").alias("_begin"),
        F.col("end_time").alias("_end"),
        hours.alias("_hours"),
        lat0.alias("start_lat"),
        lon0.alias("start_lon"),
        lat1.alias("end_lat"),
        lon1.alias("end_lon"),
        measures.miles_to_km(_num("mileage")).alias("distance_km"),
        (hours * F.lit(60.0)).alias("duration_min"),
        _num("avg_speed").alias("avg_speed_kmh"),
        _num("day_of_week").cast("int").alias("day_of_week"),
    )
    day = F.col("operating_day")
    started = dated.select(
        "*",
        content_key(
            timeparse.iso_day_text(day),
            F.col("_begin"),
            F.col("_end"),
            F.col("start_lat"),
            F.col("start_lon"),
            F.col("end_lat"),
            F.col("end_lon"),
        ).alias("trip_id"),
        timeparse.midnight_of(day).alias("start_ts"),
    )
    start = F.col("start_ts")
    measured = started.select(
        "*",
        timeparse.midnight_rollover(
            start, timeparse.plus_seconds(start, (F.col("_hours") * F.lit(3600)).try_cast("long"))
        ).alias("end_ts"),
        measures.baseline_delay(F.col("distance_km"), F.col("duration_min")).alias("delay_min"),
        timeparse.hour_of_day(start).alias("hour"),
    )
    return conform(measured, NORMALIZED_TRIP, source=GPS_SOURCE)


def normalize_passengers(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Layout P rows to normalized trips: one row per run of a line at a stop.

    Scheduled seconds past 86,400 run into the next day; an arrival before the
    departure is not rolled over (its negative duration is dropped later).
    ``carry`` names raw columns (such as ``exported_at``) to keep after the
    normalized ones.
    """
    dep = _num("trip_departure", "long")
    arr = _num("trip_arrival", "long")
    dated = raw.select(
        timeparse.parse_operating_day(F.col("operating_day").cast("string")).alias("operating_day"),
        _num("line_id", "long").cast("string").alias("route_id"),
        dep.alias("_dep"),
        arr.alias("_arr"),
        _num("stop_id", "long").alias("_stop"),
        ((arr - dep) / F.lit(60.0)).alias("duration_min"),
        _num("passengers", "long").try_cast("int").alias("passenger_count"),
        measures.schedule_delay(_num("departure", "long"), dep).alias("delay_min"),
        *[F.col(c) for c in carry],
    )
    day = F.col("operating_day")
    staged = dated.select(
        "*",
        content_key(
            timeparse.iso_day_text(day), F.col("route_id"), F.col("_dep"), F.col("_arr"), F.col("_stop")
        ).alias("trip_id"),
        timeparse.seconds_after_midnight(day, F.col("_dep")).alias("start_ts"),
        timeparse.seconds_after_midnight(day, F.col("_arr")).alias("end_ts"),
        timeparse.iso_weekday(day).alias("day_of_week"),
    )
    shaped = staged.withColumn("hour", timeparse.hour_of_day(F.col("start_ts")))
    schema = T.StructType([*NORMALIZED_TRIP.fields, *[shaped.schema[c] for c in carry]])
    return conform(shaped, schema, source=PASSENGER_SOURCE)


# Equivalent SQL (DuckDB dialect) over the raw tables, used by the tests as an
# independent statement of each normalizer's result.

NORMALIZE_GPS_DATED_SQL = """
WITH parsed AS (
  SELECT *,
    CAST(try_strptime(trip_date, ['%m/%d/%Y', '%m/%d/%Y %H:%M:%S',
                                  '%Y-%m-%d', '%Y-%m-%d %H:%M:%S']) AS DATE) AS day
  FROM gps_trips_dated
), timed AS (
  SELECT *,
    coalesce(try_strptime(strftime(day, '%Y-%m-%d') || ' ' || beginning_time, '%Y-%m-%d %H:%M:%S'),
             try_strptime(beginning_time, '%m/%d/%Y %H:%M:%S')) AS s,
    coalesce(try_strptime(strftime(day, '%Y-%m-%d') || ' ' || end_time, '%Y-%m-%d %H:%M:%S'),
             try_strptime(end_time, '%m/%d/%Y %H:%M:%S')) AS e0
  FROM parsed
), rolled AS (
  SELECT *, CASE WHEN e0 < s THEN e0 + INTERVAL 1 DAY ELSE e0 END AS e,
         mileage * 1.60934 AS km
  FROM timed
), measured AS (
  SELECT *, (epoch(e) - epoch(s)) / 60.0 AS dur FROM rolled
)
SELECT 'addis_csv' AS source,
  sha256(concat_ws('|', trip_date, beginning_time, end_time,
         CAST(initial_latitude AS VARCHAR), CAST(initial_longitude AS VARCHAR),
         CAST(final_latitude AS VARCHAR), CAST(final_longitude AS VARCHAR))) AS trip_id,
  CAST(NULL AS VARCHAR) AS route_id,
  day AS operating_day, s AS start_ts, e AS end_ts,
  initial_latitude AS start_lat, initial_longitude AS start_lon,
  final_latitude AS end_lat, final_longitude AS end_lon,
  km AS distance_km, dur AS duration_min,
  CASE WHEN dur > 0 THEN km / (dur / 60.0) END AS avg_speed_kmh,
  CAST(NULL AS INTEGER) AS passenger_count,
  greatest(0.0, dur - km / 25.0 * 60.0) AS delay_min,
  CAST(hour(s) AS INTEGER) AS hour,
  CAST(isodow(day) AS INTEGER) AS day_of_week
FROM measured
"""

NORMALIZE_GPS_MONTHLY_SQL = """
WITH dated AS (
  SELECT *, CASE WHEN month BETWEEN 1 AND 12 THEN make_date(2026, month, 1) END AS day
  FROM gps_trips_monthly
), timed AS (
  SELECT *, CAST(day AS TIMESTAMP) AS s,
    CAST(day AS TIMESTAMP) + to_seconds(CAST(trunc(total_time * 3600) AS BIGINT)) AS e0
  FROM dated
)
SELECT 'addis_csv' AS source,
  sha256(concat_ws('|', strftime(day, '%Y-%m-%d'), CAST(beginning_time AS VARCHAR),
         CAST(end_time AS VARCHAR),
         CAST(initial_latitude AS VARCHAR), CAST(initial_longitude AS VARCHAR),
         CAST(final_latitude AS VARCHAR), CAST(final_longitude AS VARCHAR))) AS trip_id,
  CAST(NULL AS VARCHAR) AS route_id,
  day AS operating_day, s AS start_ts,
  CASE WHEN e0 < s THEN e0 + INTERVAL 1 DAY ELSE e0 END AS end_ts,
  initial_latitude AS start_lat, initial_longitude AS start_lon,
  final_latitude AS end_lat, final_longitude AS end_lon,
  mileage * 1.60934 AS distance_km, total_time * 60.0 AS duration_min,
  avg_speed AS avg_speed_kmh,
  CAST(NULL AS INTEGER) AS passenger_count,
  greatest(0.0, total_time * 60.0 - mileage * 1.60934 / 25.0 * 60.0) AS delay_min,
  CAST(hour(s) AS INTEGER) AS hour,
  day_of_week
FROM timed
"""

NORMALIZE_PASSENGERS_SQL = """
WITH dated AS (
  SELECT *,
    CAST(try_strptime(operating_day, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%d.%m.%y %H:%M:%S']) AS DATE)
      AS day
  FROM passenger_records
), timed AS (
  SELECT *, CAST(day AS TIMESTAMP) + to_seconds(trip_departure) AS s,
         CAST(day AS TIMESTAMP) + to_seconds(trip_arrival) AS e
  FROM dated
)
SELECT 'passengers_parquet' AS source,
  sha256(concat_ws('|', strftime(day, '%Y-%m-%d'), CAST(line_id AS VARCHAR),
         CAST(trip_departure AS VARCHAR), CAST(trip_arrival AS VARCHAR),
         CAST(stop_id AS VARCHAR))) AS trip_id,
  CAST(line_id AS VARCHAR) AS route_id,
  day AS operating_day, s AS start_ts, e AS end_ts,
  CAST(NULL AS DOUBLE) AS start_lat, CAST(NULL AS DOUBLE) AS start_lon,
  CAST(NULL AS DOUBLE) AS end_lat, CAST(NULL AS DOUBLE) AS end_lon,
  CAST(NULL AS DOUBLE) AS distance_km,
  (trip_arrival - trip_departure) / 60.0 AS duration_min,
  CAST(NULL AS DOUBLE) AS avg_speed_kmh,
  CAST(passengers AS INTEGER) AS passenger_count,
  greatest(0.0, (departure - trip_departure) / 60.0) AS delay_min,
  CAST(hour(s) AS INTEGER) AS hour,
  CAST(isodow(day) AS INTEGER) AS day_of_week
FROM timed
"""
