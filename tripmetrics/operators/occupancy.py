"""Line occupancy: riders against seats per line and hour of day.

Each run of a line at a stop reports its riders and the seats of the vehicle.
Runs are deduplicated like trips (the seat count breaks remaining ties), then
grouped per line and hour with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmetrics.operators.clean import dedupe_trips
from tripmetrics.operators.normalize import normalize_passengers


def line_occupancy(records: DataFrame) -> DataFrame:
    """Per line and hour: runs, riders, seats offered, load factor and full runs.

    ``load_factor`` is riders over seats, both summed over runs that report
    both; ``full_runs`` counts runs with more riders than seats.  Runs with an
    unknown line or hour are left out.
    """
    runs = dedupe_trips(normalize_passengers(records, carry=("vehicle_seats",)), ("vehicle_seats",))
    both = F.col("passenger_count").isNotNull() & F.col("vehicle_seats").isNotNull()
    riders = F.sum(F.when(both, F.col("passenger_count"))).cast("long")
    seats = F.sum(F.when(both, F.col("vehicle_seats"))).cast("long")
    return (
        runs.where(F.col("route_id").isNotNull() & F.col("hour").isNotNull())
        .groupBy("route_id", "hour")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.sum(F.coalesce(F.col("passenger_count"), F.lit(0))).cast("long").alias("riders"),
            seats.alias("seats"),
            (riders / seats).alias("load_factor"),
            F.count_if(F.col("passenger_count") > F.col("vehicle_seats")).alias("full_runs"),
        )
    )


# Equivalent SQL (DuckDB dialect) over the raw tables.

LINE_OCCUPANCY_SQL = """
WITH rec AS (
  SELECT *, CAST(try_strptime(operating_day, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%d.%m.%y %H:%M:%S'])
    AS DATE) AS day
  FROM passenger_records
), runs AS (
  SELECT sha256(concat_ws('|', strftime(day, '%Y-%m-%d'), CAST(line_id AS VARCHAR),
      CAST(trip_departure AS VARCHAR), CAST(trip_arrival AS VARCHAR), CAST(stop_id AS VARCHAR))) AS trip_id,
    CAST(line_id AS VARCHAR) AS route_id, day AS operating_day,
    CAST(day AS TIMESTAMP) + to_seconds(trip_departure) AS start_ts,
    CAST(day AS TIMESTAMP) + to_seconds(trip_arrival) AS end_ts,
    (trip_arrival - trip_departure) / 60.0 AS duration_min,
    CAST(passengers AS INTEGER) AS passenger_count,
    greatest(0.0, (departure - trip_departure) / 60.0) AS delay_min,
    CAST(hour(CAST(day AS TIMESTAMP) + to_seconds(trip_departure)) AS INTEGER) AS hour,
    CAST(isodow(day) AS INTEGER) AS day_of_week, vehicle_seats
  FROM rec
), survivors AS (
  SELECT * FROM runs WHERE duration_min IS NULL OR duration_min >= 0
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY route_id NULLS LAST,
    operating_day NULLS LAST, start_ts NULLS LAST, end_ts NULLS LAST, duration_min NULLS LAST,
    passenger_count NULLS LAST, delay_min NULLS LAST, hour NULLS LAST, day_of_week NULLS LAST,
    vehicle_seats NULLS LAST) = 1
)
SELECT route_id, hour, count(*) AS runs,
  CAST(sum(coalesce(passenger_count, 0)) AS BIGINT) AS riders,
  CAST(sum(vehicle_seats) FILTER (WHERE passenger_count IS NOT NULL AND vehicle_seats IS NOT NULL) AS BIGINT)
    AS seats,
  sum(passenger_count) FILTER (WHERE passenger_count IS NOT NULL AND vehicle_seats IS NOT NULL)
    / sum(vehicle_seats) FILTER (WHERE passenger_count IS NOT NULL AND vehicle_seats IS NOT NULL) AS load_factor,
  count(*) FILTER (WHERE passenger_count > vehicle_seats) AS full_runs
FROM survivors WHERE route_id IS NOT NULL AND hour IS NOT NULL
GROUP BY route_id, hour
"""
