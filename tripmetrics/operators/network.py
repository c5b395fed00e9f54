"""Reports for planning the network: flows between places, and waiting at stops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmetrics.functions.timeparse import parse_operating_day
from tripmetrics.operators.clean import GPS_TRIPS_SQL

CELL = ("from_lat", "from_lon", "to_lat", "to_lon")


def origin_destination_flows(trips: DataFrame) -> DataFrame:
    """Trips between each pair of 0.01° cells, with the flow the other way.

    Trips that lack a coordinate are left out.  Both directions of a pair meet
    after aggregation, two rows at most, so no self-join is needed.
    """
    ends = ("start_lat", "start_lon", "end_lat", "end_lon")
    flows = (
        trips.dropna(subset=list(ends))
        .groupBy(*[F.round(end, 2).alias(c) for end, c in zip(ends, CELL, strict=True)])
        .agg(F.count(F.lit(1)).alias("trips"), F.avg("duration_min").alias("avg_duration_min"), F.avg("distance_km").alias("avg_distance_km"))
    )
    start, end = F.array("from_lat", "from_lon"), F.array("to_lat", "to_lon")
    both = F.sum("trips").over(Window.partitionBy(F.least(start, end), F.greatest(start, end)))
    back = F.when(start == end, F.col("trips")).otherwise(both - F.col("trips"))
    return flows.select(*CELL, "trips", back.alias("return_trips"), "avg_duration_min", "avg_distance_km")


def excess_wait_time(records: DataFrame) -> DataFrame:
    """Per line, how much longer riders wait than the timetable promises.

    Riders who come at random wait half the mean squared gap over the mean gap,
    so uneven gaps cost time.  A run reported twice counts by its latest export.
    """
    number = lambda c: F.col(c).try_cast("long")
    runs = (
        records.select(
            parse_operating_day(F.col("operating_day").cast("string")).alias("day"), number("line_id").alias("line_id"),
            number("stop_id").alias("stop"), number("trip_departure").alias("planned"), number("trip_arrival").alias("arrival"),
            number("departure").alias("departure"), "exported_at",
        )
        .dropna(subset=["day", "line_id", "stop", "planned", "departure"])
        .where("arrival is null or arrival >= planned")
        .groupBy("day", "line_id", "stop", "planned", "arrival")
        .agg((-F.max(F.struct("exported_at", (-F.col("departure")).alias("earliest")))["earliest"]).alias("actual"))
    )
    at_stop = Window.partitionBy("line_id", "stop", "day")
    gap = lambda c: ((F.col(c) - F.lag(c).over(at_stop.orderBy(c))) / 60.0).alias(c)
    wait = lambda c: F.try_divide(F.sum(F.col(c) * F.col(c)), 2 * F.sum(c))
    return (
        runs.select("line_id", gap("planned"), gap("actual"))
        .groupBy("line_id")
        .agg(F.count("planned").alias("gaps"), wait("planned").alias("planned_wait_min"), wait("actual").alias("actual_wait_min"))
        .where("gaps > 0")
        .withColumn("excess_wait_min", F.col("actual_wait_min") - F.col("planned_wait_min"))
    )


# Equivalent SQL (DuckDB dialect) over the raw tables.

ORIGIN_DESTINATION_FLOWS_SQL = f"""
WITH cells AS (
  SELECT CAST(round(CAST(CAST(start_lat AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS from_lat,
    CAST(round(CAST(CAST(start_lon AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS from_lon,
    CAST(round(CAST(CAST(end_lat AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS to_lat,
    CAST(round(CAST(CAST(end_lon AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS to_lon,
    duration_min, distance_km
  FROM ({GPS_TRIPS_SQL}) t
  WHERE start_lat IS NOT NULL AND start_lon IS NOT NULL AND end_lat IS NOT NULL AND end_lon IS NOT NULL
), flows AS (
  SELECT from_lat, from_lon, to_lat, to_lon, count(*) AS trips, avg(duration_min) AS avg_duration_min,
    avg(distance_km) AS avg_distance_km
  FROM cells GROUP BY ALL
)
SELECT f.from_lat, f.from_lon, f.to_lat, f.to_lon, f.trips, coalesce(b.trips, 0) AS return_trips,
  f.avg_duration_min, f.avg_distance_km
FROM flows f LEFT JOIN flows b ON b.from_lat = f.to_lat AND b.from_lon = f.to_lon
  AND b.to_lat = f.from_lat AND b.to_lon = f.from_lon
"""

EXCESS_WAIT_TIME_SQL = """
WITH rec AS (
  SELECT *, CAST(try_strptime(operating_day, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%d.%m.%y %H:%M:%S'])
    AS DATE) AS day
  FROM passenger_records
), runs AS (
  SELECT * FROM rec
  WHERE day IS NOT NULL AND line_id IS NOT NULL AND stop_id IS NOT NULL AND trip_departure IS NOT NULL
    AND departure IS NOT NULL AND (trip_arrival IS NULL OR trip_arrival >= trip_departure)
  QUALIFY row_number() OVER (PARTITION BY day, line_id, stop_id, trip_departure, trip_arrival
    ORDER BY exported_at DESC NULLS LAST, departure) = 1
), gaps AS (
  SELECT line_id,
    (trip_departure - lag(trip_departure) OVER (PARTITION BY line_id, stop_id, day ORDER BY trip_departure)) / 60.0 AS p,
    (departure - lag(departure) OVER (PARTITION BY line_id, stop_id, day ORDER BY departure)) / 60.0 AS a
  FROM runs
), waits AS (
  SELECT line_id, count(p) AS gaps, sum(p * p) / nullif(2 * sum(p), 0) AS planned_wait_min,
    sum(a * a) / nullif(2 * sum(a), 0) AS actual_wait_min
  FROM gaps GROUP BY line_id
)
SELECT *, actual_wait_min - planned_wait_min AS excess_wait_min FROM waits WHERE gaps > 0
"""
