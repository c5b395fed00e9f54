"""Route dimension, analytics summary, staging views and mart tables.

All aggregates group on low-cardinality keys (day, hour, source, route), so
Spark's partial aggregation collapses each task's rows before the shuffle and
a hot key (a busy route or day) costs no more than a quiet one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmetrics.plans.unify import over_trips
from tripmetrics.schemas import FACT_TRIPS_COLUMNS, TRIPS_COLUMNS

ROUTE_LABEL_PREFIX = "Route "
SUMMARY_KEYS = ["operating_day", "hour", "source"]


def route_label(route_id: F.Column) -> F.Column:
    return F.concat(F.lit(ROUTE_LABEL_PREFIX), route_id)


def build_routes(trips: DataFrame) -> DataFrame:
    """Each distinct non-NULL route of the trips with its display label."""
    return (
        trips.select("route_id")
        .where(F.col("route_id").isNotNull())
        .distinct()
        .select("route_id", route_label(F.col("route_id")).alias("route_name"))
    )


def _summary_measures() -> list:
    return [
        F.count(F.lit(1)).alias("trip_count"),
        F.sum(F.coalesce(F.col("passenger_count"), F.lit(0))).cast("long").alias("total_passengers"),
        F.avg("delay_min").alias("avg_delay_min"),
        F.count_if(F.col("is_peak_hour")).alias("peak_hour_trip_count"),
    ]


def analytics_summary(trips: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Per operating day, hour and source (NULLs form groups): trips,
    passengers (NULL as 0), mean delay, peak-hour trips, and the run time."""
    created = F.current_timestamp() if run_ts is None else F.lit(run_ts).cast("timestamp")
    return trips.groupBy(*SUMMARY_KEYS).agg(*_summary_measures()).withColumn("created_at", created)


def stg_trips(trips: DataFrame) -> DataFrame:
    """Staged trips: all 21 columns as loaded."""
    return trips.select(*TRIPS_COLUMNS)


def stg_routes(routes: DataFrame) -> DataFrame:
    """Staged routes: identifier and name as loaded."""
    return routes.select("route_id", "route_name")


def fact_trips(staged_trips: DataFrame) -> DataFrame:
    """Trips without coordinates, columns in reporting order."""
    return staged_trips.select(*FACT_TRIPS_COLUMNS)


def dim_routes(staged_routes: DataFrame) -> DataFrame:
    """The route dimension as loaded (no trimming or deduplication)."""
    return staged_routes.select("route_id", "route_name")


def aggregated_metrics(facts: DataFrame) -> DataFrame:
    """The summary measures per day, hour and source, plus weather-delayed trips."""
    return facts.groupBy(*SUMMARY_KEYS).agg(
        *_summary_measures(),
        F.count_if(F.col("delay_reason") == "Weather").alias("weather_delay_trip_count"),
    )


# Equivalent SQL (DuckDB dialect) over the raw tables.

BUILD_ROUTES_SQL = over_trips(
    "SELECT DISTINCT route_id, 'Route ' || route_id AS route_name FROM trips WHERE route_id IS NOT NULL"
)

_MEASURES_SQL = """count(*) AS trip_count,
  CAST(sum(coalesce(passenger_count, 0)) AS BIGINT) AS total_passengers,
  avg(delay_min) AS avg_delay_min,
  count(*) FILTER (WHERE is_peak_hour) AS peak_hour_trip_count"""

AGGREGATED_METRICS_SQL = over_trips(
    f"""SELECT operating_day, hour, source, {_MEASURES_SQL},
  count(*) FILTER (WHERE delay_reason = 'Weather') AS weather_delay_trip_count
FROM trips GROUP BY operating_day, hour, source"""
)

FACT_TRIPS_SQL = over_trips(f"SELECT {', '.join(FACT_TRIPS_COLUMNS)} FROM trips")

DIM_ROUTES_SQL = "SELECT route_id, route_name FROM route_catalog"
