"""Peak-hour detection.

Trips are counted per hour of day over all days and sources; an hour is a peak
hour when its count reaches the lower 75th-percentile element of the hourly
counts.  Hours of day are 0..23, so every intermediate table here has at most
24 rows: the flags are broadcast to the trips with a proven size bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmetrics.operators.clean import DEDUPE_TRIPS_SQL

PEAK_QUANTILE = 0.75


def hourly_trip_counts(trips: DataFrame) -> DataFrame:
    """``hour, trip_count`` for every non-NULL hour present."""
    return (
        trips.where(F.col("hour").isNotNull())
        .groupBy("hour")
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )


def _threshold_of(counts: F.Column, quantile: float) -> F.Column:
    """Element ``floor(q * (n - 1))`` (zero-based) of the sorted counts; NULL if none."""
    n = F.size(counts)
    index = F.floor(F.lit(quantile) * (n - F.lit(1))).cast("int") + F.lit(1)
    return F.when(n > 0, F.element_at(F.sort_array(counts), index))


def peak_threshold(hourly: DataFrame, quantile: float = PEAK_QUANTILE) -> DataFrame:
    """One row: ``threshold`` (bigint, NULL without hours) and ``n_hours``."""
    counts = F.collect_list("trip_count")
    return hourly.agg(
        _threshold_of(counts, quantile).cast("long").alias("threshold"),
        F.count(F.lit(1)).cast("int").alias("n_hours"),
    )


def peak_hours(hourly: DataFrame, quantile: float = PEAK_QUANTILE) -> DataFrame:
    """The hours whose count is at least the threshold (at most 24 rows)."""
    packed = hourly.agg(F.collect_list(F.struct("hour", "trip_count")).alias("h"))
    threshold = _threshold_of(F.transform("h", lambda x: x["trip_count"]), quantile)
    return packed.select(
        F.explode(F.filter("h", lambda x: x["trip_count"] >= threshold)).alias("p")
    ).select(F.col("p.hour").alias("hour"), F.lit(True).alias("is_peak_hour"))


def flag_peak_hours(trips: DataFrame, quantile: float = PEAK_QUANTILE) -> DataFrame:
    """Add ``is_peak_hour``: true when the trip's hour is a peak hour, else false."""
    flags = peak_hours(hourly_trip_counts(trips), quantile)
    return trips.join(F.broadcast(flags), on="hour", how="left").withColumn(
        "is_peak_hour", F.coalesce(F.col("is_peak_hour"), F.lit(False))
    )


# Equivalent SQL (DuckDB dialect) over the raw tables.


def _over_deduped(select_sql: str) -> str:
    return f"WITH deduped AS ({DEDUPE_TRIPS_SQL}),\nhourly AS (SELECT hour, count(*) AS trip_count FROM deduped WHERE hour IS NOT NULL GROUP BY hour)\n{select_sql}"


HOURLY_TRIP_COUNTS_SQL = _over_deduped("SELECT hour, trip_count FROM hourly")

PEAK_THRESHOLD_SQL = _over_deduped(
    """SELECT CASE WHEN count(*) > 0 THEN
  list_sort(list(trip_count))[CAST(floor(0.75 * (count(*) - 1)) AS BIGINT) + 1] END AS threshold,
  CAST(count(*) AS INTEGER) AS n_hours FROM hourly"""
)

FLAG_PEAK_HOURS_SQL = _over_deduped(
    """, threshold AS (
  SELECT CASE WHEN count(*) > 0 THEN
    list_sort(list(trip_count))[CAST(floor(0.75 * (count(*) - 1)) AS BIGINT) + 1] END AS t FROM hourly)
SELECT d.trip_id, d.hour, coalesce(d.hour IN (SELECT hour FROM hourly, threshold WHERE trip_count >= t), false)
  AS is_peak_hour
FROM deduped d"""
)
