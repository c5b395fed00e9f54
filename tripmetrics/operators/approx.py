"""Approximate aggregates for very large trip and passenger tables.

Both use mergeable sketches (t-digest-like quantile summaries and HyperLogLog++)
that Spark combines map-side, so a line or route holding a large share of the
rows costs one small sketch per task, never a full group in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Quantile summaries keep rank error below 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_route_delay_quantiles(trips: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per route: trip count and approximate median and 90th-percentile delay."""
    q = F.percentile_approx("delay_min", [0.5, 0.9], accuracy)
    return (
        trips.where(F.col("route_id").isNotNull() & F.col("delay_min").isNotNull())
        .groupBy("route_id")
        .agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
        .select(
            "route_id",
            "trips",
            F.col("_q")[0].alias("p50_delay_min"),
            F.col("_q")[1].alias("p90_delay_min"),
        )
    )


def approx_distinct_stops(records: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per line: exact rows, approximate distinct stops and operating days."""
    day = F.trim(F.col("operating_day"))
    return (
        records.where(F.col("line_id").isNotNull())
        .groupBy("line_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct("stop_id", rsd).alias("stops"),
            F.approx_count_distinct(F.when(day != "", day), rsd).alias("days"),
        )
    )
