"""Expected riders of coming runs, from means of past ones.

A run's riders depend most on the hour, then on the line, then on the stop.  The
mean of each narrower group is drawn towards that of the broader one, the more
the fewer trips it has, so rare combinations do not follow chance.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: From broad to narrow.
LEVELS = (("hour",), ("hour", "route_id"), ("hour", "route_id", "stop_id"))
#: A group of so many trips counts as much as the broader group around it.
WEIGHT = 50


def expected_passengers(trips: DataFrame, first_day: dt.date, weight: float = WEIGHT) -> DataFrame:
    """Predict the riders of all trips from ``first_day`` on, from those before.

    ``trips`` are deduplicated trips with their ``stop_id``.  Only the line,
    stop and scheduled hour of a predicted trip are used; each may be NULL,
    which is a group like others.  Returns ``trip_id, route_id, operating_day, hour,
    passenger_count`` (as observed) and ``expected_passengers`` (never NULL or negative; 0
    if nothing is known from before).
    """
    keys = LEVELS[-1]
    # NULL keys are named, so that plain joins match them.
    named = trips.withColumns({f"_{k}": F.coalesce(F.col(k).cast("string"), F.lit("none")) for k in keys})
    known = F.when(F.col("operating_day") < F.lit(first_day), F.col("passenger_count"))
    groups = named.groupBy(*[f"_{k}" for k in keys]).agg(F.sum(known).alias("riders"), F.count(known).alias("trips"))
    totals = [F.coalesce(F.sum("riders"), F.lit(0)).alias("riders"), F.coalesce(F.sum("trips"), F.lit(0)).alias("trips")]
    overall = groups.agg(*totals).select(F.coalesce(F.try_divide("riders", "trips"), F.lit(0.0))).scalar()
    expected, broader = None, []
    for level in LEVELS:
        by = [f"_{k}" for k in level]
        sums = groups.groupBy(*by).agg(*totals)
        around = sums.withColumn("around", overall) if expected is None else sums.join(expected.withColumnRenamed("expected", "around"), broader)
        expected = around.select(*by, ((F.col("riders") + weight * F.col("around")) / (F.col("trips") + weight)).alias("expected"))
        broader = by
    coming = named.where(F.col("operating_day") >= F.lit(first_day))
    return coming.join(expected, broader).select(
        "trip_id", "route_id", "operating_day", "hour", "passenger_count", F.greatest("expected", F.lit(0.0)).alias("expected_passengers")
    )
