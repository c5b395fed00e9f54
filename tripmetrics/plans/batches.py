"""Published tables that are kept current by days and batches.

Trips are stored by operating day without what depends on all trips (peak
hours) or follows from the row (weather by the hour rule).  Beside them stand
partial sums per day, hour, source and route.  A new batch touches the days it has
trips of, in both tables; routes, the summary and the peak hours follow from the
sums, which are small, whatever the number of trips.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmetrics.operators.clean import dedupe_trips, filter_valid_duration, union_sources
from tripmetrics.operators.marts import SUMMARY_KEYS, build_routes
from tripmetrics.operators.peak import peak_hours
from tripmetrics.operators.weather import enrich_weather_fallback
from tripmetrics.plans.unify import normalized_trips
from tripmetrics.schemas import ANALYTICS_SUMMARY, NORMALIZED_COLUMNS, NORMALIZED_TRIP, TRIPS, conform
from tripmetrics.sinks.day_tables import Day, DayTables

SUM_KEYS = [*SUMMARY_KEYS, "route_id"]
DAILY_SUMS = T.StructType([
    *[NORMALIZED_TRIP[c] for c in SUM_KEYS],
    *[T.StructField(c, T.LongType()) for c in ("trips", "passengers", "delays")],
    T.StructField("delay_min", T.DoubleType()),
])


def trip_tables(spark: SparkSession, root: str) -> DayTables:
    """A store for trips by day and their partial sums."""
    return DayTables(spark, root, {"trips": NORMALIZED_TRIP, "daily_sums": DAILY_SUMS})


def daily_sums(trips: DataFrame) -> DataFrame:
    """Counts and sums per day, hour, source and route, which add up over any rows."""
    return trips.groupBy(*SUM_KEYS).agg(
        F.count(F.lit(1)).alias("trips"), F.coalesce(F.sum("passenger_count"), F.lit(0)).alias("passengers"),
        F.count("delay_min").alias("delays"), F.sum("delay_min").alias("delay_min"),
    )


def _touched_days(trips: DataFrame) -> list[Day]:
    """The operating days of some trips: one value for each day of the calendar at most."""
    return [r[0] for r in trips.select("operating_day").distinct().toLocalIterator()]


def load_days(store: DayTables, trips: DataFrame, days: Iterable[Day] | None = None, batch: str | None = None, by_day: bool = False) -> str:
    """Replace ``days`` (all by default) by deduplicated ``trips`` and their sums.

    ``by_day`` says that the trips of a day are together already.
    """
    return store.replace({"trips": trips.select(*NORMALIZED_COLUMNS), "daily_sums": daily_sums}, days, batch, by_day)


def restate_days(store: DayTables, passengers: DataFrame, first: dt.date, last: dt.date) -> str:
    """Build the operating days ``first`` to ``last`` anew from all their passenger records.

    Other days, and trips without a day, stay as they are.  Doing it again changes nothing.
    """
    days = [first + dt.timedelta(n) for n in range((last - first).days + 1)]
    within = normalized_trips(passengers=passengers).where(F.col("operating_day").between(F.lit(first), F.lit(last)))
    return load_days(store, dedupe_trips(within, by_day=True), days, by_day=True)


def merge_batch(
    store: DayTables,
    batch: str,
    passengers: DataFrame | None = None,
    dated: DataFrame | None = None,
    monthly: DataFrame | None = None,
) -> str | None:
    """Merge a batch of raw records into the published trips, once.

    A batch that the store already has by name is skipped (None is returned), so a stopped
    series of batches is resumed by giving all of them again.  The kept row of
    each trip is the first in a total order, so merging batch after batch equals
    loading everything at once.  A trip's id holds its day, so only the days of
    the new trips are read and written.
    """
    if batch in store.describe()["batches"]:
        return None
    new = normalized_trips(dated, monthly, passengers)
    days = _touched_days(filter_valid_duration(new))
    merged = dedupe_trips(union_sources(store.read("trips", days), new), by_day=True)
    return load_days(store, merged, days, batch, by_day=True)


def published_tables(store: DayTables, run_ts: dt.datetime | None = None, version: str | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Trips, routes and the analytics summary of a version, the newest by default.

    The same as built from all loaded rows at once, with weather by the hour rule.
    """
    sums = store.read("daily_sums", version=version)
    hourly = sums.where("hour is not null").groupBy("hour").agg(F.sum("trips").alias("trip_count"))
    peaks = F.broadcast(peak_hours(hourly))  # one row for each hour of the day at most
    at_peak = F.coalesce("is_peak_hour", F.lit(False))
    trips = enrich_weather_fallback(store.read("trips", version=version)).join(peaks, "hour", "left").withColumn("is_peak_hour", at_peak)
    created = F.current_timestamp() if run_ts is None else F.lit(run_ts).cast("timestamp")
    summary = (
        sums.groupBy(*SUMMARY_KEYS).agg(
            F.sum("trips").alias("trip_count"), F.sum("passengers").alias("total_passengers"), (F.sum("delay_min") / F.nullif(F.sum("delays"), F.lit(0))).alias("avg_delay_min"),
        )
        .join(peaks, "hour", "left")
        .withColumns({"peak_hour_trip_count": F.when(at_peak, F.col("trip_count")).otherwise(F.lit(0)), "created_at": created})
    )
    return conform(trips, TRIPS), build_routes(sums), conform(summary, ANALYTICS_SUMMARY)


def compare_days(store: DayTables, before: str, after: str) -> DataFrame:
    """Trips and passengers per operating day in two versions, 0 where a day is absent."""

    def totals(version: str, name: str) -> DataFrame:
        return store.read("daily_sums", version=version).groupBy("operating_day").agg(
            F.sum("trips").alias(f"trips_{name}"), F.sum("passengers").alias(f"passengers_{name}")
        )

    both = totals(before, "before").unionByName(totals(after, "after"), allowMissingColumns=True)
    counts = [f"{c}_{name}" for name in ("before", "after") for c in ("trips", "passengers")]
    return both.groupBy("operating_day").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])


def compare_trips(store: DayTables, before: str | None, after: str) -> DataFrame:
    """One row: ``new_trips`` and ``changed_trips`` between two versions.

    Only days that the newer version stores anew are read.
    """
    was = store.describe(before)["days"] if before else {}
    moved = [None if d.startswith("_") else dt.date.fromisoformat(d) for d, run in store.describe(after)["days"].items() if was.get(d) != run]
    counts = [F.count_if(F.col("was").isNull()).alias("new_trips"), F.count_if(F.col("was").isNotNull() & (F.col("now") != F.col("was"))).alias("changed_trips")]
    # Digests are compared instead of rows, as they are all that has to be moved.
    others = [c for c in NORMALIZED_COLUMNS if c != "trip_id"]
    content = F.xxhash64(*others, *[F.col(c).isNull() for c in others])
    digests = lambda version, name: store.read("trips", moved, version).select(F.unhex(F.md5("trip_id")).alias("trip"), content.alias(name))
    new = digests(after, "now")
    if before is None:
        return new.withColumn("was", F.lit(None).cast("long")).agg(*counts)
    return new.join(digests(before, "was"), "trip", "left").agg(*counts)
