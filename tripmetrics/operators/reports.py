"""Reports over the trips table: run evidence and dashboard figures.

Every report is a grouped aggregate (partial aggregation before the shuffle)
or a top-k (``TakeOrderedAndProject``, no global sort).  Scalars that several
rows share, such as an overall total, are scalar subqueries rather than
cross joins or un-partitioned windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmetrics.operators.joins import left_lookup
from tripmetrics.plans.unify import over_trips

TOP_ROUTES = 10
EARLIEST_TRIPS = 20

EARLIEST_TRIP_COLUMNS = [
    "trip_id",
    "source",
    "route_id",
    "operating_day",
    "hour",
    "distance_km",
    "duration_min",
    "delay_min",
    "delay_reason",
    "weather_main",
    "is_peak_hour",
]


def _passengers() -> F.Column:
    return F.sum(F.coalesce(F.col("passenger_count"), F.lit(0))).cast("long")


def table_row_counts(trips: DataFrame, routes: DataFrame, summary: DataFrame) -> DataFrame:
    """One row with the row counts of the three published tables."""
    return trips.agg(F.count(F.lit(1)).alias("trips_rows")).select(
        "trips_rows",
        routes.agg(F.count(F.lit(1))).scalar().alias("routes_rows"),
        summary.agg(F.count(F.lit(1))).scalar().alias("summary_rows"),
    )


def date_coverage(trips: DataFrame) -> DataFrame:
    return trips.agg(F.min("operating_day").alias("min_day"), F.max("operating_day").alias("max_day"))


def trips_by_source(trips: DataFrame) -> DataFrame:
    return (
        trips.groupBy("source")
        .agg(F.count(F.lit(1)).alias("trip_count"))
        .orderBy(F.col("source").asc_nulls_last())
    )


def peak_vs_offpeak(trips: DataFrame) -> DataFrame:
    return trips.groupBy("is_peak_hour").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("delay_min").alias("avg_delay_min")
    )


def weather_impact(trips: DataFrame) -> DataFrame:
    return (
        trips.groupBy("weather_main", "delay_reason")
        .agg(F.count(F.lit(1)).alias("trips"), F.avg("delay_min").alias("avg_delay_min"))
        .orderBy(F.col("weather_main").asc_nulls_last(), F.col("delay_reason").asc_nulls_last())
    )


def top_routes(trips: DataFrame, n: int = TOP_ROUTES) -> DataFrame:
    """The ``n`` routes with most trips (ties by route id as text)."""
    return (
        trips.where(F.col("route_id").isNotNull())
        .groupBy("route_id")
        .agg(F.count(F.lit(1)).alias("trips"), F.avg("delay_min").alias("avg_delay_min"))
        .orderBy(F.col("trips").desc(), F.col("route_id").asc())
        .limit(n)
    )


def earliest_trips(trips: DataFrame, n: int = EARLIEST_TRIPS) -> DataFrame:
    """The first ``n`` trips by day, hour and trip id (NULLs last)."""
    return (
        trips.orderBy(
            F.col("operating_day").asc_nulls_last(),
            F.col("hour").asc_nulls_last(),
            F.col("trip_id").asc_nulls_last(),
        )
        .limit(n)
        .select(*EARLIEST_TRIP_COLUMNS)
    )


def daily_demand(trips: DataFrame) -> DataFrame:
    """Trips and passengers per day, each row carrying the overall passenger total."""
    total = trips.agg(_passengers()).scalar()
    return (
        trips.groupBy("operating_day")
        .agg(F.count(F.lit(1)).alias("trips"), _passengers().alias("passengers"))
        .withColumn("all_passengers", F.coalesce(total, F.lit(0)).cast("long"))
    )


def delay_breakdown(trips: DataFrame) -> DataFrame:
    """Average delay by route, by hour and by weather in one grouping-sets pass."""
    grouped = trips.groupingSets(
        [["route_id"], ["hour"], ["weather_main"]], "route_id", "hour", "weather_main"
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("delay_min").alias("avg_delay_min"),
        F.grouping_id().alias("_gid"),
    )
    # grouping_id bits (route_id, hour, weather_main): 1 = rolled up.
    dimension = (
        F.when(F.col("_gid") == 3, F.lit("route"))
        .when(F.col("_gid") == 5, F.lit("hour"))
        .otherwise(F.lit("weather"))
    )
    value = (
        F.when(F.col("_gid") == 3, F.col("route_id"))
        .when(F.col("_gid") == 5, F.col("hour").cast("string"))
        .otherwise(F.col("weather_main"))
    )
    return grouped.select(
        dimension.alias("dimension"), value.alias("value"), "trips", "avg_delay_min"
    )


def hourly_profile(trips: DataFrame) -> DataFrame:
    return (
        trips.where(F.col("hour").isNotNull())
        .groupBy("hour")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            _passengers().alias("passengers"),
            F.bool_or("is_peak_hour").alias("is_peak_hour"),
        )
    )


def route_performance(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Per route of ``routes``: its name, trips, passengers and mean delay."""
    per_route = (
        trips.where(F.col("route_id").isNotNull())
        .groupBy("route_id")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            _passengers().alias("passengers"),
            F.avg("delay_min").alias("avg_delay_min"),
        )
    )
    return routes.select("route_id", "route_name").join(per_route, on="route_id", how="left").select(
        "route_id",
        "route_name",
        F.coalesce(F.col("trips"), F.lit(0)).cast("long").alias("trips"),
        F.coalesce(F.col("passengers"), F.lit(0)).cast("long").alias("passengers"),
        "avg_delay_min",
    )


def peak_demand(trips: DataFrame) -> DataFrame:
    return trips.groupBy("is_peak_hour").agg(
        F.count(F.lit(1)).alias("trips"),
        _passengers().alias("total_passengers"),
        F.avg("passenger_count").alias("avg_passengers"),
    )


def route_delay_causes(trips: DataFrame) -> DataFrame:
    return (
        trips.where(F.col("route_id").isNotNull() & F.col("delay_reason").isNotNull())
        .groupBy("route_id", "delay_reason")
        .agg(F.count(F.lit(1)).alias("delayed_trips"), F.sum("delay_min").alias("delay_minutes"))
    )


def on_time_by_weather(trips: DataFrame) -> DataFrame:
    """Share of trips with zero delay per weather.

    Unknown delays were turned into 0 when the trips were built, so they count
    as on time here and lift the share.
    """
    return (
        trips.groupBy("weather_main")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(F.col("delay_min") == 0).alias("on_time_trips"),
        )
        .withColumn("on_time_share", F.col("on_time_trips") / F.col("trips"))
    )


def daily_summary(trips: DataFrame) -> DataFrame:
    """Per day: trips, passengers, mean delay, busiest hour (ties to the lowest)
    and prevailing weather (ties to the smallest text).

    One scan: grouping sets produce the per-day, per-day-and-hour and
    per-day-and-weather counts, and a second aggregate per day picks the
    winners; no join and no per-day collection of rows.
    """
    sets = trips.where(F.col("operating_day").isNotNull()).groupingSets(
        [["operating_day"], ["operating_day", "hour"], ["operating_day", "weather_main"]],
        "operating_day",
        "hour",
        "weather_main",
    )
    counted = sets.agg(
        F.count(F.lit(1)).alias("n"),
        _passengers().alias("p"),
        F.avg("delay_min").alias("d"),
        F.grouping_id().alias("_gid"),
    )
    # grouping_id bits (operating_day, hour, weather_main): 1 = rolled up.
    day_only = F.col("_gid") == 3
    by_hour = (F.col("_gid") == 1) & F.col("hour").isNotNull()
    by_weather = (F.col("_gid") == 2) & F.col("weather_main").isNotNull()
    picked = counted.groupBy("operating_day").agg(
        F.max(F.when(day_only, F.col("n"))).alias("trips"),
        F.max(F.when(day_only, F.col("p"))).alias("passengers"),
        F.max(F.when(day_only, F.col("d"))).alias("avg_delay_min"),
        F.max(F.when(by_hour, F.struct(F.col("n"), (-F.col("hour")).alias("neg_hour")))).alias("bh"),
        F.min(F.when(by_weather, F.struct((-F.col("n")).alias("neg_n"), F.col("weather_main")))).alias(
            "pw"
        ),
    )
    return picked.select(
        "operating_day",
        "trips",
        "passengers",
        "avg_delay_min",
        (-F.col("bh.neg_hour")).cast("int").alias("busiest_hour"),
        F.col("pw.weather_main").alias("prevailing_weather"),
    )


def trips_with_context(trips: DataFrame, routes: DataFrame, daily: DataFrame) -> DataFrame:
    """Each trip with its route name and its day's summary (many-to-one)."""
    named = left_lookup(
        trips.select("trip_id", "route_id", "operating_day"),
        routes.select("route_id", "route_name"),
        ["route_id"],
        spread_by="trip_id",
    )
    day = daily.select(
        "operating_day",
        F.col("trips").alias("day_trips"),
        F.col("busiest_hour").alias("day_busiest_hour"),
        F.col("prevailing_weather").alias("day_prevailing_weather"),
    )
    return left_lookup(named, day, ["operating_day"], spread_by="trip_id").select(
        "trip_id",
        "route_id",
        "route_name",
        "operating_day",
        "day_trips",
        "day_busiest_hour",
        "day_prevailing_weather",
    )


# Equivalent SQL (DuckDB dialect) over the raw tables.

DATE_COVERAGE_SQL = over_trips("SELECT min(operating_day) AS min_day, max(operating_day) AS max_day FROM trips")

TRIPS_BY_SOURCE_SQL = over_trips(
    "SELECT source, count(*) AS trip_count FROM trips GROUP BY source ORDER BY source"
)

PEAK_VS_OFFPEAK_SQL = over_trips(
    "SELECT is_peak_hour, count(*) AS trips, avg(delay_min) AS avg_delay_min FROM trips GROUP BY 1"
)

WEATHER_IMPACT_SQL = over_trips(
    """SELECT weather_main, delay_reason, count(*) AS trips, avg(delay_min) AS avg_delay_min
FROM trips GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST"""
)

TOP_ROUTES_SQL = over_trips(
    """SELECT route_id, count(*) AS trips, avg(delay_min) AS avg_delay_min
FROM trips WHERE route_id IS NOT NULL GROUP BY route_id ORDER BY trips DESC, route_id LIMIT 10"""
)

EARLIEST_TRIPS_SQL = over_trips(
    f"""SELECT {', '.join(EARLIEST_TRIP_COLUMNS)} FROM trips
ORDER BY operating_day NULLS LAST, hour NULLS LAST, trip_id NULLS LAST LIMIT 20"""
)

TABLE_ROW_COUNTS_SQL = over_trips(
    """SELECT (SELECT count(*) FROM trips) AS trips_rows,
  (SELECT count(DISTINCT route_id) FROM trips) AS routes_rows,
  (SELECT count(*) FROM (SELECT DISTINCT operating_day, hour, source FROM trips)) AS summary_rows"""
)

DAILY_DEMAND_SQL = over_trips(
    """SELECT operating_day, count(*) AS trips,
  CAST(sum(coalesce(passenger_count, 0)) AS BIGINT) AS passengers,
  CAST((SELECT sum(coalesce(passenger_count, 0)) FROM trips) AS BIGINT) AS all_passengers
FROM trips GROUP BY operating_day"""
)

DELAY_BREAKDOWN_SQL = over_trips(
    """SELECT 'route' AS dimension, route_id AS value, count(*) AS trips, avg(delay_min) AS avg_delay_min
FROM trips GROUP BY route_id
UNION ALL
SELECT 'hour', CAST(hour AS VARCHAR), count(*), avg(delay_min) FROM trips GROUP BY hour
UNION ALL
SELECT 'weather', weather_main, count(*), avg(delay_min) FROM trips GROUP BY weather_main"""
)

HOURLY_PROFILE_SQL = over_trips(
    """SELECT hour, count(*) AS trips, CAST(sum(coalesce(passenger_count, 0)) AS BIGINT) AS passengers,
  bool_or(is_peak_hour) AS is_peak_hour
FROM trips WHERE hour IS NOT NULL GROUP BY hour"""
)

ROUTE_PERFORMANCE_SQL = over_trips(
    """SELECT route_id, 'Route ' || route_id AS route_name, count(*) AS trips,
  CAST(sum(coalesce(passenger_count, 0)) AS BIGINT) AS passengers, avg(delay_min) AS avg_delay_min
FROM trips WHERE route_id IS NOT NULL GROUP BY route_id"""
)

PEAK_DEMAND_SQL = over_trips(
    """SELECT is_peak_hour, count(*) AS trips,
  CAST(sum(coalesce(passenger_count, 0)) AS BIGINT) AS total_passengers,
  avg(passenger_count) AS avg_passengers
FROM trips GROUP BY is_peak_hour"""
)

ROUTE_DELAY_CAUSES_SQL = over_trips(
    """SELECT route_id, delay_reason, count(*) AS delayed_trips, sum(delay_min) AS delay_minutes
FROM trips WHERE route_id IS NOT NULL AND delay_reason IS NOT NULL GROUP BY 1, 2"""
)

ON_TIME_BY_WEATHER_SQL = over_trips(
    """SELECT weather_main, count(*) AS trips, count(*) FILTER (WHERE delay_min = 0) AS on_time_trips,
  (count(*) FILTER (WHERE delay_min = 0)) / count(*) AS on_time_share
FROM trips GROUP BY weather_main"""
)

_DAILY_SUMMARY_BODY = """
days AS (
  SELECT operating_day, count(*) AS trips,
    CAST(sum(coalesce(passenger_count, 0)) AS BIGINT) AS passengers, avg(delay_min) AS avg_delay_min
  FROM trips WHERE operating_day IS NOT NULL GROUP BY 1
),
hours AS (
  SELECT operating_day, hour FROM (
    SELECT operating_day, hour, count(*) AS n FROM trips
    WHERE operating_day IS NOT NULL AND hour IS NOT NULL GROUP BY 1, 2)
  QUALIFY row_number() OVER (PARTITION BY operating_day ORDER BY n DESC, hour) = 1
),
weathers AS (
  SELECT operating_day, weather_main FROM (
    SELECT operating_day, weather_main, count(*) AS n FROM trips
    WHERE operating_day IS NOT NULL AND weather_main IS NOT NULL GROUP BY 1, 2)
  QUALIFY row_number() OVER (PARTITION BY operating_day ORDER BY n DESC, weather_main) = 1
),
daily AS (
  SELECT d.operating_day, d.trips, d.passengers, d.avg_delay_min,
    CAST(h.hour AS INTEGER) AS busiest_hour, w.weather_main AS prevailing_weather
  FROM days d LEFT JOIN hours h USING (operating_day) LEFT JOIN weathers w USING (operating_day)
)"""

DAILY_SUMMARY_SQL = over_trips(f"""SELECT * FROM (WITH {_DAILY_SUMMARY_BODY} SELECT * FROM daily)""")

TRIPS_WITH_CONTEXT_SQL = over_trips(
    f"""SELECT * FROM (WITH {_DAILY_SUMMARY_BODY}
SELECT t.trip_id, t.route_id, CASE WHEN t.route_id IS NOT NULL THEN 'Route ' || t.route_id END AS route_name,
  t.operating_day, d.trips AS day_trips, d.busiest_hour AS day_busiest_hour,
  d.prevailing_weather AS day_prevailing_weather
FROM trips t LEFT JOIN daily d ON t.operating_day = d.operating_day)"""
)
