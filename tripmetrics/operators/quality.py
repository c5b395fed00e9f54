"""Data-quality checks on staged and published trips and routes.

Checks return rows instead of raising: the rows that break a rule, or one
verdict row per rule.  The caller decides whether to stop (only the minimum
row counts gate publishing).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmetrics.operators.clean import UNION_SOURCES_SQL
from tripmetrics.plans.unify import over_trips

# Minimum row counts before a run may publish.
MIN_TRIPS = 1000
MIN_ROUTES = 1
MIN_SUMMARY_ROWS = 1


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def not_null_violations(table: DataFrame, table_name: str, column: str, id_column: str = "trip_id"):
    """Rows of ``table`` whose ``column`` is NULL, as (table, column, id)."""
    return table.where(F.col(column).isNull()).select(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.col(id_column).alias("trip_id"),
    )


def check_not_null(staged_trips: DataFrame, facts: DataFrame) -> DataFrame:
    """Rows breaking the not-null rules on trip id and operating day."""
    return _union(
        [
            not_null_violations(staged_trips, "stg_trips", "trip_id"),
            not_null_violations(staged_trips, "stg_trips", "operating_day"),
            not_null_violations(facts, "fact_trips", "trip_id"),
        ]
    )


def repeated_values(table: DataFrame, column: str, keep_null: bool = False) -> DataFrame:
    """``value, n`` for each value of ``column`` found in more than one row.

    Values compare as exact text.  NULL is ignored unless ``keep_null``.
    """
    values = table.select(F.col(column).cast("string").alias("value"))
    if not keep_null:
        values = values.where(F.col("value").isNotNull())
    return values.groupBy("value").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def check_unique(
    staged_trips: DataFrame, facts: DataFrame, staged_routes: DataFrame, routes_dim: DataFrame
) -> DataFrame:
    """Repeated non-NULL identifiers under the four uniqueness rules."""
    rules = [
        (staged_trips, "stg_trips", "trip_id"),
        (facts, "fact_trips", "trip_id"),
        (staged_routes, "stg_routes", "route_id"),
        (routes_dim, "dim_routes", "route_id"),
    ]
    return _union(
        [
            repeated_values(t, c).select(
                F.lit(name).alias("table_name"),
                F.lit(c).alias("column_name"),
                "value",
                F.col("n").alias("n_records"),
            )
            for t, name, c in rules
        ]
    )


def duplicate_trip_ids(trips: DataFrame) -> DataFrame:
    """Trip ids (NULL counted as a value) that occur more than once."""
    return repeated_values(trips, "trip_id", keep_null=True).select(
        F.col("value").alias("trip_id"), F.col("n").alias("row_count")
    )


def duplicate_route_ids(routes: DataFrame) -> DataFrame:
    """Route ids (NULL counted as a value) that occur more than once."""
    return repeated_values(routes, "route_id", keep_null=True).select(
        F.col("value").alias("route_id"), F.col("n").alias("row_count")
    )


def trip_key_collisions(normalized: DataFrame) -> DataFrame:
    """Trip ids shared by rows that differ in some column (NULL equals NULL).

    Two aggregations: distinct whole rows first (grouping treats NULLs as
    equal and spreads by the full row), then variants per trip id.
    """
    variants = normalized.groupBy(*normalized.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        variants.groupBy("trip_id")
        .agg(F.sum("_n").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_variants"))
        .where(F.col("n_variants") > 1)
    )


def orphan_routes(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Trips whose non-NULL route id has no equal id among ``routes``."""
    return (
        trips.where(F.col("route_id").isNotNull())
        .select("trip_id", "route_id")
        .join(routes.select("route_id").distinct(), on="route_id", how="left_anti")
        .select("trip_id", "route_id")
    )


def check_min_rows(
    trips: DataFrame,
    routes: DataFrame,
    summary: DataFrame,
    min_trips: int = MIN_TRIPS,
    min_routes: int = MIN_ROUTES,
    min_summary: int = MIN_SUMMARY_ROWS,
) -> DataFrame:
    """One verdict row per table: row count, minimum, and whether it passed."""
    def verdict(df: DataFrame, name: str, minimum: int) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            "row_count",
            F.lit(minimum).cast("long").alias("minimum"),
            (F.col("row_count") >= minimum).alias("passed"),
        )

    return _union(
        [
            verdict(trips, "trips", min_trips),
            verdict(routes, "routes", min_routes),
            verdict(summary, "analytics_summary", min_summary),
        ]
    )


def _failures(test_name: str, failures: DataFrame) -> DataFrame:
    """Reduce a check's failing rows to one verdict row."""
    return failures.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(test_name).alias("test_name"),
        "failures",
        (F.col("failures") != 0).alias("should_warn"),
        (F.col("failures") != 0).alias("should_error"),
    )


def run_data_tests(
    staged_trips: DataFrame, facts: DataFrame, staged_routes: DataFrame, routes_dim: DataFrame
) -> DataFrame:
    """The nine data tests; every test reports, a failing one stops none."""
    tests = [
        ("not_null_stg_trips_trip_id", staged_trips.where(F.col("trip_id").isNull())),
        ("not_null_stg_trips_operating_day", staged_trips.where(F.col("operating_day").isNull())),
        ("not_null_fact_trips_trip_id", facts.where(F.col("trip_id").isNull())),
        ("unique_stg_trips_trip_id", repeated_values(staged_trips, "trip_id")),
        ("unique_fact_trips_trip_id", repeated_values(facts, "trip_id")),
        ("unique_stg_routes_route_id", repeated_values(staged_routes, "route_id")),
        ("unique_dim_routes_route_id", repeated_values(routes_dim, "route_id")),
        ("stg_trips_trip_id_unique", repeated_values(staged_trips, "trip_id", keep_null=True)),
        ("fact_trips_route_id_valid", repeated_values(routes_dim, "route_id", keep_null=True)),
    ]
    return _union([_failures(name, rows) for name, rows in tests])


# Equivalent SQL (DuckDB dialect) over the raw tables.

DUPLICATE_ROUTE_IDS_SQL = """SELECT route_id, count(*) AS row_count FROM route_catalog
GROUP BY route_id HAVING count(*) > 1"""

ORPHAN_ROUTES_SQL = over_trips(
    """SELECT trip_id, route_id FROM trips t WHERE route_id IS NOT NULL
AND NOT EXISTS (SELECT 1 FROM route_catalog r WHERE r.route_id = t.route_id)"""
)

CHECK_NOT_NULL_SQL = over_trips(
    """SELECT 'stg_trips' AS table_name, 'trip_id' AS column_name, trip_id FROM trips WHERE trip_id IS NULL
UNION ALL SELECT 'stg_trips', 'operating_day', trip_id FROM trips WHERE operating_day IS NULL
UNION ALL SELECT 'fact_trips', 'trip_id', trip_id FROM trips WHERE trip_id IS NULL"""
)

CHECK_UNIQUE_SQL = over_trips(
    """SELECT 'stg_trips' AS table_name, 'trip_id' AS column_name, trip_id AS value, count(*) AS n_records
FROM trips WHERE trip_id IS NOT NULL GROUP BY trip_id HAVING count(*) > 1
UNION ALL SELECT 'fact_trips', 'trip_id', trip_id, count(*) FROM trips WHERE trip_id IS NOT NULL
  GROUP BY trip_id HAVING count(*) > 1
UNION ALL SELECT 'stg_routes', 'route_id', route_id, count(*) FROM route_catalog
  WHERE route_id IS NOT NULL GROUP BY route_id HAVING count(*) > 1
UNION ALL SELECT 'dim_routes', 'route_id', route_id, count(*) FROM route_catalog
  WHERE route_id IS NOT NULL GROUP BY route_id HAVING count(*) > 1"""
)

_UNION_SQL = "WITH u AS ({})\n{}"

DUPLICATE_TRIP_IDS_SQL = _UNION_SQL.format(
    UNION_SOURCES_SQL,
    "SELECT trip_id, count(*) AS row_count FROM u GROUP BY trip_id HAVING count(*) > 1",
)

_ROW_COLUMNS_SQL = (
    "source, trip_id, route_id, operating_day, start_ts, end_ts, start_lat, start_lon, end_lat, "
    "end_lon, distance_km, duration_min, avg_speed_kmh, passenger_count, delay_min, hour, day_of_week"
)

TRIP_KEY_COLLISIONS_SQL = _UNION_SQL.format(
    UNION_SOURCES_SQL,
    f"""SELECT trip_id, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_variants FROM (
  SELECT trip_id, count(*) AS n FROM u GROUP BY {_ROW_COLUMNS_SQL}) v
GROUP BY trip_id HAVING count(*) > 1""",
)

CHECK_MIN_ROWS_SQL = over_trips(
    """SELECT 'trips' AS table_name, count(*) AS row_count, CAST(1000 AS BIGINT) AS minimum,
  count(*) >= 1000 AS passed FROM trips
UNION ALL SELECT 'routes', count(DISTINCT route_id), 1, count(DISTINCT route_id) >= 1 FROM trips
UNION ALL SELECT 'analytics_summary', count(*), 1, count(*) >= 1
  FROM (SELECT DISTINCT operating_day, hour, source FROM trips)"""
)

RUN_DATA_TESTS_SQL = over_trips(
    """, f AS (
  SELECT 'not_null_stg_trips_trip_id' AS test_name, (SELECT count(*) FROM trips WHERE trip_id IS NULL) AS failures
  UNION ALL SELECT 'not_null_stg_trips_operating_day', (SELECT count(*) FROM trips WHERE operating_day IS NULL)
  UNION ALL SELECT 'not_null_fact_trips_trip_id', (SELECT count(*) FROM trips WHERE trip_id IS NULL)
  UNION ALL SELECT 'unique_stg_trips_trip_id', (SELECT count(*) FROM (SELECT trip_id FROM trips
    WHERE trip_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'unique_fact_trips_trip_id', (SELECT count(*) FROM (SELECT trip_id FROM trips
    WHERE trip_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'unique_stg_routes_route_id', (SELECT count(*) FROM (SELECT route_id FROM route_catalog
    WHERE route_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'unique_dim_routes_route_id', (SELECT count(*) FROM (SELECT route_id FROM route_catalog
    WHERE route_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'stg_trips_trip_id_unique', (SELECT count(*) FROM (SELECT trip_id FROM trips
    GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'fact_trips_route_id_valid', (SELECT count(*) FROM (SELECT route_id FROM route_catalog
    GROUP BY 1 HAVING count(*) > 1))
)
SELECT test_name, failures, failures <> 0 AS should_warn, failures <> 0 AS should_error FROM f"""
)
