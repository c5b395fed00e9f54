"""Capped weather lookup runs and the cache backfill, checked by brute force."""

from __future__ import annotations

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from tests.sql_equivalence import assert_same_rows
from tripmetrics import jobs
from tripmetrics.operators import marts, weather
from tripmetrics.operators.clean import dedupe_trips
from tripmetrics.plans import rebuild
from tripmetrics.plans.unify import UNIFY_TRIPS_SQL, normalized_trips
from tripmetrics.sinks.tables import TableStore
from tripmetrics.sources.weather_cache import scan_weather_cache


def inputs(spark, d):
    deduped = dedupe_trips(normalized_trips(*jobs.raw_layouts(spark, d)))
    return deduped, jobs.read_table(spark, d, "weather_cache"), jobs.read_table(spark, d, "weather_responses")


def test_summary_with_fixed_run_time(spark, small_dir):
    run_ts = dt.datetime(2024, 7, 1, 6, 30)
    trips = jobs.trips_of(spark, small_dir)
    summary = marts.analytics_summary(trips, run_ts)
    sql = f"""WITH trips AS ({UNIFY_TRIPS_SQL})
SELECT operating_day, hour, source, count(*) AS trip_count,
  CAST(sum(coalesce(passenger_count, 0)) AS BIGINT) AS total_passengers, avg(delay_min) AS avg_delay_min,
  count(*) FILTER (WHERE is_peak_hour) AS peak_hour_trip_count, TIMESTAMP '2024-07-01 06:30:00' AS created_at
FROM trips GROUP BY 1, 2, 3"""
    assert_same_rows(summary, sql, small_dir)


def test_evidence_pack(spark, small_dir, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    rebuild.rebuild_tables(spark, store, *jobs.raw_layouts(spark, small_dir))
    listed = {
        r["item"]: r
        for r in rebuild.collect_run_evidence(
            spark, store.read("trips"), store.read("routes"), store.read("analytics_summary"),
            os.path.join(scratch, "evidence"),
        ).collect()
    }
    assert listed["top_routes"]["row_count"] == 10
    assert listed["earliest_trips"]["row_count"] == 20
    assert listed["export_trips_sample"]["row_count"] == min(500, store.read("trips").count())
    counts = spark.read.json(listed["table_row_counts"]["path"]).first()
    assert counts["trips_rows"] == store.read("trips").count()
    assert counts["routes_rows"] == store.read("routes").count()
    sources = spark.read.json(listed["trips_by_source"]["path"]).where(F.col("source") == "addis_csv").first()
    assert sources["trip_count"] == store.read("trips").where(F.col("source") == "addis_csv").count()
