"""Physical plan shape: built-in expressions only, bounded broadcasts,
deduplication that moves trips before it sorts them, pruned scans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Row
from pyspark.sql import functions as F

from tripmetrics import jobs
from tripmetrics.operators.clean import first_per_trip, restored, shortened
from tripmetrics.operators.joins import left_lookup
from tripmetrics.operators.weather import attach_weather, with_weather_bucket
from tripmetrics.schemas import NORMALIZED_TRIP, WEATHER_KEYS
from tripmetrics.sinks.tables import write_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_trips_plan(spark, small_dir):
    plan = plan_of(jobs.unify_trips(spark, small_dir))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "WindowGroupLimit" in plan
    assert "BroadcastExchange" in plan


def test_trips_are_moved_before_they_are_sorted(spark, small_dir):
    above, below = plan_of(jobs.dedupe_trips(spark, small_dir)).split("Exchange hashpartitioning", 1)
    assert "Sort [" in above and "Sort [" not in below and "Exchange" not in below


def test_ids_of_any_form_are_kept(spark):
    ids = ["0a1b", "0A1B", "0a1", "a trip", "", None]
    rows = spark.createDataFrame([(i, n) for i in ids for n in (2, 1)], "trip_id string, n int")
    kept = first_per_trip(rows, [F.col("n").asc()]).collect()
    assert sorted(map(repr, kept)) == sorted(repr(Row(trip_id=i, n=1)) for i in ids)


def test_trips_are_moved_short_and_come_back_as_they_were(spark):
    day, start = dt.date(2024, 3, 1), dt.datetime(2024, 3, 1, 8)
    place, nowhere = (9.0, 38.7, 9.1, 38.8), (None,) * 4
    after = lambda **parts: start + dt.timedelta(**parts)
    rows = [
        ("p", "run", "7", day, start, after(minutes=20), *nowhere, None, 20.0, None, 12, 1 / 3, 8, 5),
        ("p", "next day", "7", day, after(days=1), after(days=1, seconds=1), *nowhere, None, 1 / 60, None, None, 0.0, 8, 5),
        ("p", "backwards", "7", day, start, after(minutes=-5), *nowhere, None, -5.0, None, 1, 0.0, 8, 5),
        ("p", "no day", "7", None, None, None, *nowhere, None, 20.0, None, 12, 0.1, None, None),
        ("g", "gps", None, day, start, after(minutes=30), *place, 10.0, 30.0, 20.0, None, 6.0, 8, 5),
        ("g", "odd values", None, day, after(microseconds=5), after(days=40), *place, 10.0, None, 3.0, None, None, None, 2),
        ("g", "nothing", *(None,) * 15),
    ]
    trips = spark.createDataFrame(rows, NORMALIZED_TRIP)
    for by_day in (False, True):
        back = restored(shortened(trips, by_day), by_day).select(*trips.columns)
        assert sorted(map(repr, back.collect())) == sorted(map(repr, trips.collect()))
    run = shortened(trips).where("trip_id = 'run'").first().asDict()
    assert {c for c, v in run.items() if v is not None} == {"source", "trip_id", "route_id", "passenger_count", "_left_out", "_times", "_late"}


def test_trips_without_a_place_are_not_moved_for_weather(spark):
    trips = spark.range(4).selectExpr(
        "string(id) trip_id", "if(id = 0, 9.0D, null) start_lat", "38.7D start_lon", "timestamp '2024-03-01 08:00:00' start_ts"
    )
    weather = with_weather_bucket(trips.where("trip_id = '0'")).selectExpr(*WEATHER_KEYS, "'Rain' weather_main", "'rain' weather_description")
    joined = attach_weather(trips, weather)
    assert {r["trip_id"]: r["weather_main"] for r in joined.collect()} == {"0": "Rain", "1": None, "2": None, "3": None}
    assert joined._jdf.queryExecution().optimizedPlan().toString().startswith("Union")


def test_written_tables_shrink_hex_ids(spark, scratch):
    write_table(spark.range(3), f"{scratch}/table")
    assert all(".zstd." in name for name in spark.read.parquet(f"{scratch}/table").inputFiles())


def test_weather_is_attached_to_stored_trips(spark, small_dir):
    read = jobs.weather_history_enrichment(spark, small_dir).inputFiles()
    assert read and not any("passenger_records" in name for name in read)


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = plan_of(jobs.top_routes(spark, small_dir))
    passenger_scan = [line for line in plan.splitlines() if "passenger_records" in line][0]
    assert "vehicle_seats" not in passenger_scan and "arrival:" not in passenger_scan.replace("trip_arrival", "")


def test_route_filter_reaches_catalog_scan(spark, small_dir):
    plan = plan_of(jobs.orphan_routes(spark, small_dir))
    catalog_scan = [line for line in plan.splitlines() if "route_catalog" in line][0]
    assert "route_name" not in catalog_scan


def test_rows_without_a_key_are_spread(spark):
    left = spark.range(8000).selectExpr("id as row", "cast(null as string) as k").repartition(4)
    lookup = spark.range(50).selectExpr("cast(id as string) as k", "id as v")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = left_lookup(left, lookup, ["k"], spread_by="row")
        per_task = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(per_task) == 8000
    assert max(per_task) < 3000


def test_sizing_for_a_large_cluster():
    from tripmetrics.session import MiB, sizing

    settings = sizing(100 * (1 << 40), total_cores=8000, memory_per_core_bytes=4 << 30)
    assert int(settings["spark.sql.shuffle.partitions"]) == -(-100 * (1 << 40) // (200 * MiB))
    assert int(settings["spark.sql.files.maxPartitionBytes"]) == 256 * MiB
    small = sizing(1 << 30, total_cores=8, memory_per_core_bytes=64 * MiB)
    assert small["spark.sql.shuffle.partitions"] == "24"
    assert int(small["spark.sql.files.maxPartitionBytes"]) == 32 * MiB
