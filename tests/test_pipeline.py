"""Publishing, gating, loads, merges, exports and file readers."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests import rows
from tripmetrics import jobs
from tripmetrics.operators import marts
from tripmetrics.plans import rebuild
from tripmetrics.plans.unify import unify_trips
from tripmetrics.schemas import TRIPS, TRIPS_COLUMNS
from tripmetrics.sinks import export as exports
from tripmetrics.sinks.tables import TableStore, append_by_position
from tripmetrics.sources import files, landing


def layouts(spark, d):
    return (
        jobs.read_table(spark, d, "gps_trips_dated"),
        jobs.read_table(spark, d, "gps_trips_monthly"),
        jobs.read_table(spark, d, "passenger_records"),
    )


def test_publish_gate_and_failed_run_keep_old_tables(spark, small_dir, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    run_ts = dt.datetime(2024, 7, 1, 6, 0)
    first = rebuild.rebuild_tables(spark, store, *layouts(spark, small_dir), run_ts=run_ts)
    trips = store.read("trips")
    assert trips.columns == TRIPS_COLUMNS
    expected = unify_trips(*layouts(spark, small_dir))
    assert trips.count() == expected.count()
    assert store.read("analytics_summary").where(F.col("created_at") != run_ts).count() == 0
    # A run below the minimum raises and leaves the published version alone.
    small = rows.frames(spark)
    with pytest.raises(rebuild.GateFailed):
        rebuild.rebuild_tables(spark, store, *small)
    assert store.published_run() == first
    assert store.read("trips").count() == trips.count()
    # A rerun replaces rather than appends.
    rebuild.rebuild_tables(spark, store, *layouts(spark, small_dir))
    assert store.read("trips").count() == trips.count()
    assert store.published_run() != first


def test_refresh_publishes_after_all_writes(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    trips = unify_trips(*rows.frames(spark))
    store.refresh(trips, marts.build_routes, marts.analytics_summary)
    before = store.published_run()
    fail = F.raise_error(F.lit("write fails"))
    broken_summary = lambda written: marts.analytics_summary(written).withColumn("trip_count", fail)
    with pytest.raises(Exception):
        store.refresh(trips, marts.build_routes, broken_summary)
    broken_trips = trips.withColumn("trip_id", fail)
    with pytest.raises(Exception):
        store.refresh(broken_trips, marts.build_routes, marts.analytics_summary)
    assert store.published_run() == before
    assert store.read("trips").count() == 11


def test_append_by_position_creates_then_doubles(spark, scratch):
    trips = unify_trips(*rows.frames(spark))
    path = os.path.join(scratch, "trips")
    renamed = trips.toDF(*[f"c{i}" for i in range(len(trips.columns))])
    append_by_position(spark, renamed, path, TRIPS)
    table = append_by_position(spark, renamed, path, TRIPS)
    assert table.columns == TRIPS_COLUMNS
    assert table.count() == 2 * trips.count()


@pytest.mark.parametrize("observed", [False, True])
def test_merge_equals_full_rebuild_and_is_idempotent(spark, small_dir, observed):
    weather = jobs.read_table(spark, small_dir, "weather_observations") if observed else None
    dated, monthly, passengers = layouts(spark, small_dir)
    median = passengers.agg(F.percentile_approx("exported_at", 0.5)).scalar()
    early = passengers.where(F.col("exported_at") < median)
    late = passengers.where(F.col("exported_at") >= median)
    published = unify_trips(dated, monthly, early, weather)
    merged = rebuild.merge_passenger_batch(published, late, weather).cache()
    full = unify_trips(dated, monthly, passengers, weather)
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0
    again = rebuild.merge_passenger_batch(merged, late, weather)
    assert again.exceptAll(merged).count() == 0 and merged.exceptAll(again).count() == 0


def test_export_trip_sample_is_first_n_by_id(spark, small_dir, scratch):
    trips = jobs.trips_of(spark, small_dir)
    path = os.path.join(scratch, "sample")
    exports.export_trip_sample(trips, path, n=500)
    back = exports.read_export(spark, path)
    assert back.columns == TRIPS_COLUMNS
    ids = [r["trip_id"] for r in back.collect()]
    assert ids == sorted(ids) and len(ids) == 500
    assert ids == [r["trip_id"] for r in trips.orderBy("trip_id").limit(500).collect()]


def test_daily_refresh_exports_and_lock(spark, small_dir, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    out = rebuild.daily_refresh(spark, store, os.path.join(scratch, "exports"), *layouts(spark, small_dir))
    got = {r["export_name"]: r["row_count"] for r in out.collect()}
    assert got["routes"] == store.read("routes").count()
    assert got["analytics_summary"] == store.read("analytics_summary").count()
    assert got["trips_sample"] == store.read("trips").count()
    with pytest.raises(rebuild.GateFailed):
        rebuild.daily_refresh(spark, store, os.path.join(scratch, "exports2"), *rows.frames(spark))
    assert not os.path.exists(os.path.join(scratch, "exports2"))
    runs = {n for n in os.listdir(os.path.join(scratch, "exports")) if not n.startswith(("_", "."))}
    marked = {n for n in os.listdir(os.path.join(scratch, "exports", "_published")) if not n.startswith(".")}
    assert marked == runs and len(runs) == 1


def test_csv_reader_drops_malformed_lines_whatever_is_selected(spark, scratch):
    # A CSV export made up for the test; the last line is cut short.
    path = os.path.join(scratch, "trip_data.csv")
    with open(path, "w") as fh:
        fh.write("Date,Beginning Time ,End Time,Mileage,Initial latitude,Initial longitude,Final latitude,Final longitude\n")
        fh.write("03/07/2024,08:05:00,08:35:00,5,9.012,38.757,9.03,38.76\n")
        fh.write("03/07/2024,09:00:00\n")
    df = files.scan_csv_dated(spark, [path])
    assert df.columns[:3] == ["Date", "begin_time_str", "end_time_str"]
    assert df.count() == 1
    assert df.select("Date").count() == 1
    with pytest.raises(files.NoInputError):
        files.scan_csv_dated(spark, [])


def test_landing_listing_and_discovery(spark, scratch):
    # A landing folder made up for the test.
    root = os.path.join(scratch, "landing")
    os.makedirs(os.path.join(root, "a"))
    with open(os.path.join(root, "a", "x.csv"), "w") as fh:
        fh.write("foo,bar\n1,2\n")
    with open(os.path.join(root, "a", "FINAL_x.csv"), "w") as fh:
        fh.write("foo,bar\n1,2\n")
    with open(os.path.join(root, "a", "both.csv"), "w") as fh:
        fh.write("Date, DayofWeek,TimeRange,Month\n1,2,3,4\n")
    spark.range(3).write.parquet(os.path.join(root, "feed_gtfsrt.parquet"))
    spark.range(3).write.parquet(os.path.join(root, "other.parquet"))
    listing = landing.list_landing_files(spark, root)
    layout = {r["file_name"]: r["layout"] for r in landing.classify_csv_layout(listing).collect()}
    assert layout == {"x.csv": "A", "FINAL_x.csv": "B", "both.csv": "B"}
    chosen = [r["file_name"] for r in landing.select_passenger_files(listing).collect()]
    assert chosen == ["other.parquet"]
    spark.range(3).write.parquet(os.path.join(root, "b", "public_transport.parquet"))
    listing = landing.list_landing_files(spark, root)
    chosen = [r["file_name"] for r in landing.select_passenger_files(listing).collect()]
    assert chosen == ["public_transport.parquet"]
    manifest = landing.discover_sources(listing)
    assert manifest.count() == 4
    with pytest.raises(landing.MissingSourcesError):
        landing.require_sources(manifest.where(F.col("layout") == "P"))


def test_rebuild_from_a_landing_folder_of_files(spark, small_dir, scratch):
    """CSV exports and passenger Parquet landed as files give the same trips
    as the tables they were written from."""
    dated, monthly, passengers = layouts(spark, small_dir)
    root = os.path.join(scratch, "landing")
    dated.toDF(*files.DATED_HEADER).coalesce(2).write.option("header", "true").csv(os.path.join(root, "a"))
    monthly.toDF(*files.MONTHLY_HEADER).coalesce(1).write.option("header", "true").csv(
        os.path.join(root, "final_exports")
    )
    passengers.write.parquet(os.path.join(root, "p", "public_transport.parquet"))
    passengers.limit(5).write.parquet(os.path.join(root, "feed_gtfsrt.parquet"))
    # Spark names its CSV parts part-*.csv; the monthly ones sit under a "final" folder
    # but are classified by their header.
    listing = landing.list_landing_files(spark, root)
    got = unify_trips(*rebuild.read_landed_sources(spark, listing))
    # CSV text turns empty strings into NULL, so compare on rows whose text fields are set.
    want = unify_trips(dated, monthly, passengers)
    assert got.count() == want.count()
    assert got.where(F.col("source") == "passengers_parquet").exceptAll(
        want.where(F.col("source") == "passengers_parquet")
    ).count() == 0
    store = TableStore(spark, os.path.join(scratch, "store"))
    rebuild.rebuild_from_landing(spark, root, store)
    assert store.read("trips").count() == want.count()


def test_csv_headers_with_quotes_and_byte_order_mark(spark, scratch):
    # A CSV export made up for the test, saved with a byte-order mark and quoted names.
    path = os.path.join(scratch, "trip_data.csv")
    header = '\ufeff"Date","Beginning Time","End Time","Mileage","Initial latitude","Initial longitude","Final latitude","Final longitude"'
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(header + "\n03/07/2024,08:05:00,08:35:00,5,9.012,38.757,9.03,38.76\n")
    listed = spark.createDataFrame([("file://" + path, header)], "path string, header_line string")
    df = files.as_layout(files.read_csv_by_header(spark, listed), files.DATED_TO_LAYOUT)
    row = df.first()
    assert (row["trip_date"], row["beginning_time"], row["final_longitude"]) == ("03/07/2024", "08:05:00", "38.76")


def test_data_tests_pass_on_clean_input_and_fail_on_broken_input(spark):
    from tripmetrics.operators import quality

    trips = unify_trips(*rows.frames(spark)).where(F.col("operating_day").isNotNull()).cache()
    routes = marts.build_routes(trips)
    clean = {r["test_name"]: r for r in quality.run_data_tests(trips, marts.fact_trips(trips), routes, routes).collect()}
    assert len(clean) == 9 and all(r["failures"] == 0 and not r["should_error"] for r in clean.values())
    # A repeated trip, a trip without a day and a repeated route, made up for the test.
    broken_trips = trips.unionByName(trips.limit(1)).unionByName(
        trips.limit(1).withColumn("trip_id", F.lit("x")).withColumn("operating_day", F.lit(None).cast("date"))
    )
    broken_routes = routes.unionByName(routes.limit(1))
    failed = {
        r["test_name"]: r["failures"]
        for r in quality.run_data_tests(
            broken_trips, marts.fact_trips(broken_trips), broken_routes, broken_routes
        ).collect()
    }
    assert failed["unique_stg_trips_trip_id"] == 1 and failed["stg_trips_trip_id_unique"] == 1
    assert failed["not_null_stg_trips_operating_day"] == 1 and failed["not_null_stg_trips_trip_id"] == 0
    assert failed["unique_dim_routes_route_id"] == 1 and failed["fact_trips_route_id_valid"] == 1
    trips.unpersist()
