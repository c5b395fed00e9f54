"""Tables by operating day: replacing days, merging batches, and what stays untouched."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tripmetrics import jobs
from tripmetrics.operators import marts
from tripmetrics.operators.clean import dedupe_trips
from tripmetrics.plans import batches, unify


def files_of(root: str) -> dict[str, float]:
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(root) for f in names}


def same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_batch_leaves_what_a_full_rebuild_gives(spark, data_root, scratch, folder):
    dated, monthly, passengers = jobs.raw_layouts(spark, f"{data_root}/{folder}")
    thirds = passengers.withColumn("third", F.month("exported_at") % 3)
    store = batches.trip_tables(spark, scratch)
    stamp = dt.datetime(2024, 7, 1)
    for n in range(3):
        part = thirds.where(F.col("third") == n).drop("third")
        assert batches.merge_batch(store, f"part {n}", part, *((dated, monthly) if n == 0 else ()))
        if n != 1:
            expected = unify.unify_trips(dated, monthly, thirds.where(F.col("third") <= n).drop("third")).cache()
            trips, routes, summary = batches.published_tables(store, stamp)
            assert same_rows(trips, expected)
            assert same_rows(routes, marts.build_routes(expected))
            rounded = lambda t: t.withColumn("avg_delay_min", F.round("avg_delay_min", 6))
            assert same_rows(rounded(summary), rounded(marts.analytics_summary(expected, stamp)))
            expected.unpersist()
    versions = store.versions()
    assert batches.merge_batch(store, "part 1", passengers) is None and store.versions() == versions


def test_restating_days_leaves_the_files_of_others(spark, small_dir, scratch):
    passengers = jobs.raw_layouts(spark, small_dir)[2]
    early = passengers.where("exported_at < '2024-03-15'")
    store = batches.trip_tables(spark, scratch)
    before = batches.load_days(store, dedupe_trips(unify.normalized_trips(passengers=early)))
    files = files_of(scratch)
    first, last = dt.date(2024, 3, 1), dt.date(2024, 3, 31)
    after = batches.restate_days(store, passengers, first, last)
    assert files.items() <= files_of(scratch).items()
    days = batches.compare_days(store, before, after).collect()
    assert all(r["trips_before"] == r["trips_after"] for r in days if r["operating_day"] is None or not first <= r["operating_day"] <= last)
    assert any(r["trips_before"] < r["trips_after"] for r in days)
    again = batches.restate_days(store, passengers, first, last)
    assert all(r["trips_before"] == r["trips_after"] for r in batches.compare_days(store, after, again).collect())


def test_a_report_of_one_day_opens_one_day(spark, small_dir, scratch):
    store = batches.trip_tables(spark, scratch)
    trips = dedupe_trips(unify.normalized_trips(passengers=jobs.raw_layouts(spark, small_dir)[2]))
    batches.load_days(store, trips)
    day = dt.date(2024, 3, 5)
    one = store.read("trips", [day])
    assert {f"operating_day={day}"} == {os.path.basename(os.path.dirname(f)) for f in one.inputFiles()}
    assert one.count() == trips.where(F.col("operating_day") == F.lit(day)).count() > 0
    plan = store.read("trips").where(F.col("operating_day") == F.lit(day))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(operating_day" in plan


def test_a_failed_load_leaves_the_old_version(spark, small_dir, scratch):
    store = batches.trip_tables(spark, scratch)
    trips = dedupe_trips(unify.normalized_trips(passengers=jobs.raw_layouts(spark, small_dir)[2]))
    version = batches.load_days(store, trips)
    with pytest.raises(ValueError, match="not replaced"):
        batches.load_days(store, trips, [dt.date(2024, 3, 5)])
    assert store.versions() == [version]
