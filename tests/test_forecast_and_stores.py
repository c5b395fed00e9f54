"""Load forecasts, the lasting weather store, and leases on a table store."""

from __future__ import annotations

import datetime as dt
import json
import os
import time

import pytest
from pyspark.sql import functions as F

from tripmetrics import jobs
from tripmetrics.functions.timeparse import epoch_hour
from tripmetrics.operators import forecast
from tripmetrics.operators.clean import dedupe_trips
from tripmetrics.operators.normalize import normalize_gps_dated, normalize_passengers
from tripmetrics.sinks.lease import Lease, LeaseLost, RunInProgress

FIRST = dt.date(2024, 6, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_beats_the_overall_mean(spark, data_root, folder):
    runs = normalize_passengers(jobs.raw_layouts(spark, f"{data_root}/{folder}")[2], carry=("stop_id",))
    trips = dedupe_trips(runs, carried=("stop_id",)).cache()
    got = forecast.expected_passengers(trips, FIRST)
    mean = trips.where(F.col("operating_day") < F.lit(FIRST)).agg(F.avg("passenger_count")).first()[0]
    off = lambda guess: F.avg(F.abs(guess - F.col("passenger_count")))
    row = got.agg(off(F.col("expected_passengers")), off(F.lit(mean)), F.count_if(F.col("expected_passengers").isNull()), F.count(F.lit(1))).first()
    assert row[0] <= 0.8 * row[1]
    assert row[2] == 0 and row[3] == trips.where(F.col("operating_day") >= F.lit(FIRST)).count()
    # What is only known afterwards changes nothing.
    later = F.when(F.col("operating_day") >= F.lit(FIRST), F.lit(1)).otherwise(F.col("passenger_count"))
    changed = forecast.expected_passengers(trips.withColumn("passenger_count", later), FIRST)
    columns = ["trip_id", F.round("expected_passengers", 9)]
    assert got.select(*columns).exceptAll(changed.select(*columns)).isEmpty()
    trips.unpersist()


def test_hours_before_1970_are_cut_towards_zero(spark):
    got = spark.sql("select timestamp'1969-12-31 22:30:00' as t").select(epoch_hour(F.col("t"))).first()[0]
    assert got == -1


def test_one_run_at_a_time_and_none_kept_out_for_good(spark, scratch):
    with Lease(spark, scratch, seconds=0.9) as lease:
        time.sleep(1.5)  # longer than one lease, so it has been renewed
        lease.check()
        with pytest.raises(RunInProgress, match=lease.run), Lease(spark, scratch):
            pass
    # A run that was killed: its lease stays, with its end.
    leases = os.path.join(scratch, "_leases")
    with open(os.path.join(leases, "00000007-00000002"), "w") as file:
        json.dump({"run": "killed", "ends": time.time() + 1}, file)
    with pytest.raises(RunInProgress, match="killed"), Lease(spark, scratch):
        pass
    time.sleep(1.1)
    with Lease(spark, scratch) as lease:
        assert lease.number == 8
        lease.ends = 0
        with pytest.raises(LeaseLost):
            lease.check()
