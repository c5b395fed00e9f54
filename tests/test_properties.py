"""Laws of the trips table, checked on random inputs."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import rows
from tripmetrics.operators import marts
from tripmetrics.plans.unify import unify_trips

days = st.sampled_from(["2024-03-07", "07.03.24 00:00:00", "2024-03-08 00:00:00", "unknown", None])
seconds = st.one_of(st.none(), st.integers(min_value=0, max_value=100_000))
record = st.tuples(
    days,
    st.one_of(st.none(), st.integers(1, 4)),
    st.integers(1, 3),
    seconds,
    seconds,
    seconds,
    seconds,
    st.one_of(st.none(), st.integers(0, 80)),
    st.just(60),
    st.just(dt.datetime(2024, 4, 1)),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(record, min_size=1, max_size=40))
def test_trip_laws(spark, records):
    passengers = spark.createDataFrame(records, rows.PASSENGERS)
    dated, monthly, _ = rows.frames(spark)
    trips = unify_trips(dated, monthly, passengers).cache()
    n = trips.count()
    assert trips.select("trip_id").distinct().count() == n
    assert trips.where(F.col("trip_id").isNull()).count() == 0
    assert trips.where(F.col("delay_min") < 0).count() == 0
    reason_iff_delay = (F.col("delay_reason").isNotNull()) == (F.coalesce(F.col("delay_min"), F.lit(0.0)) > 0)
    assert trips.where(~reason_iff_delay).count() == 0
    assert trips.where((F.col("source") == "addis_csv") & F.col("route_id").isNotNull()).count() == 0
    assert trips.where((F.col("source") == "passengers_parquet") & F.col("distance_km").isNotNull()).count() == 0
    summary = marts.analytics_summary(trips)
    assert summary.agg(F.sum("trip_count")).first()[0] == n
    shuffled = unify_trips(dated.repartition(3), monthly.repartition(2), passengers.repartition(5))
    assert shuffled.exceptAll(trips).count() == 0 and trips.exceptAll(shuffled).count() == 0
    trips.unpersist()


def test_report_laws(spark, small_dir):
    from tripmetrics import jobs
    from tripmetrics.operators import reports

    trips = jobs.trips_of(spark, small_dir).cache()
    n = trips.count()
    by_dim = {r["dimension"]: r["t"] for r in reports.delay_breakdown(trips).groupBy("dimension").agg(F.sum("trips").alias("t")).collect()}
    assert by_dim == {"route": n, "hour": n, "weather": n}
    demand = reports.daily_demand(trips)
    totals = demand.agg(F.sum("passengers").alias("p"), F.max("all_passengers").alias("a"), F.min("all_passengers").alias("b")).first()
    assert totals["p"] == totals["a"] == totals["b"]
    assert marts.analytics_summary(trips).agg(F.sum("trip_count")).first()[0] == n
    assert reports.hourly_profile(trips).agg(F.sum("trips")).first()[0] == trips.where(F.col("hour").isNotNull()).count()
    trips.unpersist()
