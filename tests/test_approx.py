"""Approximate aggregates stay within their stated error against exact counts."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from tripmetrics import jobs
from tripmetrics.operators.approx import approx_distinct_stops, approx_route_delay_quantiles


def test_quantiles_are_route_values_within_rank_tolerance(spark, data_root):
    trips = jobs.trips_of(spark, os.path.join(data_root, "sf0.01")).cache()
    got = {r["route_id"]: r for r in approx_route_delay_quantiles(trips).collect()}
    delays = trips.where(F.col("route_id").isNotNull() & F.col("delay_min").isNotNull())
    by_route = {r["route_id"]: sorted(r["d"]) for r in delays.groupBy("route_id").agg(F.collect_list("delay_min").alias("d")).collect()}
    assert set(got) == set(by_route)
    for route, values in by_route.items():
        n = len(values)
        row = got[route]
        assert row["trips"] == n and row["p50_delay_min"] <= row["p90_delay_min"]
        for q, col in ((0.5, "p50_delay_min"), (0.9, "p90_delay_min")):
            v = row[col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (route, v)
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_distinct_counts_within_five_percent(spark, data_root):
    records = jobs.read_table(spark, os.path.join(data_root, "sf0.01"), "passenger_records")
    got = {r["line_id"]: r for r in approx_distinct_stops(records).collect()}
    day = F.trim("operating_day")
    exact = (
        records.where(F.col("line_id").isNotNull())
        .groupBy("line_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("stop_id").alias("stops"),
            F.countDistinct(F.when(day != "", day)).alias("days"),
        )
        .collect()
    )
    for r in exact:
        g = got[r["line_id"]]
        assert g["rows"] == r["rows"]
        for col in ("stops", "days"):
            assert abs(g[col] - r[col]) <= math.ceil(0.05 * r[col])
