"""Worked examples: each raw row's expected trip, computed by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests import rows
from tripmetrics.operators.normalize import (
    normalize_gps_dated,
    normalize_gps_monthly,
    normalize_passengers,
)
from tripmetrics.plans.unify import unify_trips


@pytest.fixture(scope="module")
def layouts(spark):
    return rows.frames(spark)


@pytest.fixture(scope="module")
def trips(layouts):
    return {r["trip_id"]: r for r in unify_trips(*layouts).collect()}


def one(df, **match):
    cond = F.lit(True)
    for k, v in match.items():
        cond = cond & (F.col(k) == v)
    got = df.where(cond).collect()
    assert len(got) == 1, got
    return got[0]


def test_dated_clock_times(layouts):
    a = normalize_gps_dated(layouts[0])
    a1 = one(a, trip_id=rows.KEY_A1, distance_km=5 * 1.60934)
    assert a1["start_ts"] == dt.datetime(2024, 3, 7, 8, 5)
    assert a1["duration_min"] == 30
    assert a1["avg_speed_kmh"] == pytest.approx(16.0934)
    assert a1["delay_min"] == pytest.approx(10.68792)
    assert (a1["hour"], a1["day_of_week"]) == (8, 4)


def test_dated_midnight_rollover_and_iso_date(layouts):
    a = normalize_gps_dated(layouts[0])
    a2 = one(a, distance_km=10 * 1.60934)
    assert a2["end_ts"] == dt.datetime(2024, 3, 8, 0, 10)
    assert a2["duration_min"] == 20
    assert a2["avg_speed_kmh"] == pytest.approx(48.2802)
    assert a2["delay_min"] == 0
    a3 = a.where(F.col("operating_day") == dt.date(2024, 3, 7)).where(F.col("duration_min") == 0).first()
    assert a3["start_ts"] == dt.datetime(2024, 3, 7, 8, 5)
    assert a3["avg_speed_kmh"] is None


def test_dated_unknown_end_time_keeps_row(layouts):
    a4 = one(normalize_gps_dated(layouts[0]), start_ts=dt.datetime(2024, 3, 7, 17, 0))
    assert a4["end_ts"] is None and a4["duration_min"] is None
    assert a4["delay_min"] == 0


def test_monthly_proxy_day(layouts):
    b = normalize_gps_monthly(layouts[1])
    b1 = one(b, trip_id=rows.KEY_B1)
    assert b1["operating_day"] == dt.date(2026, 3, 1)
    assert b1["end_ts"] == dt.datetime(2026, 3, 1, 0, 15)
    assert b1["distance_km"] == pytest.approx(3.21868)
    assert b1["avg_speed_kmh"] == 12.9
    assert b1["delay_min"] == pytest.approx(7.275168)
    assert (b1["hour"], b1["day_of_week"]) == (0, 3)
    b3 = b.where(F.col("operating_day").isNull()).collect()
    assert len(b3) == 1 and b3[0]["start_ts"] is None and b3[0]["hour"] is None
    assert b3[0]["duration_min"] == 15
    b4 = one(b, duration_min=1.13 * 60)
    assert b4["end_ts"] == dt.datetime(2026, 3, 1, 1, 7, 47)


def test_passenger_times_and_delay(layouts):
    p = normalize_passengers(layouts[2])
    p1 = one(p, trip_id=rows.KEY_P1)
    assert p1["start_ts"] == dt.datetime(2022, 2, 13, 17, 0)
    assert p1["duration_min"] == 30 and p1["delay_min"] == 3
    assert p1["day_of_week"] == 7 and p1["route_id"] == "7"
    p3 = p.where(F.col("route_id") == "8").orderBy("duration_min").collect()
    assert p3[0]["duration_min"] < 0
    assert p3[1]["start_ts"] == dt.datetime(2021, 1, 3, 1, 0)
    assert p3[1]["operating_day"] == dt.date(2021, 1, 2) and p3[1]["day_of_week"] == 6
    assert p3[1]["delay_min"] == 1


def test_unified_trips(trips):
    # a5 shares a1's key and loses on distance; b2 and p4 have negative durations.
    assert len(trips) == 11
    a1 = trips[rows.KEY_A1]
    assert a1["distance_km"] == pytest.approx(5 * 1.60934)
    assert (a1["weather_main"], a1["delay_reason"]) == ("Clouds", "Traffic")
    b1 = trips[rows.KEY_B1]
    assert (b1["weather_main"], b1["delay_reason"]) == ("Clear", "Traffic")
    p1 = trips[rows.KEY_P1]
    assert (p1["weather_main"], p1["delay_reason"]) == ("Rain", "Weather")
    unknown = [t for t in trips.values() if t["route_id"] == "9"][0]
    assert unknown["operating_day"] is None and unknown["hour"] is None
    assert (unknown["weather_main"], unknown["delay_reason"], unknown["is_peak_hour"]) == (
        "Clear",
        "Traffic",
        False,
    )
    rain = [t for t in trips.values() if t["start_ts"] == dt.datetime(2024, 3, 7, 17, 0)][0]
    assert (rain["weather_main"], rain["delay_reason"]) == ("Rain", None)
    assert all(t["duration_min"] is None or t["duration_min"] >= 0 for t in trips.values())
