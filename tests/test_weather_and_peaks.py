"""Peak thresholds, the hour rule, observed weather and response parsing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests import rows
from tripmetrics.operators import peak
from tripmetrics.operators import weather as w
from tripmetrics.operators.clean import dedupe_trips
from tripmetrics.plans.unify import normalized_trips
from tripmetrics.sources.weather_cache import cache_entries


def hourly(spark, counts):
    return spark.createDataFrame(list(counts.items()), "hour int, trip_count long")


def test_threshold_is_lower_element_at_three_quarters(spark):
    counts = hourly(spark, {h: h for h in range(1, 7)})
    t = peak.peak_threshold(counts).first()
    assert (t["threshold"], t["n_hours"]) == (4, 6)
    assert sorted(r["hour"] for r in peak.peak_hours(counts).collect()) == [4, 5, 6]


def test_equal_counts_flag_every_hour_and_no_hours_flag_none(spark):
    equal = hourly(spark, {h: 7 for h in range(24)})
    assert peak.peak_hours(equal).count() == 24
    empty = spark.createDataFrame([], "hour int, trip_count long")
    assert peak.peak_threshold(empty).first()["threshold"] is None
    trips = spark.createDataFrame([("x", None)], "trip_id string, hour int")
    assert peak.flag_peak_hours(trips).first()["is_peak_hour"] is False


@pytest.mark.parametrize(
    "hour,main",
    [(6, "Clear"), (10, "Clear"), (15, "Clear"), (21, "Clear"), (None, "Clear"), (7, "Clouds"),
     (9, "Clouds"), (16, "Rain"), (20, "Rain")],
)
def test_hour_rule(spark, hour, main):
    df = spark.createDataFrame([("t", hour, 1.0)], "trip_id string, hour int, delay_min double")
    got = w.enrich_weather_fallback(df).first()
    assert got["weather_main"] == main
    assert got["delay_reason"] == ("Weather" if main == "Rain" else "Traffic")


def test_observed_weather_from_cache_entry(spark):
    # A one-entry cache made up for the test: a1's bucket is rainy.
    cache = spark.createDataFrame(
        [("9.01|38.76|474944", '{"weather_main": "Rain", "weather_description": "light rain"}')],
        "cache_key string, entry string",
    )
    deduped = dedupe_trips(normalized_trips(*rows.frames(spark)))
    got = {
        r["trip_id"]: r
        for r in w.enrich_weather_observed(deduped, cache_entries(cache)).collect()
    }
    assert (got[rows.KEY_A1]["weather_main"], got[rows.KEY_A1]["delay_reason"]) == ("Rain", "Weather")
    assert (got[rows.KEY_P1]["weather_main"], got[rows.KEY_P1]["delay_reason"]) == (None, "Traffic")
    assert len(got) == deduped.count()


def test_response_parsing(spark):
    # Responses made up for the test, including broken bodies.
    schema = "w_lat double, w_lon double, w_epoch_hour long, status int, body string, fetched_at timestamp"
    at = dt.datetime(2024, 3, 1)
    hour17 = 474944 - 8 + 17
    df = spark.createDataFrame(
        [
            (1.0, 1.0, 474944, 200, '{"weather": []}', at),
            (1.0, 1.0, hour17, 500, None, at),
            (1.0, 1.0, 474944, 200, '{"weather": [{"main": "Snow", "description": "light snow"}]', at),
            (1.0, 1.0, 474944, 200, '{"weather": [{"main": "Snow", "description": ""}]}', at),
            (1.0, 1.0, 474944, 200, None, at),
        ],
        schema,
    )
    got = [(r["weather_main"], r["weather_description"]) for r in w.parse_weather_responses(df).collect()]
    assert got == [
        ("Clear", "clear sky"),
        ("Rain", "light rain"),
        ("Clear", "clear sky"),
        ("Snow", "clear sky"),
        ("Clear", "clear sky"),
    ]


def test_resolution_order_and_cache_merge(spark):
    keys = spark.createDataFrame([(1.0, 2.0, 10), (1.0, 2.0, 17), (1.0, 2.0, 30)], "w_lat double, w_lon double, w_epoch_hour long")
    # Cache and responses made up for the test.
    cache = spark.createDataFrame(
        [("1.0|2.0|10", '{"weather_main": "Mist", "weather_description": "mist"}'), ("1.0|2.0|30", '{"weather_')],
        "cache_key string, entry string",
    )
    responses = spark.createDataFrame(
        [
            (1.0, 2.0, 10, 200, '{"weather": [{"main": "Rain", "description": "rain"}]}', dt.datetime(2024, 1, 1)),
            (1.0, 2.0, 30, 200, '{"weather": [{"main": "Snow", "description": "snow"}]}', dt.datetime(2024, 1, 1)),
            (1.0, 2.0, 30, 200, '{"weather": [{"main": "Haze", "description": "haze"}]}', dt.datetime(2024, 1, 2)),
        ],
        "w_lat double, w_lon double, w_epoch_hour long, status int, body string, fetched_at timestamp",
    )
    resolved = w.resolve_weather(keys, cache_entries(cache), w.parse_weather_responses(responses))
    got = {r["w_epoch_hour"]: (r["weather_main"], r["origin"]) for r in resolved.collect()}
    assert got == {10: ("Mist", "cache"), 17: ("Rain", "fallback"), 30: ("Haze", "response")}
    merged = {r["cache_key"]: r["entry"] for r in w.weather_cache_merge(cache, resolved).collect()}
    assert "Haze" in merged["1.0|2.0|30"]  # an unreadable entry is repaired
    assert merged["1.0|2.0|10"].startswith('{"weather_main":"Mist"') or "Mist" in merged["1.0|2.0|10"]
    assert "light rain" in merged["1.0|2.0|17"]
    assert len(merged) == 3


def test_cache_file_and_strict_resolution(spark, scratch):
    import json
    import os

    from tripmetrics.sources.weather_cache import read_cache_file, scan_weather_cache

    # A cache file made up for the test.
    path = os.path.join(scratch, "cache.json")
    with open(path, "w") as fh:
        json.dump({"9.01|38.76|474944": {"weather_main": "Rain", "weather_description": "light rain"}}, fh)
    got = scan_weather_cache(read_cache_file(spark, path)).collect()
    assert [(r["w_lat"], r["w_epoch_hour"], r["weather_main"]) for r in got] == [(9.01, 474944, "Rain")]
    assert read_cache_file(spark, os.path.join(scratch, "missing.json")).count() == 0
    with open(os.path.join(scratch, "cut.json"), "w") as fh:
        fh.write('{"9.01|38.76|474944": {"weather_main": "Ra')
    assert read_cache_file(spark, os.path.join(scratch, "cut.json")).count() == 0

    keys = spark.createDataFrame([(9.01, 38.76, 474944), (1.0, 2.0, 3)], "w_lat double, w_lon double, w_epoch_hour long")
    no_responses = spark.createDataFrame(
        [], "w_lat double, w_lon double, w_epoch_hour long, status int, body string, fetched_at timestamp"
    )
    parsed = w.parse_weather_responses(no_responses)
    cached = cache_entries(read_cache_file(spark, path))
    assert w.resolve_weather(keys, cached, parsed).count() == 2
    with pytest.raises(Exception, match="no cached or fetched weather"):
        w.resolve_weather(keys, cached, parsed, allow_fallback=False).collect()
    assert w.resolve_weather(keys.limit(1), cached, parsed, allow_fallback=False).count() == 1


def test_declared_tables_are_empty_and_typed(spark, scratch):
    import os

    from tripmetrics.schemas import TRIPS_COLUMNS
    from tripmetrics.sinks.tables import TableStore

    store = TableStore(spark, os.path.join(scratch, "store"))
    store.create_tables()
    first = store.published_run()
    store.create_tables()
    assert store.published_run() == first
    assert store.read("trips").columns == TRIPS_COLUMNS and store.read("trips").count() == 0
