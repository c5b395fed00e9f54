"""Weather rules: the hour-of-day fallback, delay attribution and buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def readable_entry(entry: Column) -> Column:
    """Whether a stored cache entry is a whole JSON object."""
    doc = F.try_parse_json(entry)
    return F.coalesce(doc.isNotNull() & F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))

from tripmetrics.functions.timeparse import epoch_hour

# Hour rule used when no observation is available (bounds inclusive):
# 16-20 rain, 7-9 clouds, anything else (or unknown) clear.
RAIN_HOURS = (16, 20)
CLOUD_HOURS = (7, 9)
RAIN = ("Rain", "light rain")
CLOUDS = ("Clouds", "broken clouds")
CLEAR = ("Clear", "clear sky")

# Weather conditions that make a positive delay count as weather-caused.
ADVERSE_WEATHER = ("Rain", "Thunderstorm", "Snow", "Drizzle")

WEATHER_CELL_DECIMALS = 2


def _by_hour(hour: Column, pick: int) -> Column:
    return (
        F.when(hour.between(*RAIN_HOURS), F.lit(RAIN[pick]))
        .when(hour.between(*CLOUD_HOURS), F.lit(CLOUDS[pick]))
        .otherwise(F.lit(CLEAR[pick]))
    )


def fallback_weather_main(hour: Column) -> Column:
    return _by_hour(hour, 0)


def fallback_weather_description(hour: Column) -> Column:
    return _by_hour(hour, 1)


def hour_of_epoch_hour(w_epoch_hour: Column) -> Column:
    """UTC hour of day of a bucket's epoch hour."""
    return F.pmod(w_epoch_hour, F.lit(24))


def delay_reason(delay_min: Column, weather_main: Column) -> Column:
    """``Weather`` for a positive delay in adverse weather, ``Traffic`` for any
    other positive delay (unknown weather included), NULL otherwise."""
    return F.when(
        delay_min > 0,
        F.when(weather_main.isin(*ADVERSE_WEATHER), F.lit("Weather")).otherwise(F.lit("Traffic")),
    )


def bucket_lat(lat: Column) -> Column:
    """0.01-degree cell (Spark's half-up rounding)."""
    return F.round(lat, WEATHER_CELL_DECIMALS)


def bucket_lon(lon: Column) -> Column:
    return F.round(lon, WEATHER_CELL_DECIMALS)


def bucket_hour(start_ts: Column) -> Column:
    return epoch_hour(start_ts)


def cache_key(w_lat: Column, w_lon: Column, w_epoch_hour: Column) -> Column:
    """``lat|lon|epoch_hour`` with the shortest decimal text of each cell coordinate."""
    return F.concat_ws("|", w_lat.cast("string"), w_lon.cast("string"), w_epoch_hour.cast("string"))
