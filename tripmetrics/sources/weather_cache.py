"""The stored weather cache.

The cache is a table of ``cache_key, entry`` rows: the key is
``lat|lon|epoch_hour`` (cell coordinates as shortest decimal text) and the
entry a JSON object ``{"weather_main": ..., "weather_description": ...}``.
Entries that are cut off or otherwise not a JSON object are unreadable and
are left out when the cache is scanned, and replaced when their bucket is
resolved again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.functions.weather import readable_entry
from tripmetrics.schemas import WEATHER_KEYS
from tripmetrics.sinks.tables import path_exists


def scan_weather_cache(cache_table: DataFrame) -> DataFrame:
    """Readable entries with typed bucket keys and weather values.

    ``cache_key, w_lat, w_lon, w_epoch_hour, weather_main, weather_description``;
    a NULL or absent value stays NULL.
    """
    doc = F.try_parse_json(F.col("entry"))
    parts = F.split(F.col("cache_key"), r"\|")
    return cache_table.where(readable_entry(F.col("entry"))).select(
        "cache_key",
        F.get(parts, 0).try_cast("double").alias("w_lat"),
        F.get(parts, 1).try_cast("double").alias("w_lon"),
        F.get(parts, 2).try_cast("long").alias("w_epoch_hour"),
        F.try_variant_get(doc, "$.weather_main", "string").alias("weather_main"),
        F.try_variant_get(doc, "$.weather_description", "string").alias("weather_description"),
    )


def read_cache_file(spark: SparkSession, path: str) -> DataFrame:
    """Entries of a cache stored as one JSON object ``{key: entry, ...}``.

    Returns ``cache_key, entry`` rows (entry as JSON text).  A missing file or
    one that is not a JSON object gives no rows.  A single file is one task by
    nature; large caches belong in the table form.
    """
    empty = spark.createDataFrame([], "cache_key string, entry string")
    if not path_exists(spark, path):
        return empty
    text = spark.read.text(path, wholetext=True)
    entries = F.from_json(F.col("value"), "map<string,string>")
    return text.select(F.explode(entries).alias("cache_key", "entry"))


def cache_entries(cache_table: DataFrame) -> DataFrame:
    """Readable entries keyed by bucket (for joins to requested buckets)."""
    return scan_weather_cache(cache_table).select(*WEATHER_KEYS, "weather_main", "weather_description")


def entry_per_bucket(cache_table: DataFrame) -> DataFrame:
    """One readable entry per bucket; of several keys that name it, the smallest counts."""
    first = F.min(F.struct("cache_key", "weather_main", "weather_description")).alias("first")
    return scan_weather_cache(cache_table).groupBy(*WEATHER_KEYS).agg(first).select(*WEATHER_KEYS, "first.weather_main", "first.weather_description")


# Equivalent SQL (DuckDB dialect) over the raw tables.

SCAN_WEATHER_CACHE_SQL = """
SELECT cache_key,
  CAST(split_part(cache_key, '|', 1) AS DOUBLE) AS w_lat,
  CAST(split_part(cache_key, '|', 2) AS DOUBLE) AS w_lon,
  CAST(split_part(cache_key, '|', 3) AS BIGINT) AS w_epoch_hour,
  json_extract_string(entry, '$.weather_main') AS weather_main,
  json_extract_string(entry, '$.weather_description') AS weather_description
FROM weather_cache
WHERE json_valid(entry) AND json_type(entry) = 'OBJECT'
"""
