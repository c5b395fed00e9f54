"""Weather enrichment of trips.

Weather is keyed by a place-and-hour bucket: the trip's start point rounded to
a 0.01-degree cell and the whole UTC hours since 1970 of its start.  Trips can
get weather in two ways:

- the hour rule (``enrich_weather_fallback``), when no observations are given;
- observed weather (``enrich_weather_observed``) from a table of observations,
  or resolved per bucket from the stored cache, fetched API responses and the
  hour rule (``resolve_weather``).

Positive delays are then attributed to ``Weather`` or ``Traffic``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmetrics.functions import weather as wf
from tripmetrics.operators.clean import DEDUPE_TRIPS_SQL, filter_complete_keys
from tripmetrics.schemas import WEATHER_KEYS

# Weather lookups allowed per run (API rate limit).
MAX_LOOKUPS_PER_RUN = 200


def with_delay_reason(trips: DataFrame) -> DataFrame:
    return trips.withColumn(
        "delay_reason", wf.delay_reason(F.col("delay_min"), F.col("weather_main"))
    )


def enrich_weather_fallback(trips: DataFrame) -> DataFrame:
    """Weather from the trip's hour, then the delay reason.  One row per trip."""
    hour = F.col("hour")
    return with_delay_reason(
        trips.withColumn("weather_main", wf.fallback_weather_main(hour)).withColumn(
            "weather_description", wf.fallback_weather_description(hour)
        )
    )


def with_weather_bucket(trips: DataFrame) -> DataFrame:
    """Add ``w_lat, w_lon, w_epoch_hour``; NULL when a part is unknown."""
    return trips.select(
        "*",
        wf.bucket_lat(F.col("start_lat")).alias("w_lat"),
        wf.bucket_lon(F.col("start_lon")).alias("w_lon"),
        wf.bucket_hour(F.col("start_ts")).alias("w_epoch_hour"),
    )


def weather_buckets(trips: DataFrame) -> DataFrame:
    """Distinct non-NULL buckets of the trips (partial aggregation per task)."""
    return filter_complete_keys(with_weather_bucket(trips).select(*WEATHER_KEYS), WEATHER_KEYS).distinct()


def weather_request_keys(trips: DataFrame, cap: int | None = MAX_LOOKUPS_PER_RUN) -> DataFrame:
    """The buckets to look up this run: distinct, in key order, at most ``cap``.

    The cap is the per-run lookup budget; ``None`` returns every bucket.  A
    capped request is a top-k (``TakeOrderedAndProject``), never a global sort.
    """
    keys = weather_buckets(trips)
    if cap is None:
        return keys
    return keys.orderBy(*WEATHER_KEYS).limit(cap)


def unique_weather_observations(observations: DataFrame) -> DataFrame:
    """One observation per bucket so that joining to trips never adds rows.

    The latest ``observed_at`` wins; ties go to the smallest ``weather_main``,
    then ``weather_description`` (NULLs last).
    """
    w = Window.partitionBy(*WEATHER_KEYS).orderBy(
        F.col("observed_at").desc_nulls_last(),
        F.col("weather_main").asc_nulls_last(),
        F.col("weather_description").asc_nulls_last(),
    )
    return (
        observations.select(*WEATHER_KEYS, "weather_main", "weather_description", "observed_at")
        .withColumn("_pick", F.row_number().over(w))
        .where(F.col("_pick") == 1)
        .select(*WEATHER_KEYS, "weather_main", "weather_description", "observed_at")
    )


def attach_weather(trips: DataFrame, weather: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Left-join per-bucket weather (unique on the bucket) to the trips.

    Trips without a matching bucket, and trips with a NULL bucket, get NULL
    weather.  The bucket columns are kept for the caller to drop.  Only trips
    with a bucket take part in the join: most trips have no coordinates.
    """
    cols = [*WEATHER_KEYS, "weather_main", "weather_description", *(extra or [])]
    base = with_weather_bucket(trips.drop("weather_main", "weather_description"))
    unknown = F.col("w_lat").isNull() | F.col("w_lon").isNull() | F.col("w_epoch_hour").isNull()
    found = filter_complete_keys(base, WEATHER_KEYS).join(weather.select(*cols), on=WEATHER_KEYS, how="left")
    return found.unionByName(base.where(unknown), allowMissingColumns=True)


def enrich_weather_observed(trips: DataFrame, unique_observations: DataFrame) -> DataFrame:
    """Observed weather by bucket, else NULL (the hour rule is not applied),
    then the delay reason.  One row per trip; the bucket columns are dropped."""
    joined = attach_weather(trips, unique_observations)
    return with_delay_reason(joined).drop(*WEATHER_KEYS)


# --- fetched API responses -------------------------------------------------


def parse_weather_responses(responses: DataFrame) -> DataFrame:
    """One weather pair per response row.

    Status 200: the first element of the body's ``weather`` array, its ``main``
    and ``description``; a missing, NULL or empty value (or an empty array, a
    NULL body, invalid JSON) gives ``Clear`` / ``clear sky``.  Any other status
    uses the hour rule on the bucket's UTC hour.
    """
    doc = F.try_parse_json(F.col("body"))
    main = F.try_variant_get(doc, "$.weather[0].main", "string")
    desc = F.try_variant_get(doc, "$.weather[0].description", "string")
    ok = F.col("status") == 200
    hour = wf.hour_of_epoch_hour(F.col("w_epoch_hour"))
    return responses.select(
        *WEATHER_KEYS,
        "status",
        "fetched_at",
        F.when(ok, F.coalesce(F.nullif(main, F.lit("")), F.lit(wf.CLEAR[0])))
        .otherwise(wf.fallback_weather_main(hour))
        .alias("weather_main"),
        F.when(ok, F.coalesce(F.nullif(desc, F.lit("")), F.lit(wf.CLEAR[1])))
        .otherwise(wf.fallback_weather_description(hour))
        .alias("weather_description"),
    )


def latest_response_per_bucket(parsed: DataFrame) -> DataFrame:
    """The parsed response with the latest ``fetched_at`` per bucket (ties:
    smallest ``weather_main``, then description)."""
    w = Window.partitionBy(*WEATHER_KEYS).orderBy(
        F.col("fetched_at").desc_nulls_last(),
        F.col("weather_main").asc_nulls_last(),
        F.col("weather_description").asc_nulls_last(),
    )
    return (
        parsed.withColumn("_pick", F.row_number().over(w))
        .where(F.col("_pick") == 1)
        .select(*WEATHER_KEYS, "weather_main", "weather_description")
    )


# --- the stored cache ------------------------------------------------------


def weather_cache_lookup(keys: DataFrame, cache_entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split requested buckets into cache hits (with the stored pair) and misses."""
    stored = cache_entries.select(*WEATHER_KEYS, "weather_main", "weather_description")
    hits = keys.select(*WEATHER_KEYS).join(stored, on=WEATHER_KEYS, how="inner")
    misses = keys.select(*WEATHER_KEYS).join(stored, on=WEATHER_KEYS, how="left_anti")
    return hits, misses


def resolve_weather(
    keys: DataFrame,
    cache_entries: DataFrame,
    parsed_responses: DataFrame,
    allow_fallback: bool = True,
) -> DataFrame:
    """Weather per requested bucket: cached pair, else the latest fetched
    response, else the hour rule; ``origin`` says which.

    With ``allow_fallback=False`` a bucket that is neither cached nor fetched
    fails the query instead of getting the hour rule.
    """
    cached = cache_entries.select(
        *WEATHER_KEYS,
        F.col("weather_main").alias("_c_main"),
        F.col("weather_description").alias("_c_desc"),
        F.lit(True).alias("_c_hit"),
    )
    # Only responses of requested buckets are parsed.
    wanted = parsed_responses.join(keys.select(*WEATHER_KEYS), on=WEATHER_KEYS, how="left_semi")
    fetched = latest_response_per_bucket(wanted).select(
        *WEATHER_KEYS,
        F.col("weather_main").alias("_r_main"),
        F.col("weather_description").alias("_r_desc"),
        F.lit(True).alias("_r_hit"),
    )
    joined = (
        keys.select(*WEATHER_KEYS)
        .join(cached, on=WEATHER_KEYS, how="left")
        .join(fetched, on=WEATHER_KEYS, how="left")
    )
    hour = wf.hour_of_epoch_hour(F.col("w_epoch_hour"))
    in_cache = F.col("_c_hit").isNotNull()
    in_resp = F.col("_r_hit").isNotNull()
    if not allow_fallback:
        missing = F.concat(
            F.lit("no cached or fetched weather for bucket "),
            wf.cache_key(F.col("w_lat"), F.col("w_lon"), F.col("w_epoch_hour")),
        )
        joined = joined.where(
            F.when(in_cache | in_resp, F.lit(True)).otherwise(F.raise_error(missing).isNull())
        )
    return joined.select(
        *WEATHER_KEYS,
        F.when(in_cache, F.col("_c_main"))
        .when(in_resp, F.col("_r_main"))
        .otherwise(wf.fallback_weather_main(hour))
        .alias("weather_main"),
        F.when(in_cache, F.col("_c_desc"))
        .when(in_resp, F.col("_r_desc"))
        .otherwise(wf.fallback_weather_description(hour))
        .alias("weather_description"),
        F.when(in_cache, F.lit("cache"))
        .when(in_resp, F.lit("response"))
        .otherwise(F.lit("fallback"))
        .alias("origin"),
    )


def cache_entry_json(main: F.Column, description: F.Column) -> F.Column:
    """The stored entry text: ``{"weather_main": ..., "weather_description": ...}``."""
    return F.to_json(
        F.struct(main.alias("weather_main"), description.alias("weather_description")),
        {"ignoreNullFields": "false"},
    )


def new_cache_entries(resolved: DataFrame) -> DataFrame:
    """Resolved buckets as ``cache_key, entry`` rows to store."""
    return resolved.select(
        wf.cache_key(F.col("w_lat"), F.col("w_lon"), F.col("w_epoch_hour")).alias("cache_key"),
        cache_entry_json(F.col("weather_main"), F.col("weather_description")).alias("entry"),
    )


def weather_cache_merge(cache_table: DataFrame, resolved: DataFrame) -> DataFrame:
    """The cache grown by this run's resolved buckets.

    ``cache_table`` holds ``cache_key, entry`` rows as stored.  A key with a
    readable entry is never changed; other keys are added, each once, so an
    unreadable entry is dropped and its bucket repaired.
    """
    new = new_cache_entries(resolved).dropDuplicates(["cache_key"])
    stored = cache_table.select("cache_key", "entry").where(wf.readable_entry(F.col("entry")))
    added = new.join(stored.select("cache_key"), on="cache_key", how="left_anti")
    return stored.unionByName(added)


# Equivalent SQL (DuckDB dialect) over the raw tables.

PARSE_WEATHER_RESPONSES_SQL = """
SELECT w_lat, w_lon, w_epoch_hour, status, fetched_at,
  CASE WHEN status = 200 THEN coalesce(nullif(CASE WHEN json_valid(body)
         THEN json_extract_string(body, '$.weather[0].main') END, ''), 'Clear')
       WHEN w_epoch_hour % 24 BETWEEN 16 AND 20 THEN 'Rain'
       WHEN w_epoch_hour % 24 BETWEEN 7 AND 9 THEN 'Clouds' ELSE 'Clear' END AS weather_main,
  CASE WHEN status = 200 THEN coalesce(nullif(CASE WHEN json_valid(body)
         THEN json_extract_string(body, '$.weather[0].description') END, ''), 'clear sky')
       WHEN w_epoch_hour % 24 BETWEEN 16 AND 20 THEN 'light rain'
       WHEN w_epoch_hour % 24 BETWEEN 7 AND 9 THEN 'broken clouds' ELSE 'clear sky' END
    AS weather_description
FROM weather_responses
"""

# Buckets in SQL: Spark rounds the decimal text half-up, so round a decimal.
BUCKETED_TRIPS_SQL = f"""
SELECT *,
  CAST(round(CAST(CAST(start_lat AS VARCHAR) AS DECIMAL(18, 8)), 2) AS DOUBLE) AS w_lat,
  CAST(round(CAST(CAST(start_lon AS VARCHAR) AS DECIMAL(18, 8)), 2) AS DOUBLE) AS w_lon,
  CAST(floor(epoch(start_ts) / 3600) AS BIGINT) AS w_epoch_hour
FROM ({DEDUPE_TRIPS_SQL})
"""

WEATHER_REQUEST_KEYS_SQL = f"""
SELECT DISTINCT w_lat, w_lon, w_epoch_hour FROM ({BUCKETED_TRIPS_SQL})
WHERE w_lat IS NOT NULL AND w_lon IS NOT NULL AND w_epoch_hour IS NOT NULL
ORDER BY w_lat, w_lon, w_epoch_hour LIMIT 200
"""

UNIQUE_WEATHER_OBSERVATIONS_SQL = """
SELECT w_lat, w_lon, w_epoch_hour, weather_main, weather_description, observed_at FROM weather_observations
QUALIFY row_number() OVER (PARTITION BY w_lat, w_lon, w_epoch_hour
  ORDER BY observed_at DESC NULLS LAST, weather_main NULLS LAST, weather_description NULLS LAST) = 1
"""

ENRICH_WEATHER_OBSERVED_SQL = f"""
SELECT t.trip_id, o.weather_main, o.weather_description,
  CASE WHEN t.delay_min > 0 THEN
    CASE WHEN o.weather_main IN ('Rain', 'Thunderstorm', 'Snow', 'Drizzle') THEN 'Weather'
         ELSE 'Traffic' END END AS delay_reason
FROM ({BUCKETED_TRIPS_SQL}) t
LEFT JOIN ({UNIQUE_WEATHER_OBSERVATIONS_SQL}) o
  ON t.w_lat = o.w_lat AND t.w_lon = o.w_lon AND t.w_epoch_hour = o.w_epoch_hour
"""

RESOLVE_WEATHER_SQL = f"""
WITH k AS ({WEATHER_REQUEST_KEYS_SQL}),
c AS (
  SELECT CAST(split_part(cache_key, '|', 1) AS DOUBLE) AS w_lat,
    CAST(split_part(cache_key, '|', 2) AS DOUBLE) AS w_lon,
    CAST(split_part(cache_key, '|', 3) AS BIGINT) AS w_epoch_hour,
    json_extract_string(entry, '$.weather_main') AS weather_main,
    json_extract_string(entry, '$.weather_description') AS weather_description
  FROM weather_cache WHERE json_valid(entry) AND json_type(entry) = 'OBJECT'
),
r AS (
  SELECT * FROM ({PARSE_WEATHER_RESPONSES_SQL})
  QUALIFY row_number() OVER (PARTITION BY w_lat, w_lon, w_epoch_hour
    ORDER BY fetched_at DESC NULLS LAST, weather_main NULLS LAST, weather_description NULLS LAST) = 1
)
SELECT k.w_lat, k.w_lon, k.w_epoch_hour,
  CASE WHEN c.w_lat IS NOT NULL THEN c.weather_main WHEN r.w_lat IS NOT NULL THEN r.weather_main
       WHEN k.w_epoch_hour % 24 BETWEEN 16 AND 20 THEN 'Rain'
       WHEN k.w_epoch_hour % 24 BETWEEN 7 AND 9 THEN 'Clouds' ELSE 'Clear' END AS weather_main,
  CASE WHEN c.w_lat IS NOT NULL THEN c.weather_description
       WHEN r.w_lat IS NOT NULL THEN r.weather_description
       WHEN k.w_epoch_hour % 24 BETWEEN 16 AND 20 THEN 'light rain'
       WHEN k.w_epoch_hour % 24 BETWEEN 7 AND 9 THEN 'broken clouds' ELSE 'clear sky' END
    AS weather_description,
  CASE WHEN c.w_lat IS NOT NULL THEN 'cache' WHEN r.w_lat IS NOT NULL THEN 'response'
       ELSE 'fallback' END AS origin
FROM k
LEFT JOIN c ON k.w_lat = c.w_lat AND k.w_lon = c.w_lon AND k.w_epoch_hour = c.w_epoch_hour
LEFT JOIN r ON k.w_lat = r.w_lat AND k.w_lon = r.w_lon AND k.w_epoch_hour = r.w_epoch_hour
"""

ENRICH_WEATHER_FALLBACK_SQL = f"""
SELECT trip_id, hour, delay_min,
  CASE WHEN hour BETWEEN 16 AND 20 THEN 'Rain' WHEN hour BETWEEN 7 AND 9 THEN 'Clouds'
       ELSE 'Clear' END AS weather_main,
  CASE WHEN hour BETWEEN 16 AND 20 THEN 'light rain' WHEN hour BETWEEN 7 AND 9 THEN 'broken clouds'
       ELSE 'clear sky' END AS weather_description,
  CASE WHEN delay_min > 0 THEN CASE WHEN hour BETWEEN 16 AND 20 THEN 'Weather' ELSE 'Traffic' END
  END AS delay_reason
FROM ({DEDUPE_TRIPS_SQL})
"""

WEATHER_CACHE_LOOKUP_SQL = f"""
WITH k AS ({WEATHER_REQUEST_KEYS_SQL}),
c AS (
  SELECT CAST(split_part(cache_key, '|', 1) AS DOUBLE) AS w_lat,
    CAST(split_part(cache_key, '|', 2) AS DOUBLE) AS w_lon,
    CAST(split_part(cache_key, '|', 3) AS BIGINT) AS w_epoch_hour,
    json_extract_string(entry, '$.weather_main') AS weather_main,
    json_extract_string(entry, '$.weather_description') AS weather_description
  FROM weather_cache WHERE json_valid(entry) AND json_type(entry) = 'OBJECT'
)
SELECT k.w_lat, k.w_lon, k.w_epoch_hour, c.w_lat IS NOT NULL AS in_cache,
  c.weather_main, c.weather_description
FROM k LEFT JOIN c ON k.w_lat = c.w_lat AND k.w_lon = c.w_lon AND k.w_epoch_hour = c.w_epoch_hour
"""
