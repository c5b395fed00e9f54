"""Ready-to-run jobs over a folder of raw tables.

Each job takes a ``SparkSession`` and the folder holding the landed tables as
Parquet (``<folder>/<table>.parquet``) and returns a lazy DataFrame; nothing
is collected.  Jobs that publish tables write them under the session's shared
folder (``spark.checkpoint.dir``).

Raw tables: ``gps_trips_dated`` (layout A), ``gps_trips_monthly`` (layout B),
``passenger_records`` (layout P), ``weather_observations``,
``weather_responses``, ``weather_cache``, ``landing_files``, ``route_catalog``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.operators import approx, forecast, marts, network, occupancy, peak, quality, reports, unreadable
from tripmetrics.operators import clean as clean_ops
from tripmetrics.operators import normalize as norm
from tripmetrics.operators import weather as weather_ops
from tripmetrics.plans import rebuild, unify, weather_runs
from tripmetrics.schemas import RAW_TABLES, WEATHER_KEYS
from tripmetrics.session import ensure_utc, new_run_dir
from tripmetrics.sinks import export as exports
from tripmetrics.sinks.tables import TableStore
from tripmetrics.sinks.weather_store import WeatherStore
from tripmetrics.sources import landing
from tripmetrics.sources import weather_cache as cache_src


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A landed table, read with its declared layout (no schema inference)."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = RAW_TABLES.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def raw_layouts(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three raw trip layouts: dated GPS, monthly GPS and passenger records."""
    ensure_utc(spark)
    return (
        read_table(spark, tables_dir, "gps_trips_dated"),
        read_table(spark, tables_dir, "gps_trips_monthly"),
        read_table(spark, tables_dir, "passenger_records"),
    )


def trips_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trips table built from the raw layouts with hour-rule weather."""
    return unify.unify_trips(*raw_layouts(spark, tables_dir))


def _deduped(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_ops.dedupe_trips(unify.normalized_trips(*raw_layouts(spark, tables_dir)))


# --- normalize and clean ----------------------------------------------------


def normalize_gps_dated(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return norm.normalize_gps_dated(read_table(spark, tables_dir, "gps_trips_dated"))


def normalize_gps_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return norm.normalize_gps_monthly(read_table(spark, tables_dir, "gps_trips_monthly"))


def normalize_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return norm.normalize_passengers(read_table(spark, tables_dir, "passenger_records"))


def union_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unify.normalized_trips(*raw_layouts(spark, tables_dir))


def dedupe_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _deduped(spark, tables_dir)


def enrich_weather_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather_ops.enrich_weather_fallback(_deduped(spark, tables_dir)).select(
        "trip_id", "hour", "delay_min", "weather_main", "weather_description", "delay_reason"
    )


def hourly_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peak.hourly_trip_counts(_deduped(spark, tables_dir))


def peak_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peak.peak_threshold(peak.hourly_trip_counts(_deduped(spark, tables_dir)))


def flag_peak_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peak.flag_peak_hours(_deduped(spark, tables_dir)).select(
        "trip_id", "hour", "is_peak_hour"
    )


def unify_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips_of(spark, tables_dir)


def unify_trips_observed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips with observed weather (NULL where no observation) and peak flags."""
    dated, monthly, passengers = raw_layouts(spark, tables_dir)
    observations = read_table(spark, tables_dir, "weather_observations")
    return unify.unify_trips(dated, monthly, passengers, observations=observations).select(
        "trip_id", "source", "hour", "delay_min", "weather_main", "weather_description", "delay_reason", "is_peak_hour"
    )


def unreadable_raw_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw dates, times and months that the load cannot read, with their number."""
    return unreadable.unreadable_values(*raw_layouts(spark, tables_dir))


FORECAST_FROM = dt.date(2024, 6, 1)


def passenger_load_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected riders of each run from the first forecast day on."""
    runs = norm.normalize_passengers(raw_layouts(spark, tables_dir)[2], carry=("stop_id",))
    return forecast.expected_passengers(clean_ops.dedupe_trips(runs, carried=("stop_id",)), FORECAST_FROM)


# --- marts ----------------------------------------------------------------------


def build_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.build_routes(trips_of(spark, tables_dir))


def analytics_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.analytics_summary(trips_of(spark, tables_dir))


def fact_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.fact_trips(marts.stg_trips(trips_of(spark, tables_dir)))


def aggregated_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.aggregated_metrics(marts.fact_trips(marts.stg_trips(trips_of(spark, tables_dir))))


def dim_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.dim_routes(marts.stg_routes(read_table(spark, tables_dir, "route_catalog")))


# --- reports --------------------------------------------------------------------


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    trips = trips_of(spark, tables_dir)
    return reports.table_row_counts(trips, marts.build_routes(trips), marts.analytics_summary(trips))


def date_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.date_coverage(trips_of(spark, tables_dir))


def trips_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.trips_by_source(trips_of(spark, tables_dir))


def peak_vs_offpeak(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.peak_vs_offpeak(trips_of(spark, tables_dir))


def weather_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weather_impact(trips_of(spark, tables_dir))


def top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_routes(trips_of(spark, tables_dir))


def earliest_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.earliest_trips(trips_of(spark, tables_dir))


def daily_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_demand(trips_of(spark, tables_dir))


def delay_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.delay_breakdown(trips_of(spark, tables_dir))


def hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hourly_profile(trips_of(spark, tables_dir))


def route_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    trips = trips_of(spark, tables_dir)
    return reports.route_performance(trips, marts.build_routes(trips))


def peak_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.peak_demand(trips_of(spark, tables_dir))


def route_delay_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.route_delay_causes(trips_of(spark, tables_dir))


def on_time_by_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.on_time_by_weather(trips_of(spark, tables_dir))


def daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_summary(trips_of(spark, tables_dir))


def trips_with_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    trips = trips_of(spark, tables_dir)
    return reports.trips_with_context(trips, marts.build_routes(trips), reports.daily_summary(trips))


# --- data quality ---------------------------------------------------------------


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = marts.stg_trips(trips_of(spark, tables_dir))
    return quality.check_not_null(staged, marts.fact_trips(staged))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = marts.stg_trips(trips_of(spark, tables_dir))
    routes = marts.stg_routes(read_table(spark, tables_dir, "route_catalog"))
    return quality.check_unique(staged, marts.fact_trips(staged), routes, marts.dim_routes(routes))


def duplicate_trip_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_trip_ids(union_sources(spark, tables_dir))


def duplicate_route_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_route_ids(read_table(spark, tables_dir, "route_catalog"))


def trip_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.trip_key_collisions(union_sources(spark, tables_dir))


def check_min_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    trips = trips_of(spark, tables_dir)
    return quality.check_min_rows(trips, marts.build_routes(trips), marts.analytics_summary(trips))


def orphan_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.orphan_routes(trips_of(spark, tables_dir), read_table(spark, tables_dir, "route_catalog"))


def run_data_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = marts.stg_trips(trips_of(spark, tables_dir))
    routes = marts.stg_routes(read_table(spark, tables_dir, "route_catalog"))
    staged.createOrReplaceTempView("stg_trips")
    routes.createOrReplaceTempView("stg_routes")
    return quality.run_data_tests(
        spark.table("stg_trips"),
        marts.fact_trips(spark.table("stg_trips")),
        spark.table("stg_routes"),
        marts.dim_routes(spark.table("stg_routes")),
    )


# --- approximate aggregates -----------------------------------------------------


def approx_route_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_route_delay_quantiles(trips_of(spark, tables_dir))


def line_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return occupancy.line_occupancy(read_table(spark, tables_dir, "passenger_records"))


def origin_destination_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    dated, monthly, _ = raw_layouts(spark, tables_dir)
    gps = clean_ops.union_sources(norm.normalize_gps_dated(dated), norm.normalize_gps_monthly(monthly))
    return network.origin_destination_flows(clean_ops.dedupe_trips(gps))


def excess_wait_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return network.excess_wait_time(read_table(spark, tables_dir, "passenger_records"))


def approx_distinct_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_stops(read_table(spark, tables_dir, "passenger_records"))


# --- landed files -------------------------------------------------------------


def classify_csv_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.classify_csv_layout(read_table(spark, tables_dir, "landing_files"))


def select_passenger_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.select_passenger_files(read_table(spark, tables_dir, "landing_files"))


def discover_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The source manifest; fails when a CSV layout or a passenger file is missing."""
    return landing.require_sources(
        landing.discover_sources(read_table(spark, tables_dir, "landing_files"))
    )


def normalize_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.normalize_headers(read_table(spark, tables_dir, "landing_files"))


# --- weather ------------------------------------------------------------------


def _cache_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cache_src.cache_entries(read_table(spark, tables_dir, "weather_cache"))


def _parsed_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather_ops.parse_weather_responses(read_table(spark, tables_dir, "weather_responses"))


def weather_request_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather_ops.weather_request_keys(_deduped(spark, tables_dir))


def parse_weather_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return _parsed_responses(spark, tables_dir)


def unique_weather_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather_ops.unique_weather_observations(
        read_table(spark, tables_dir, "weather_observations")
    )


def enrich_weather_observed(spark: SparkSession, tables_dir: str) -> DataFrame:
    observations = weather_ops.unique_weather_observations(
        read_table(spark, tables_dir, "weather_observations")
    )
    return weather_ops.enrich_weather_observed(_deduped(spark, tables_dir), observations).select(
        "trip_id", "weather_main", "weather_description", "delay_reason"
    )


def scan_weather_cache(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cache_src.scan_weather_cache(read_table(spark, tables_dir, "weather_cache"))


def weather_cache_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """This run's requested buckets, each marked as a cache hit (with the stored
    pair) or a miss still to be looked up."""
    keys = weather_ops.weather_request_keys(_deduped(spark, tables_dir))
    stored = _cache_entries(spark, tables_dir).withColumn("in_cache", F.lit(True))
    return keys.join(stored, on=WEATHER_KEYS, how="left").select(
        *WEATHER_KEYS, F.coalesce("in_cache", F.lit(False)).alias("in_cache"), "weather_main", "weather_description"
    )


def resolve_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    keys = weather_ops.weather_request_keys(_deduped(spark, tables_dir))
    return weather_ops.resolve_weather(
        keys, _cache_entries(spark, tables_dir), _parsed_responses(spark, tables_dir)
    )


def weather_cache_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored cache grown by this run's resolved buckets."""
    resolved = resolve_weather(spark, tables_dir)
    merged = weather_ops.weather_cache_merge(read_table(spark, tables_dir, "weather_cache"), resolved)
    return cache_src.scan_weather_cache(merged).select("cache_key", "weather_main", "weather_description")


def weather_enrichment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One capped lookup run over the deduplicated trips; the grown cache is
    written under the shared folder."""
    trips = _deduped(spark, tables_dir)
    out = new_run_dir(spark, "weather-cache")
    enriched = weather_runs.enrich_with_lookups(
        trips,
        read_table(spark, tables_dir, "weather_cache"),
        read_table(spark, tables_dir, "weather_responses"),
        out,
    )
    return enriched.select(
        "trip_id",
        "weather_main",
        "weather_description",
        "delay_reason",
    )


def weather_cache_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capped lookup rounds until every trip bucket is cached, one row per round."""
    return weather_runs.backfill_cache(
        spark,
        _deduped(spark, tables_dir),
        read_table(spark, tables_dir, "weather_cache"),
        read_table(spark, tables_dir, "weather_responses"),
        new_run_dir(spark, "weather-cache"),
    )


def weather_history_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather for every trip, from a store that starts with the given cache and grows."""
    store = WeatherStore(spark, new_run_dir(spark, "weather-store"))
    store.add(read_table(spark, tables_dir, "weather_cache"))
    enriched = weather_runs.enrich_all(_deduped(spark, tables_dir), store, read_table(spark, tables_dir, "weather_responses"))
    return enriched.select("trip_id", "weather_main", "weather_description", "origin", "delay_reason")


# --- publishing and exports ---------------------------------------------------


def _published_store(spark: SparkSession, tables_dir: str) -> TableStore:
    dated, monthly, passengers = raw_layouts(spark, tables_dir)
    store = TableStore(spark, new_run_dir(spark, "trip-tables"))
    rebuild.rebuild_tables(spark, store, dated, monthly, passengers)
    return store


def trip_etl_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full rebuild and publish; returns the published trips table.

    The landing listing must name at least one GPS export and one passenger
    source, otherwise the run fails before reading anything.
    """
    landing.require_sources(landing.discover_sources(read_table(spark, tables_dir, "landing_files")))
    return _published_store(spark, tables_dir).read("trips")


def refresh_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the three tables with a new run's output; counts read back."""
    trips = trips_of(spark, tables_dir)
    store = TableStore(spark, new_run_dir(spark, "trip-tables"))
    store.refresh(trips, marts.build_routes, marts.analytics_summary)
    parts = [
        store.read(t).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        for t in ("trips", "routes", "analytics_summary")
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def export_bi_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish, then export routes, summary and the trip sample from the
    published tables (read only)."""
    store = _published_store(spark, tables_dir)
    return rebuild.export_tables(
        spark,
        store.read("trips"),
        store.read("routes"),
        store.read("analytics_summary"),
        new_run_dir(spark, "bi-exports"),
    ).select("export_name", "row_count", "n_columns")


def export_trip_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the capped trip sample as CSV and read the file back."""
    path, trips = new_run_dir(spark, "trip-sample"), new_run_dir(spark, "trips")
    # The sample reads the trips twice, to count and to choose.
    trips_of(spark, tables_dir).write.parquet(trips)
    exports.export_trip_sample(spark.read.parquet(trips), path)
    back = exports.read_export(spark, path)
    return back.select("trip_id", "source", F.col("operating_day").try_cast("date").alias("operating_day"))


def daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    dated, monthly, passengers = raw_layouts(spark, tables_dir)
    store = TableStore(spark, new_run_dir(spark, "trip-tables"))
    return rebuild.daily_refresh(
        spark, store, new_run_dir(spark, "bi-exports"), dated, monthly, passengers
    )


def build_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rebuild.build_marts(
        spark,
        trips_of(spark, tables_dir),
        read_table(spark, tables_dir, "route_catalog"),
        new_run_dir(spark, "marts"),
    )


def collect_run_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _published_store(spark, tables_dir)
    return rebuild.collect_run_evidence(
        spark,
        store.read("trips"),
        store.read("routes"),
        store.read("analytics_summary"),
        new_run_dir(spark, "evidence"),
    )
