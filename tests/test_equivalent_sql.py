"""Each job against its equivalent SQL, run by DuckDB over the same tables.

The ``odd`` tables carry NULLs, repeated rows and repeated keys; ``sf0.001``
is the smallest regular scale.
"""

from __future__ import annotations

import pytest

from tests.sql_equivalence import assert_same_rows
from tripmetrics import jobs
from tripmetrics.operators import clean, marts, network, normalize, occupancy, peak, quality, reports, unreadable, weather
from tripmetrics.plans import unify
from tripmetrics.sources import landing, weather_cache
from tripmetrics.streaming import passengers

CASES = {
    "normalize_gps_dated": normalize.NORMALIZE_GPS_DATED_SQL,
    "normalize_gps_monthly": normalize.NORMALIZE_GPS_MONTHLY_SQL,
    "normalize_passengers": normalize.NORMALIZE_PASSENGERS_SQL,
    "union_sources": clean.UNION_SOURCES_SQL,
    "dedupe_trips": clean.DEDUPE_TRIPS_SQL,
    "enrich_weather_fallback": weather.ENRICH_WEATHER_FALLBACK_SQL,
    "hourly_trip_counts": peak.HOURLY_TRIP_COUNTS_SQL,
    "peak_threshold": peak.PEAK_THRESHOLD_SQL,
    "flag_peak_hours": peak.FLAG_PEAK_HOURS_SQL,
    "unify_trips": unify.UNIFY_TRIPS_SQL,
    "unify_trips_observed": unify.UNIFY_TRIPS_OBSERVED_SQL,
    "build_routes": marts.BUILD_ROUTES_SQL,
    "fact_trips": marts.FACT_TRIPS_SQL,
    "aggregated_metrics": marts.AGGREGATED_METRICS_SQL,
    "dim_routes": marts.DIM_ROUTES_SQL,
    "table_row_counts": reports.TABLE_ROW_COUNTS_SQL,
    "date_coverage": reports.DATE_COVERAGE_SQL,
    "trips_by_source": reports.TRIPS_BY_SOURCE_SQL,
    "peak_vs_offpeak": reports.PEAK_VS_OFFPEAK_SQL,
    "weather_impact": reports.WEATHER_IMPACT_SQL,
    "top_routes": reports.TOP_ROUTES_SQL,
    "earliest_trips": reports.EARLIEST_TRIPS_SQL,
    "daily_demand": reports.DAILY_DEMAND_SQL,
    "delay_breakdown": reports.DELAY_BREAKDOWN_SQL,
    "hourly_profile": reports.HOURLY_PROFILE_SQL,
    "route_performance": reports.ROUTE_PERFORMANCE_SQL,
    "peak_demand": reports.PEAK_DEMAND_SQL,
    "route_delay_causes": reports.ROUTE_DELAY_CAUSES_SQL,
    "on_time_by_weather": reports.ON_TIME_BY_WEATHER_SQL,
    "daily_summary": reports.DAILY_SUMMARY_SQL,
    "trips_with_context": reports.TRIPS_WITH_CONTEXT_SQL,
    "check_not_null": quality.CHECK_NOT_NULL_SQL,
    "check_unique": quality.CHECK_UNIQUE_SQL,
    "duplicate_trip_ids": quality.DUPLICATE_TRIP_IDS_SQL,
    "duplicate_route_ids": quality.DUPLICATE_ROUTE_IDS_SQL,
    "trip_key_collisions": quality.TRIP_KEY_COLLISIONS_SQL,
    "check_min_rows": quality.CHECK_MIN_ROWS_SQL,
    "orphan_routes": quality.ORPHAN_ROUTES_SQL,
    "run_data_tests": quality.RUN_DATA_TESTS_SQL,
    "classify_csv_layout": landing.CLASSIFY_CSV_LAYOUT_SQL,
    "select_passenger_files": landing.SELECT_PASSENGER_FILES_SQL,
    "discover_sources": landing.DISCOVER_SOURCES_SQL,
    "normalize_headers": landing.NORMALIZE_HEADERS_SQL,
    "weather_request_keys": weather.WEATHER_REQUEST_KEYS_SQL,
    "parse_weather_responses": weather.PARSE_WEATHER_RESPONSES_SQL,
    "unique_weather_observations": weather.UNIQUE_WEATHER_OBSERVATIONS_SQL,
    "enrich_weather_observed": weather.ENRICH_WEATHER_OBSERVED_SQL,
    "scan_weather_cache": weather_cache.SCAN_WEATHER_CACHE_SQL,
    "weather_cache_lookup": weather.WEATHER_CACHE_LOOKUP_SQL,
    "resolve_weather": weather.RESOLVE_WEATHER_SQL,
    "trip_etl_run": unify.UNIFY_TRIPS_SQL,
    "build_marts": marts.AGGREGATED_METRICS_SQL,
    "line_occupancy": occupancy.LINE_OCCUPANCY_SQL,
    "origin_destination_flows": network.ORIGIN_DESTINATION_FLOWS_SQL,
    "excess_wait_time": network.EXCESS_WAIT_TIME_SQL,
    "unreadable_raw_values": unreadable.UNREADABLE_VALUES_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, odd_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), CASES[name], odd_dir)


@pytest.mark.parametrize(
    "name", ["unify_trips", "unify_trips_observed", "daily_summary", "resolve_weather", "discover_sources"]
)
def test_smallest_scale(spark, small_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, small_dir), CASES[name], small_dir)


def test_stream_results_match_whole_table_sql(spark, odd_dir):
    records = spark.read.parquet(f"{odd_dir}/passenger_records.parquet")
    normalized = passengers.normalized_records(records)
    trips = passengers.batch_trip_dedupe(normalized)
    assert_same_rows(trips, passengers.STREAMING_TRIP_DEDUPE_SQL, odd_dir)
    assert_same_rows(passengers.summarize_trips(trips), passengers.STREAMING_PASSENGER_SUMMARY_SQL, odd_dir)
    assert_same_rows(passengers.late_record_counts(normalized), passengers.STREAMING_LATE_RECORDS_SQL, odd_dir)
