"""The daily rebuild and the jobs around it.

``rebuild_tables`` is the full rebuild: conform and clean the raw layouts,
enrich, and publish trips, routes and the analytics summary as one version
(see ``sinks.tables``).  The trips table is written once and read back, so the
deduplication shuffle runs once and the later aggregates start from Parquet
instead of recomputing the lineage; a lost executor only re-runs tasks of the
current stage.  ``daily_refresh`` wraps it with verification and exports;
``merge_passenger_batch`` folds a later batch of passenger records into a
published version.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.operators import marts, quality, reports
from tripmetrics.operators.clean import dedupe_trips, union_sources
from tripmetrics.operators.normalize import normalize_passengers
from tripmetrics.plans.unify import finish_trips, normalized_trips, unify_trips
from tripmetrics.schemas import NORMALIZED_COLUMNS
from tripmetrics.sinks import export as exports
from tripmetrics.sinks.lease import Lease
from tripmetrics.sinks.tables import (
    PUBLISHED,
    TableStore,
    create_marker,
    new_run_id,
    write_table,
)
from tripmetrics.sources.landing import discover_sources, list_landing_files, require_sources
from tripmetrics.sources.files import (
    DATED_TO_LAYOUT,
    MONTHLY_TO_LAYOUT,
    as_layout,
    read_csv_by_header,
    scan_parquet,
)


class GateFailed(RuntimeError):
    """The new tables are below the minimum row counts; nothing was published."""


@dataclass(frozen=True)
class Minimums:
    trips: int = quality.MIN_TRIPS
    routes: int = quality.MIN_ROUTES
    summary: int = quality.MIN_SUMMARY_ROWS


def rebuild_tables(
    spark: SparkSession,
    store: TableStore,
    dated: DataFrame | None,
    monthly: DataFrame | None,
    passengers: DataFrame,
    observations: DataFrame | None = None,
    run_ts: dt.datetime | None = None,
    minimums: Minimums = Minimums(),
    before_publishing: Callable[[], None] | None = None,
) -> str:
    """Rebuild and publish trips, routes and the summary; returns the run id.

    Publishing happens only when every minimum row count is met; otherwise
    ``GateFailed`` is raised and the previously published tables stay.  They
    also stay if ``before_publishing`` fails.
    """
    if dated is None and monthly is None:
        raise ValueError("a run needs at least one GPS layout")
    if passengers is None:
        raise ValueError("a run needs passenger records")
    run_id = new_run_id()
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    trips = store.stage(run_id, "trips", unify_trips(dated, monthly, passengers, observations))
    routes = store.stage(run_id, "routes", marts.build_routes(trips))
    summary = store.stage(run_id, "analytics_summary", marts.analytics_summary(trips, run_ts))
    verdict = quality.check_min_rows(
        trips, routes, summary, minimums.trips, minimums.routes, minimums.summary
    )
    failed = verdict.where(~F.col("passed")).collect()
    if failed:
        raise GateFailed(
            "; ".join(f"{r['table_name']}: {r['row_count']} < {r['minimum']}" for r in failed)
        )
    if before_publishing:
        before_publishing()
    store.publish(run_id)
    return run_id


def read_landed_sources(spark: SparkSession, listing: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the raw layouts chosen from a landing listing.

    Fails before reading when no CSV layout or no passenger file is found.
    CSV files are read one header group at a time (columns bind by position).
    """
    manifest = require_sources(discover_sources(listing)).cache()
    csv = listing.select("path", "header_line").join(manifest, on="path")
    dated_files = csv.where(F.col("layout") == "A")
    monthly_files = csv.where(F.col("layout") == "B")
    passenger_paths = [r["path"] for r in manifest.where(F.col("layout") == "P").select("path").collect()]
    dated = as_layout(read_csv_by_header(spark, dated_files), DATED_TO_LAYOUT) if dated_files.take(1) else None
    monthly = (
        as_layout(read_csv_by_header(spark, monthly_files), MONTHLY_TO_LAYOUT)
        if monthly_files.take(1)
        else None
    )
    manifest.unpersist()
    return dated, monthly, scan_parquet(spark, passenger_paths)


def rebuild_from_landing(
    spark: SparkSession,
    landing_dir: str,
    store: TableStore,
    run_ts: dt.datetime | None = None,
    minimums: Minimums = Minimums(),
    observations: DataFrame | None = None,
) -> str:
    """The daily rebuild from landed files: list the landing folder, choose
    and read the GPS exports and passenger files, then rebuild and publish.
    Fails before reading when a GPS export or a passenger source is missing.
    Returns the published run id."""
    listing = list_landing_files(spark, landing_dir)
    dated, monthly, passengers = read_landed_sources(spark, listing)
    return rebuild_tables(spark, store, dated, monthly, passengers, observations, run_ts, minimums)


def with_retries(task: Callable[[], object], retries: int = 2) -> object:
    """Run ``task``, retrying a failure up to ``retries`` more times."""
    for attempt in range(retries + 1):
        try:
            return task()
        except GateFailed:
            raise
        except Exception:
            if attempt == retries:
                raise
    return None


def daily_refresh(
    spark: SparkSession,
    store: TableStore,
    export_dir: str,
    dated: DataFrame | None,
    monthly: DataFrame | None,
    passengers: DataFrame,
    sample_rows: int = exports.TRIP_SAMPLE_ROWS,
    minimums: Minimums = Minimums(),
    retries: int = 2,
    observations: DataFrame | None = None,
) -> DataFrame:
    """Rebuild, verify, then export; one active run per table store.

    A run started while another is active is refused; one that was killed stops
    keeping others out when its lease ends.

    Each task is retried up to ``retries`` times.  A failed verification stops
    the run before anything is exported.  Every attempt writes a complete,
    newly named export set, so a restarted run produces the same files without
    touching earlier ones.  Returns ``export_name, row_count`` for the files.
    """
    with Lease(spark, store.root) as lease:
        with_retries(
            lambda: rebuild_tables(spark, store, dated, monthly, passengers, observations, minimums=minimums, before_publishing=lease.check), retries
        )
        trips, routes, summary = (store.read(t) for t in ("trips", "routes", "analytics_summary"))
        verdict = quality.check_min_rows(
            trips, routes, summary, minimums.trips, minimums.routes, minimums.summary
        )
        if verdict.where(~F.col("passed")).take(1):
            raise GateFailed("published tables are below the minimum row counts")
        written = with_retries(
            lambda: export_tables(spark, trips, routes, summary, export_dir, sample_rows), retries
        )
        return written.select("export_name", "row_count")


def refresh_from_landing(
    spark: SparkSession,
    landing_dir: str,
    store: TableStore,
    export_dir: str,
    observations: DataFrame | None = None,
    minimums: Minimums = Minimums(),
) -> DataFrame:
    """The daily run from the landing folder, with an account of every row read.

    Fails before reading if no GPS export or no passenger source has landed.  One row per source:
    ``rows_read`` are ``negative_rows`` (a negative duration), ``merged_rows`` (their trip was
    kept from another row) and ``trips`` (published).  Of those, ``observed_trips`` have observed
    weather and ``weather_delays`` are put down to it.
    """
    dated, monthly, passengers = read_landed_sources(spark, list_landing_files(spark, landing_dir))
    # Counted from the files, since counters of running tasks count a task that is run again twice.
    read = normalized_trips(dated, monthly, passengers).groupBy("source").agg(
        F.count(F.lit(1)).alias("rows_read"), F.count_if(F.col("duration_min") < 0).alias("negative_rows")
    )
    daily_refresh(spark, store, export_dir, dated, monthly, passengers, minimums=minimums, observations=observations)
    published = store.read("trips").groupBy("source").agg(
        F.count(F.lit(1)).alias("trips"), F.count("weather_main").alias("observed_trips"), F.count_if(F.col("delay_reason") == "Weather").alias("weather_delays")
    )
    counts = ("trips", "observed_trips", "weather_delays")
    return read.join(published, "source", "left").fillna(0, counts).select(
        "source", "rows_read", "negative_rows", (F.col("rows_read") - F.col("negative_rows") - F.col("trips")).alias("merged_rows"), *counts
    )


def export_tables(
    spark: SparkSession,
    trips: DataFrame,
    routes: DataFrame,
    summary: DataFrame,
    export_dir: str,
    sample_rows: int = exports.TRIP_SAMPLE_ROWS,
) -> DataFrame:
    """Write the three BI exports; ``export_name, row_count, n_columns, path`` per file.

    Each run writes a new folder ``<export_dir>/<run_id>/`` and then creates
    the marker ``<export_dir>/_published/<run_id>``; the BI tool reads the
    newest marked folder.  Earlier exports are never replaced, and a restarted
    run writes the same files again under its own run id.
    """
    run_id = new_run_id()
    root = f"{export_dir.rstrip('/')}/{run_id}"
    paths = {name: f"{root}/{name}" for name in ("routes", "analytics_summary", "trips_sample")}
    exports.export_csv(routes, paths["routes"])
    exports.export_csv(summary, paths["analytics_summary"])
    exports.export_trip_sample(trips, paths["trips_sample"], sample_rows)
    create_marker(spark, f"{export_dir.rstrip('/')}/{PUBLISHED}/{run_id}")
    parts = [exports.export_summary(spark, name, path) for name, path in paths.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def merge_passenger_batch(
    published_trips: DataFrame, batch: DataFrame, observations: DataFrame | None = None
) -> DataFrame:
    """Trips after folding a later batch of raw passenger records in.

    The survivor rule is a total order, so taking it over the published
    survivors plus the new rows equals taking it over all rows ever seen: the
    merge inserts new trip ids, replaces a survivor only by a row that sorts
    before it, never duplicates an id, and a repeated batch changes nothing.
    Weather and peak flags are recomputed over the whole table, since the
    hourly counts change with every insert.  Give the ``observations`` that the
    published trips were built with; without them weather follows the hour rule.
    """
    known = published_trips.select(*NORMALIZED_COLUMNS)
    merged = dedupe_trips(union_sources(known, normalize_passengers(batch)))
    return finish_trips(merged, observations)


def build_marts(spark: SparkSession, trips: DataFrame, routes: DataFrame, out_dir: str) -> DataFrame:
    """Staging views, then the fact, route-dimension and aggregate tables.

    Built in dependency order (staging, fact, aggregates); each table is
    written under ``out_dir`` and the next one reads it back.  Returns the
    aggregated metrics.
    """
    marts.stg_trips(trips).createOrReplaceTempView("stg_trips")
    marts.stg_routes(routes).createOrReplaceTempView("stg_routes")
    root = out_dir.rstrip("/")
    write_table(marts.fact_trips(spark.table("stg_trips")), f"{root}/fact_trips")
    write_table(marts.dim_routes(spark.table("stg_routes")), f"{root}/dim_routes")
    facts = spark.read.parquet(f"{root}/fact_trips")
    write_table(marts.aggregated_metrics(facts), f"{root}/aggregated_metrics")
    return spark.read.parquet(f"{root}/aggregated_metrics")


EVIDENCE_SAMPLE_ROWS = 500


def collect_run_evidence(
    spark: SparkSession, trips: DataFrame, routes: DataFrame, summary: DataFrame, out_dir: str
) -> DataFrame:
    """Write the evidence pack for a published run and list what was written.

    Row counts, date coverage, trips by source, top routes, peak comparison,
    weather impact and sample trips (small reports, each a JSON folder), plus
    three CSV exports with a 500-trip sample.  Returns ``item, row_count, path``.
    """
    root = out_dir.rstrip("/")
    items = {
        "table_row_counts": reports.table_row_counts(trips, routes, summary),
        "date_coverage": reports.date_coverage(trips),
        "trips_by_source": reports.trips_by_source(trips),
        "top_routes": reports.top_routes(trips),
        "peak_vs_offpeak": reports.peak_vs_offpeak(trips),
        "weather_impact": reports.weather_impact(trips),
        "earliest_trips": reports.earliest_trips(trips),
    }
    listed = []
    for name, df in items.items():
        path = f"{root}/{name}"
        df.coalesce(1).write.mode("errorifexists").json(path)
        listed.append(
            spark.read.json(path).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("item"), "row_count", F.lit(path).alias("path")
            )
        )
    written = export_tables(spark, trips, routes, summary, f"{root}/exports", EVIDENCE_SAMPLE_ROWS)
    listed.append(
        written.select(
            F.concat(F.lit("export_"), F.col("export_name")).alias("item"), "row_count", "path"
        )
    )
    out = listed[0]
    for part in listed[1:]:
        out = out.unionByName(part)
    return out
