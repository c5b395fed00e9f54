"""Flat-file exports for the BI tool.

Each export is a folder of comma-separated part files, each with a header
line, written by the executors in parallel.  The trip sample is capped at N
rows in trip-id order (a top-k, bounded by N) and written as one ordered file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmetrics.schemas import TRIPS_COLUMNS

# Default cap of the exported trip sample.
TRIP_SAMPLE_ROWS = 1_000_000
# Trips are counted by so many digits: 65,536 counts at most.
LEADING_DIGITS = 4


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header line to a new folder ``path``."""
    df.write.mode("errorifexists").option("header", "true").csv(path)


def trip_sample(trips: DataFrame, n: int = TRIP_SAMPLE_ROWS) -> DataFrame:
    """The first ``n`` trips by trip id, all 21 columns in declared order.

    Trip ids are hashes in hex, so trips are counted by their leading digits
    first, and only those up to where the count passes ``n`` are sorted: little
    more than ``n`` rows meet in the last task, however many trips there are.
    """
    lead = F.substring("trip_id", 1, LEADING_DIGITS)
    counts = trips.where(F.col("trip_id").isNotNull()).groupBy(lead.alias("lead")).agg(F.count(F.lit(1)).alias("n"))
    upto = counts.select("lead", F.sum("n").over(Window.orderBy("lead")).alias("upto"))
    last = upto.where(F.col("upto") >= n).agg(F.min("lead")).scalar()
    first = trips.select(*TRIPS_COLUMNS).where(last.isNull() | (lead <= last))
    return first.orderBy(F.col("trip_id").asc_nulls_last()).limit(n)


def export_trip_sample(trips: DataFrame, path: str, n: int = TRIP_SAMPLE_ROWS) -> None:
    trip_sample(trips, n).coalesce(1).write.mode("errorifexists").option("header", "true").csv(path)


def read_export(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read an export back: one row per data line."""
    reader = spark.read.option("header", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def export_summary(spark: SparkSession, name: str, path: str) -> DataFrame:
    """``export_name, row_count, n_columns, path`` of one written export."""
    back = read_export(spark, path)
    n_columns = len(back.columns)
    return back.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("export_name"),
        "row_count",
        F.lit(n_columns).alias("n_columns"),
        F.lit(path).alias("path"),
    )
