"""Structured Streaming over exported passenger records.

Passenger records arrive as Parquet files in a landing folder, roughly in
export order, some exported days after their trip.  Three continuous jobs:

- ``start_trip_dedupe``: one row per trip at a stop, the earliest export
  winning (ties broken like the batch deduplication), however late a report
  arrives;
- the passenger part of the analytics summary per day and hour, kept current
  as late records arrive (``start_trip_dedupe`` with a ``summary_dir``);
- ``start_late_record_monitor``: per operating day, how many records arrived
  more than a day after their scheduled departure.

Every job keeps its progress in a checkpoint folder and writes each
micro-batch's rows to its own ``batch=<id>`` folder exactly once, so a batch
replayed after a restart adds nothing.

Deduplication keeps no streaming state: each micro-batch writes the best
report per trip among its own records, and reads merge the batches by taking
the best again.  "Best" is a minimum over the survivor order, which is
associative, so the result does not depend on batch boundaries or arrival
order, no report is ever dropped as too late, and nothing grows in memory as
the stream runs (trip dates in the data are not trusted to drive a
watermark).  The summary and lateness outputs are merged on read by taking
each key's newest version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripmetrics.operators.clean import filter_valid_duration, first_per_trip, survivor_order
from tripmetrics.operators.normalize import NORMALIZE_PASSENGERS_SQL, normalize_passengers
from tripmetrics.schemas import NORMALIZED_COLUMNS, NORMALIZED_TRIP
from tripmetrics.sinks.tables import CODEC, path_exists

# A record is late when exported more than this many hours after departure.
LATE_AFTER_HOURS = 24

PASSENGER_RECORD = T.StructType(
    [
        T.StructField("operating_day", T.StringType()),
        T.StructField("line_id", T.LongType()),
        T.StructField("stop_id", T.LongType()),
        T.StructField("trip_departure", T.LongType()),
        T.StructField("trip_arrival", T.LongType()),
        T.StructField("departure", T.LongType()),
        T.StructField("arrival", T.LongType()),
        T.StructField("passengers", T.LongType()),
        T.StructField("vehicle_seats", T.LongType()),
        T.StructField("exported_at", T.TimestampType()),
    ]
)

BATCH_COLUMN = "batch"


def passenger_stream(
    spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Passenger record files landing in ``source_dir`` as a stream."""
    reader = spark.readStream.schema(PASSENGER_RECORD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def normalized_records(records: DataFrame) -> DataFrame:
    """Each record normalized as a trip, with its ``exported_at``."""
    return normalize_passengers(records, carry=("exported_at",))


# One stored report: every column the survivor order needs, plus export time.
REPORT = T.StructType([*NORMALIZED_TRIP.fields, T.StructField("exported_at", T.TimestampType())])


def best_reports(reports: DataFrame, by_day: bool = False) -> DataFrame:
    """One row per trip id: the report that sorts first (earliest export, then
    the other columns in schema order, NULLs last).  Best reports of parts
    combine into the best report of the whole.  ``by_day`` brings the rows of a
    day together for writing."""
    order = [F.col("exported_at").asc(), *survivor_order(NORMALIZED_COLUMNS)]
    return first_per_trip(reports.select(*REPORT.fieldNames()), order, by_day)


def _batch_path(table_dir: str, batch_id: int) -> str:
    return f"{table_dir.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def _write_batch(spark: SparkSession, df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write one micro-batch's changes to its own folder, exactly once.

    A batch replayed after a restart finds its folder already committed
    (``_SUCCESS`` present) and writes nothing.  A folder left uncommitted by
    an interrupted attempt of the same batch is rewritten; no other path is
    ever replaced.
    """
    if path_exists(spark, f"{path}/_SUCCESS"):
        return
    writer = df.write.mode("overwrite" if path_exists(spark, path) else "errorifexists")
    if partition_by is not None:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path, compression=CODEC)


def read_latest(
    spark: SparkSession,
    table_dir: str,
    keys: list[str],
    schema: T.StructType,
    where: Column | None = None,
) -> DataFrame:
    """The newest version of each key across all written batches.

    ``where`` filters the changes before the merge; on a partition column it
    prunes the folders read.
    """
    full = T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])
    changes = spark.read.schema(full).parquet(table_dir)
    if where is not None:
        changes = changes.where(where)
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH_COLUMN).desc())
    return (
        changes.withColumn("_newest", F.row_number().over(w))
        .where(F.col("_newest") == 1)
        .drop("_newest", BATCH_COLUMN)
    )


TRIP_RECORD = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("route_id", T.StringType()),
        T.StructField("operating_day", T.DateType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("delay_min", T.DoubleType()),
        T.StructField("exported_at", T.TimestampType()),
    ]
)

SUMMARY_KEYS = ["operating_day", "hour"]
PASSENGER_SUMMARY = T.StructType(
    [
        T.StructField("operating_day", T.DateType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("trip_count", T.LongType()),
        T.StructField("total_passengers", T.LongType()),
        T.StructField("avg_delay_min", T.DoubleType()),
    ]
)

LATE_RECORDS = T.StructType(
    [
        T.StructField("operating_day", T.DateType()),
        T.StructField("records", T.LongType()),
        T.StructField("late_records", T.LongType()),
        T.StructField("max_lateness_hours", T.DoubleType()),
    ]
)


def summarize_trips(trips: DataFrame) -> DataFrame:
    """Per day and hour (NULLs form groups): trips, passengers, mean delay."""
    return trips.groupBy(*SUMMARY_KEYS).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum(F.coalesce(F.col("passenger_count"), F.lit(0))).cast("long").alias("total_passengers"),
        F.avg("delay_min").alias("avg_delay_min"),
    )


def _start(
    updates: DataFrame, checkpoint_dir: str, sink, name: str, available_now: bool, mode: str = "update"
) -> StreamingQuery:
    writer = (
        updates.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(sink)
        .queryName(f"{name}_{uuid.uuid4().hex[:8]}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_trip_dedupe(
    spark: SparkSession,
    records: DataFrame,
    trips_dir: str,
    checkpoint_dir: str,
    summary_dir: str | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Start the deduplication stream writing best reports to ``trips_dir``.

    With ``summary_dir`` it also keeps the passenger summary current: after
    each batch, the day-and-hour groups the batch touched are recomputed from
    the merged reports of those days (reports are partitioned by day, so only
    those days are read) and written as that batch's summary rows.
    """
    reports = filter_valid_duration(normalized_records(records))

    def sink(batch: DataFrame, batch_id: int) -> None:
        path = _batch_path(trips_dir, batch_id)
        _write_batch(spark, best_reports(batch, by_day=True), path, partition_by="operating_day")
        if summary_dir is None:
            return
        touched = spark.read.schema(REPORT).parquet(path).select(*SUMMARY_KEYS).distinct()
        # The days one micro-batch touches are few; a trip's day is part of
        # its key, so merging only those days' reports is exact, and the
        # filter on the partition column prunes every other day's folders.
        days = [r["operating_day"] for r in touched.select("operating_day").distinct().collect()]
        day = F.col("operating_day")
        in_days = day.isin([d for d in days if d is not None])
        if None in days:
            in_days = in_days | day.isNull()
        groups = summarize_trips(merged_reports(spark, trips_dir, where=in_days))
        same_group = groups["operating_day"].eqNullSafe(touched["operating_day"]) & groups[
            "hour"
        ].eqNullSafe(touched["hour"])
        _write_batch(
            spark, groups.join(touched, on=same_group, how="left_semi"), _batch_path(summary_dir, batch_id)
        )

    return _start(reports, checkpoint_dir, sink, "trip_dedupe", available_now, mode="append")


def merged_reports(spark: SparkSession, trips_dir: str, where: Column | None = None) -> DataFrame:
    """The best report per trip over all written batches."""
    full = T.StructType([*REPORT.fields, T.StructField(BATCH_COLUMN, T.LongType())])
    reports = spark.read.schema(full).parquet(trips_dir)
    if where is not None:
        reports = reports.where(where)
    return best_reports(reports.drop(BATCH_COLUMN))


def late_record_counts(normalized: DataFrame, late_after_hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Streaming aggregate per operating day (repeats included)."""
    lateness_us = F.unix_micros(F.col("exported_at")) - F.unix_micros(F.col("start_ts"))
    return (
        normalized.where(F.col("operating_day").isNotNull())
        .groupBy("operating_day")
        .agg(
            F.count("start_ts").alias("records"),
            F.count_if(lateness_us > late_after_hours * 3_600_000_000).alias("late_records"),
            F.max(lateness_us / F.lit(3_600_000_000.0)).alias("max_lateness_hours"),
        )
    )


def start_late_record_monitor(
    spark: SparkSession,
    records: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Start the lateness monitor writing per-day changes to ``out_dir``."""
    updates = late_record_counts(normalized_records(records))

    def sink(batch: DataFrame, batch_id: int) -> None:
        _write_batch(spark, batch, _batch_path(out_dir, batch_id))

    return _start(updates, checkpoint_dir, sink, "late_records", available_now)


def read_trips(spark: SparkSession, trips_dir: str) -> DataFrame:
    return merged_reports(spark, trips_dir).select(*TRIP_RECORD.fieldNames())


def read_summary(spark: SparkSession, summary_dir: str) -> DataFrame:
    return read_latest(spark, summary_dir, SUMMARY_KEYS, PASSENGER_SUMMARY)


def read_late_records(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest(spark, out_dir, ["operating_day"], LATE_RECORDS)


def batch_trip_dedupe(normalized: DataFrame) -> DataFrame:
    """The same result computed over a whole table at once (for comparison)."""
    w = Window.partitionBy("trip_id").orderBy(
        F.col("exported_at").asc(), *survivor_order(NORMALIZED_COLUMNS)
    )
    return (
        filter_valid_duration(normalized)
        .withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") == 1)
        .select(*TRIP_RECORD.fieldNames())
    )


# Equivalent SQL (DuckDB dialect) over the raw tables: each stream's final
# result computed over the whole table at once.

_RECORDS_SQL = NORMALIZE_PASSENGERS_SQL.replace(
    "CAST(isodow(day) AS INTEGER) AS day_of_week",
    "CAST(isodow(day) AS INTEGER) AS day_of_week, exported_at",
)

STREAMING_TRIP_DEDUPE_SQL = f"""
SELECT trip_id, route_id, operating_day, hour, passenger_count, delay_min, exported_at
FROM ({_RECORDS_SQL}) r WHERE duration_min IS NULL OR duration_min >= 0
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY exported_at, source NULLS LAST,
  route_id NULLS LAST, operating_day NULLS LAST, start_ts NULLS LAST, end_ts NULLS LAST,
  duration_min NULLS LAST, passenger_count NULLS LAST, delay_min NULLS LAST, hour NULLS LAST,
  day_of_week NULLS LAST) = 1
"""

STREAMING_PASSENGER_SUMMARY_SQL = f"""
SELECT operating_day, hour, count(*) AS trip_count,
  CAST(sum(coalesce(passenger_count, 0)) AS BIGINT) AS total_passengers, avg(delay_min) AS avg_delay_min
FROM ({STREAMING_TRIP_DEDUPE_SQL}) GROUP BY operating_day, hour
"""

STREAMING_LATE_RECORDS_SQL = f"""
SELECT operating_day, count(start_ts) AS records,
  count(*) FILTER (WHERE epoch(exported_at) - epoch(start_ts) > 86400) AS late_records,
  max((epoch(exported_at) - epoch(start_ts)) / 3600.0) AS max_lateness_hours
FROM ({_RECORDS_SQL}) r WHERE operating_day IS NOT NULL GROUP BY operating_day
"""
