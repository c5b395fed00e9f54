"""Streams over passenger files: restarts and batch-boundary independence."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tripmetrics.streaming import passengers as ps


def land(records, folder, parts):
    """Append ``records`` to ``folder`` as ``parts`` files in export order."""
    cuts = records.agg(
        F.percentile_approx("exported_at", [i / parts for i in range(1, parts)], 100000)
    ).first()[0]
    bounds = [None, *cuts, None]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond &= F.col("exported_at") >= F.lit(lo)
        if hi is not None:
            cond &= F.col("exported_at") < F.lit(hi)
        records.where(cond).coalesce(1).write.mode("append").parquet(folder)


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def rounded(df, col):
    return df.withColumn(col, F.round(col, 9))


def test_restart_from_checkpoint_counts_each_record_once(spark, small_dir, scratch):
    records = spark.read.parquet(os.path.join(small_dir, "passenger_records.parquet"))
    median = records.agg(F.percentile_approx("exported_at", 0.5)).scalar()
    landing = os.path.join(scratch, "landing")
    trips_dir, summary_dir = os.path.join(scratch, "trips"), os.path.join(scratch, "summary")
    late_dir = os.path.join(scratch, "late")
    ckpt, late_ckpt = os.path.join(scratch, "ckpt"), os.path.join(scratch, "late_ckpt")

    def run():
        stream = ps.passenger_stream(spark, landing, max_files_per_trigger=1)
        ps.start_trip_dedupe(spark, stream, trips_dir, ckpt, summary_dir, available_now=True).awaitTermination()
        stream = ps.passenger_stream(spark, landing, max_files_per_trigger=1)
        ps.start_late_record_monitor(spark, stream, late_dir, late_ckpt, available_now=True).awaitTermination()

    land(records.where(F.col("exported_at") < median), landing, 3)
    run()
    land(records.where(F.col("exported_at") >= median), landing, 3)
    run()
    run()  # nothing new: a rerun changes nothing

    normalized = ps.normalized_records(records)
    want = ps.batch_trip_dedupe(normalized)
    assert same(ps.read_trips(spark, trips_dir), want)
    assert same(
        rounded(ps.read_summary(spark, summary_dir), "avg_delay_min"),
        rounded(ps.summarize_trips(want), "avg_delay_min"),
    )
    assert same(
        rounded(ps.read_late_records(spark, late_dir), "max_lateness_hours"),
        rounded(ps.late_record_counts(normalized), "max_lateness_hours"),
    )


def test_late_exports_within_the_window_still_count(spark, scratch):
    import datetime as dt

    from tests import rows

    # Records made up for the test: a run on 1 March reported on time, and a
    # second stop of the same run reported nine days later, after records of
    # later days have already arrived.
    landing = os.path.join(scratch, "landing")
    base = ("2024-03-01", 3, 1, 36000, 36600, 36060, 36630, 20, 40)
    on_time = [(*base, dt.datetime(2024, 3, 1, 11))]
    later_days = [
        (f"2024-03-{d:02d}", 3, 1, 36000, 36600, 36000, 36600, 5, 40, dt.datetime(2024, 3, d, 11))
        for d in range(2, 10)
    ]
    late = [("2024-03-01", 3, 2, 36000, 36600, 36120, 36690, 7, 40, dt.datetime(2024, 3, 10, 9))]
    for batch in (on_time, later_days, late):
        spark.createDataFrame(batch, rows.PASSENGERS).coalesce(1).write.mode("append").parquet(landing)
    trips_dir, ckpt = os.path.join(scratch, "trips"), os.path.join(scratch, "ckpt")
    stream = ps.passenger_stream(spark, landing, max_files_per_trigger=1)
    ps.start_trip_dedupe(spark, stream, trips_dir, ckpt, available_now=True).awaitTermination()
    got = ps.read_trips(spark, trips_dir).where(F.col("operating_day") == dt.date(2024, 3, 1)).collect()
    assert sorted(r["passenger_count"] for r in got) == [7, 20]


def test_stream_over_odd_records_matches_whole_table_sql(spark, odd_dir, scratch):
    from tests.sql_equivalence import assert_same_rows

    records = spark.read.parquet(os.path.join(odd_dir, "passenger_records.parquet"))
    landing = os.path.join(scratch, "landing")
    land(records, landing, 4)
    trips_dir, ckpt = os.path.join(scratch, "trips"), os.path.join(scratch, "ckpt")
    stream = ps.passenger_stream(spark, landing, max_files_per_trigger=1)
    ps.start_trip_dedupe(spark, stream, trips_dir, ckpt, available_now=True).awaitTermination()
    assert_same_rows(ps.read_trips(spark, trips_dir), ps.STREAMING_TRIP_DEDUPE_SQL, odd_dir)
