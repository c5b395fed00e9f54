"""Hand-built raw rows for the tests, in the landed tables' layouts.

All rows here are made up for the tests.  GPS rows share the coordinates
9.012, 38.757 -> 9.03, 38.76.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

DATED = T.StructType(
    [
        T.StructField("trip_date", T.StringType()),
        T.StructField("beginning_time", T.StringType()),
        T.StructField("end_time", T.StringType()),
        T.StructField("mileage", T.DoubleType()),
        T.StructField("initial_latitude", T.DoubleType()),
        T.StructField("initial_longitude", T.DoubleType()),
        T.StructField("final_latitude", T.DoubleType()),
        T.StructField("final_longitude", T.DoubleType()),
    ]
)

MONTHLY = T.StructType(
    [
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("time_range", T.StringType()),
        T.StructField("beginning_time", T.IntegerType()),
        T.StructField("end_time", T.IntegerType()),
        T.StructField("mileage", T.DoubleType()),
        T.StructField("initial_latitude", T.DoubleType()),
        T.StructField("initial_longitude", T.DoubleType()),
        T.StructField("final_latitude", T.DoubleType()),
        T.StructField("final_longitude", T.DoubleType()),
        T.StructField("total_time", T.DoubleType()),
        T.StructField("avg_speed", T.DoubleType()),
        T.StructField("month", T.IntegerType()),
    ]
)

PASSENGERS = T.StructType(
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

C = (9.012, 38.757, 9.03, 38.76)

DATED_ROWS = {
    "a1": ("03/07/2024", "08:05:00", "08:35:00", 5.0, *C),
    "a2": ("3/7/2024", "23:50:00", "00:10:00", 10.0, *C),
    "a3": ("2024-03-07", "8:05:00", "8:05:00", 5.0, *C),
    "a4": ("03/07/2024", "17:00:00", "n/a", 5.0, *C),
    "a5": ("03/07/2024", "08:05:00", "08:35:00", 6.0, *C),
}

MONTHLY_ROWS = {
    "b1": (3, "08", 10, 40, 2.0, *C, 0.25, 12.9, 3),
    "b2": (3, "08", 11, 41, 2.0, *C, -0.25, 12.9, 3),
    "b3": (3, "08", 12, 42, 2.0, *C, 0.25, 12.9, 13),
    "b4": (3, "08", 13, 43, 2.0, *C, 1.13, 12.9, 3),
}

EXPORTED = dt.datetime(2024, 7, 1, 12, 0, 0)

PASSENGER_ROWS = {
    "p1": ("13.02.22 00:00:00", 7, 101, 61200, 63000, 61380, 61350, 42, 60, EXPORTED),
    "p2": ("2022-02-13", 7, 102, 61200, 63000, 61100, 61070, None, 60, EXPORTED),
    "p3": ("2021-01-02", 8, 101, 90000, 91800, 90060, 90030, 5, 60, EXPORTED),
    "p4": ("2021-01-02", 8, 101, 86000, 600, 86000, 85970, 5, 60, EXPORTED),
    "p5": ("unknown", 9, 101, 61200, 63000, 61380, 61350, 1, 60, EXPORTED),
}

KEY_A1 = "b7d67d88ec3e19f4470346b63711f51a61ba4b81af0048a11a6396c1c8c4f027"
KEY_B1 = "64d51e1dd33278b86b2d3bc14befc4da1adfa39706672ad9f86a11304554ff23"
KEY_P1 = "1c60d281590825c7a1465872db574b2880763c1b97ea9fece70592d193df4484"


def frames(spark, dated=DATED_ROWS, monthly=MONTHLY_ROWS, passengers=PASSENGER_ROWS):
    return (
        spark.createDataFrame(list(dated.values()), DATED),
        spark.createDataFrame(list(monthly.values()), MONTHLY),
        spark.createDataFrame(list(passengers.values()), PASSENGERS),
    )
