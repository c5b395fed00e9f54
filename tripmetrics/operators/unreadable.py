"""Raw dates, times and months that cannot be read and so become NULL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmetrics.functions import timeparse

#: Any day will do to tell whether a clock time can be read.
SOME_DAY = dt.date(2000, 1, 1)


def _counted(table: DataFrame, name: str, unreadable: dict[str, Column]) -> DataFrame:
    """Occurrences of unreadable values, from one scan of a table's checked columns."""
    found = [
        F.struct(F.lit(column).alias("column_name"), F.when(F.col(column).isNotNull() & bad, F.col(column).cast("string")).alias("raw_value"))
        for column, bad in unreadable.items()
    ]
    return (
        table.select(F.inline(F.array(*found))).where("raw_value is not null")
        .groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "column_name", "raw_value", "row_count")
    )


def unreadable_values(dated: DataFrame, monthly: DataFrame, passengers: DataFrame) -> DataFrame:
    """Each unreadable raw value with its table, column and number of rows.

    Days and months are unreadable if normalization gives no operating day, clock times
    if they are none on any day.  Values are shown as they stand: case and spaces
    count, and empty text is a value.  NULL is not listed.
    """
    clock = lambda column: timeparse.combine_date_time(F.lit(SOME_DAY), F.col(column)).isNull()
    return (
        _counted(dated, "gps_trips_dated", {
            "trip_date": timeparse.parse_gps_date(F.col("trip_date")).isNull(), "beginning_time": clock("beginning_time"), "end_time": clock("end_time"),
        })
        .unionByName(_counted(monthly, "gps_trips_monthly", {"month": ~F.col("month").between(1, 12)}))
        .unionByName(_counted(passengers, "passenger_records", {"operating_day": timeparse.parse_operating_day(F.col("operating_day")).isNull()}))
    )


# Equivalent SQL (DuckDB dialect) over the raw tables.

_CLOCK_SQL = """
  NOT coalesce(regexp_full_match({c}, '([01]?\\d|2[0-3]):[0-5]\\d:[0-5]\\d')
    OR (regexp_full_match({c}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}} \\d{{1,2}}:\\d{{2}}:\\d{{2}}')
        AND try_strptime({c}, '%m/%d/%Y %H:%M:%S') IS NOT NULL), false)
"""

UNREADABLE_VALUES_SQL = f"""
WITH found AS (
  SELECT 'gps_trips_dated' AS table_name, 'trip_date' AS column_name, trip_date AS raw_value FROM gps_trips_dated
  WHERE coalesce(try_strptime(trip_date, ['%m/%d/%Y', '%m/%d/%Y %H:%M:%S', '%Y-%m-%d', '%Y-%m-%d %H:%M:%S'])) IS NULL
  UNION ALL SELECT 'gps_trips_dated', 'beginning_time', beginning_time FROM gps_trips_dated WHERE {_CLOCK_SQL.format(c="beginning_time")}
  UNION ALL SELECT 'gps_trips_dated', 'end_time', end_time FROM gps_trips_dated WHERE {_CLOCK_SQL.format(c="end_time")}
  UNION ALL SELECT 'gps_trips_monthly', 'month', CAST(month AS VARCHAR) FROM gps_trips_monthly WHERE month NOT BETWEEN 1 AND 12
  UNION ALL SELECT 'passenger_records', 'operating_day', operating_day FROM passenger_records
  WHERE try_strptime(operating_day, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%d.%m.%y %H:%M:%S']) IS NULL
)
SELECT table_name, column_name, raw_value, count(*) AS row_count FROM found WHERE raw_value IS NOT NULL GROUP BY ALL
"""
