"""Readers for the raw trip files: GPS CSV exports and passenger Parquet.

CSV fields are read as text and converted explicitly, so a bad number never
turns a whole line into a malformed one.  Lines with a different field count
are dropped (``DROPMALFORMED``); CSV column pruning is switched off for the
session so that the field count is checked whatever columns are selected later.
Files are read per distinct header, since a CSV reader binds columns by
position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmetrics.sources.landing import COORDINATE_RENAMES, TIME_RENAMES

# Header of a dated (A) GPS export, in file order.
DATED_HEADER = (
    "Date",
    "Beginning Time",
    "End Time",
    "Mileage",
    "Initial latitude",
    "Initial longitude",
    "Final latitude",
    "Final longitude",
)
# Header of a monthly (B) GPS export, in file order.
MONTHLY_HEADER = (
    "DayofWeek",
    "TimeRange",
    "Beginning Time",
    "End Time",
    "Mileage",
    "Initial latitude",
    "Initial longitude",
    "Final latitude",
    "Final longitude",
    "total_time",
    "Avg_Speed",
    "Month",
)

# Types of the monthly layout's columns after reading (names standardized).
MONTHLY_TYPES = {
    "DayofWeek": "int",
    "TimeRange": "string",
    "begin_time_str": "int",
    "end_time_str": "int",
    "Mileage": "double",
    "start_lat": "double",
    "start_lon": "double",
    "end_lat": "double",
    "end_lon": "double",
    "total_time": "double",
    "Avg_Speed": "double",
    "Month": "int",
}

# Standardized CSV names -> raw layout names used by the normalizers.
DATED_TO_LAYOUT = {
    "Date": "trip_date",
    "begin_time_str": "beginning_time",
    "end_time_str": "end_time",
    "Mileage": "mileage",
    "start_lat": "initial_latitude",
    "start_lon": "initial_longitude",
    "end_lat": "final_latitude",
    "end_lon": "final_longitude",
}
MONTHLY_TO_LAYOUT = {
    **DATED_TO_LAYOUT,
    "DayofWeek": "day_of_week",
    "TimeRange": "time_range",
    "total_time": "total_time",
    "Avg_Speed": "avg_speed",
    "Month": "month",
}


# Stands for NULL besides the empty field; no export holds it.
NO_TEXT = "\u0001"


class NoInputError(ValueError):
    """A reader was given no files to read."""


def clean_name(name: str) -> str:
    """A header name without surrounding spaces, quotes or byte-order mark."""
    return name.strip().lstrip("\ufeff").strip().strip('"').strip()


def standard_names(header: Sequence[str]) -> list[str]:
    """Clean and standardize header names (coordinates, begin and end time)."""
    names = [clean_name(h) for h in header]
    present = set(names)
    out = []
    for n in names:
        for src, dst in COORDINATE_RENAMES:
            if n == src and dst not in present:
                n = dst
        for src, dst in TIME_RENAMES:
            if n == src:
                n = dst
        out.append(n)
    return out


def read_csv_text(
    spark: SparkSession, paths: Sequence[str], header: Sequence[str] = DATED_HEADER
) -> DataFrame:
    """Read CSV files sharing ``header`` with every column as text.

    Empty fields read as NULL and quoted empty text as empty text; lines with
    another field count are dropped.
    """
    if not paths:
        raise NoInputError("no CSV files to read")
    spark.conf.set("spark.sql.csv.parser.columnPruning.enabled", "false")
    names = standard_names(header)
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("mode", "DROPMALFORMED")
        .option("enforceSchema", "true")
        .option("nullValue", NO_TEXT)
        .csv(list(paths))
    )


def read_csv_by_header(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Read files listed as ``path, header_line`` one header group at a time.

    The distinct headers are few (one per export format), so only they are
    brought to the driver; each group is read with its own column binding and
    the groups are stacked by name.
    """
    groups = files.groupBy("header_line").agg(F.collect_set("path").alias("paths")).collect()
    frames = [
        read_csv_text(spark, sorted(g["paths"]), g["header_line"].split(","))
        for g in groups
    ]
    if not frames:
        raise NoInputError("no CSV files to read")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def scan_csv_dated(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Layout A CSV files as text columns with standardized names."""
    return read_csv_text(spark, paths, DATED_HEADER)


def scan_csv_monthly(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Layout B CSV files with typed columns; numbers that do not parse are NULL."""
    text = read_csv_text(spark, paths, MONTHLY_HEADER)
    return text.select(*[F.col(c).try_cast(t).alias(c) for c, t in MONTHLY_TYPES.items()])


def as_layout(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename standardized CSV columns to the raw layout names."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items() if src in df.columns])


def scan_parquet(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read several Parquet files or dataset folders as one table.

    Schemas are merged, so columns present in only some files are carried
    (NULL elsewhere).
    """
    if not paths:
        raise NoInputError("no Parquet paths to read")
    return spark.read.option("mergeSchema", "true").parquet(*paths)

