"""Source discovery over a listing of landed files.

The listing is a table with one row per landed entry (``path``, ``file_name``,
``is_dir``, ``header_line``, ...).  On a cluster it is produced by
``list_landing_files`` below, which lists the landing folder with Spark's
``binaryFile`` source and reads each CSV file's first line on the executors;
the decisions here are plain Column logic over that table, so discovery over
millions of files stays a distributed job.

Layouts: ``A`` dated GPS trips, ``B`` monthly GPS trips, ``P`` passenger
records.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Header names that mark a monthly (B) export; a dated (A) export has Date.
MONTHLY_MARKERS = ("DayofWeek", "TimeRange", "Month")
DATED_MARKER = "Date"
# A CSV whose header is not recognised is monthly when its name says "final".
MONTHLY_NAME_HINT = "final"

# Passenger files: this exact name (any case) wins; otherwise any Parquet
# whose name does not mark a real-time feed or a compacted file.
PASSENGER_FILE_NAME = "public_transport.parquet"
EXCLUDED_PARQUET_MARKERS = ("gtfsrt", "gtfs_rt", "compacted")

# Standard names for coordinate and time columns in CSV headers.  Coordinate
# renames apply only when the target name is not already present.
COORDINATE_RENAMES = (
    ("Initial latitude", "start_lat"),
    ("Initial longitude", "start_lon"),
    ("Final latitude", "end_lat"),
    ("Final longitude", "end_lon"),
)
TIME_RENAMES = (("Beginning Time", "begin_time_str"), ("End Time", "end_time_str"))

_EDGE_SPACE = r"^\s+|\s+$"


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, _EDGE_SPACE, "")


def header_names(header_line: Column) -> Column:
    """Column names of a header line: split on ``,`` and trimmed; quotes and
    byte-order marks are kept as part of a name."""
    return F.transform(F.split(_strip(header_line), ","), _strip)


def normalized_names(names: Column) -> Column:
    """Rename coordinate and time columns to their standard names."""

    def rename(name: Column) -> Column:
        out = F.when(F.lit(False), name)
        for src, dst in COORDINATE_RENAMES:
            out = out.when((name == src) & ~F.array_contains(names, dst), F.lit(dst))
        for src, dst in TIME_RENAMES:
            out = out.when(name == src, F.lit(dst))
        return out.otherwise(name)

    return F.transform(names, rename)


def csv_candidates(listing: DataFrame) -> DataFrame:
    return listing.where(F.col("file_name").endswith(".csv"))


def classify_csv_layout(listing: DataFrame) -> DataFrame:
    """``path, file_name, layout`` for every ``.csv`` entry; NULL layout for an
    unreadable file (no header line), which is then skipped."""
    names = header_names(F.col("header_line"))
    is_monthly = F.lit(True)
    for marker in MONTHLY_MARKERS:
        is_monthly = is_monthly & F.array_contains(names, marker)
    layout = (
        F.when(F.col("header_line").isNull(), F.lit(None).cast("string"))
        .when(is_monthly, F.lit("B"))
        .when(F.array_contains(names, DATED_MARKER), F.lit("A"))
        .when(F.lower(F.col("file_name")).contains(MONTHLY_NAME_HINT), F.lit("B"))
        .otherwise(F.lit("A"))
    )
    return csv_candidates(listing).select("path", "file_name", layout.alias("layout"))


def normalize_headers(listing: DataFrame) -> DataFrame:
    """``path, columns``: each readable CSV file's standardized column names."""
    readable = csv_candidates(listing).where(F.col("header_line").isNotNull())
    return readable.select(
        "path", normalized_names(header_names(F.col("header_line"))).alias("columns")
    )


def select_passenger_files(listing: DataFrame) -> DataFrame:
    """``path, file_name, is_dir`` of the Parquet files or dataset folders that
    hold passenger records."""
    candidates = listing.where(F.col("file_name").endswith(".parquet"))
    lower = F.lower(F.col("file_name"))
    named = lower == PASSENGER_FILE_NAME
    excluded = F.lit(False)
    for marker in EXCLUDED_PARQUET_MARKERS:
        excluded = excluded | lower.contains(marker)
    any_named = candidates.agg(F.coalesce(F.bool_or(named), F.lit(False))).scalar()
    return candidates.where(F.when(any_named, named).otherwise(~excluded)).select(
        "path", "file_name", "is_dir"
    )


def discover_sources(listing: DataFrame) -> DataFrame:
    """The run's manifest ``path, layout``: classified CSV files plus the
    chosen passenger Parquet files."""
    csv = classify_csv_layout(listing).where(F.col("layout").isNotNull()).select("path", "layout")
    parquet = select_passenger_files(listing).select("path", F.lit("P").alias("layout"))
    return csv.unionByName(parquet)


class MissingSourcesError(RuntimeError):
    """A run found no GPS export or no passenger file to read."""


def require_sources(manifest: DataFrame) -> DataFrame:
    """Fail before reading unless the manifest has a CSV layout and a passenger
    source.  Runs one tiny aggregate (two flags); returns the manifest."""
    flags = manifest.agg(
        F.coalesce(F.bool_or(F.col("layout").isin("A", "B")), F.lit(False)).alias("csv"),
        F.coalesce(F.bool_or(F.col("layout") == "P"), F.lit(False)).alias("passengers"),
    ).first()
    if not flags["csv"]:
        raise MissingSourcesError("no GPS trip CSV export (layout A or B) found")
    if not flags["passengers"]:
        raise MissingSourcesError("no passenger Parquet source found")
    return manifest


def list_landing_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List a landing folder recursively as the listing table.

    Files come from Spark's ``binaryFile`` source with only metadata columns
    selected (contents are never loaded); dataset folders named ``*.parquet``
    appear through their part files' parent.  CSV first lines are read on the
    executors, one small read per file.
    """
    def first_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # First line of each file, whatever its length, through pyarrow's
        # filesystem layer (local, HDFS, object stores).  Empty files and text
        # that is not UTF-8 give NULL; a read that fails fails the task.
        # Defined here so that it ships to the workers by value.
        from pyarrow import fs as pafs

        for pdf in batches:
            heads = []
            for path in pdf["path"]:
                filesystem, inner = pafs.FileSystem.from_uri(path)
                line = b""
                with filesystem.open_input_stream(inner) as stream:
                    while b"\n" not in line and (chunk := stream.read(1 << 20)):
                        line += chunk
                try:
                    heads.append(line.split(b"\n", 1)[0].decode("utf-8").rstrip("\r") if line else None)
                except UnicodeDecodeError:
                    heads.append(None)
            yield pdf.assign(header_line=heads)

    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(landing_dir)
        .select("path", "length", "modificationTime")
    )
    # A dataset folder may hold partition folders, so look at all folders above.
    parent = F.regexp_extract(F.col("path"), r"^(.*?/[^/]+\.parquet)/.+$", 1)
    parent_name = F.regexp_extract(parent, r"([^/]+)$", 1)
    in_dataset = parent != ""
    entries = files.select(
        F.when(in_dataset, parent).otherwise(F.col("path")).alias("path"),
        F.when(in_dataset, parent_name)
        .otherwise(F.regexp_extract(F.col("path"), r"([^/]+)$", 1))
        .alias("file_name"),
        in_dataset.alias("is_dir"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )
    folded = entries.groupBy("path", "file_name", "is_dir").agg(
        F.sum(F.when(~F.col("is_dir"), F.col("size_bytes")).otherwise(F.lit(0))).alias("size_bytes"),
        F.max("modified_at").alias("modified_at"),
    )
    csv = folded.where(F.col("file_name").endswith(".csv")).select("path")
    heads = csv.mapInPandas(first_lines, "path string, header_line string")
    return folded.join(heads, on="path", how="left").select(
        F.xxhash64("path").alias("file_id"),
        "path",
        "file_name",
        "is_dir",
        "header_line",
        "size_bytes",
        "modified_at",
    )


# Equivalent SQL (DuckDB dialect) over the raw tables.

_NAMES_SQL = (
    "list_transform(string_split(regexp_replace(header_line, '^\\s+|\\s+$', '', 'g'), ','), "
    "lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g'))"
)

CLASSIFY_CSV_LAYOUT_SQL = f"""
SELECT path, file_name,
  CASE WHEN header_line IS NULL THEN NULL
       WHEN list_contains(names, 'DayofWeek') AND list_contains(names, 'TimeRange')
            AND list_contains(names, 'Month') THEN 'B'
       WHEN list_contains(names, 'Date') THEN 'A'
       WHEN contains(lower(file_name), 'final') THEN 'B'
       ELSE 'A' END AS layout
FROM (SELECT *, {_NAMES_SQL} AS names FROM landing_files WHERE suffix(file_name, '.csv'))
"""

SELECT_PASSENGER_FILES_SQL = """
WITH c AS (SELECT * FROM landing_files WHERE suffix(file_name, '.parquet'))
SELECT path, file_name, is_dir FROM c
WHERE CASE WHEN (SELECT count(*) FROM c WHERE lower(file_name) = 'public_transport.parquet') > 0
           THEN lower(file_name) = 'public_transport.parquet'
           ELSE NOT (contains(lower(file_name), 'gtfsrt') OR contains(lower(file_name), 'gtfs_rt')
                     OR contains(lower(file_name), 'compacted')) END
"""

DISCOVER_SOURCES_SQL = f"""
SELECT path, layout FROM ({CLASSIFY_CSV_LAYOUT_SQL}) WHERE layout IS NOT NULL
UNION ALL
SELECT path, 'P' AS layout FROM ({SELECT_PASSENGER_FILES_SQL})
"""

NORMALIZE_HEADERS_SQL = f"""
SELECT path, list_transform(names, lambda x:
  CASE WHEN x = 'Initial latitude' AND NOT list_contains(names, 'start_lat') THEN 'start_lat'
       WHEN x = 'Initial longitude' AND NOT list_contains(names, 'start_lon') THEN 'start_lon'
       WHEN x = 'Final latitude' AND NOT list_contains(names, 'end_lat') THEN 'end_lat'
       WHEN x = 'Final longitude' AND NOT list_contains(names, 'end_lon') THEN 'end_lon'
       WHEN x = 'Beginning Time' THEN 'begin_time_str'
       WHEN x = 'End Time' THEN 'end_time_str'
       ELSE x END) AS columns
FROM (SELECT *, {_NAMES_SQL} AS names FROM landing_files
      WHERE suffix(file_name, '.csv') AND header_line IS NOT NULL)
"""
