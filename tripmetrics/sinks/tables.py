"""Parquet tables with all-or-nothing publishing.

A table store is a folder on shared storage::

    <root>/runs/<run_id>/<table>/   one Parquet dataset per table and run
    <root>/_published/<run_id>      empty marker: that run is visible

A run writes every table into its own folder and publishes by creating one
marker file, which storage systems create atomically.  Readers take the newest
marker, so they see either the previous run's tables or the new run's, never a
mix, and a run that fails before publishing leaves the old tables readable.
Rerunning writes a new folder, so nothing is appended twice.

File operations go through Hadoop's ``FileSystem`` (the JVM Spark already
runs), so the same code works on local disks, HDFS and object stores.
"""

from __future__ import annotations

from collections.abc import Callable
import datetime as dt
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripmetrics.schemas import TABLES, by_position, conform

PUBLISHED = "_published"
RUNS = "runs"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def create_marker(spark: SparkSession, path: str) -> bool:
    """Create an empty file; False when it already exists.

    The file system itself refuses to replace a file, so of several writers one succeeds.
    """
    return write_text(spark, path, "")


def write_text(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small new file; False when it already exists."""
    fs, jpath = _fs(spark, path)
    try:
        out = fs.create(jpath, False)
    except Py4JJavaError as error:
        if fs.exists(jpath):
            return False
        raise error
    out.write(bytearray(text, "utf-8"))
    out.close()
    return True


def read_text(spark: SparkSession, path: str) -> str:
    """The contents of a small file."""
    fs, jpath = _fs(spark, path)
    file = fs.open(jpath)
    try:
        return bytes(file.readAllBytes()).decode("utf-8")
    finally:
        file.close()


def remove_marker(spark: SparkSession, path: str) -> None:
    """Delete a marker file this process created."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, False)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, jpath = _fs(spark, folder)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def new_run_id() -> str:
    """Sortable by start time, unique across concurrent writers."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


#: Trip ids are hex digits: no stretch of them repeats, so only a codec that shortens single characters shrinks them.
CODEC = "zstd"


def write_table(
    df: DataFrame, path: str, schema: T.StructType | None = None, mode: str = "errorifexists"
) -> None:
    """Write ``df`` as Parquet, in ``schema``'s declared column order if given.

    By default the target must not exist yet: existing data is never replaced.
    """
    out = conform(df, schema) if schema is not None else df
    out.write.mode(mode).parquet(path, compression=CODEC)


class TableStore:
    """The published trips, routes and analytics summary tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def run_path(self, run_id: str, table: str) -> str:
        return f"{self.root}/{RUNS}/{run_id}/{table}"

    def published_run(self) -> str | None:
        runs = list_names(self.spark, f"{self.root}/{PUBLISHED}")
        return runs[-1] if runs else None

    def read(self, table: str) -> DataFrame:
        """The published version of ``table``."""
        run = self.published_run()
        if run is None:
            raise FileNotFoundError(f"nothing published under {self.root}")
        return self.spark.read.schema(TABLES[table]).parquet(self.run_path(run, table))

    def stage(self, run_id: str, table: str, df: DataFrame) -> DataFrame:
        """Write one table of a run (not yet visible) and return it read back."""
        path = self.run_path(run_id, table)
        write_table(df, path, TABLES[table])
        return self.spark.read.schema(TABLES[table]).parquet(path)

    def publish(self, run_id: str) -> None:
        """Make all tables of ``run_id`` visible at once."""
        for table in TABLES:
            if not path_exists(self.spark, self.run_path(run_id, table)):
                raise FileNotFoundError(f"run {run_id} has no {table} table")
        create_marker(self.spark, f"{self.root}/{PUBLISHED}/{run_id}")

    def create_tables(self) -> None:
        """Declare the three tables: publish empty, typed versions when nothing
        is published yet.  Safe to repeat."""
        if self.published_run() is not None:
            return
        run_id = new_run_id()
        for table, schema in TABLES.items():
            self.stage(run_id, table, self.spark.createDataFrame([], schema))
        self.publish(run_id)

    def refresh(
        self, trips: DataFrame, routes: Callable[[DataFrame], DataFrame], summary: Callable[[DataFrame], DataFrame]
    ) -> str:
        """Replace all three tables with new contents; publish only after all
        three writes succeed.  ``routes`` and ``summary`` are built from the
        written trips, which are so computed once.  Returns the new run id."""
        run_id = new_run_id()
        written = self.stage(run_id, "trips", trips)
        self.stage(run_id, "routes", routes(written))
        self.stage(run_id, "analytics_summary", summary(written))
        self.publish(run_id)
        return run_id


def append_by_position(spark: SparkSession, dataset: DataFrame, table_path: str, schema: T.StructType) -> DataFrame:
    """Append ``dataset`` to the Parquet table at ``table_path``, binding its
    columns by position to ``schema``; the table is created when absent.  No
    deduplication: appending the same rows twice stores them twice."""
    if not path_exists(spark, table_path):
        spark.createDataFrame([], schema).write.mode("errorifexists").parquet(table_path)
    by_position(dataset, schema).write.mode("append").parquet(table_path, compression=CODEC)
    return spark.read.schema(schema).parquet(table_path)
