"""Weather by place and hour that one run stores and the next one reads.

Each run adds the entries it had to resolve as a dataset of its own and makes them
visible with a marker; stored entries are never rewritten.  Entries are
``cache_key, entry`` rows as in ``sources.weather_cache``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmetrics.schemas import RAW_TABLES
from tripmetrics.sinks.tables import PUBLISHED, create_marker, list_names, new_run_id

ENTRIES = "entries"


class WeatherStore:
    """Stored weather entries under ``root``, on shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def read(self) -> DataFrame:
        """All entries that runs have added, unreadable ones included."""
        paths = [f"{self.root}/{ENTRIES}/{run}" for run in list_names(self.spark, f"{self.root}/{PUBLISHED}")]
        reader = self.spark.read.schema(RAW_TABLES["weather_cache"])
        return reader.parquet(*paths) if paths else self.spark.createDataFrame([], RAW_TABLES["weather_cache"])

    def add(self, entries: DataFrame) -> None:
        """Store further entries; they are visible all at once, or not at all."""
        run = new_run_id()
        entries.select("cache_key", "entry").write.parquet(f"{self.root}/{ENTRIES}/{run}")
        create_marker(self.spark, f"{self.root}/{PUBLISHED}/{run}")
