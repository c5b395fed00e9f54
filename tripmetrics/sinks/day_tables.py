"""Tables laid out by operating day, whose days are replaced one by one.

A store is a folder on shared storage::

    <root>/<table>/run=<run>/operating_day=<day>/   the rows of one day, as one run wrote them
    <root>/_versions/<version>.json                 which run holds each day
    <root>/_published/<version>                     empty marker: that version is visible

Replacing days writes a new run with those days only, then a version that
takes them from it and all others from where they were.  Files of other days
are neither read nor written.  All tables of a store change together, with one marker;
a run that fails before that leaves the old version readable.  Readers open the
folders of the days they ask for, nothing else.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripmetrics.schemas import conform
from tripmetrics.sinks.tables import CODEC, PUBLISHED, create_marker, list_names, new_run_id, read_text, write_text

DAY = "operating_day"
VERSIONS = "_versions"
#: How partition folders name the NULL day.
NO_DAY = "__HIVE_DEFAULT_PARTITION__"

Day = dt.date | None


def _folder(day: Day) -> str:
    return NO_DAY if day is None else day.isoformat()


class DayTables:
    """Tables with an ``operating_day`` column under ``root``, published together."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = schemas

    def versions(self) -> list[str]:
        """All published versions, oldest first."""
        return list_names(self.spark, f"{self.root}/{PUBLISHED}")

    def describe(self, version: str | None = None) -> dict:
        """``days`` (folder name to run) and ``batches`` (names, in order) of a version, the newest by default."""
        version = version or next(reversed(self.versions()), None)
        if version is None:
            return {"days": {}, "batches": []}
        return json.loads(read_text(self.spark, f"{self.root}/{VERSIONS}/{version}.json"))

    def read(self, table: str, days: Iterable[Day] | None = None, version: str | None = None) -> DataFrame:
        """A published table, or only some of its days."""
        held = self.describe(version)["days"]
        wanted = held if days is None else {_folder(d) for d in days} & set(held)
        schema, base = self.schemas[table], f"{self.root}/{table}"
        if not wanted:
            return self.spark.createDataFrame([], schema)
        paths = [f"{base}/run={held[d]}/{DAY}={d}" for d in sorted(wanted)]
        laid_out = T.StructType([*[f for f in schema.fields if f.name != DAY], T.StructField("run", T.StringType()), schema[DAY]])
        return self.spark.read.schema(laid_out).option("basePath", base).parquet(*paths).select(schema.fieldNames())

    def replace(
        self, tables: dict[str, DataFrame | Callable[[DataFrame], DataFrame]], days: Iterable[Day] | None = None, batch: str | None = None, by_day: bool = False
    ) -> str:
        """Publish new rows for ``days``; a day without new rows is removed.

        ``None`` replaces the whole tables.  The first table has rows on every day that any of
        them has; another may be a function of the first one's written rows.  Rows outside
        ``days`` are refused.  ``batch`` names what was loaded.  With ``by_day`` the first table's rows are
        written as they are dealt to tasks.
        """
        run, written_rows = new_run_id(), None
        for table, rows in tables.items():
            path = f"{self.root}/{table}/run={run}"
            laid_out = conform(rows(written_rows) if callable(rows) else rows, self.schemas[table])
            if written_rows is not None or not by_day:
                # One or more tasks for each day, by its size: few files, and no task for a busy day alone.
                laid_out = laid_out.hint("rebalance", DAY)
            laid_out.write.partitionBy(DAY).parquet(path, compression=CODEC)
            if written_rows is None:
                written_rows = self.spark.read.schema(self.schemas[table]).parquet(path)
        first = next(iter(tables))
        prefix = f"{DAY}="
        written = {name.removeprefix(prefix) for name in list_names(self.spark, f"{self.root}/{first}/run={run}") if name.startswith(prefix)}
        before = self.describe()
        kept = {}
        if days is not None:
            replaced = {_folder(d) for d in days}
            if written - replaced:
                raise ValueError(f"rows of days that are not replaced: {sorted(written - replaced)[:5]}")
            kept = {d: r for d, r in before["days"].items() if d not in replaced}
        state = {"days": kept | dict.fromkeys(sorted(written), run), "batches": before["batches"] + ([batch] if batch else [])}
        write_text(self.spark, f"{self.root}/{VERSIONS}/{run}.json", json.dumps(state))
        create_marker(self.spark, f"{self.root}/{PUBLISHED}/{run}")
        return run
