"""Session settings the jobs rely on, and where jobs may write.

Every timestamp in the trip model is UTC wall-clock time, so the jobs pin the
session time zone.  Intermediate and published tables go to the shared folder
the cluster names in ``spark.checkpoint.dir``; a private folder is made only
when that setting is absent (a local session in tests or on a laptop).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings for sessions that run these jobs.  The last one is static (give it
# when the session is built): PySpark otherwise records the Python call site
# of every Column expression for error messages, which makes building the
# trip plan several times slower on the driver.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.csv.parser.columnPruning.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def configured(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply ``RECOMMENDED_SETTINGS`` to a session builder."""
    for key, value in RECOMMENDED_SETTINGS.items():
        builder = builder.config(key, value)
    return builder


MiB = 1 << 20


def sizing(input_bytes: int, total_cores: int, memory_per_core_bytes: int) -> dict[str, str]:
    """Partition settings for a run over ``input_bytes`` of raw data.

    The deduplication shuffle carries roughly the input's volume once parsed,
    so shuffle partitions are sized to about 200 MiB each (never fewer than
    three waves of the cluster's cores), and read splits to 256 MiB unless a
    core's memory share is small.  Adaptive execution then coalesces small
    partitions and splits skewed ones at run time.
    """
    target = 200 * MiB
    partitions = max(3 * total_cores, -(-input_bytes // target))
    split = max(32 * MiB, min(256 * MiB, memory_per_core_bytes // 4))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(split),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target),
    }


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Read and render all timestamps as UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written intermediate tables.

    Taken from ``spark.checkpoint.dir``.  Only when the session has none is a
    fresh private folder created and registered, which is what a single-machine
    session needs.
    """
    current = spark.conf.get(CHECKPOINT_CONF, None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
        current = tempfile.mkdtemp(prefix="tripmetrics-")
        spark.conf.set(CHECKPOINT_CONF, current)
    spark.sparkContext.setCheckpointDir(current)
    return current.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
