"""Range sharding by sampled splitters.

Keys are sampled with a chance in proportion to their row's size, quantiles of
the sample cut the key space into many small ranges, and ranges that one
frequent key overfills are subdivided.  Exact sizes of the ranges then place
the shard boundaries, so shards differ by about one row's size however uneven
the keys are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmetrics.llm.running import running_totals, unit_hash
from tripmetrics.llm.storage import checkpointed

RANGES_PER_SHARD = 16
SAMPLES_PER_RANGE = 32


def text_size(text: str | Column) -> Column:
    """UTF-8 bytes of a text plus 8 for its length mark; NULL counts as no text."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long")


def _splitters(rows: DataFrame, total: int, ranges: int, samples_per_range: int) -> list[int]:
    """Quantile boundaries of a size-weighted sample of keys.

    The sample has about ``ranges * samples_per_range`` keys whatever the
    table's size, so it fits the driver.
    """
    wanted = ranges * samples_per_range
    chance = F.col("_size") * F.lit(wanted / max(total, 1))
    keys = sorted(r[0] for r in rows.where(unit_hash("_tie", F.lit("sample")) < chance).select("_key").collect())
    return sorted({keys[i * len(keys) // ranges] for i in range(1, ranges)}) if keys else []


def _with_range(rows: DataFrame, splitters: list[int]) -> DataFrame:
    """Number the range that ``_key`` falls in; a splitter key has its own range.

    Splitters are looked up in two steps, block and place in the block, so a
    row is compared with about twice the square root of their number.
    """
    if not splitters:
        return rows.withColumn("_range", F.lit(0))
    width = max(1, int(len(splitters) ** 0.5))
    blocks = [splitters[i : i + width] for i in range(0, len(splitters), width)]
    listed = lambda keys: "array(" + ", ".join(f"bigint('{k}')" for k in keys) + ")"
    block = f"greatest(size(filter({listed(b[0] for b in blocks)}, f -> f <= _key)) - 1, 0)"
    inside = f"array({', '.join(map(listed, blocks))})[_block]"
    return rows.withColumn("_block", F.expr(block)).withColumn(
        "_range",
        F.expr(f"{2 * width} * _block + size(filter({inside}, k -> k <= _key)) + size(filter({inside}, k -> k < _key))"),
    )


def range_shards(
    docs: DataFrame,
    shards: int,
    key: Column,
    size: Column,
    tie: Column,
    keep: dict[str, Column],
) -> DataFrame:
    """Cut rows, ordered by ``key``, into ``shards`` stretches of near-equal size.

    Returns the ``keep`` columns with ``size`` long, ``shard`` int from 0 and
    ``slot`` long, the row's place in its shard, without gaps.  ``key`` is a
    long; NULL comes first.  Rows with one key stay together unless a shard
    boundary falls between them; ``tie`` orders them.  Repeated rows each get
    a slot, an empty table gives an empty result.
    """
    rows = checkpointed(
        docs.select(
            *[c.alias(n) for n, c in keep.items()],
            F.coalesce(key, F.lit(-(1 << 63))).cast("long").alias("_key"),
            size.cast("long").alias("_size"),
            F.xxhash64(tie).alias("_tie"),
        )
    )
    total = rows.agg(F.sum("_size")).first()[0] or 0
    ranges = shards * RANGES_PER_SHARD
    ranged = _with_range(rows, _splitters(rows, total, ranges, SAMPLES_PER_RANGE))
    overfull = {
        r["_range"]: r["parts"]
        for r in ranged.groupBy("_range")
        .agg(F.ceil(F.sum("_size") * F.lit(ranges / max(total, 1))).alias("parts"))
        .where("parts > 2")
        .collect()
    }
    parts = F.lit(1)
    if overfull:
        sizes = F.create_map(*[F.lit(x) for pair in overfull.items() for x in pair])
        parts = F.coalesce(sizes[F.col("_range")], parts)
    ranged = ranged.withColumn(
        "_part", F.col("_range").cast("long") * (1 << 32) + F.floor(unit_hash("_tie", F.lit("part")) * parts)
    )
    placed = checkpointed(
        running_totals(ranged, [], "_part", ["_key", "_tie", *keep], "_size").withColumn(
            "shard", F.least(F.expr(f"size_before * {shards} div {max(total, 1)}"), F.lit(shards - 1)).cast("int")
        )
    )
    firsts = placed.groupBy("shard").agg(F.min("rows_before").alias("_first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        *keep, F.col("_size").alias("size"), "shard", (F.col("rows_before") - F.col("_first")).alias("slot")
    )
