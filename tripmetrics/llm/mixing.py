"""Interleave sources to target weights by fair scheduling of blocks.

Every source is cut into blocks of equal size.  Block ``i`` of a source with a
share ``w`` of all places may not come before place ``floor(i / w)`` and must come
before ``ceil((i + 1) / w)``; filling each place with the released block whose
deadline is earliest meets all of them.  So after any number of blocks each source
has had its share to within less than one block.  Shares are exact fractions, and
the order of all blocks is worked out at once; blocks are made large enough
that ``MAX_BLOCKS`` hold the corpus.

Many sources are scheduled on several levels: small ones share pools, each pool is
mixed in the same way, and then takes part like a source that weighs as much as
all of its sources together.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmetrics.llm.running import running_totals, unit_hash
from tripmetrics.llm.storage import checkpointed

BLOCK_BYTES = 1 << 16
#: Their order takes the planning machine a few seconds, and its table 20 MB.
MAX_BLOCKS = 1_000_000
MAX_SOURCES = 200
PARTS = 64
ROWS_PER_PART = 200_000


def fair_order(weights: dict[int, int]) -> Iterator[int]:
    """Which source has each place, by earliest deadline first, without end."""
    total = sum(weights.values())
    waiting = [(0, s, 0) for s in weights]
    heapq.heapify(waiting)
    ready: list[tuple[int, int, int]] = []
    place = 0
    while True:
        while waiting and waiting[0][0] <= place:
            _, s, i = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(i + 1) * total // weights[s]), s, i))
        _, s, i = heapq.heappop(ready)
        yield s
        heapq.heappush(waiting, ((i + 1) * total // weights[s], s, i + 1))
        place += 1


def place_blocks(blocks: dict[int, int], weights: dict[int, float]) -> dict[int, list[int]]:
    """The places of each source's blocks.

    When a source runs out, the others go on with their shares of what is left.
    """
    most = max(weights.values(), default=1)
    exact = {s: max(1, int(w * (1 << 50) / most)) for s, w in weights.items()}
    places: dict[int, list[int]] = {s: [] for s in blocks}
    place = 0
    while active := {s: exact[s] for s in blocks if len(places[s]) < blocks[s]}:
        for s in fair_order(active):
            if len(places[s]) == blocks[s]:
                break
            places[s].append(place)
            place += 1
    return places


def _pooled(rows: DataFrame, weights: DataFrame, sources: int, block_bytes: int) -> tuple[DataFrame, DataFrame]:
    """Mix many sources in pools, and these in larger pools, until few are left.

    ``rows`` have a ``unit`` (the source) and their order in it (``_part``, ``_at``);
    ``weights`` has the weight of each unit.  Returns both for the pools.
    """

    def schedule(members: pd.DataFrame) -> pd.DataFrame:
        table = place_blocks({i: int(n) + 1 for i, n in enumerate(members["last"])}, dict(enumerate(members["weight"])))
        name = members["unit"].tolist()
        found = [(name[i], block, place) for i, places in table.items() for block, place in enumerate(places)]
        return pd.DataFrame(found, columns=["name", "of_block", "place"])

    while True:
        pools = -(-sources // MAX_SOURCES)
        pool = F.pmod(F.xxhash64("unit"), F.lit(pools)).cast("string")
        cut = checkpointed(
            running_totals(rows, ["unit"], "_part", ["_at", "doc_id", "size"], "size")
            .withColumn("block", F.expr(f"size_before div {block_bytes}")).drop("rows_before", "size_before")
        )
        ends = cut.groupBy("unit").agg(F.max("block").alias("last"))
        known = weights.select(F.col("unit").alias("name"), "weight")
        members = ends.join(known, F.col("unit").eqNullSafe(F.col("name"))).select(pool.alias("pool"), "unit", "last", "weight")
        places = members.groupBy("pool").applyInPandas(schedule, "name string, of_block long, place long")
        rows = (
            cut.join(places, F.col("unit").eqNullSafe(F.col("name")) & (F.col("block") == F.col("of_block")))
            .select("doc_id", "source", "size", pool.alias("unit"), F.expr(f"place div {ROWS_PER_PART}").alias("_part"), F.col("place").alias("_at"))
        )
        weights = checkpointed(weights.groupBy(pool.alias("unit")).agg(F.sum("weight").alias("weight")))
        if pools <= MAX_SOURCES:
            return rows, weights
        sources = pools


def mixed_order(
    docs: DataFrame,
    size: Column,
    source: str = "source",
    doc_id: str = "doc_id",
    weights: dict[str | None, float] | None = None,
    exponent: float = 0.7,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Give every document its place in the mix; none is dropped or repeated.

    ``weights`` are the sources' shares by name, in any unit (1 for those not named);
    without them, sources weigh in proportion to their size to the power
    ``exponent``, which lifts small sources.  Beyond the ``MAX_SOURCES``
    largest, sources are first mixed in pools.  NULL is a
    source like any other.  Returns ``doc_id``, ``source``, ``size``,
    ``block`` (of its source or pool), ``place`` (of the block in the mix) and
    ``within`` (bytes of the source or pool before the document): reading by place,
    then within, gives the mix.  Repeated rows are each placed.
    """
    spark = docs.sparkSession
    rows = checkpointed(
        docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), size.cast("long").alias("size"))
    )
    sizes = rows.groupBy("source").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"))
    largest = sizes.orderBy(F.desc("bytes"), "source").limit(MAX_SOURCES).collect()
    if not largest:
        return rows.select("*", *[F.lit(0).cast("long").alias(c) for c in ("block", "place", "within")])
    names = F.broadcast(spark.createDataFrame([(r["source"], i) for i, r in enumerate(largest)], "name string, pool int"))
    is_named = F.col("source").cast("string").eqNullSafe(F.col("name"))
    block_bytes = max(block_bytes, (sizes.agg(F.sum("bytes")).first()[0] or 0) // MAX_BLOCKS)
    parts = max(PARTS, -(-sum(r["n"] for r in largest) // ROWS_PER_PART))
    ordered = rows.withColumns({"_part": F.floor(unit_hash("doc_id", "size") * parts), "_at": F.lit(0).cast("long")})
    pooled = ordered.join(names, is_named).select(*ordered.columns, "pool")
    if weights is None:
        powers = {i: float(max(r["bytes"], 1)) ** exponent for i, r in enumerate(largest)}
    else:
        powers = {i: weights.get(r["source"], 1) for i, r in enumerate(largest)}
    others = sizes.join(names, is_named, "left_anti").select(F.col("source").cast("string").alias("unit"), "bytes")
    if len(largest) == MAX_SOURCES and (n := others.count()):
        if weights is None:
            weighed = others.select("unit", F.pow(F.greatest("bytes", F.lit(1)), F.lit(exponent)).alias("weight"))
        else:
            given = spark.createDataFrame([(s, float(w)) for s, w in weights.items()], "name string, weight double")
            weighed = others.join(F.broadcast(given), F.col("unit").eqNullSafe(F.col("name")), "left").select("unit", F.coalesce("weight", F.lit(1.0)).alias("weight"))
        small = ordered.join(names, is_named, "left_anti").withColumn("unit", F.col("source").cast("string"))
        # Finer blocks, so that all sources of a pool can have a part in each of its blocks.
        finer = max(1, block_bytes // MAX_SOURCES, (others.agg(F.sum("bytes")).first()[0] or 0) // MAX_BLOCKS)
        mixed, pools = _pooled(small, weighed, n, finer)
        powers |= {MAX_SOURCES + int(r["unit"]): r["weight"] for r in pools.collect()}
        pooled = pooled.unionByName(mixed.withColumn("pool", F.col("unit").cast("int") + MAX_SOURCES).drop("unit"))
    cut = checkpointed(
        running_totals(pooled, ["pool"], "_part", ["_at", "doc_id", "size"], "size").withColumn("block", F.expr(f"size_before div {block_bytes}"))
    )
    ends = {r["pool"]: r["last"] + 1 for r in cut.groupBy("pool").agg(F.max("block").alias("last")).collect()}
    table = [(pool, places) for pool, places in place_blocks(ends, powers).items()]
    places = spark.createDataFrame(table, "pool int, places array<int>").select("pool", F.posexplode("places").alias("block", "place"))
    return cut.join(F.broadcast(places), ["pool", "block"]).select(
        "doc_id", "source", "size", "block", F.col("place").cast("long").alias("place"), F.col("size_before").alias("within")
    )
