"""Near-duplicate vectors by product quantisation.

Coarse centroids cut the space into lists.  A vector is stored as its list and,
for each subspace, the code of the nearest of a few residual centroids.  A query
looks into every list that can hold a vector close enough and takes its distance
to what the codes stand for, for many queries and vectors in one matrix product; what may
be close enough is then compared exactly.  How far a vector lies from its codes is known, so neither
the choice of lists nor the codes rule out a vector that the exact cosine would
keep.  Well-separated vectors need few lists; evenly spread ones need most, and
the work then grows with the square of their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmetrics.llm.components import connected_components
from tripmetrics.llm.storage import stored

MIN_COSINE = 0.95
#: Vectors that centroids and codes are fitted to: a repeatable random choice of so many.
MAX_SAMPLE = 20_000
VECTORS_PER_LIST = 400
MAX_LISTS = 4096
SUBSPACES = 8
CODES = 64
#: Lists are put together on about so many shelves, or more if a shelf would get over ``BLOCK`` vectors.
SHELVES = 12
#: Most vectors of a shelf that one task takes; a longer list is cut into blocks.
BLOCK = 32_000
#: Queries that meet a block of vectors at a time.
QUERIES = 32_000
#: Queries and vectors of one matrix product, so that its result stays in a processor's cache.
TILE = 256, 4096


def _kmeans(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    centres = points[np.linspace(0, len(points) - 1, min(k, len(points))).astype(int)].copy()
    for _ in range(rounds):
        own = _nearest(points, centres, 1)[:, 0]
        n = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        centres[n > 0] = sums[n > 0] / n[n > 0, None]
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` nearest centres of each point, nearest first."""
    found = []
    for at in range(0, len(points), 4096):
        far = (centres**2).sum(1) - 2 * points[at : at + 4096] @ centres.T
        best = np.argpartition(far, min(k, far.shape[1]) - 1, axis=1)[:, :k]
        found.append(np.take_along_axis(best, np.argsort(np.take_along_axis(far, best, 1), axis=1, kind="stable"), 1))
    return np.concatenate(found) if found else np.zeros((0, k), int)


class Quantiser:
    """Coarse centroids and, for each subspace, codes of the residuals."""

    def __init__(self, sample: np.ndarray, lists: int):
        self.centres = _kmeans(sample, lists)
        rest = sample - self.centres[_nearest(sample, self.centres, 1)[:, 0]]
        self.cuts = np.array_split(np.arange(sample.shape[1]), min(SUBSPACES, sample.shape[1]))
        self.codes = [_kmeans(rest[:, cut], CODES) for cut in self.cuts]

    def to_visit(self, queries: np.ndarray, own: np.ndarray, reach: float, shelf_of: np.ndarray) -> np.ndarray:
        """Which lists each query looks into: all that may hold vectors within ``reach``.

        A vector of another list lies beyond the plane midway between the two
        centres, so a list is left out only if that plane is out of reach.
        """
        far = (self.centres**2).sum(1) - 2 * queries @ self.centres.T
        beyond = far - far[np.arange(len(own)), own][:, None]
        firsts, of = np.unique(own, return_inverse=True)
        apart = np.stack([np.linalg.norm(self.centres - self.centres[i], axis=1) for i in firsts])[of]
        return (beyond <= 2 * reach * apart) & _asks(shelf_of[own][:, None], shelf_of) | (own[:, None] == np.arange(len(self.centres)))

    def coded(self, vectors: np.ndarray, lists: np.ndarray) -> np.ndarray:
        """What the codes of vectors in ``lists`` stand for."""
        rest = vectors - self.centres[lists]
        parts = [c[_nearest(rest[:, cut], c, 1)[:, 0]] for cut, c in zip(self.cuts, self.codes, strict=True)]
        return self.centres[lists] + np.concatenate(parts, axis=1)


def _asks(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether vectors of shelf ``a`` look into shelf ``b``: one of two shelves asks the other, and each itself."""
    return (a == b) | ((a < b) == ((a + b) % 2 == 0))


def _unit(vectors: pd.Series) -> np.ndarray:
    stacked = np.array([np.asarray(v, np.float64) for v in vectors])
    return stacked / np.linalg.norm(stacked, axis=1, keepdims=True)


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: no NULL, NaN or infinite part, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_vectors(
    vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", min_cosine: float = MIN_COSINE
) -> DataFrame:
    """Links between vectors of cosine ``min_cosine`` or more, and their groups.

    Returns per ``vec_id`` the number of other vectors linked (``n_links``) and
    the smallest id that links lead to (``component_id``).  Vectors that cannot
    be compared, or are not of the most common length, link with nothing.
    Equal vectors are compared once and counted as often as they come; rows
    that share an id count as one vector, the first by its values.
    """
    kind = "array<float>" if vectors.schema[embedding].dataType == T.ArrayType(T.FloatType()) else "array<double>"
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).cast(kind).alias("v"))
    rows = stored(rows.groupBy("vec_id").agg(F.min("v").alias("v")), "vectors")
    good = rows.where(usable(F.col("v")) & F.col("vec_id").isNotNull())
    common = good.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    # Equal vectors stand together: one row with their number and smallest id.
    distinct = stored(
        good.where(F.size("v") == common["n"]).groupBy("v").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")),
        "distinct-vectors",
    )
    n = distinct.count()
    sample = distinct.orderBy(F.xxhash64("id")).limit(MAX_SAMPLE).select("v").toPandas()["v"]
    model = Quantiser(_unit(sample), min(MAX_LISTS, max(1, n // VECTORS_PER_LIST)))

    reach = float(np.sqrt(2 - 2 * min_cosine)) + 1e-4

    def own_list(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"list": _nearest(_unit(batch["v"]), model.centres, 1)[:, 0]})

    held = {r["list"]: r["count"] for r in distinct.select("v").mapInPandas(own_list, "list int").groupBy("list").count().collect()}
    shelf_of = _shelves([held.get(i, 0) for i in range(len(model.centres))], min(BLOCK, -(-n // SHELVES)))
    starts = np.flatnonzero(np.r_[True, shelf_of[1:] != shelf_of[:-1]])

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each vector once as a member of its shelf, and as a query on every shelf that it visits."""
        for batch in batches:
            for at in range(0, len(batch), 1024):
                some = batch.iloc[at : at + 1024]
                unit = _unit(some["v"])
                own = _nearest(unit, model.centres, 1)[:, 0]
                row, shelf = np.nonzero(np.logical_or.reduceat(model.to_visit(unit, own, reach, shelf_of), starts, axis=1))
                some = some.assign(list=own)
                yield some.assign(shelf=shelf_of[own], member=True)
                yield some.iloc[row].assign(shelf=shelf, member=False)

    routed = distinct.mapInPandas(route, f"v {kind}, id long, copies long, list int, shelf int, member boolean")
    # Each block of queries meets each block of members.
    sizes = routed.groupBy("shelf").agg(
        F.ceil(F.count_if(~F.col("member")) / QUERIES).cast("int").alias("qs"), F.ceil(F.count_if("member") / BLOCK).cast("int").alias("ms")
    )
    block = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    pairs = (
        routed.join(F.broadcast(sizes.where("qs > 0 and ms > 0")), "shelf")
        .withColumn("q", F.explode(F.when(F.col("member"), every("qs")).otherwise(F.array(block("qs")))))
        .withColumn("m", F.explode(F.when(F.col("member"), F.array(block("ms"))).otherwise(every("ms"))))
        .drop("qs", "ms")
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        """Links between this block's queries and members, and the groups that they join."""
        member, lists = group["member"].to_numpy(), group["list"].to_numpy()
        ids, copies, unit = group["id"].to_numpy(), group["copies"].to_numpy(), _unit(group["v"])
        queries, members = np.flatnonzero(~member), np.flatnonzero(member)
        places = {i: at for at, i in enumerate(ids.tolist())}
        same = np.array([places[i] for i in ids.tolist()])  # a vector may be both query and member
        links, joined = np.zeros(len(ids), np.int64), np.arange(len(ids))
        coded = model.coded(unit[members], lists[members])
        off = np.linalg.norm(unit[members] - coded, axis=1)
        # |q - c|^2 <= (reach + off)^2 for unit q; the margin is for single precision.
        least_product = ((1 + (coded**2).sum(1) - (reach + off) ** 2) / 2 - 1e-5).astype(np.float32)
        coded, asked = coded.astype(np.float32), unit[queries].astype(np.float32)
        found, waiting = [], 0
        for start in range(0, len(queries), TILE[0]):
            for at in range(0, len(members), TILE[1]):
                near = asked[start : start + TILE[0]] @ coded[at : at + TILE[1]].T >= least_product[at : at + TILE[1]]
                q, m = np.divmod(np.flatnonzero(near), near.shape[1])
                q, m = queries[start + q], members[at + m]
                # Within a shelf all are query and member: the larger id asks.
                once = (shelf_of[lists[q]] != shelf_of[lists[m]]) | (ids[q] > ids[m])
                q, m = q[once], m[once]
                exact = np.einsum("ij,ij->i", unit[q], unit[m]) >= min_cosine
                q, m = q[exact], m[exact]
                if not len(q):
                    continue
                np.add.at(links, q, copies[m])
                np.add.at(links, m, copies[q])
                found.append((same[q], same[m]))
                waiting += len(q)
                if waiting > 20 * len(ids):
                    # Two links per row join what all of them join.
                    found, waiting = [_spanning(*map(np.concatenate, zip(*found, strict=True)), len(ids))], 0
        if found:
            a, b = map(np.concatenate, zip(*found, strict=True))
            joined = _labels(a, b, len(ids))
        least = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(least, joined[same], ids)
        out = pd.DataFrame({"id": ids, "links": links, "root": least[joined[same]]})
        return out[(links > 0) | (out["root"] != out["id"])]

    found = stored(pairs.groupBy("shelf", "q", "m").applyInPandas(compare, "id long, links long, root long"), "vector-links")
    groups = connected_components(found.where("id != root").select(F.col("id").alias("a"), F.col("root").alias("b")))
    linked = found.groupBy("id").agg(F.sum("links").alias("links")).join(groups, "id", "left")
    known = (
        good.join(distinct, "v").join(linked, "id", "left")
        .select("vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    return rows.select("vec_id").join(known, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )


def _shelves(sizes: list[int], most: int) -> np.ndarray:
    """Shelf of each list: lists in a row share one while they have about ``most`` vectors."""
    shelf, room, shelves = 0, most, []
    for n in sizes:
        if n > room and room < most:
            shelf, room = shelf + 1, most
        shelves.append(shelf)
        room -= n
    return np.array(shelves)


def _labels(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest place that each of ``n`` places is joined to by links a-b."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        after = label.copy()
        np.minimum.at(after, a, low)
        np.minimum.at(after, b, low)
        np.minimum.at(after, label[a], low)
        np.minimum.at(after, label[b], low)
        after = after[after]
        if (after == label).all():
            return label
        label = after


def _spanning(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """At most ``n`` links that join the same places as all links a-b."""
    touched = np.unique(np.concatenate([a, b]))
    return touched, _labels(a, b, n)[touched]
