"""Near-duplicate documents by an exact similarity join on word shingles.

Documents whose shingle sets overlap by the required share must agree on some of
their first shingles in any common order.  The order used here puts frequent
shingles last: a first pass counts all shingles in a sketch of fixed size.  A
document whose first shingles are frequent all the same would meet many others,
so its prefix is lengthened, and more of it must agree before a pair is
compared.  Sizes and a short digest of each set then rule out pairs that cannot
be similar; the rest are compared on their whole sets.

Groups are found before pairs: of the documents that share a prefix shingle,
each is first compared with one that stands for all, and again with another one while that
joins groups.  Only documents that are still in different groups after that are
compared with each other, so a group of a thousand copies costs a few thousand
comparisons, not a million.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmetrics.llm.components import connected_components
from tripmetrics.llm.storage import small_batches, stored
from tripmetrics.llm.words import PACKED, packed, run_hashes, some_at_a_time, split_words, unpacked, word_hashes

SHINGLE_WORDS = 5
PERCENT = 80
#: The frequency sketch has 2**SKETCH_BITS counters of 4 bytes, whatever the corpus.
SKETCH_BITS = 21
SKETCH_BLOCKS = 64
#: A shingle is frequent if its counter exceeds this many times the mean, and this number.
FREQUENT_TIMES, FREQUENT = 3, 50
BUCKETS = 256
ENTRIES_PER_BUCKET = 2_000_000
#: Longs of the digest that tells how far two sets are apart at least.
DIGEST = tuple(f"odd{i}" for i in range(16))
#: Longs of a shorter digest, folded from that one, that goes along with prefix shingles.
SHORT = tuple(f"short{i}" for i in range(8))
#: Rounds of comparing with representatives go on while one adds more than this part to the links.
FEW_LINKS = 10
#: Documents in more than twice as many lists carry the names of their first ones.
HEADS = 8
#: Ids of documents to compare are sent to all tasks up to this many (40 MB).
MAX_BROADCAST_IDS = 5_000_000


def shingle_set(text: str | None, length: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct shingle hashes; fewer words than ``length`` are one shingle."""
    words = word_hashes(split_words(text, lower=True))
    return np.unique(run_hashes(words, min(length, len(words)))) if len(words) else np.zeros(0, np.uint64)


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def digest(shingles: np.ndarray) -> np.ndarray:
    """For each of 1,024 hash values, whether an odd number of shingles has it.

    Every bit in which two digests differ needs a shingle that only one set has.
    """
    bits = 64 * len(DIGEST)
    odd = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def count_shingles(docs: DataFrame) -> np.ndarray:
    """Shingle counts of the whole corpus, hashed into a sketch of fixed size."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sketch = np.zeros(1 << SKETCH_BITS, np.int64)
        for batch in some_at_a_time(batches, "text"):
            for text in batch["text"]:
                np.add.at(sketch, _cells(shingle_set(text)), 1)
        parts = np.minimum(sketch, np.iinfo(np.uint32).max).astype(np.uint32).reshape(SKETCH_BLOCKS, -1)
        yield pd.DataFrame({"block": range(SKETCH_BLOCKS), "counts": [p.tobytes() for p in parts]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch["block"], batch["counts"], strict=True):
                sums[block] = sums.get(block, 0) + np.frombuffer(counts, np.uint32).astype(np.int64)
        tops = [np.minimum(s, np.iinfo(np.uint32).max).astype(np.uint32).tobytes() for s in sums.values()]
        yield pd.DataFrame({"block": list(sums), "counts": tops})

    layout = "block int, counts binary"
    blocks = docs.select("text").mapInPandas(count, layout).repartition("block").mapInPandas(add, layout).collect()
    sketch = np.zeros((SKETCH_BLOCKS, (1 << SKETCH_BITS) // SKETCH_BLOCKS), np.uint32)
    for row in blocks:
        sketch[row["block"]] = np.frombuffer(row["counts"], np.uint32)
    return sketch.ravel()


def prefix(shingles: np.ndarray, sketch: np.ndarray, frequent: float) -> tuple[np.ndarray, int]:
    """The shingles to meet others by, and how many of them a partner must share.

    With ``n`` shingles at most ``n - ceil(0.8 n)`` are missing in a partner, so
    partners share ``m`` of the first ``n - ceil(0.8 n) + m`` of each.  ``m``
    grows with the frequent shingles that the shortest such prefix holds.
    """
    n = len(shingles)
    counts = sketch[_cells(shingles)]
    order = np.lexsort((shingles, np.where(counts > frequent, counts, 0)))
    least = n - -(-PERCENT * n // 100)
    costly = int((counts[order[: least + 1]] > frequent).sum())
    matches = 1 + min(n // 20, 1 + costly) if n >= 20 else 1
    return shingles[order[: least + matches]], matches


def _shared_lists(prefixes: DataFrame, total: int) -> DataFrame:
    """Lists of documents that share prefix shingles: (list, id, times, place).

    Shingles that the same documents have make one list: ``times`` says how many
    they are, and ``place`` where the first of them stands in the document's prefix.
    ``prefixes`` has an ``id`` and its packed shingles; ``total`` is the corpus's number of shingles.
    """
    buckets = max(BUCKETS, total // (4 * ENTRIES_PER_BUCKET))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in some_at_a_time(batches, "prefix", 64 << 20):
            found = [np.frombuffer(p, np.uint64) for p in batch["prefix"]]
            owners = np.repeat(batch["id"].to_numpy(np.int64), [len(f) for f in found])
            places = np.concatenate([np.arange(len(f)) for f in found])
            yield packed(np.concatenate(found), owners, places, buckets)

    def lists(group: pd.DataFrame) -> pd.DataFrame:
        hashes, owners, places = unpacked(group)
        once = np.r_[True, (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])]
        hashes, owners, places = hashes[once], owners[once], places[once]
        starts = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
        lengths = np.diff(np.r_[starts, len(hashes)])
        # A list is named by the sum of its documents' hashes.  Lists that get one name by chance only add comparisons.
        names = np.add.reduceat(run_hashes(run_hashes(owners.view(np.uint64), 1), 1), starts)
        several = np.repeat(lengths > 1, lengths)
        return pd.DataFrame({"list": np.repeat(names, lengths)[several].view(np.int64), "id": owners[several], "place": places[several].astype(np.int32)})

    packs = prefixes.select("id", "prefix").mapInPandas(pack, PACKED)
    shared = packs.groupBy("bucket").applyInPandas(lists, "list long, id long, place int")
    return shared.groupBy("list", "id").agg(F.count(F.lit(1)).alias("times"), F.min("place").alias("place"))


def _fits(digests: tuple[str, ...]) -> Column:
    """Whether the sets of rows ``a`` and ``b`` can be similar, by their sizes and digests."""
    n_a, n_b = F.col("a.n"), F.col("b.n")
    apart = sum((F.bit_count(F.col(f"a.{c}").bitwiseXOR(F.col(f"b.{c}"))) for c in digests), F.lit(0))
    # Similar sets differ in at most this share of the sum of their sizes.
    return (100 * F.least(n_a, n_b) >= PERCENT * F.greatest(n_a, n_b)) & ((100 + PERCENT) * apart <= (100 - PERCENT) * (n_a + n_b))


def _early() -> Column:
    """Whether a list's first shingle stands early enough in the sets of rows ``a`` and ``b``.

    Similar sets share ``least`` shingles or more.  Of the first ``m`` that they
    share none can have fewer than ``least - m`` behind it in either set.
    """
    matches = F.least("a.matches", "b.matches")
    behind = F.least(F.col("a.n") - F.col("a.place"), F.col("b.n") - F.col("b.place")) - 1
    return (100 + PERCENT) * (behind + matches) >= PERCENT * (F.col("a.n") + F.col("b.n"))


def _with_heads(lists: DataFrame) -> DataFrame:
    """Adds ``heads``: a document's first lists, if it is in many."""
    own = Window.partitionBy("id")
    ranked = lists.withColumn("rank", F.row_number().over(own.orderBy("place"))).withColumn("many", F.count(F.lit(1)).over(own) > 2 * HEADS)
    return ranked.withColumn("heads", F.collect_list(F.when(F.col("many") & (F.col("rank") <= HEADS), F.col("list"))).over(own)).drop("rank", "many")


def _meetings(lists: DataFrame) -> DataFrame:
    """Pairs (a, b, times) of documents of different components, for lists that both are in.

    Versions of a long text are in hundreds of lists together.  If enough of those are
    among the first lists of both, the pair is known from them and left out of the others.
    """
    # Both sides of the join are alike, so Spark moves them once.
    upwards = (F.col("a.id") < F.col("b.id")) & (F.col("a.component") != F.col("b.component"))
    heads = F.array_intersect("a.heads", "b.heads")
    needed = (F.size(heads) < F.least("a.matches", "b.matches")) | F.array_contains(heads, F.col("a.list"))
    same_list = F.col("a.list") == F.col("b.list")
    return lists.alias("a").join(lists.alias("b"), same_list & upwards & _early() & _fits(SHORT) & needed).select(
        F.col("a.id").alias("a"), F.col("b.id").alias("b"), "a.times"
    )


def _similar(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole texts overlap enough.

    Only the texts of documents in ``pairs`` leave their tasks.
    """
    ids = stored(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct(), "compared")
    texts = docs.join(F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids, "id", "left_semi")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, of = np.zeros(0, np.uint64), None
        for batch in batches:
            keep = []
            for a, left, right in zip(batch["a"], batch["left"], batch["right"], strict=True):
                if a != of:
                    held, of = shingle_set(left), a
                other = shingle_set(right)
                both = len(np.intersect1d(held, other, assume_unique=True))
                keep.append(100 * both >= PERCENT * (len(held) + len(other) - both))
            yield batch.loc[keep, ["a", "b"]]

    both = pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("right")), "b").join(
        texts.select(F.col("id").alias("a"), F.col("text").alias("left")), "a"
    )
    return both.select("a", "b", "left", "right").mapInPandas(compare, "a long, b long")


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of documents joined by shingle similarity of 0.8 or more.

    Returns per row ``doc_id`` (long), ``n_shingles`` and ``component_id``, the
    smallest id that links lead to.  Texts without words link with nothing.
    Ids are whole numbers; rows with a NULL id are returned but link with
    nothing.  Rows that repeat an id should repeat its text.
    """
    with small_batches(docs.sparkSession):
        return _components(docs, doc_id, text)


def _components(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    named = rows.where("id is not null")
    sketch = count_shingles(named)
    total = int(sketch.sum(dtype=np.int64))
    frequent = max(FREQUENT, FREQUENT_TIMES * total / len(sketch))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in some_at_a_time(batches, "text"):
            found = [shingle_set(t) for t in batch["text"]]
            prefixes, matches = zip(*[prefix(s, sketch, frequent) for s in found], strict=True)
            whole = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in found]
            digests = np.array([digest(s) for s in found], np.int64).reshape(-1, len(DIGEST))
            yield pd.DataFrame({
                "id": batch["id"], "n": [len(s) for s in found], "matches": matches, "whole": whole,
                "prefix": [p.tobytes() for p in prefixes],
                **dict(zip(DIGEST, digests.T, strict=True)),
            })

    layout = "id long, n long, matches int, whole binary, prefix binary, " + ", ".join(f"{c} long" for c in DIGEST)
    sizes = stored(rows.mapInPandas(measure, layout), "shingle-counts")
    # Equal sets are linked at once; the smallest id stands for them from here on.
    equal = sizes.where("id is not null and n > 0").groupBy("whole").agg(F.min("id").alias("a"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    copies = stored(sizes.join(equal, "whole").where("id != a").select("a", F.col("id").alias("b")).distinct(), "copies")
    few = copies.count() <= MAX_BROADCAST_IDS
    copied = copies.select(F.col("b").alias("id"))
    originals = sizes.where("id is not null and n > 0").join(F.broadcast(copied) if few else copied, "id", "left_anti")
    members = stored(_shared_lists(originals, total), "shared-shingles")
    size = sizes.where("id is not null").groupBy("id").agg(
        F.max("n").alias("n"), F.min("matches").alias("matches"), *[F.max(c).alias(c) for c in DIGEST]
    )

    def plausible(pairs: DataFrame) -> DataFrame:
        """Pairs (a, b, shared) that share enough of their prefixes and whose sizes and digests fit."""
        enough = F.col("shared") >= F.least("a.matches", "b.matches")
        both = pairs.alias("p").join(size.alias("a"), F.col("p.a") == F.col("a.id")).join(size.alias("b"), F.col("p.b") == F.col("b.id"))
        return both.where(enough & _fits(DIGEST)).select("p.a", "p.b")

    def ordered(rows: DataFrame, one: str, other: str) -> DataFrame:
        """Each pair once, smaller id first, with the number of prefix shingles that it shares."""
        return rows.groupBy(F.least(one, other).alias("a"), F.greatest(one, other).alias("b")).agg(F.sum("times").alias("shared"))

    links, compared, groups, found = copies, None, None, 0
    while True:
        if groups is None:
            grouped = members.withColumn("component", F.col("id"))
        else:
            grouped = members.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
        # Documents that share a list but are not in one group yet: one of the first group stands for it.
        lists = grouped.groupBy("list").agg(F.min(F.struct("component", "id")).alias("first"), F.max("component").alias("last")).where(
            "first.component < last"
        )
        beside = grouped.join(lists.select("list", F.col("first.component").alias("in"), F.col("first.id").alias("first")), "list").where("component != in")
        pairs = plausible(ordered(beside, "id", "first"))
        new = stored(pairs if compared is None else pairs.join(compared, ["a", "b"], "left_anti"), "pairs-with-first")
        compared = new if compared is None else compared.union(new)
        more = stored(_similar(new, named), "links") if new.limit(1).count() else None
        added = more.count() if more else 0
        found += added
        if added:
            links = links.union(more)
        if groups is None or added:
            groups = connected_components(links)
        # What a round with few new links leaves is settled below.
        if added * FEW_LINKS <= found:
            break
    # All others across groups.
    folded = [F.col(c).bitwiseXOR(F.col(d)).alias(s) for s, c, d in zip(SHORT, DIGEST, DIGEST[len(SHORT) :], strict=False)]
    still_open = _with_heads(grouped.join(lists.select("list"), "list"))
    open_lists = stored(still_open.join(size.select("id", "n", "matches", *folded), "id"), "open-lists")
    shared = _meetings(open_lists).groupBy("a", "b").agg(F.sum("times").alias("shared"))
    later = stored(plausible(shared).join(compared, ["a", "b"], "left_anti"), "later-pairs")
    if later.limit(1).count():
        groups = connected_components(links.union(stored(_similar(later, named), "more-links")))
    return sizes.join(groups, "id", "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )
