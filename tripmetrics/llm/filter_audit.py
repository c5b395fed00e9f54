"""What each quality filter removes, in every order in which filters can run.

Five filters give 32 subsets.  Each document becomes a word of 32 bits: bit ``s``
tells whether it survives the filters of subset ``s``.  How many words have each
bit set is counted for all bits at once, by adding words like the columns of a
written sum (carry-save).  These survivors per subset settle what any filter
removes after any others, without running a single order.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmetrics.llm.storage import stored
from tripmetrics.llm.words import some_at_a_time, split_words

FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 2
MARKUP = re.compile(r"[#$%&*|]")
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SUBSETS = 1 << len(FILTERS)
#: Copied texts are sent to all tasks up to this many (40 MB).
MAX_BROADCAST_TEXTS = 1_000_000
#: Words of survival bits that a task holds before it adds them up.
HELD = 1 << 20

COUNTS = "survivors", "good", "toxic"
AUDIT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long,"
    " good_lost long, toxic_lost long, shapley long"
)


def failed_filters(text: str | None) -> int:
    """Filters that a text fails by itself, as bits: A is 1, B 2, C 4, D 8."""
    text = text or ""
    words = split_words(text)
    raw = text.encode("utf-8", "surrogatepass")
    return (
        (len(words) < MIN_WORDS)
        | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
        | (100 * (len(raw) - len(raw.translate(None, CAPITALS))) > MAX_CAPITAL_PERCENT * len(text)) << 2
        | (MARKUP.search(text) is not None) << 3
    )


#: The survival word of each set of failed filters.
SURVIVAL = np.array([sum(1 << s for s in range(SUBSETS) if not s & failed) for failed in range(SUBSETS)], np.uint32)


def bit_counts(words: np.ndarray) -> np.ndarray:
    """In how many of the 32-bit words each bit is set.

    Three words add up to two: one of the sums' bits, one of the carries, which
    count twice.  So each round leaves a third of the words for the next weight.
    """
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = []
        while (k := len(words) // 3):
            a, b, c = words[:k], words[k : 2 * k], words[2 * k : 3 * k]
            either = a ^ b
            carries.append(a & b | either & c)
            words = np.concatenate([either ^ c, words[3 * k :]])
        for word in words:
            counts += weight * (int(word) >> np.arange(32) & 1)
        words, weight = np.concatenate(carries) if carries else words[:0], 2 * weight
    return counts


def _tested(docs: DataFrame) -> DataFrame:
    """Failed filters of each document, A to D by its text and E by its earlier copies."""

    def test(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in some_at_a_time(batches, "text"):
            whole = [hashlib.blake2b((t or "").encode("utf-8", "surrogatepass"), digest_size=16).digest() for t in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "part": batch["part"], "whole": whole, "failed": [failed_filters(t) for t in batch["text"]]})

    tested = stored(docs.mapInPandas(test, "id long, part string, whole binary, failed int"), "tested-texts")
    copied = stored(
        tested.groupBy("whole").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").select("whole", "first"), "copied-texts"
    )
    few = copied.count() <= MAX_BROADCAST_TEXTS
    repeats = F.coalesce(F.col("id") > F.col("first"), F.lit(False)).cast("int")
    return tested.join(F.broadcast(copied) if few else copied, "whole", "left").select(
        "id", "part", (F.col("failed") + repeats * (1 << FILTERS.index("E"))).alias("failed")
    )


def subset_survivors(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Documents of each source that survive each subset of the filters.

    Returns ``part``, ``subset`` (bits as in ``FILTERS``), ``survivors``, and how many of these
    the labels call ``good`` (quality 1) and ``toxic`` (1).  NULL is an empty
    text, and an empty source.  A document is a copy if a smaller id has the
    same text; rows without an id are never copies.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.coalesce(source, F.lit("")).alias("part"), F.col(text).alias("text"))
    marked = labels.where("quality = 1 or toxic = 1").groupBy(F.col("doc_id").cast("long").alias("id")).agg(
        F.coalesce(F.max((F.col("quality") == 1).cast("int")), F.lit(0)).alias("good"),
        F.coalesce(F.max((F.col("toxic") == 1).cast("int")), F.lit(0)).alias("toxic"),
    )

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def added(held: list[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for part, group in pd.concat(held).groupby("part"):
                words = SURVIVAL[group["failed"].to_numpy()]
                kinds = (words, words[group["good"].to_numpy() == 1], words[group["toxic"].to_numpy() == 1])
                yield pd.DataFrame({"part": part, "subset": np.arange(SUBSETS), **dict(zip(COUNTS, map(bit_counts, kinds), strict=True))})

        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += len(batch)
            if n >= HELD:
                yield from added(held)
                held, n = [], 0
        if n:
            yield from added(held)

    words = _tested(rows).join(marked, "id", "left").select("part", "failed", F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic"))
    counted = words.mapInPandas(count, "part string, subset int, survivors long, good long, toxic long")
    return counted.groupBy("part", "subset").agg(*[F.sum(c).alias(c) for c in COUNTS])


def filter_audit(docs: DataFrame, labels: DataFrame, **columns: str) -> DataFrame:
    """What each filter removes at each step of each order, per source.

    Per ``part``, ``filter_order`` and ``step``: documents ``kept`` after the step and
    ``removed`` by it; those that fail its filter but went before (``redundant``)
    or fail no other (``unique_fails``); good and toxic documents among the
    removed; and ``shapley``, what the filter removes summed over all orders.
    No documents give no rows.
    """
    orders = ["".join(order) for order in permutations(FILTERS)]
    bit = {name: 1 << at for at, name in enumerate(FILTERS)}

    def audit(group: pd.DataFrame) -> pd.DataFrame:
        part = group["part"].iloc[0]
        left, good, toxic = (dict(zip(group["subset"], group[c], strict=True)) for c in COUNTS)
        everything = SUBSETS - 1
        rows = []
        for order in orders:
            before = 0
            for step, name in enumerate(order, 1):
                after = before | bit[name]
                removed = left[before] - left[after]
                rows.append((
                    part, order, step, left[after], removed, left[0] - left[bit[name]] - removed,
                    left[everything ^ bit[name]] - left[everything], good[before] - good[after], toxic[before] - toxic[after],
                ))
                before = after
        found = pd.DataFrame(rows, columns=["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"])
        filters = [order[step - 1] for order, step in zip(found["filter_order"], found["step"], strict=True)]
        return found.assign(shapley=found.groupby(filters)["removed"].transform("sum"))

    return subset_survivors(docs, labels, **columns).groupBy("part").applyInPandas(audit, AUDIT)
