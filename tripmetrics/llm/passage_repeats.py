"""Remove passages that an earlier document already holds.

1. Each run of 13 words picks one of its shorter runs by hash, its anchor.  Equal
   runs pick equal anchors, so only runs whose anchor occurs in several documents
   can recur.  That leaves a small part of the corpus to look at.
2. Those stretches of text meet in shards by anchor.  A shard confirms which runs
   recur, compiles them into an Aho-Corasick automaton over whole words and
   streams its stretches through it to find every occurrence.
3. Every document drops the words inside occurrences that an earlier document
   has too.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmetrics.llm.storage import stored
from tripmetrics.llm.words import PACKED, packed, run_hashes, some_at_a_time, split_words, unpacked, word_hashes

PASSAGE_WORDS = 13
ANCHOR_WORDS = 5
BUCKETS = 256
BYTES_PER_BUCKET = 64 << 20
#: Stretches from an anchor that is in more documents than this are shared out.
CROWD = 20_000
#: Ids of copied texts are sent to all tasks up to this many (40 MB).
MAX_BROADCAST_IDS = 5_000_000
ALL_WORDS = (1 << 31) - 1
#: So many different words are written as one character each; more are written as two.
LETTERS = 500_000

STRETCHES = "bucket int, part int, crowded boolean, id long, start int, words string"
FOUND = "id long, start int, end int, run string"


def anchors(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each run of 13 words, where its anchor is; and the hash at each place."""
    short = run_hashes(words, ANCHOR_WORDS)
    if len(words) < PASSAGE_WORDS:
        return np.zeros(0, np.int64), short
    choices = np.lib.stride_tricks.sliding_window_view(short, PASSAGE_WORDS - ANCHOR_WORDS + 1)
    return np.arange(len(choices)) + choices.argmin(axis=1), short


def _shared_anchors(docs: DataFrame, buckets: int) -> DataFrame:
    """Places of anchors that several documents have, and how crowded each is."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in some_at_a_time(batches, "text", 64 << 20):
            hashes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for text in batch["text"]:
                at, short = anchors(word_hashes(split_words(text)))
                places.append(np.unique(at))
                hashes.append(short[places[-1]])
            owners = np.repeat(batch["id"].to_numpy(np.int64), [len(p) for p in places[1:]])
            yield packed(np.concatenate(hashes), owners, np.concatenate(places), buckets)

    def shared(group: pd.DataFrame) -> pd.DataFrame:
        hashes, owners, places = unpacked(group)
        first = np.r_[True, hashes[1:] != hashes[:-1]]
        of = np.cumsum(first) - 1
        starts = np.flatnonzero(first)
        ends = np.r_[starts[1:], len(hashes)] - 1
        several = (owners[starts] != owners[ends])[of]
        crowd = ((ends - starts) // CROWD)[of]
        return pd.DataFrame({"id": owners[several], "place": places[several].astype(np.int32), "crowd": crowd[several].astype(np.int32)})

    return docs.mapInPandas(pack, PACKED).groupBy("bucket").applyInPandas(shared, "id long, place int, crowd int")


def _stretches(docs: DataFrame, buckets: int) -> DataFrame:
    """The text around shared anchors: all runs of 13 words that picked one."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in some_at_a_time(batches, "text"):
            rows = []
            for i, text, shared in zip(batch["id"], batch["text"], batch["shared"], strict=True):
                if shared is None:
                    continue
                words = split_words(text)
                at, short = anchors(word_hashes(words))
                crowd = {s["place"]: s["crowd"] for s in shared}
                starts = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
                for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(at)], strict=True):
                    place = int(at[start])
                    if place in crowd:
                        bucket = int(short[place]) % buckets
                        rows.append((bucket, i % (crowd[place] + 1), crowd[place] > 0, i, start, b" ".join(words[start : end + PASSAGE_WORDS - 1]).decode("utf-8", "surrogatepass")))
            yield pd.DataFrame(rows, columns=["bucket", "part", "crowded", "id", "start", "words"])

    return docs.mapInPandas(cut, STRETCHES)


def spelled(words: np.ndarray) -> tuple[str, int]:
    """A text with each word written by as many characters (the number returned), equal words alike."""
    codes = pd.factorize(words)[0].astype(np.uint32)
    width = 1 if not len(codes) or codes.max() < LETTERS else 2
    if width == 2:  # first and second characters differ, so that no match starts within a word
        codes = np.stack([codes // LETTERS, codes % LETTERS + LETTERS], axis=1).ravel().astype(np.uint32)
    codes[codes >= 0xD800] += 0x800  # surrogates are no characters
    return codes.tobytes().decode("utf-32-le"), width


def locate(group: pd.DataFrame) -> pd.DataFrame:
    """Occurrences in a shard's stretches that a smaller id has too.

    Returns (id, start, end) of repeated words.  A crowded anchor's stretches
    come in several parts: of those, each run's occurrences in the smallest id here
    are returned with its text, to be compared with the other parts' ones.
    """
    group = group.sort_values(["id", "start"], kind="stable")
    ids, starts = group["id"].tolist(), group["start"].tolist()
    split = [w.split(" ") for w in group["words"]]
    coded, width = spelled(np.array([w for s in split for w in s], object))
    texts, at, run_length = [], 0, PASSAGE_WORDS * width
    for s in split:
        texts.append(coded[at : at + len(s) * width])
        at += len(s) * width
    first: dict[str, int] = {}
    recurring: set[str] = set()
    for i, text in zip(ids, texts, strict=True):
        for k in range(0, len(text) - run_length + 1, width):
            run = text[k : k + run_length]
            if first.setdefault(run, i) != i:
                recurring.add(run)
    rows = []
    for i, start, text, words, crowded in zip(ids, starts, texts, split, group["crowded"], strict=True):
        for k in range(len(words) - PASSAGE_WORDS + 1) if crowded else ():
            run = text[k * width : k * width + run_length]
            if first[run] == i:
                rows.append((i, start + k, start + k + PASSAGE_WORDS, " ".join(words[k : k + PASSAGE_WORDS])))
    automaton = ahocorasick.Automaton()
    for run in recurring:
        automaton.add_word(run, first[run])
    automaton.make_automaton()
    for i, start, text in zip(ids, starts, texts, strict=True) if recurring else ():
        begin = end = -1
        for last_character, owner in automaton.iter(text):
            last = last_character // width
            if owner < i:
                if last - PASSAGE_WORDS + 1 > end:
                    if end > 0:
                        rows.append((i, start + begin, start + end, None))
                    begin = last - PASSAGE_WORDS + 1
                end = last + 1
        if end > 0:
            rows.append((i, start + begin, start + end, None))
    return pd.DataFrame(rows, columns=["id", "start", "end", "run"])


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Texts without the words that an earlier document's passages cover.

    A passage is 13 words in a row; earlier means a smaller id.  Passages are
    judged on the input, not on what is left of it.  Returns per row ``doc_id``
    (long), ``n_words``, ``n_removed`` and ``kept``, the kept words joined by one
    space.  NULL has no words.  Rows with a NULL id are returned whole, and rows
    that repeat an id should repeat its text.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(BUCKETS, size // BYTES_PER_BUCKET)
    # A text that an earlier document repeats to the letter is repeated whole.
    whole = F.sha2("text", 256)
    first = rows.where("id is not null and text is not null").groupBy(whole.alias("_whole")).agg(F.min("id").alias("_first"), F.max("id").alias("_last"))
    copied = first.where("_first < _last").select("_whole", "_first")
    copies = stored(
        rows.select("id", whole.alias("_whole")).join(copied, "_whole").where("id > _first").select("id").distinct(), "copied-texts"
    )
    few = copies.count() <= MAX_BROADCAST_IDS
    originals = rows.where("id is not null").join(F.broadcast(copies) if few else copies, "id", "left_anti")
    shared = _shared_anchors(originals, buckets).groupBy("id").agg(F.collect_set(F.struct("place", "crowd")).alias("shared"))
    # Both joins of the texts are alike, so Spark moves the texts once.
    stretches = _stretches(rows.join(shared, "id", "left"), buckets)
    found = stretches.groupBy("bucket", "part").applyInPandas(locate, FOUND)
    # A run that is first in its part is repeated if another part has it in a smaller id.
    repeats = (
        found.groupBy(F.coalesce("run", F.col("id").cast("string")).alias("run"))
        .agg(F.min("id").alias("first"), F.collect_list(F.struct("id", "start", "end", F.col("run").isNull().alias("sure"))).alias("all"))
        .select("first", F.inline("all"))
        .where("sure or id > first")
        .select("id", "start", "end")
        .union(copies.select("id", F.lit(0), F.lit(ALL_WORDS)))
        .groupBy("id").agg(F.collect_set(F.struct("start", "end")).alias("repeats"))
    )

    def drop(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in some_at_a_time(batches, "text"):
            n, removed, kept = [], [], []
            for body, repeated in zip(batch["text"], batch["repeats"], strict=True):
                words = split_words(body)
                covered = np.zeros(len(words), bool)
                for r in repeated if repeated is not None and len(words) >= PASSAGE_WORDS else ():
                    covered[r["start"] : r["end"]] = True
                n.append(len(words))
                removed.append(int(covered.sum()))
                left = [w for w, c in zip(words, covered.tolist(), strict=True) if not c] if removed[-1] else words
                kept.append(b" ".join(left).decode("utf-8", "surrogatepass"))
            yield pd.DataFrame({"doc_id": batch["id"], "n_words": n, "n_removed": removed, "kept": kept})

    return rows.join(repeats, "id", "left").mapInPandas(drop, "doc_id long, n_words long, n_removed long, kept string")
