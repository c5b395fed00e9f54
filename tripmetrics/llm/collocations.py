"""Phrases whose words keep together, by sorting suffixes.

Every word starts a suffix of the text.  Sorted suffixes that begin alike stand side by
side, so the size of such a group is the count of the phrase they begin with.

1. A first pass counts single words.  A frequent phrase has frequent words only, so
   all others end a suffix.
2. A second pass sends each suffix to a shard by its first two words.
3. A shard sorts pointers to its suffixes by three-way quicksort on one word at
   a time: the pointers equal to the pivot are a phrase and are sorted on by
   their next word; a group that has become too small is given up at once.

Counts and scores are then compared between phrases by joins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmetrics.llm.storage import stored
from tripmetrics.llm.words import MULTIPLIER, some_at_a_time, word_hashes

MAX_WORDS = 4
MIN_COUNT = 30
#: A phrase goes if a longer one has so much of its occurrences.
PERCENT_WITHIN = 80
SCALE = 2_000_000
TOP = 2000
UNKNOWN_LANGUAGE = "und"

#: Ends of pieces become one mark that no UTF-8 text holds.
END = b"\xff"
PIECE_ENDS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", END * 10)
#: Frequent words are marked in a map of 2**MAP_BITS bits (8 MB), whatever the corpus.
MAP_BITS = 26
#: Pairs of words are counted in so many cells, to find those that one shard could not hold.
PAIR_BITS = 16
#: Suffixes whose first two words are in a cell of more than this are dealt over several shards.
CROWD = 200_000
SUFFIXES_PER_SHARD, SHARDS = 1_000_000, 64
#: Suffixes that a task puts together before it sends them.
HELD = 1_000_000

COUNTED = "lang string, word string, hash long, n long"
PACKED = "lang string, shard int, part int, crowded boolean, words binary, counts binary"


def split_pieces(texts: pd.Series) -> tuple[list[bytes], np.ndarray]:
    """All words in a row and their hashes; 0 stands for the end of a piece."""
    raw = "\n".join(texts.fillna("")).encode("utf-8", "surrogatepass").lower().translate(PIECE_ENDS)
    words = raw.replace(END, b" " + END + b" ").split()
    hashes = np.maximum(word_hashes(words), np.uint64(1))
    if words:
        hashes[hashes == word_hashes([END])[0]] = 0
    return words, hashes


def by_language(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, pd.Series]]:
    for batch in some_at_a_time(batches, "text"):
        for lang, group in batch.groupby("lang"):
            yield lang, group["text"]


def mixed(words: np.ndarray) -> np.ndarray:
    """A hash of each row's words."""
    total = np.zeros(words.shape[1], np.uint64)
    for word in words:
        total = (total ^ word) * MULTIPLIER
        total ^= total >> np.uint64(29)
    return total * MULTIPLIER


def _count_words(docs: DataFrame) -> DataFrame:
    """Counts of words and, in rows without a ``word``, of cells of word pairs; both in parts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = np.zeros(1 << PAIR_BITS, np.int64)
        for lang, texts in by_language(batches):
            words, hashes = split_pieces(texts)
            found, first, n = np.unique(hashes, return_index=True, return_counts=True)
            real = found != 0
            named = [words[i].decode("utf-8", "surrogatepass") for i in first[real].tolist()]
            if named:
                yield pd.DataFrame({"lang": lang, "word": named, "hash": found[real].view(np.int64), "n": n[real]})
            both = np.stack([hashes[:-1], hashes[1:]])[:, (hashes[:-1] != 0) & (hashes[1:] != 0)]
            pairs += np.bincount((mixed(both) >> np.uint64(64 - PAIR_BITS)).astype(np.int64), minlength=len(pairs))
        cells = np.flatnonzero(pairs)
        yield pd.DataFrame({"lang": None, "word": None, "hash": cells, "n": pairs[cells]})

    return stored(docs.mapInPandas(count, COUNTED), "word-counts")


def _word_map(frequent: DataFrame) -> np.ndarray:
    """Bits set at the leading bits of all frequent words' hashes."""
    cell = F.shiftrightunsigned("hash", 64 - MAP_BITS) + 1
    blocks = frequent.groupBy(F.bitmap_bucket_number(cell).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("bits"))
    marked = np.zeros((1 << MAP_BITS) // 8, np.uint8)
    for row in blocks.toLocalIterator():
        size = len(row["bits"])
        marked[(row["block"] - 1) * size : row["block"] * size] = np.frombuffer(row["bits"], np.uint8)
    return marked


def suffixes(hashes: np.ndarray, marked: np.ndarray) -> np.ndarray:
    """Up to four frequent words from each place on, two at least; 0 fills the rest."""
    cell = hashes >> np.uint64(64 - MAP_BITS)
    known = marked[(cell >> np.uint64(3)).astype(np.int64)] >> (cell & np.uint64(7)).astype(np.uint8) & 1
    line = np.concatenate([np.where(known, hashes, np.uint64(0)), np.zeros(MAX_WORDS, np.uint64)])
    words = [line[at : at + len(hashes)].copy() for at in range(MAX_WORDS)]
    for before, word in zip(words, words[1:], strict=False):
        word[before == 0] = 0
    return np.stack(words)[:, words[1] != 0]


def pack(words: np.ndarray, shards: int, parts: np.ndarray) -> dict[str, list]:
    """Suffixes by shard, equal ones counted together; ``parts`` tells how many shards a pair's cell has."""
    pair, whole = mixed(words[:2]), mixed(words)
    high = np.uint64(0xFFFFFFFF00000000)
    order = np.argsort(pair & high | whole >> np.uint64(32))
    words, pair, whole = words[:, order], pair[order], whole[order]
    starts = np.flatnonzero(np.r_[True, (words[:, 1:] != words[:, :-1]).any(axis=0)])
    counts = np.diff(np.r_[starts, words.shape[1]]).astype(np.uint32)
    words, pair, whole = words[:, starts], pair[starts], whole[starts]
    shard = ((pair >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)
    several = parts[(pair >> np.uint64(64 - PAIR_BITS)).astype(np.int64)]
    # Part 0 holds whole pairs, later ones suffixes of crowded pairs.
    part = np.where(several > 1, 1 + (whole % several.astype(np.uint64)).astype(np.int64), 0)
    order = np.lexsort((part, shard))
    words, counts, shard, part = words[:, order], counts[order], shard[order], part[order]
    cuts = np.flatnonzero(np.r_[True, (shard[1:] != shard[:-1]) | (part[1:] != part[:-1])])
    ends = np.r_[cuts[1:], len(shard)]
    return {
        "shard": shard[cuts], "part": part[cuts], "crowded": part[cuts] > 0,
        "words": [words[:, a:b].tobytes() for a, b in zip(cuts, ends, strict=True)],
        "counts": [counts[a:b].tobytes() for a, b in zip(cuts, ends, strict=True)],
    }


def equal_groups(words: np.ndarray, counts: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Phrases that ``least`` suffixes or more begin with: (words, one pointer, count)."""
    waiting = [(np.arange(words.shape[1]), 0)]
    while waiting:
        pointers, depth = waiting.pop()
        if counts[pointers].sum() < least:
            continue
        keys = words[depth][pointers]
        pivot = keys[len(keys) // 2]
        same = pointers[keys == pivot]
        if len(same) < len(pointers):
            waiting += [(pointers[keys < pivot], depth), (pointers[keys > pivot], depth)]
        if pivot and (n := counts[same].sum()) >= least:
            yield depth + 1, same[0], n
            if depth + 1 < len(words):
                waiting.append((same, depth + 1))


def count_phrases(docs: DataFrame, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Phrases of one to four words that occur ``min_count`` times in a language.

    ``docs`` has ``lang`` and ``text``.  Returns the phrases (lang, words as hashes, a), the frequent
    words themselves (lang, word, hash, a), and the number n of all words of each language.
    """
    counted = _count_words(docs)
    named = counted.where("word is not null")
    frequent = stored(
        named.groupBy("lang", "word", "hash").agg(F.sum("n").alias("a")).where(F.col("a") >= min_count), "frequent-words"
    )
    languages = named.groupBy("lang").agg(F.sum("n").alias("n"))
    crowded = counted.where("word is null").groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") > CROWD).collect()
    parts = np.ones(1 << PAIR_BITS, np.int64)
    for row in crowded:
        parts[row["hash"]] = 1 + row["n"] // CROWD
    marked = docs.sparkSession.sparkContext.broadcast(_word_map(frequent))
    total = named.agg(F.sum("n")).first()[0] or 0
    shards = max(SHARDS, total // SUFFIXES_PER_SHARD)

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, list[np.ndarray]] = {}

        def sent() -> Iterator[pd.DataFrame]:
            for lang, found in held.items():
                if (words := np.concatenate(found, axis=1)).size:
                    yield pd.DataFrame({"lang": lang, **pack(words, shards, parts)})
            held.clear()

        for lang, texts in by_language(batches):
            held.setdefault(lang, []).append(suffixes(split_pieces(texts)[1], marked.value))
            if sum(w.shape[1] for found in held.values() for w in found) >= HELD:
                yield from sent()
        yield from sent()

    def sort(group: pd.DataFrame) -> pd.DataFrame:
        words = np.concatenate([np.frombuffer(w, np.uint64).reshape(MAX_WORDS, -1) for w in group["words"]], axis=1)
        counts = np.frombuffer(b"".join(group["counts"]), np.uint32).astype(np.int64)
        # The counts of crowded pairs come in parts, so even small ones matter.
        found = [f for f in equal_groups(words, counts, 1 if group["crowded"].iloc[0] else min_count) if f[0] > 1]
        phrases = pd.Series([words[:depth, at].copy().view(np.int64) for depth, at, _ in found], dtype=object)
        return pd.DataFrame({"lang": group["lang"].iloc[0], "words": phrases, "a": [n for *_, n in found]})

    longer = (
        docs.mapInPandas(route, PACKED).groupBy("lang", "shard", "part").applyInPandas(sort, "lang string, words array<long>, a long")
        .groupBy("lang", "words").agg(F.sum("a").alias("a")).where(F.col("a") >= min_count)
    )
    phrases = stored(frequent.select("lang", F.array("hash").alias("words"), "a").unionByName(longer), "phrases")
    return phrases, frequent, languages


def collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", top: int = TOP, min_count: int = MIN_COUNT, percent_within: int = PERCENT_WITHIN
) -> DataFrame:
    """The phrases of two to four words that keep together best, by language.

    ``a`` counts a phrase, ``l`` and ``r`` the two parts it is cut into where it holds
    together least; ``score`` is 2,000,000 a / (l + r), rounded down.  Phrases that mostly
    occur inside a longer one are left out.  Words have A-Z in lower case; phrases do
    not cross line ends or ``.,;:!?``.  Returns ``lang``, ``rank`` from 1,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``.
    NULL is an empty text and the language ``und``; equal scores are
    ranked by count, then by phrase.  Repeated rows count as often as they come.
    """
    rows = docs.select(F.coalesce(lang, F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col(text).alias("text"))
    phrases, frequent, languages = count_phrases(rows, min_count)
    # Every phrase with the shorter ones inside it, by first word and length.
    inside = F.array(*[F.struct(F.lit(at).alias("at"), F.lit(size).alias("size")) for size in range(1, MAX_WORDS) for at in range(MAX_WORDS - size + 1)])
    shorter = (
        phrases.where(F.size("words") > 1).withColumn("m", F.size("words"))
        .select("lang", F.col("words").alias("whole"), "a", "m", F.inline(F.filter(inside, lambda i: (i["size"] < F.col("m")) & (i["at"] + i["size"] <= F.col("m")))))
        .withColumn("words", F.slice("whole", F.col("at") + 1, F.col("size")))
    )
    known = stored(shorter.join(phrases.withColumnRenamed("a", "f"), ["lang", "words"]), "parts-of-phrases")
    within = known.where("size > 1").groupBy("lang", "words").agg(F.max("a").alias("longer"))
    part = lambda condition: F.max(F.when(F.expr(condition), F.col("f")))
    cuts = known.groupBy("lang", F.col("whole").alias("words"), "a").agg(
        *[part(f"at = 0 and size = {k}").alias(f"l{k}") for k in range(1, MAX_WORDS)],
        *[part(f"at = {k} and at + size = m").alias(f"r{k}") for k in range(1, MAX_WORDS)],
    )
    score = lambda k: F.expr(f"cast(a as decimal(38, 0)) * {SCALE} div (cast(l{k} as decimal(38, 0)) + r{k})")
    scored = cuts.withColumn(
        "cut", F.least(*[F.when(F.col(f"r{k}").isNotNull(), F.struct(score(k).alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r"))) for k in range(1, MAX_WORDS)])
    ).select("lang", "words", "a", "cut.score", "cut.l", "cut.r")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    mostly_within = F.expr(f"cast(longer as decimal(38, 0)) * 100 >= cast(a as decimal(38, 0)) * {percent_within}")
    ranked = stored(
        scored.join(within, ["lang", "words"], "left").where(~F.coalesce(mostly_within, F.lit(False))).drop("longer")
        .withColumn("rank", F.rank().over(best)).where(F.col("rank") <= top),
        "best-phrases",
    )
    spelled = (
        ranked.select("lang", "words", F.posexplode("words").alias("at", "hash")).join(frequent.select("lang", "hash", "word"), ["lang", "hash"])
        .groupBy("lang", "words").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    )
    return (
        ranked.join(spelled, ["lang", "words"]).withColumn("rank", F.row_number().over(best.orderBy(F.desc("score"), F.desc("a"), "phrase")))
        .where(F.col("rank") <= top).join(F.broadcast(languages), "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )
