"""Find benchmark passages in training text with a positional index.

The index holds postings of training tokens: document, term and position.
Only terms that benchmark phrases are looked up by need postings, so corpus
frequencies of all benchmark terms are counted first and each phrase is looked
up by its rarest term.  A posting moved back by the term's offset in the phrase
is a place where the phrase may start; the phrase's next rarest terms must have
postings that agree on that start.  If all its other words agree too, the match
is exact; otherwise it is one of proximity: the telling words in the phrase's own
distances, with other words between them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmetrics.llm.spans import bound
from tripmetrics.llm.storage import checkpointed

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PHRASE_WORDS = 13
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Phrases are sent to every task up to this many, about 200 MB; more are joined by shuffling.
MAX_BROADCAST_PHRASES = 500_000


def _words(text: Column) -> Column:
    """Words of a text in their own case; lower-casing does not move their bounds."""
    cased = WORD.replace(r"\x3A-\x60", r"\x3A-\x40\x5B-\x60")
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(cased), F.lit(0))


def phrases(items: DataFrame, item_id: str, text: str, length: int) -> DataFrame:
    """Every run of ``length`` words of an item, once, with the items that hold it.

    An item of fewer words is one phrase; an item without words has none.
    """
    words = items.select(
        F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"),
        _words(F.translate(text, CAPITALS, SMALL)).alias("words"),
    ).where(F.size("words") > 0)
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1))))
    return (
        words.select("item", "words", starts.alias("at"))
        .groupBy(F.slice("words", F.col("at"), length).alias("phrase"))
        .agg(F.collect_set("item").alias("items"))
    )


def _small(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= MAX_BROADCAST_PHRASES else df


def benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    length: int = PHRASE_WORDS,
) -> DataFrame:
    """Places in documents where benchmark phrases occur.

    One row per document with ``start`` 0 and ``words``, its number of words,
    and one per match: ``start`` (from 1), ``words`` of the phrase, ``items``
    that hold it and ``exact``: true for the whole phrase, false where only its
    three rarest terms stand at their places.
    """
    found = checkpointed(phrases(items, item_id, item_text, length))
    # The benchmark is small beside the corpus; its number of phrases decides how it is joined.
    n_phrases = found.count()
    terms = found.select(F.explode("phrase").alias("term")).distinct()
    # lower() folds more than A-Z: good enough to count and look up by, checked exactly afterwards.
    counts = (
        docs.select(F.explode_outer(_words(F.col(text))).alias("word"))
        .join(_small(terms.select(F.lower("term").alias("key")).distinct(), n_phrases), F.lower("word") == F.col("key"), "left_semi")
        .groupBy(F.lower("word").alias("key")).agg(F.count(F.lit(1)).alias("n"))
    )
    by_rarity = Window.partitionBy("phrase").orderBy(F.coalesce("n", F.lit(0)), "offset")
    placed = (
        found.select("phrase", "items", F.posexplode("phrase").alias("offset", "term"))
        .join(counts, F.lower("term") == F.col("key"), "left")
        .withColumn("rank", F.row_number().over(by_rarity))
        .where("rank <= 3")
        .groupBy("phrase")
        .agg(
            F.first("items").alias("items"),
            *[F.max(F.when(F.col("rank") == r, F.lower("term"))).alias(f"term{r}") for r in (1, 2, 3)],
            *[F.max(F.when(F.col("rank") == r, F.col("offset"))).alias(f"offset{r}") for r in (1, 2, 3)],
        )
    )
    lookup = checkpointed(
        placed.select(
            "items", "term1", "term2", "term3", "offset1", "offset2", "offset3",
            F.array_join("phrase", " ").alias("phrase"), F.size("phrase").alias("words"),
        )
    )
    # The empty term stands for the document itself: each has one posting of it.
    whole = lookup.sparkSession.range(1).select(
        F.lit(None).cast(lookup.schema["items"].dataType).alias("items"), F.lit("").alias("term1"),
        *[F.lit(None).cast(lookup.schema[c].dataType).alias(c) for c in lookup.columns[2:]],
    )
    postings = _postings(docs, doc_id, text, length, _looked_up(lookup, n_phrases))
    joined = postings.join(_small(lookup.unionByName(whole), n_phrases), F.lower("token") == F.col("term1"))
    start = F.col("at") - F.col("offset1")  # in the words around the posting
    at_start = lambda r: F.col(f"term{r}").isNull() | (F.lower(F.get("around", start + F.col(f"offset{r}"))) == F.col(f"term{r}"))
    same = F.translate(F.array_join(F.slice("around", F.greatest(start, F.lit(0)) + 1, F.col("words")), " "), CAPITALS, SMALL)
    agree = (start >= 0) & at_start(2) & at_start(3)
    document = F.col("token") == ""
    return (
        joined.where(document | agree)
        .select(
            "doc_id",
            F.when(document, 0).otherwise(F.col("base") + start + 1).alias("start"),
            F.when(document, F.col("total")).otherwise(F.col("words")).alias("words"),
            "items", F.when(document, F.lit(True)).otherwise(same == F.col("phrase")).alias("exact"),
        )
    )


def _looked_up(lookup: DataFrame, n_phrases: int) -> Callable[[Column], Column]:
    """A test whether a word may be a term that phrases are looked up by.

    Bits of a fixed-size table are set by the terms' hashes.  The join that follows
    is exact, so a word let through by chance costs time only.
    """
    bits = 1 << min(20, max(12, (16 * n_phrases).bit_length()))
    place = lambda word: F.pmod(F.xxhash64(F.lower(word)), F.lit(bits)).cast("int")
    cells = lookup.select(place(F.col("term1")).alias("p")).groupBy(F.expr("p div 64").alias("cell")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(p % 64 as int))")).alias("bits")
    )
    table = [0] * (bits // 64)
    for row in cells.collect():
        table[row["cell"]] = row["bits"]
    held = F.expr(f"array({', '.join(f"bigint('{b}')" for b in table)})")
    return lambda word: F.getbit(F.get(held, F.shiftright(place(word), 6)), place(word) % 64) == 1


def _postings(docs: DataFrame, doc_id: str, text: str, length: int, looked_up: Callable[[Column], Column]) -> DataFrame:
    """Looked-up tokens with their places, and the words around them that a phrase can reach.

    ``token`` is at ``around[at]``, and ``around`` starts after ``base`` words.
    Every document also has one posting of the empty token with its ``total``.
    """
    reach = length - 1

    def posting(words: Column, i: Column) -> Column:
        base = F.greatest(i - reach, F.lit(0))
        return F.struct(
            F.get(words, i).alias("token"), base.alias("base"), (i - base).alias("at"),
            F.slice(words, base + 1, 2 * reach + 1).alias("around"), F.lit(None).cast("int").alias("total"),
        )

    def postings(words: Column) -> Column:
        document = F.struct(
            F.lit("").alias("token"), F.lit(0).alias("base"), F.lit(0).alias("at"),
            F.array().cast("array<string>").alias("around"), F.size(words).alias("total"),
        )
        places = F.filter(F.transform(words, lambda word, i: F.when(looked_up(word), i)), lambda i: i.isNotNull())
        return F.concat(F.array(document), F.transform(places, lambda i: posting(words, i)))

    return docs.select(F.col(doc_id).alias("doc_id"), F.inline_outer(bound(_words(F.col(text)), postings)))


def contamination(matches: DataFrame) -> DataFrame:
    """Per document, how much of it benchmark phrases cover.

    ``n_words``, ``n_hit`` (words inside exact matches), ``items`` (sorted as
    text), ``n_near`` (proximity matches) and ``contaminated``: at least one
    word in twenty is hit.  Rows that share an id count as one document.
    """
    phrase = F.col("exact") & (F.col("start") > 0)
    per_doc = matches.groupBy("doc_id").agg(
        F.max(F.when(F.col("start") == 0, F.col("words"))).cast("long").alias("n_words"),
        F.array_sort(F.collect_set(F.when(phrase, F.struct("start", "words")))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.when(phrase, F.col("items")))))).alias("items"),
        F.count(F.when(~F.col("exact"), 1)).alias("n_near"),
    )
    covered = F.expr(
        "aggregate(hits, struct(0L as n, 0 as upto), (a, h) -> struct("
        "a.n + greatest(0, h.start + h.words - 1 - greatest(a.upto, h.start - 1)) as n, "
        "greatest(a.upto, h.start + h.words - 1) as upto), a -> a.n)"
    )
    return per_doc.withColumn("n_hit", covered).select(
        "doc_id", "n_words", "n_hit", "items", "n_near",
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
    )
