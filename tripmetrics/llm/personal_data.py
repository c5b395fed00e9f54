"""Find personal data: by its form, and by the words it appears among.

Well-formed e-mail addresses, IP addresses, card numbers and phone numbers are
the seeds.  The words around them are patterns; a pattern is trusted by how
much of what it surrounds is known to be personal data, and other identifiers
gain trust from the patterns they appear in.  A few rounds over this graph of
patterns and identifiers find identifiers whose form alone does not give them
away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmetrics.llm.spans import around, match_spans, text_pieces
from tripmetrics.llm.storage import checkpointed, stored

KINDS = ("email", "ip", "card", "phone")

# The look-behinds start a match only where a run of its characters starts, or
# right after the match before, and possessive repeats never step back: the
# same matches as without them, in time that grows with the text's length.
LOCAL = r"A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A word that holds a digit or an at sign and is long enough to name someone.
IDENTIFIER = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"
MIN_IDENTIFIER = 6
#: Characters before and after a span that are looked at.
CONTEXT = 40

ROUNDS = 3
MIN_SUPPORT = 5
MIN_TRUST = 0.8


def _valid(kind: str, match: Column) -> Column:
    """Whether a match of ``kind``'s pattern is a well-formed value."""
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
        return F.regexp_like(match, F.lit(rf"^{part}\.{part}\.{part}\.{part}$"))
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "phone":
        return F.length(digits).between(9, 15)

    def add(total: Column, place: Column) -> Column:
        digit = F.substr(F.reverse(digits), place, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(place % 2 == 0, F.when(twice > 9, twice - 9).otherwise(twice)).otherwise(digit)

    luhn = F.aggregate(F.sequence(F.lit(1), F.greatest(F.length(digits), F.lit(1))), F.lit(0), add) % 10
    return F.when(F.length(digits).between(13, 19), luhn == 0).otherwise(F.lit(False))


def seed_spans(text: Column) -> Column:
    """Well-formed personal data in a text: array of (kind, start, end, match)."""
    text = F.coalesce(text, F.lit(""))

    def of_kind(n: int, kind: str) -> Column:
        valid = F.filter(match_spans(text, PATTERNS[kind]), lambda s: _valid(kind, s["match"]))
        return F.transform(
            valid, lambda s: F.struct(F.lit(n).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["match"].alias("match"))
        )

    return F.concat(*[of_kind(n, kind) for n, kind in enumerate(KINDS)])


def _contexts(pieces: Column, start: Column, end: Column) -> Column:
    """The words before and after a span, each with its side, as patterns."""
    word = r"[\p{L}\p{N}_]+"
    before = F.regexp_extract(F.right(around(pieces, start)[0], F.lit(CONTEXT)), rf"({word}\W*)$", 1)
    after = F.regexp_extract(F.left(around(pieces, end)[1], F.lit(CONTEXT)), rf"^(\W*{word})", 1)
    return F.array(F.concat(F.lit("<"), F.lower(before)), F.concat(F.lit(">"), F.lower(after)))


def _apart_from_seeds(rows: DataFrame) -> DataFrame:
    """Identifiers without those that overlap a seed (a row with a ``kind``) of the same text."""
    by_start = Window.partitionBy("row").orderBy("start")
    seed = lambda place: F.when(F.col("kind").isNotNull(), F.col(place))
    before = F.max(seed("end")).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min(seed("start")).over(by_start.orderBy(F.desc("start")).rowsBetween(Window.unboundedPreceding, -1))
    apart = (F.coalesce("before", F.lit(0)) <= F.col("start")) & (F.coalesce("after", F.col("end")) >= F.col("end"))
    return rows.withColumn("before", before).withColumn("after", after).where(F.col("kind").isNotNull() | apart).drop("before", "after")


def _trusted_patterns(seen: DataFrame) -> DataFrame:
    """Patterns that surround personal data of one kind almost only.

    ``seen``: one row per identifier occurrence with ``match``, ``pattern`` and
    ``kind`` (NULL where its form says nothing).
    """
    edges = checkpointed(seen.groupBy("match", "pattern").agg(F.count(F.lit(1)).alias("n"), F.max("kind").alias("kind")))
    known = edges.where("kind is not null").groupBy("match", "kind").agg(F.lit(1.0).alias("trust"))
    totals = edges.groupBy("pattern").agg(F.sum("n").alias("total")).where(F.col("total") >= MIN_SUPPORT)
    instances, patterns = known, None
    for _ in range(ROUNDS):
        # A pattern's trust: the share of what it surrounds that is trusted.
        patterns = checkpointed(
            edges.select("match", "pattern", "n").join(instances, "match")
            .groupBy("pattern", "kind").agg(F.sum(F.col("n") * F.col("trust")).alias("held"))
            .join(totals, "pattern")
            .select("pattern", "kind", (F.col("held") / F.col("total")).alias("trust"))
            .where(F.col("trust") >= MIN_TRUST / 2)
        )
        # An identifier's trust: that of its best pattern; seeds stay certain.
        reached = edges.select("match", "pattern").join(patterns, "pattern").groupBy("match", "kind").agg(F.max("trust").alias("trust"))
        instances = known.unionByName(reached).groupBy("match", "kind").agg(F.max("trust").alias("trust"))
    return patterns.where(F.col("trust") >= MIN_TRUST).groupBy("pattern").agg(F.max_by("kind", "trust").alias("kind"))


def personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Personal data of each document.

    Returns ``doc_id``, ``seeds`` (found by form) and ``spans`` (those and the
    ones found by context), arrays of (kind number, start, end) in that order.
    Kinds are numbered as in ``KINDS``; positions count code points.  NULL is
    an empty text; repeated rows are returned as often as they come, and rows that
    share an id are judged each by its own text.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    found = docs.select(F.col(doc_id).alias("doc_id"), body.alias("body"), seed_spans(F.col(text)).alias("seeds"))
    others = F.filter(match_spans(F.col("body"), IDENTIFIER), lambda s: F.length(s["match"]) >= MIN_IDENTIFIER)
    place = lambda s, kind: F.struct(
        kind.alias("kind"), s["start"].alias("start"), s["end"].alias("end"), F.lower(s["match"]).alias("match"),
        _contexts(F.col("pieces"), s["start"], s["end"]).alias("patterns"),
    )
    table = stored(
        found.withColumn("others", others).withColumn("pieces", F.when(F.size("seeds") + F.size("others") > 0, text_pieces(F.col("body")))).select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.transform("seeds", lambda s: F.struct(s["kind"], s["start"], s["end"])).alias("seeds"),
            F.concat(
                F.transform("seeds", lambda s: place(s, s["kind"])),
                F.transform("others", lambda s: place(s, F.lit(None).cast("int"))),
            ).alias("identifiers"),
        ),
        "identifiers",
    )
    places = stored(_apart_from_seeds(table.select("row", F.inline("identifiers"))), "places")
    seen = places.withColumn("pattern", F.explode("patterns"))
    trusted = _trusted_patterns(seen.where(F.length("pattern") > 1).select("match", "pattern", "kind"))
    added = (
        seen.where("kind is null").drop("kind").join(trusted, "pattern")
        .groupBy("row", "start", "end").agg(F.min("kind").alias("kind"))
        .groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("added"))
    )
    return table.select("row", "doc_id", "seeds").join(added, "row", "left").select(
        "doc_id",
        F.array_sort("seeds").alias("seeds"),
        F.array_sort(F.concat("seeds", F.coalesce("added", F.array().cast("array<struct<kind: int, start: int, end: int>>")))).alias("spans"),
    )
