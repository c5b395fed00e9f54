"""Turn messages that quote each other into conversations without quotes.

A reply repeats what it answers with ``>`` before each line, once per level.
Quoted passages are recognised by a hash of their words, whatever their line
breaks, and looked up among what earlier messages said: whole passages, and their
single paragraphs and lines, as inline answers quote them.  The shallowest quote
names the message replied to; following replies upwards gives the conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmetrics.llm.running import running_totals
from tripmetrics.llm.spans import bound
from tripmetrics.llm.storage import checkpointed, stored

QUOTE_MARKS = r"^(?:[\x20\t]*>)+"
#: Messages of a channel that are searched together; it may hold any number of them.
PART = 10_000


def passages(text: Column) -> Column:
    """Runs of lines of one quote level: array of (level, words).

    Level 0 is the message's own text.  Quote marks are taken off; empty lines
    belong to the run they stand in.
    """
    lines = F.transform(
        F.split(F.coalesce(text, F.lit("")), "\r?\n"),
        lambda line: F.struct(
            F.length(F.regexp_replace(F.regexp_extract(line, QUOTE_MARKS, 0), r"[^>]", "")).alias("level"),
            F.trim(F.regexp_replace(line, QUOTE_MARKS, "")).alias("words"),
        ),
    )

    def starts(lines: Column) -> Column:
        """Where runs start, and the end: lines whose level differs from the one before."""
        return F.filter(
            F.sequence(F.lit(0), F.size(lines)),
            lambda i: (i == 0) | (i == F.size(lines)) | (F.get(lines, i)["level"] != F.get(lines, i - 1)["level"]),
        )

    def runs(lines: Column, starts: Column) -> Column:
        return F.transform(
            F.slice(starts, F.lit(1), F.size(starts) - 1),
            lambda start, n: F.struct(
                F.get(lines, start)["level"].alias("level"),
                F.trim(F.array_join(F.transform(F.slice(lines, start + 1, F.get(starts, n + 1) - start), lambda x: x["words"]), "\n")).alias("words"),
            ),
        )

    found = bound(lines, lambda all_lines: bound(starts(all_lines), lambda places: runs(all_lines, places)))
    return F.filter(found, lambda r: r["words"] != "")


def _said(words: Column) -> Column:
    """Hash of a passage by its words, without regard to case and white space."""
    return F.sha2(F.lower(F.regexp_replace(F.trim(words), r"\s+", " ")), 256)


def _pieces(passages: Column) -> Column:
    """Passages with their paragraphs and lines: array of (level, grain, words), grain 0 for whole ones."""

    def cut(passage: Column) -> Column:
        piece = lambda grain: lambda words: F.struct(passage["level"].alias("level"), F.lit(grain).alias("grain"), words.alias("words"))
        whole = F.array(piece(0)(passage["words"]))
        parts = [F.transform(F.split(passage["words"], ends), piece(grain)) for grain, ends in ((1, "\n\n+"), (2, "\n+"))]
        return F.when(F.contains(passage["words"], F.lit("\n")), F.concat(whole, *parts)).otherwise(whole)

    return F.flatten(F.transform(passages, cut))


def _latest_sources(own: DataFrame, quoted: DataFrame) -> DataFrame:
    """``quoted`` with ``source``: the latest message before it that said the same.

    Each stretch of messages is searched by itself; what was said last before it is
    brought in from the earlier ones, so a passage may be said any number of times.
    """
    message = F.struct("at", "sent")
    said = quoted.withColumn("source", F.lit(None).cast("struct<at: bigint, sent: bigint>")).unionByName(
        own.withColumn("source", message), allowMissingColumns=True
    ).withColumn("part", F.floor(F.col("at") / PART))
    # Quotes come before what the same message says, so that none is its own source.
    within = Window.partitionBy("channel", "said", "part").orderBy("at", F.col("source").asc_nulls_first())
    earlier = Window.partitionBy("channel", "said").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        said.groupBy("channel", "said", "part").agg(F.max("source").alias("last"))
        .select(
            F.col("channel").alias("_channel"), F.col("said").alias("_said"), F.col("part").alias("_part"), F.max("last").over(earlier).alias("before")
        )
        .where("before is not null")
    )
    found = said.withColumn("source", F.max("source").over(within)).where("level is not null")
    same = found["channel"].eqNullSafe(before["_channel"]) & (found["said"] == before["_said"]) & (found["part"] == before["_part"])
    return found.join(before, same, "left").select(*quoted.columns, F.coalesce("source", "before").alias("source"))


def conversations(messages: DataFrame, channel: str, sent: str, text: str) -> DataFrame:
    """Replies in order, without quotes.

    ``channel`` bounds where quotes are looked up, ``sent`` (long) orders its
    messages; at equal times they are ordered by their text, and those without
    a time come last.  Returns per message ``channel``, ``sent``, ``place`` in the channel from 0,
    ``depth``, ``text`` without quotes, and two other messages by time and place: ``reply_to`` and
    ``reply_to_place`` are the message quoted at the lowest level (NULL if it quotes none
    before it), ``conversation`` and ``conversation_place`` the first message that replies lead to.
    A passage said several times belongs to the latest message before the reply that said
    it; whole passages count before paragraphs and lines, and long ones before short.
    Repeated rows are messages of their own.
    """
    columns = [F.col(channel).alias("channel"), F.col(sent).cast("long").alias("sent"), F.coalesce(text, F.lit("")).alias("body")]
    by_time = [F.col("channel"), F.col("sent").asc_nulls_last(), F.col("body")]
    parts = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Partitions follow each other in time, so rows are numbered without one task for a channel.
    sorted_parts = stored(messages.select(*columns).repartitionByRange(parts, *by_time).withColumn("part", F.spark_partition_id()), "sorted-messages")
    untimed = sorted_parts.withColumns({"untimed": F.col("sent").isNull(), "one": F.lit(1)})
    spoken = stored(
        running_totals(untimed, ["channel"], "part", ["untimed", "sent", "body"], "one")
        .select("channel", F.col("rows_before").alias("at"), "sent", passages(F.col("body")).alias("passages")),
        "messages",
    )
    own = F.filter("passages", lambda p: p["level"] == 0)
    quotes = F.filter("passages", lambda p: p["level"] > 0)
    whole = F.array_join(F.transform(own, lambda p: p["words"]), "\n")
    said_by = lambda passages: spoken.select("channel", "at", "sent", F.inline(_pieces(passages))).where("words != ''").withColumn("said", _said(F.col("words")))
    whole_text = F.array(F.struct(F.lit(0).alias("level"), whole.alias("words")))
    sources = said_by(F.concat(own, whole_text)).select("channel", "at", "sent", "said").distinct()
    quoted = said_by(quotes).select("channel", "at", "said", "level", "grain", F.length("words").alias("length"))
    latest = F.struct("level", "grain", (-F.col("length")).alias("longest"), (-F.col("source.at")).alias("latest"), F.col("source.sent").alias("sent"))
    replies = (
        _latest_sources(sources, quoted).where("source is not null")
        .groupBy("channel", "at").agg(F.min(latest).alias("best"))
        .select("channel", "at", (-F.col("best.latest")).alias("reply_to_place"), F.col("best.sent").alias("reply_to"))
    )
    replied = F.col("reply_to_place").isNotNull()
    linked = checkpointed(
        _match(spoken.select("channel", "at", "sent"), replies, "at", ["reply_to_place", "reply_to"]).withColumns({
            "top": F.coalesce("reply_to_place", "at"), "conversation": F.when(replied, F.col("reply_to")).otherwise(F.col("sent")), "depth": replied.cast("int"),
        })
    )
    # Each round doubles how far up a message has looked.
    while linked.where("top != at and depth > 0").limit(1).count():
        above = linked.select("channel", F.col("at").alias("top"), F.col("top").alias("next"), F.col("conversation").alias("first"), F.col("depth").alias("more"))
        further = checkpointed(
            _match(linked, above, "top", ["next", "first", "more"])
            .select("channel", "at", "sent", "reply_to_place", "reply_to", F.col("next").alias("top"), F.col("first").alias("conversation"), (F.col("depth") + F.col("more")).alias("depth"), "more")
        )
        linked = further.drop("more")
        if not further.where("more > 0").limit(1).count():
            break
    texts = spoken.select("channel", "at", whole.alias("text"))
    return _match(linked, texts, "at", ["text"]).select(
        "channel", "sent", F.col("at").alias("place"), "reply_to", "reply_to_place", "conversation", F.col("top").alias("conversation_place"), "depth", "text"
    )


def _match(rows: DataFrame, more: DataFrame, by: str, columns: list[str]) -> DataFrame:
    """``rows`` with ``columns`` of the one row of ``more`` of the same channel and ``by``."""
    named = more.select(F.col("channel").alias("_channel"), F.col(by).alias("_by"), *columns)
    on = rows["channel"].eqNullSafe(named["_channel"]) & (rows[by] == named["_by"])
    return rows.join(named, on, "left").drop("_channel", "_by")
