"""Expressions over texts: values computed once, and where a pattern matches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where lambdas refer to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


#: Matches whose positions are added up together, and characters of a text that are looked into together.
#: Longer arrays and texts are handled piece by piece, in time that grows with their length.
TOGETHER = 256


def match_spans(text: Column, pattern: str) -> Column:
    """All leftmost, non-overlapping matches: array of (start, end, match).

    Positions count code points from 0, end exclusive.  The texts between the
    matches and the matches themselves alternate, so their lengths add up to
    the positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    nothing = F.array().cast("array<struct<start: int, end: int, match: string>>")
    pairs = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("gap"), found.alias("match"))

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("match"))
        return F.struct(end.alias("at"), F.array_append(done["spans"], span).alias("spans"))

    def add_some(done: Column, some: Column) -> Column:
        added = F.aggregate(some, F.struct(done["at"].alias("at"), nothing.alias("spans")), add)
        return bound(added, lambda a: F.struct(a["at"].alias("at"), F.array_append(done["spans"], a["spans"]).alias("spans")))

    def in_pieces(pairs: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(pairs), F.lit(1)), F.lit(TOGETHER))
        return F.transform(starts, lambda start: F.slice(pairs, start, F.lit(TOGETHER)))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<array<struct<start: int, end: int, match: string>>>").alias("spans"))
    folded = F.aggregate(bound(pairs, in_pieces), start, add_some, lambda done: F.flatten(done["spans"]))
    return F.when(F.regexp_like(text, F.lit(pattern)), folded).otherwise(nothing)


def text_pieces(text: Column) -> Column:
    """A text cut every ``TOGETHER`` characters, for ``around``."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{TOGETHER}}}"), F.lit(0))


def around(pieces: Column, at: Column) -> tuple[Column, Column]:
    """The text near place ``at`` and before it, and from there on: a piece's length at least, where there is so much."""
    piece = F.floor(at / TOGETHER).cast("int")
    nearby = lambda first, last: F.concat(*[F.coalesce(F.get(pieces, piece + i), F.lit("")) for i in range(first, last + 1)])
    within = at % TOGETHER
    return F.concat(F.coalesce(F.get(pieces, piece - 1), F.lit("")), F.substr(nearby(0, 0), F.lit(1), within)), F.substr(nearby(0, 1), within + 1)
