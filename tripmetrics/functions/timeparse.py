"""Date and time parsing for the raw trip layouts.

Raw dates and clock times come in a handful of textual forms.  Each accepted
form is recognised by a strict regular expression, rewritten to ISO text and
converted with Spark's built-in string-to-timestamp cast.  That cast is a
hand-written parser that returns NULL for impossible values (``2024-02-30``,
``99:99:99``) instead of throwing, so junk costs no more than good data and
everything stays inside generated code.  Formatter-based parsing
(``to_timestamp(text, pattern)``) raises and catches an exception for every
value that does not match, which dominates the run time on dirty input.

The session is expected to run in UTC (``tripmetrics.session.ensure_utc``);
timestamps built from second counts use ``timestamp_seconds`` and do not
depend on the session zone at all.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# US month/day/year dates, optionally with a two-digit clock time
# (MM/dd/yyyy, M/d/yyyy, either followed by " HH:mm:ss").
US_DATE = r"^\d{1,2}/\d{1,2}/\d{4}( \d{2}:\d{2}:\d{2})?$"
# ISO dates, optionally followed by a time (yyyy-MM-dd, yyyy-MM-dd HH:mm:ss, ...).
ISO_DATE = r"^\d{4}-\d{2}-\d{2}([ T]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$"
# Day.month.two-digit-year with a time (dd.MM.yy HH:mm:ss); the century is 20.
DOTTED_DATE = r"^\d{2}\.\d{2}\.\d{2} \d{2}:\d{2}:\d{2}$"
# A clock time read as H:mm:ss (one- or two-digit hour).
CLOCK_TIME = r"^\d{1,2}:\d{2}:\d{2}$"
# A time field holding its own date, M/d/yyyy H:mm:ss.
US_TIMESTAMP = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2}$"

_US_TO_ISO = (r"^(\d{1,2})/(\d{1,2})/(\d{4})", "$3-$1-$2")
_DOTTED_TO_ISO = (r"^(\d{2})\.(\d{2})\.(\d{2}) ", "20$3-$2-$1 ")


def _iso_timestamp(text: Column) -> Column:
    return text.try_cast("timestamp")


def _rewritten(text: Column, pattern: str, rewrite: tuple[str, str]) -> Column:
    return F.when(text.rlike(pattern), _iso_timestamp(F.regexp_replace(text, *rewrite)))


def parse_gps_date(text: Column) -> Column:
    """Layout A ``trip_date`` to a date.

    Accepts ``MM/dd/yyyy`` and ``M/d/yyyy`` (each optionally followed by
    `` HH:mm:ss``) and ISO ``yyyy-MM-dd`` optionally followed by a time.
    Junk and impossible dates give NULL.
    """
    return F.coalesce(
        _rewritten(text, US_DATE, _US_TO_ISO),
        F.when(text.rlike(ISO_DATE), _iso_timestamp(text)),
    ).cast("date")


def parse_operating_day(text: Column) -> Column:
    """Layout P ``operating_day`` to a date.

    Accepts ``yyyy-MM-dd`` optionally followed by a time, and
    ``dd.MM.yy HH:mm:ss`` (two-digit years are 20yy).  Junk gives NULL.
    """
    return F.coalesce(
        F.when(text.rlike(ISO_DATE), _iso_timestamp(text)),
        _rewritten(text, DOTTED_DATE, _DOTTED_TO_ISO),
    ).cast("date")


def combine_date_time(day: Column, time_text: Column) -> Column:
    """Timestamp from a parsed day plus an ``H:mm:ss`` clock time.

    A time field holding a full ``M/d/yyyy H:mm:ss`` timestamp is used on its
    own.  Anything else (``n/a``, ``99:99:99``, empty, or no day) gives NULL.
    """
    on_day = F.when(
        time_text.rlike(CLOCK_TIME),
        _iso_timestamp(F.concat(day.cast("string"), F.lit(" "), time_text)),
    )
    return F.coalesce(on_day, _rewritten(time_text, US_TIMESTAMP, _US_TO_ISO))


def midnight_of(day: Column) -> Column:
    """UTC midnight at the start of ``day``."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * F.lit(86400))


def seconds_after_midnight(day: Column, seconds: Column) -> Column:
    """UTC midnight of ``day`` plus whole seconds; 86,400 or more runs into later days."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * F.lit(86400) + seconds.cast("long"))


def plus_seconds(ts: Column, seconds: Column) -> Column:
    return F.timestamp_seconds(F.unix_seconds(ts) + seconds)


def midnight_rollover(start: Column, end: Column) -> Column:
    """``end`` moved one day later when it lies before ``start`` (a trip over midnight)."""
    return F.when(end < start, plus_seconds(end, F.lit(86400))).otherwise(end)


def proxy_month_day(month: Column, year: int) -> Column:
    """The 1st of ``month`` in ``year``; NULL when month is NULL or outside 1..12."""
    return F.when(month.between(1, 12), F.make_date(F.lit(year), month, F.lit(1)))


def iso_day_text(day: Column) -> Column:
    """``yyyy-MM-dd`` text of a date."""
    return day.cast("string")


def hour_of_day(ts: Column) -> Column:
    return F.hour(ts)


def iso_weekday(day: Column) -> Column:
    """Monday = 1 .. Sunday = 7."""
    return F.weekday(day) + F.lit(1)


def epoch_hour(ts: Column) -> Column:
    """Whole hours since 1970-01-01 UTC, cut towards zero before it."""
    return (F.unix_seconds(ts) / F.lit(3600)).cast("long")
