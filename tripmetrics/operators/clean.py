"""Union, validity filter and deduplication of normalized trips."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmetrics.functions import measures, timeparse
from tripmetrics.operators.normalize import (
    NORMALIZE_GPS_DATED_SQL,
    NORMALIZE_GPS_MONTHLY_SQL,
    NORMALIZE_PASSENGERS_SQL,
)
from tripmetrics.schemas import NORMALIZED_COLUMNS, NORMALIZED_TRIP, conform, has_schema

#: Parts in which the trips of an operating day are brought together, so that a busy day has several tasks.
SLICES_PER_DAY = 4


def union_sources(*frames: DataFrame) -> DataFrame:
    """Stack normalized frames by name; columns missing from a frame are NULL."""
    if not frames:
        raise ValueError("union_sources needs at least one frame")
    conformed = [f if has_schema(f, NORMALIZED_TRIP) else conform(f, NORMALIZED_TRIP) for f in frames]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), conformed)


def filter_valid_duration(trips: DataFrame) -> DataFrame:
    """Drop negative durations; zero and unknown durations are kept."""
    d = F.col("duration_min")
    return trips.where(d.isNull() | (d >= 0))


def filter_complete_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Drop rows with a NULL in any of ``keys`` before a lookup or grouping."""
    return df.dropna(subset=keys)


def survivor_order(columns: list[str], key: str = "trip_id") -> list:
    """Total order that picks the survivor among rows sharing ``key``:
    the remaining columns in schema order, ascending, NULLs last."""
    return [F.col(c).asc_nulls_last() for c in columns if c != key]


#: Bits that hold how long a trip took, in seconds, beside when it started.
LASTING_BITS = 20


def _derived_columns(by_day: bool) -> dict[str, Column]:
    """Columns that mostly follow from others, in an order in which each can be worked out."""
    start, duration, distance = F.col("start_ts"), F.col("duration_min"), F.col("distance_km")
    return {
        **({} if by_day else {"operating_day": start.cast("date")}),
        "duration_min": measures.minutes_between(start, F.col("end_ts")),
        "avg_speed_kmh": measures.average_speed(distance, duration),
        "delay_min": F.when(distance.isNotNull(), measures.baseline_delay(distance, duration)),
        "hour": timeparse.hour_of_day(start),
        "day_of_week": timeparse.iso_weekday(F.col("operating_day")),
    }


def shortened(trips: DataFrame, by_day: bool = False) -> DataFrame:
    """Normalized trips with fewer bytes to move; ``restored`` gives them back as they were.

    Values that follow from others of their row are left out.  Whole seconds are
    sent as such: start and end in ``_times``, delays in ``_late``.
    """
    same = {c: F.col(c).eqNullSafe(value) for c, value in _derived_columns(by_day).items()}
    began = F.unix_seconds("start_ts")
    lasting = F.unix_seconds("end_ts") - began
    whole = (F.timestamp_seconds(began) == F.col("start_ts")) & (F.timestamp_seconds(began + lasting) == F.col("end_ts"))
    fits = F.coalesce(whole & began.between(0, 1 << 40) & lasting.between(0, (1 << LASTING_BITS) - 1), F.lit(False))
    late = F.round(F.col("delay_min") * 60).try_cast("int")
    in_seconds = ~same["delay_min"] & F.coalesce(late / F.lit(60.0) == F.col("delay_min"), F.lit(False))
    return trips.withColumns({
        "_left_out": sum((F.when(s, F.lit(1 << n)).otherwise(0) for n, s in enumerate(same.values())), F.lit(0)),
        "_times": F.when(fits, F.shiftleft(began, LASTING_BITS).bitwiseOR(lasting)),
        "_late": F.when(in_seconds, late),
        "start_ts": F.when(~fits, F.col("start_ts")),
        "end_ts": F.when(~fits, F.col("end_ts")),
        **{c: F.when(~(s | in_seconds if c == "delay_min" else s), F.col(c)) for c, s in same.items()},
    })


def restored(moved: DataFrame, by_day: bool = False) -> DataFrame:
    """The trips that ``shortened`` was given."""
    began = F.shiftright("_times", LASTING_BITS)
    lasting = F.col("_times").bitwiseAND((1 << LASTING_BITS) - 1)
    trips = moved.withColumns({
        "start_ts": F.coalesce("start_ts", F.timestamp_seconds(began)),
        "end_ts": F.coalesce("end_ts", F.timestamp_seconds(began + lasting)),
        "delay_min": F.coalesce("delay_min", F.col("_late") / F.lit(60.0)),
    })
    for n, (c, value) in enumerate(_derived_columns(by_day).items()):
        trips = trips.withColumn(c, F.when(F.col("_left_out").bitwiseAND(1 << n) != 0, value).otherwise(F.col(c)))
    return trips.drop("_left_out", "_times", "_late")


def first_per_trip(rows: DataFrame, order: list[Column], by_day: bool = False) -> DataFrame:
    """The row of each ``trip_id`` that sorts first.

    Rows are moved before they are sorted: nearly all trip ids are different, so
    sorting what one task has read would drop next to nothing and only fill disks.
    On the way an id has the bytes that its hex digits stand for, and normalized
    trips are ``shortened``.  With ``by_day``
    the rows of an operating day come together in ``SLICES_PER_DAY`` parts, ready
    to be written by day; rows that share an id must then share their day.
    """
    trip_id, digits = F.col("trip_id"), F.unhex("trip_id")
    is_hex = F.coalesce(F.lower(F.hex(digits)) == trip_id, F.lit(False))
    normalized = set(NORMALIZED_COLUMNS) <= set(rows.columns)
    same_id = ["_digits", "_other_id"]
    dealt_by = ["operating_day", "_part"] if by_day else same_id
    part = {"_part": F.pmod(F.hash("trip_id"), F.lit(SLICES_PER_DAY))} if by_day else {}
    short = shortened(rows, by_day) if normalized else rows
    moved = (
        short.withColumns({**part, "_digits": F.when(is_hex, digits), "_other_id": F.when(~is_hex, trip_id)})
        .drop("trip_id")
        .repartition(*dealt_by)
    )
    whole = restored(moved, by_day) if normalized else moved
    same_trip = Window.partitionBy(*dict.fromkeys([*dealt_by, *same_id])).orderBy(*order)
    first = whole.withColumn("_place", F.row_number().over(same_trip)).where(F.col("_place") == 1)
    return first.withColumn("trip_id", F.coalesce("_other_id", F.lower(F.hex("_digits")))).select(*rows.columns)


def dedupe_trips(trips: DataFrame, carried: tuple[str, ...] = (), by_day: bool = False) -> DataFrame:
    """Drop negative durations, then keep one row per ``trip_id``.

    The survivor sorts first on the other columns in schema order (NULLs
    last), so the result does not depend on partitioning or arrival order.

    Rows with a negative duration sort after every valid row of their trip
    id and are dropped after the choice, which equals filtering first.  A
    plain filter here would be pushed below the normalizing projections and
    re-evaluate the whole parsing expression per use; keeping it above the
    window stops that.  ``by_day`` is as in ``first_per_trip``.
    """
    negative = F.coalesce(F.col("duration_min") < 0, F.lit(False))
    order = [negative.asc(), *survivor_order([*NORMALIZED_COLUMNS, *carried])]
    return first_per_trip(trips, order, by_day).where(~negative)


# Equivalent SQL (DuckDB dialect) over the raw tables.

UNION_SOURCES_SQL = (
    f"({NORMALIZE_GPS_DATED_SQL}) UNION ALL BY NAME ({NORMALIZE_GPS_MONTHLY_SQL})"
    f" UNION ALL BY NAME ({NORMALIZE_PASSENGERS_SQL})"
)

_ONE_PER_TRIP_SQL = """
WHERE duration_min IS NULL OR duration_min >= 0
QUALIFY row_number() OVER (
  PARTITION BY trip_id
  ORDER BY source ASC NULLS LAST, route_id ASC NULLS LAST, operating_day ASC NULLS LAST,
    start_ts ASC NULLS LAST, end_ts ASC NULLS LAST, start_lat ASC NULLS LAST,
    start_lon ASC NULLS LAST, end_lat ASC NULLS LAST, end_lon ASC NULLS LAST,
    distance_km ASC NULLS LAST, duration_min ASC NULLS LAST, avg_speed_kmh ASC NULLS LAST,
    passenger_count ASC NULLS LAST, delay_min ASC NULLS LAST, hour ASC NULLS LAST,
    day_of_week ASC NULLS LAST) = 1
"""

DEDUPE_TRIPS_SQL = f"SELECT * FROM ({UNION_SOURCES_SQL}) u {_ONE_PER_TRIP_SQL}"

GPS_TRIPS_SQL = (
    f"SELECT * FROM (({NORMALIZE_GPS_DATED_SQL}) UNION ALL BY NAME ({NORMALIZE_GPS_MONTHLY_SQL})) u {_ONE_PER_TRIP_SQL}"
)
