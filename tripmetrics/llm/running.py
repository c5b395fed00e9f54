"""Running totals over ordered rows without putting a group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def unit_hash(*columns: str | Column) -> Column:
    """A repeatable number in [0, 1) from the columns' values."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11).cast("double") / F.lit(float(1 << 53))


def running_totals(rows: DataFrame, group: list[str], part: str, order: list[str], size: str) -> DataFrame:
    """Add ``rows_before`` and ``size_before``: what precedes each row in its group.

    A group is read in the order of ``part``, then ``order``.  Each part is
    summed by a task of its own; only one total per part is brought together,
    so a group may hold any share of all rows.
    """
    totals = rows.groupBy(*group, part).agg(F.count(F.lit(1)).alias("_n"), F.sum(size).alias("_s"))
    earlier = Window.partitionBy(*(group or [F.lit(0)])).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        *[F.col(c).alias(f"_k{i}") for i, c in enumerate([*group, part])],
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_rows_start"),
        F.coalesce(F.sum("_s").over(earlier), F.lit(0)).alias("_size_start"),
    )
    within = Window.partitionBy(*group, part).orderBy(*order)
    placed = rows.withColumns(
        {
            "_row": F.row_number().over(within) - 1,
            "_sum": F.sum(size).over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col(size),
        }
    )
    same = [F.col(c).eqNullSafe(F.col(f"_k{i}")) for i, c in enumerate([*group, part])]
    on = same[0]
    for more in same[1:]:
        on = on & more
    return placed.join(starts, on).select(
        *[F.col(c) for c in rows.columns],
        (F.col("_rows_start") + F.col("_row")).alias("rows_before"),
        (F.col("_size_start") + F.col("_sum")).alias("size_before"),
    )
