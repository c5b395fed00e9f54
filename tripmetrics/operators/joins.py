"""Lookup joins that stay balanced when many rows have no key.

A left join of a big table to a lookup shuffles both sides on the join keys.
Rows whose keys are NULL can never match, yet a plain hash partitioning would
send all of them to one reducer.  These rows get a spread value that routes
them over all partitions instead.  Hot non-NULL keys are left to adaptive
execution's skew-join splitting; the lookup side is unique per key, so a split
never duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPREAD = "_lookup_spread"
SPREAD_BUCKETS = 4096


def left_lookup(
    left: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    spread_by: str,
    buckets: int = SPREAD_BUCKETS,
) -> DataFrame:
    """``left`` LEFT JOIN ``lookup`` USING ``keys``, never adding rows.

    ``lookup`` must be unique on ``keys``.  ``spread_by`` is a high-cardinality
    column of ``left`` used to scatter the rows with a NULL key.
    """
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    # Equal keys give equal hashes on both sides.  The hash must not be constant
    # there: Spark would drop a constant from the keys that rows are dealt by.
    of_keys = F.pmod(F.xxhash64(*[F.col(k).cast("string") for k in keys]), F.lit(buckets))
    of_row = F.pmod(F.xxhash64(F.col(spread_by)), F.lit(buckets))
    left_s = left.withColumn(_SPREAD, F.when(any_null, of_row).otherwise(of_keys))
    lookup_s = lookup.withColumn(_SPREAD, of_keys)
    return left_s.join(lookup_s, on=[*keys, _SPREAD], how="left").drop(_SPREAD)
