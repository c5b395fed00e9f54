"""Trip measures: distance, duration, speed and delay."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KM_PER_MILE = 1.60934

# Cruising speed for the baseline delay of GPS trips.
BASELINE_SPEED_KMH = 25.0


def miles_to_km(miles: Column) -> Column:
    return miles * F.lit(KM_PER_MILE)


def minutes_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, in minutes."""
    return (F.unix_seconds(end) - F.unix_seconds(start)) / F.lit(60.0)


def average_speed(distance_km: Column, duration_min: Column) -> Column:
    """km/h over a positive duration; NULL otherwise."""
    return F.when(duration_min > 0, distance_km / (duration_min / F.lit(60.0)))


def baseline_delay(
    distance_km: Column, duration_min: Column, speed_kmh: float = BASELINE_SPEED_KMH
) -> Column:
    """Minutes lost against a trip at ``speed_kmh``, never below 0.

    ``greatest`` skips NULL, so an unknown duration or distance yields 0.
    """
    expected = distance_km / F.lit(speed_kmh) * F.lit(60.0)
    return F.greatest(F.lit(0.0), duration_min - expected)


def schedule_delay(actual_seconds: Column, scheduled_seconds: Column) -> Column:
    """Minutes departed after schedule, never below 0; unknown gives 0."""
    return F.greatest(F.lit(0.0), (actual_seconds - scheduled_seconds) / F.lit(60.0))
