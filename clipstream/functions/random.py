"""Seeded random values that depend only on (seed, tick id).

A value is a 64-bit xxHash of the seed and the tick id, so re-runs, retries,
restarts and any partitioning give the same rows; no random state lives in a
task.  xxHash64 is well mixed in every bit, which keeps the reductions below
uniform to far better than the 5% bins the generators promise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _hash(seed: int, tick: Column) -> Column:
    return F.xxhash64(F.lit(seed).cast("bigint"), tick.cast("bigint"))


def seeded_uniform_int(tick: Column, low: int, high: int, seed: int) -> Column:
    """A uniform integer in ``[low, high]`` (both inclusive) for each tick."""
    span = high - low + 1
    return (F.pmod(_hash(seed, tick), F.lit(span)) + F.lit(low)).cast("int")


def seeded_full_int(tick: Column, seed: int) -> Column:
    """A uniform signed 32-bit integer for each tick: the hash's top 32 bits."""
    return F.shiftright(_hash(seed, tick), 32).cast("int")
