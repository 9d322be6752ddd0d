"""Per-key aggregates: totals, zero-floored maxima, means and per-shard sums.

All are built-in hash aggregates with a map-side partial step, so a hot key
(one category holds over a fifth of all rows) is reduced inside every task
before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def total(value: str) -> Column:
    """64-bit sum of the non-null values, 0 when there are none."""
    return F.coalesce(F.sum(F.col(value).cast("bigint")), F.lit(0).cast("bigint"))


def floored_max(value: str, floor: int | None = 0) -> Column:
    """Largest value as a 64-bit integer, never below ``floor``.

    A running maximum that starts from ``floor`` (0 by default) instead of
    minus infinity: a group whose values are all null or negative gets the
    floor.  ``floor=None`` gives the plain maximum.
    """
    m = F.max(F.col(value).cast("bigint"))
    if floor is None:
        return m
    return F.greatest(F.coalesce(m, F.lit(floor)), F.lit(floor)).cast("bigint")


def mean(value: str) -> Column:
    """Mean of the non-null values as a double; null when there are none."""
    return F.avg(F.col(value).cast("double"))


def sum_by_key(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """One row per key holding the 64-bit total of ``value``."""
    return df.groupBy(*keys).agg(total(value).alias(name))


def max_by_key(df: DataFrame, keys: Sequence[str], value: str, name: str, floor: int | None = 0) -> DataFrame:
    """One row per key holding the floored maximum of ``value``."""
    return df.groupBy(*keys).agg(floored_max(value, floor).alias(name))


def mean_by_key(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """One row per key holding the mean of ``value``; each key has its own mean."""
    return df.groupBy(*keys).agg(mean(value).alias(name))
