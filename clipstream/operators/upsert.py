"""Keyed Parquet tables that only grow: insert-if-absent loads and latest-wins upserts.

A load appends what the table lacks and rewrites nothing, so loading the same rows
again, or again after a stop half-way, adds nothing twice.  An upsert appends the rows
that are newer than the table's; ``latest_by_key`` reads the current row of each key.
One load at a time may write to a table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stored_rows(spark: SparkSession, table: str) -> DataFrame | None:
    """What a table holds, or None if nothing was ever written to it."""
    try:
        return spark.read.parquet(table)
    except AnalysisException:
        return None


def latest_by_key(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row greatest in ``order`` (compared left to right).

    A max over a struct, so it is a partial-then-final aggregate: a hot key
    is reduced in every task before one row per task is shuffled.
    """
    keys = list(keys)
    payload = [c for c in rows.columns if c not in keys and c not in order]
    best = F.max(F.struct(*order, *payload)).alias("_best")
    merged = rows.groupBy(*keys).agg(best)
    return merged.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in [*order, *payload]]).select(*rows.columns)


def upsert_latest(spark: SparkSession, incoming: DataFrame, table: str, keys: Sequence[str], order: Sequence[str]) -> None:
    """Append the incoming rows that are the greatest by ``order`` for their keys, the table's rows included.

    A row older than the stored one is not added, so arrival order does not matter.
    """
    newest, stored = latest_by_key(incoming, keys, order), stored_rows(spark, table)
    if stored is not None:
        known = stored.groupBy(*keys).agg(F.max(F.struct(*order)).alias("_known"))
        newest = newest.join(known, list(keys), "left").where(F.col("_known").isNull() | (F.struct(*order) > F.col("_known"))).select(*incoming.columns)
    newest.write.mode("append").parquet(table)


def insert_absent(spark: SparkSession, incoming: DataFrame, table: str, key: str | Sequence[str]) -> None:
    """Append the rows whose ``key`` (one column or several) the table lacks, one per key; present keys are left alone."""
    keys = [key] if isinstance(key, str) else list(key)
    fresh, stored = incoming.repartition(*keys).dropDuplicates(keys), stored_rows(spark, table)
    if stored is not None:
        fresh = fresh.join(stored.select(*keys), keys, "left_anti").select(*incoming.columns)
    fresh.write.mode("append").parquet(table)
