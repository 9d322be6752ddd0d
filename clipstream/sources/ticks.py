"""Distributed tick sources: numbered, timed rows generated on the executors.

A feed that emits one row per interval becomes a range of tick numbers, each
stamped ``start + seq * interval``.  Ticks depend only on their number, so a
retried or re-run task regenerates the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Ticks per generated chunk; a row with many ticks is first cut into chunks
# that are spread over tasks, so no single task generates a huge run.
TICKS_PER_CHUNK = 100_000


def ticks(spark: SparkSession, n: int, start_ms: int = 0, interval_ms: int = 1000, partitions: int | None = None) -> DataFrame:
    """``n`` ticks: ``seq`` from 0 and ``ts_ms = start_ms + seq * interval_ms``."""
    seq = spark.range(0, n, 1, partitions) if partitions else spark.range(0, n)
    return seq.select(
        F.col("id").alias("seq"), (F.lit(start_ms) + F.col("id") * F.lit(interval_ms)).cast("bigint").alias("ts_ms")
    )


def explode_ticks(df: DataFrame, n: int | Column, chunk: int = TICKS_PER_CHUNK, spread_by: list[str] | None = None) -> DataFrame:
    """Repeat every row ``n`` times with ``seq`` from 0 to n-1.

    Rows are first cut into chunks of ``chunk`` ticks and shuffled on
    (``spread_by``, chunk), so one row with a large ``n`` is generated by many
    tasks instead of one.  The shuffle has an explicit partition count: the
    rows before generation are tiny, and size-based coalescing would put the
    whole generation back into one task.
    """
    count = F.lit(n) if isinstance(n, int) else n
    chunks = F.when(
        count > 0, F.sequence(F.lit(0).cast("bigint"), F.floor((count - 1) / F.lit(chunk)).cast("bigint"))
    ).otherwise(F.array().cast("array<bigint>"))
    spread = list(spread_by or [])
    out = df.withColumn("_n", count.cast("bigint")).withColumn("_chunk", F.explode(chunks))
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    out = out.repartition(partitions, *[F.col(c) for c in spread], F.col("_chunk"))
    first = F.col("_chunk") * F.lit(chunk)
    last = F.least(first + F.lit(chunk - 1), F.col("_n") - 1)
    out = out.withColumn("seq", F.explode(F.sequence(first, last)))
    return out.drop("_n", "_chunk")
