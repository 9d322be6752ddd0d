"""The number generators as an endless stream of ticks at a limited rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipstream.functions import seeded_full_int, seeded_uniform_int
from clipstream.session import work_folder
from clipstream.sources.tables import OPERATIONS, read_table
from clipstream.streaming.jobs import run_until

START_MS, TICK_MS = 1704067200000, 1000
TICKS_PER_TASK = 10_000


def number_ticks(spark: SparkSession, seed: int = 42, rows_per_batch: int = 10_000) -> DataFrame:
    """Ticks numbered from 0 with a number from each generator, ``rows_per_batch`` of them per micro-batch.

    The numbers depend on the seed and the tick alone, and the stream's offset is the
    next tick, so a restart goes on where the job stopped.  A task, and so a file where ticks
    are written, gets up to ``TICKS_PER_TASK`` of them.
    """
    seq, tasks = F.col("value"), -(-rows_per_batch // TICKS_PER_TASK)
    source = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rows_per_batch).option("numPartitions", tasks)
    return source.load().select(
        seq.alias("seq"),
        (F.lit(START_MS) + seq * TICK_MS).alias("ts_ms"),
        seeded_uniform_int(seq, 0, 100, seed).cast("int").alias("bounded_int"),
        seeded_full_int(seq, seed).cast("int").alias("full_int"),
        F.lit(10).alias("constant_int"),
    )


def number_source_stream(spark: SparkSession, root: str, seed: int = 42, rows_per_batch: int = 10_000) -> DataFrame:
    """As many ticks as the operations stream has messages, taken from the stream with a stop and restart on the way."""
    wanted = read_table(spark, root, OPERATIONS, "op_id").distinct().count()
    folder = work_folder(spark, "number-source")

    def start():
        ticks = number_ticks(spark, seed, rows_per_batch).where(F.col("seq") < wanted)
        return ticks.writeStream.option("checkpointLocation", f"{folder}/checkpoint").format("parquet").start(f"{folder}/out")

    run_until(start(), lambda p: True, batches=1)
    run_until(start(), lambda p: (p["batchId"] + 1) * rows_per_batch >= wanted, batches=1)
    return spark.read.parquet(f"{folder}/out")
