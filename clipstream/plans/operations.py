"""Jobs over the integer operation stream and the full-range readings.

Covers the keep-if-positive filter, the record sink, arrival stamping, the
seeded tick generators and per-task sums, plus the user-function demos that
are shown with these rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clipstream.functions import seeded_full_int, seeded_uniform_int
from clipstream.operators.custom import flat_map_rows
from clipstream.operators.sinks import tag_source, written
from clipstream.sources.tables import INT_READINGS, OPERATIONS, first_arrivals, read_table

OPERATION_COLUMNS = ("op_id", "task_id", "operation", "ts_ms", "arrived_at")
DEFAULT_SEED = 42


def keep_positive(df: DataFrame, value: str = "operation") -> DataFrame:
    """Rows whose value is greater than zero; zero, negatives and nulls are dropped."""
    return df.where(F.col(value) > 0)


def filter_positive(spark: SparkSession, root: str) -> DataFrame:
    """Operations with a positive value, replays kept as they appear."""
    return keep_positive(read_table(spark, root, OPERATIONS, *OPERATION_COLUMNS))


FILTER_POSITIVE_SQL = """
SELECT op_id, task_id, operation, ts_ms, arrived_at FROM operations WHERE operation > 0
"""


def _positive_pair(row):
    """Row function of the filter demo: pass (operation, ts_ms) on when operation > 0."""
    op = row.operation
    if op is not None and op > 0:
        return [(int(op), int(row.ts_ms))]
    return []


def row_function_filter(spark: SparkSession, root: str) -> DataFrame:
    """The keep-if-positive filter written as a user row function, run over every row."""
    ops = read_table(spark, root, OPERATIONS, "operation", "ts_ms")
    return flat_map_rows(ops, _positive_pair, "operation int, ts_ms bigint")


ROW_FUNCTION_FILTER_SQL = """
SELECT operation, ts_ms FROM operations WHERE operation > 0
"""


def sink_records(spark: SparkSession, root: str) -> DataFrame:
    """Every operations record unchanged, tagged with the component that produced it, as written to a folder."""
    return written(tag_source(read_table(spark, root, OPERATIONS, *OPERATION_COLUMNS), OPERATIONS), "operation-records")


SINK_RECORDS_SQL = """
SELECT op_id, task_id, operation, ts_ms, arrived_at, 'operations' AS source FROM operations
"""


def stamp_arrival_time(spark: SparkSession, root: str) -> DataFrame:
    """Each operation with the wall-clock milliseconds at which the job handled it."""
    ops = read_table(spark, root, OPERATIONS, *OPERATION_COLUMNS)
    return ops.withColumn("processed_ms", F.unix_millis(F.current_timestamp()))


def operation_ticks(spark: SparkSession, root: str, distinct: bool = True) -> DataFrame:
    """Ticks of the operations stream: one per distinct ``op_id`` with its ``ts_ms``.

    With ``distinct=False`` re-delivered copies stay (they carry the same
    tick), for consumers that drop them inside a later shuffle of their own.
    """
    ticks = read_table(spark, root, OPERATIONS, "op_id", "ts_ms")
    return first_arrivals(ticks) if distinct else ticks


def generate_bounded_int(spark: SparkSession, root: str, seed: int = DEFAULT_SEED, distinct: bool = True) -> DataFrame:
    """A reproducible uniform integer from 0 to 100 inclusive per operations tick."""
    ticks = operation_ticks(spark, root, distinct)
    return ticks.select("op_id", seeded_uniform_int(F.col("op_id"), 0, 100, seed).alias("operation"), "ts_ms")


def generate_constant(spark: SparkSession, root: str, distinct: bool = True) -> DataFrame:
    """The constant 10 per operations tick."""
    return operation_ticks(spark, root, distinct).select("op_id", F.lit(10).alias("operation"), "ts_ms")


GENERATE_CONSTANT_SQL = """
SELECT DISTINCT op_id, 10 AS operation, ts_ms FROM operations
"""


def generate_full_int(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A reproducible uniform signed 32-bit integer per reading tick."""
    ticks = read_table(spark, root, INT_READINGS, "reading_id", "ts_ms")
    return ticks.select("reading_id", seeded_full_int(F.col("reading_id"), seed).alias("random_int"), "ts_ms")


def full_int_sum_by_task(spark: SparkSession, root: str) -> DataFrame:
    """Per producer task: the number of readings and their exact 64-bit sum."""
    readings = read_table(spark, root, INT_READINGS, "task_id", "random_int")
    return readings.groupBy("task_id").agg(
        F.count(F.lit(1)).alias("readings"), F.sum(F.col("random_int").cast("bigint")).alias("sum_int")
    )


FULL_INT_SUM_BY_TASK_SQL = """
SELECT task_id, COUNT(*) AS readings, CAST(SUM(CAST(random_int AS BIGINT)) AS BIGINT) AS sum_int
FROM int_readings GROUP BY task_id
"""


def operations_gap_report(spark: SparkSession, root: str, gap_ms: int = 5_000) -> DataFrame:
    """Per producer task, its runs of ticks: maximal series without a step of more than ``gap_ms``.

    Every operation is a tick, whatever its value; replays count once.  ``gap_after_ms``
    is the time to the task's next run, null after the last.
    """
    ticks = first_arrivals(read_table(spark, root, OPERATIONS, "op_id", "task_id", "ts_ms")).groupBy("task_id", "ts_ms").agg(F.count("*").alias("n"))
    in_time = Window.partitionBy("task_id").orderBy("ts_ms")
    starts = F.coalesce(F.col("ts_ms") - F.lag("ts_ms").over(in_time) > gap_ms, F.lit(True)).cast("int")
    numbered = ticks.withColumn("_start", starts).withColumn("_run", F.sum("_start").over(in_time))
    runs = numbered.groupBy("task_id", "_run").agg(F.min("ts_ms").alias("run_start_ms"), F.max("ts_ms").alias("run_end_ms"), F.sum("n").alias("ticks"))
    following = F.lead("run_start_ms").over(Window.partitionBy("task_id").orderBy("run_start_ms"))
    return runs.select("task_id", "run_start_ms", "run_end_ms", "ticks", (following - F.col("run_end_ms")).alias("gap_after_ms"))


OPERATIONS_GAP_REPORT_SQL = """
WITH ticks AS (SELECT DISTINCT op_id, task_id, ts_ms FROM operations),
steps AS (SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY task_id ORDER BY ts_ms, op_id) AS step FROM ticks),
runs AS (SELECT *, count(*) FILTER (WHERE step > 5000) OVER (PARTITION BY task_id ORDER BY ts_ms, op_id) AS run FROM steps),
ends AS (SELECT task_id, min(ts_ms) AS run_start_ms, max(ts_ms) AS run_end_ms, count(*) AS ticks FROM runs GROUP BY task_id, run)
SELECT *, lead(run_start_ms) OVER (PARTITION BY task_id ORDER BY run_start_ms) - run_end_ms AS gap_after_ms FROM ends
"""
