"""Trailing event-time window jobs: one result per event over ``(t - L, t]``.

The operation windows are five seconds long and mix every producer task
unless a job keys them by task; the statistics windows are ten seconds of
publish time per category or per channel.  All go through the bucketed
window operator, so an unkeyed stream or a single hot key is spread over
many tasks by time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipstream.functions import epoch_ms
from clipstream.operators.custom import apply_to_trailing_frames
from clipstream.operators.windows import trailing_extent, trailing_window
from clipstream.plans.operations import DEFAULT_SEED, generate_bounded_int, generate_constant, keep_positive
from clipstream.sources.tables import INT_READINGS, OPERATIONS, VIDEO_STATS, read_table

SUM_WINDOW_MS = 5_000
MAX_WINDOW_MS = 10_000


def positive_events(spark: SparkSession, root: str) -> DataFrame:
    """Operations with a positive value, re-delivered copies included.

    Copies of an op_id repeat every value, so the window jobs drop them inside
    their own bucket shuffle (``dedup_key="op_id"``) rather than in a separate
    shuffle on op_id first.
    """
    ops = read_table(spark, root, OPERATIONS, "op_id", "task_id", "operation", "ts_ms", "arrived_at")
    return keep_positive(ops)


def trailing_sums(events: DataFrame, keys=(), length_ms: int = SUM_WINDOW_MS, dedup_key: str | None = "op_id") -> DataFrame:
    """Per event: the 64-bit sum of ``operation`` over its frame and the frame's observed extent."""
    return trailing_extent(
        events,
        time_ms="ts_ms",
        length_ms=length_ms,
        keys=keys,
        dedup_key=dedup_key,
        value_name="sum_of_operations",
        value=(F.sum, F.col("operation").cast("bigint")),
    )


def trailing_sum(spark: SparkSession, root: str) -> DataFrame:
    """Sum of positive operations over the trailing five seconds ending at each one, all tasks mixed."""
    out = trailing_sums(positive_events(spark, root))
    return out.select("op_id", "sum_of_operations", "begin_ms", "end_ms")


_EVENTS_SQL = """
WITH events AS (
  SELECT DISTINCT op_id, task_id, operation, ts_ms, arrived_at FROM operations WHERE operation > 0)
"""

TRAILING_SUM_SQL = _EVENTS_SQL + """
SELECT op_id, CAST(SUM(operation) OVER w AS BIGINT) AS sum_of_operations,
       MIN(ts_ms) OVER w AS begin_ms, ts_ms AS end_ms
FROM events
WINDOW w AS (ORDER BY ts_ms RANGE BETWEEN 4999 PRECEDING AND CURRENT ROW)
"""


def trailing_sum_by_task(spark: SparkSession, root: str) -> DataFrame:
    """Sum of a task's own positive operations over the trailing five seconds."""
    out = trailing_sums(positive_events(spark, root), keys=["task_id"])
    return out.select("op_id", "task_id", "sum_of_operations", "begin_ms", "end_ms")


TRAILING_SUM_BY_TASK_SQL = _EVENTS_SQL + """
SELECT op_id, task_id, CAST(SUM(operation) OVER w AS BIGINT) AS sum_of_operations,
       MIN(ts_ms) OVER w AS begin_ms, ts_ms AS end_ms
FROM events
WINDOW w AS (PARTITION BY task_id ORDER BY ts_ms RANGE BETWEEN 4999 PRECEDING AND CURRENT ROW)
"""


def _event_order():
    """Order of events inside a frame: time, then arrival, then op_id."""
    return F.struct("ts_ms", "arrived_at", "op_id", "operation")


def trailing_first_value(spark: SparkSession, root: str) -> DataFrame:
    """The earliest event of each event's trailing five-second frame (time, arrival, op_id)."""
    out = trailing_window(
        positive_events(spark, root),
        time_ms="ts_ms",
        length_ms=SUM_WINDOW_MS,
        dedup_key="op_id",
        columns={"_first": (F.min, _event_order())},
    )
    return out.select(
        "op_id", F.col("_first.op_id").alias("first_op_id"), F.col("_first.operation").alias("first_operation")
    )


TRAILING_FIRST_VALUE_SQL = _EVENTS_SQL + """
SELECT op_id, arg_min(op_id, (ts_ms, arrived_at, op_id)) OVER w AS first_op_id,
       arg_min(operation, (ts_ms, arrived_at, op_id)) OVER w AS first_operation
FROM events
WINDOW w AS (ORDER BY ts_ms RANGE BETWEEN 4999 PRECEDING AND CURRENT ROW)
"""


def frame_events(events: DataFrame, length_ms: int = SUM_WINDOW_MS) -> DataFrame:
    """Per event, the events of its frame as an array sorted by time, arrival and op_id."""
    out = trailing_window(
        events,
        time_ms="ts_ms",
        length_ms=length_ms,
        dedup_key="op_id",
        columns={"_frame": (F.collect_list, _event_order())},
    )
    ordered = F.array_sort(F.col("_frame"))
    frame = F.transform(
        ordered, lambda e: F.struct(e["op_id"].alias("op_id"), e["ts_ms"].alias("ts_ms"), e["operation"].alias("operation"))
    )
    return out.select("*", frame.alias("frame")).drop("_frame")


def trailing_window_rows(spark: SparkSession, root: str) -> DataFrame:
    """The events of each event's trailing five-second frame, as a sorted list."""
    return frame_events(positive_events(spark, root)).select("op_id", "frame")


TRAILING_WINDOW_ROWS_SQL = _EVENTS_SQL + """
SELECT op_id,
       list_transform(list_sort(list({'ts_ms': ts_ms, 'arrived_at': arrived_at, 'op_id': op_id,
                                      'operation': operation}) OVER w),
                      lambda e: {'op_id': e.op_id, 'ts_ms': e.ts_ms, 'operation': e.operation}) AS frame
FROM events
WINDOW w AS (ORDER BY ts_ms RANGE BETWEEN 4999 PRECEDING AND CURRENT ROW)
"""


def sum_first_last(frame) -> dict:
    """Frame function of the demo: sum of operation, first and last event time of the sorted frame."""
    return {
        "sum_of_operations": int(frame["operation"].sum()),
        "begin_ms": int(frame["ts_ms"][0]),
        "end_ms": int(frame["ts_ms"][-1]),
    }


def window_function(spark: SparkSession, root: str) -> DataFrame:
    """A user function applied to every trailing five-second frame of positive operations."""
    return apply_to_trailing_frames(
        positive_events(spark, root),
        time_ms="ts_ms",
        length_ms=SUM_WINDOW_MS,
        order=["ts_ms", "arrived_at", "op_id"],
        fn=sum_first_last,
        schema="op_id bigint, sum_of_operations bigint, begin_ms bigint, end_ms bigint",
        keep=["op_id"],
        dedup_key="op_id",
    )


WINDOW_FUNCTION_SQL = _EVENTS_SQL + """
SELECT op_id, CAST(SUM(operation) OVER w AS BIGINT) AS sum_of_operations,
       MIN(ts_ms) OVER w AS begin_ms, ts_ms AS end_ms
FROM events
WINDOW w AS (ORDER BY ts_ms RANGE BETWEEN 4999 PRECEDING AND CURRENT ROW)
"""


def int_trailing_sum(spark: SparkSession, root: str) -> DataFrame:
    """Exact 64-bit sum of a task's full-range readings over the trailing five seconds."""
    readings = read_table(spark, root, INT_READINGS, "reading_id", "task_id", "random_int", "ts_ms")
    out = trailing_extent(
        readings,
        time_ms="ts_ms",
        length_ms=SUM_WINDOW_MS,
        keys=["task_id"],
        value_name="window_sum",
        value=(F.sum, F.col("random_int").cast("bigint")),
    )
    return out.select("reading_id", "task_id", "window_sum", "begin_ms", "end_ms")


INT_TRAILING_SUM_SQL = """
SELECT reading_id, task_id, CAST(SUM(CAST(random_int AS BIGINT)) OVER w AS BIGINT) AS window_sum,
       MIN(ts_ms) OVER w AS begin_ms, ts_ms AS end_ms
FROM int_readings
WINDOW w AS (PARTITION BY task_id ORDER BY ts_ms RANGE BETWEEN 4999 PRECEDING AND CURRENT ROW)
"""


def timed_stats(spark: SparkSession, root: str, *extra: str) -> DataFrame:
    """Statistics rows with a category, publish time and views; ``t`` in epoch ms.

    Re-delivered copies are kept here and dropped by the window's bucket
    shuffle (``dedup_key="stat_id"``).
    """
    stats = read_table(spark, root, VIDEO_STATS, "stat_id", "category_id", "publish_time", "views", *extra)
    rows = stats.where(
        F.col("category_id").isNotNull() & F.col("publish_time").isNotNull() & F.col("views").isNotNull()
    )
    return rows.withColumn("t", epoch_ms("publish_time"))


def trailing_max(rows: DataFrame, keys, length_ms: int = MAX_WINDOW_MS, dedup_key: str | None = "stat_id") -> DataFrame:
    """Per row: the largest views of its key over the trailing frame, and the frame's extent."""
    return trailing_extent(
        rows,
        time_ms="t",
        length_ms=length_ms,
        keys=keys,
        dedup_key=dedup_key,
        value_name="max_views",
        value=(F.max, "views"),
    )


def trailing_max_views(spark: SparkSession, root: str, category: int = 10) -> DataFrame:
    """Per statistics row of one category: the largest views over ten seconds of publish time."""
    rows = timed_stats(spark, root).where(F.col("category_id") == F.lit(category))
    return trailing_max(rows, ["category_id"]).select("stat_id", "category_id", "max_views", "begin_ms", "end_ms")


_TIMED_STATS_SQL = """
WITH rows AS (
  SELECT DISTINCT stat_id, category_id, channel_id, views, epoch_ms(publish_time) AS t FROM video_stats
  WHERE category_id IS NOT NULL AND publish_time IS NOT NULL AND views IS NOT NULL)
"""

TRAILING_MAX_VIEWS_SQL = _TIMED_STATS_SQL + """
SELECT stat_id, category_id, MAX(views) OVER w AS max_views, MIN(t) OVER w AS begin_ms, t AS end_ms
FROM rows WHERE category_id = 10
WINDOW w AS (ORDER BY t RANGE BETWEEN 9999 PRECEDING AND CURRENT ROW)
"""


def trailing_max_all_categories(spark: SparkSession, root: str) -> DataFrame:
    """Per statistics row of every category: the largest views of its category over ten seconds."""
    rows = timed_stats(spark, root)
    return trailing_max(rows, ["category_id"]).select("stat_id", "category_id", "max_views", "begin_ms", "end_ms")


TRAILING_MAX_ALL_CATEGORIES_SQL = _TIMED_STATS_SQL + """
SELECT stat_id, category_id, MAX(views) OVER w AS max_views, MIN(t) OVER w AS begin_ms, t AS end_ms
FROM rows
WINDOW w AS (PARTITION BY category_id ORDER BY t RANGE BETWEEN 9999 PRECEDING AND CURRENT ROW)
"""


def channel_trailing_max_views(spark: SparkSession, root: str) -> DataFrame:
    """Per statistics row: the largest views of its channel over ten seconds of publish time.

    Keyed by channel, where one channel holds about a tenth of all rows; the
    time buckets split that channel over many tasks.  Rows with a null
    category still count here, since the frame is per channel.
    """
    stats = read_table(spark, root, VIDEO_STATS, "stat_id", "channel_id", "publish_time", "views")
    rows = stats.where(F.col("publish_time").isNotNull() & F.col("views").isNotNull())
    rows = rows.withColumn("t", epoch_ms("publish_time"))
    return trailing_max(rows, ["channel_id"]).select("stat_id", "channel_id", "max_views", "begin_ms", "end_ms")


CHANNEL_TRAILING_MAX_VIEWS_SQL = """
WITH rows AS (
  SELECT DISTINCT stat_id, channel_id, views, epoch_ms(publish_time) AS t FROM video_stats
  WHERE publish_time IS NOT NULL AND views IS NOT NULL)
SELECT stat_id, channel_id, MAX(views) OVER w AS max_views, MIN(t) OVER w AS begin_ms, t AS end_ms
FROM rows
WINDOW w AS (PARTITION BY channel_id ORDER BY t RANGE BETWEEN 9999 PRECEDING AND CURRENT ROW)
"""


def constant_trailing_sum(spark: SparkSession, root: str) -> DataFrame:
    """Trailing five-second sums over the constant-10 generator's ticks, all tasks mixed."""
    ticks = keep_positive(generate_constant(spark, root, distinct=False))
    return trailing_sums(ticks).select("op_id", "sum_of_operations", "begin_ms", "end_ms")


CONSTANT_TRAILING_SUM_SQL = """
WITH ticks AS (SELECT DISTINCT op_id, ts_ms FROM operations)
SELECT op_id, CAST(10 * COUNT(*) OVER w AS BIGINT) AS sum_of_operations,
       MIN(ts_ms) OVER w AS begin_ms, ts_ms AS end_ms
FROM ticks
WINDOW w AS (ORDER BY ts_ms RANGE BETWEEN 4999 PRECEDING AND CURRENT ROW)
"""


def generated_number_window(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Seeded bounded numbers per tick, zeros dropped, then each tick's trailing five-second sum."""
    numbers = keep_positive(generate_bounded_int(spark, root, seed=seed, distinct=False))
    return trailing_sums(numbers).select("op_id", "sum_of_operations", "begin_ms", "end_ms")
