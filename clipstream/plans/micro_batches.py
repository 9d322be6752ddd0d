"""Results of the streaming jobs, computed over whole tables by their micro-batch rules.

The statistics feed streams in one micro-batch per hour of ``ingested_at``,
the operation stream in one per minute of ``arrived_at``, and landing files one
file per micro-batch in ``file_path`` order.  Each function here returns
exactly what the matching job in ``clipstream.streaming`` emits over the whole
input (the union of its per-batch outputs), including which rows the
watermark drops as late.  See ``clipstream.operators.micro_batch``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clipstream.functions import epoch_ms, utc_floor
from clipstream.operators.micro_batch import batch_watermarks, first_arrival, flag_late, running_changelog
from clipstream.operators.sinks import written
from clipstream.operators.upsert import insert_absent
from clipstream.plans.landing import landing_lines
from clipstream.plans.operations import keep_positive
from clipstream.plans.stats_tables import rule_counts
from clipstream.plans.trailing import MAX_WINDOW_MS, trailing_max, trailing_sums
from clipstream.session import work_folder
from clipstream.sources import landing
from clipstream.sources.tables import OPERATIONS, VIDEO_STATS, read_table

STATS_BATCH = "batch_hour"
OPS_BATCH = "batch_minute"
FILE_BATCH = "file_path"
OPERATIONS_LAG_MS = 1_000
STATS_LAG_MS = 0
DEFAULT_SHARDS = 5


# ---------------------------------------------------------------- statistics feed


def stats_stream(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """First arrival of each stat_id with its hourly micro-batch."""
    stats = read_table(spark, root, VIDEO_STATS, "stat_id", "ingested_at", *columns)
    first = first_arrival(stats, "stat_id", "ingested_at")
    return first.withColumn(STATS_BATCH, utc_floor("ingested_at", 3600))


def total_views_job(spark: SparkSession, root: str) -> DataFrame:
    """Per hourly batch and touched category: the running total of views so far."""
    rows = stats_stream(spark, root, "category_id", "views").where(F.col("category_id").isNotNull())
    return running_changelog(rows, STATS_BATCH, ["category_id"], "views", "sum_views", how="sum")


_STATS_STREAM_SQL = """
WITH firsts AS (SELECT DISTINCT stat_id, category_id, views, likes, publish_time, ingested_at FROM video_stats),
batches AS (SELECT *, to_timestamp(floor(epoch(ingested_at) / 3600) * 3600) AS batch_hour FROM firsts)
"""

TOTAL_VIEWS_JOB_SQL = _STATS_STREAM_SQL + """
SELECT batch_hour, category_id,
       CAST(SUM(SUM(COALESCE(views, 0))) OVER (PARTITION BY category_id ORDER BY batch_hour) AS BIGINT) AS sum_views
FROM batches WHERE category_id IS NOT NULL GROUP BY batch_hour, category_id
"""


def max_likes_job(spark: SparkSession, root: str) -> DataFrame:
    """Per hourly batch and touched category: the running maximum of likes, floored at zero.

    A maximum ignores repeats, and a copy lands in its original's batch (same
    arrival time), so copies change neither the values nor the touched
    categories: no de-duplicating shuffle is needed.
    """
    rows = read_table(spark, root, VIDEO_STATS, "ingested_at", "category_id", "likes").where(
        F.col("category_id").isNotNull()
    ).withColumn(STATS_BATCH, utc_floor("ingested_at", 3600))
    return running_changelog(rows, STATS_BATCH, ["category_id"], "likes", "max_likes", how="max", floor=0)


MAX_LIKES_JOB_SQL = _STATS_STREAM_SQL + """
SELECT batch_hour, category_id,
       CAST(GREATEST(COALESCE(MAX(MAX(likes)) OVER (PARTITION BY category_id ORDER BY batch_hour), 0), 0) AS BIGINT)
         AS max_likes
FROM batches WHERE category_id IS NOT NULL GROUP BY batch_hour, category_id
"""


def batch_views_job(spark: SparkSession, root: str, shards: int = DEFAULT_SHARDS) -> DataFrame:
    """Views per category within each hourly batch and shard; nothing carried between batches."""
    rows = stats_stream(spark, root, "category_id", "views").where(F.col("category_id").isNotNull())
    rows = rows.withColumn("shard", F.pmod(F.col("stat_id"), F.lit(shards)).cast("int"))
    return rows.groupBy(STATS_BATCH, "shard", "category_id").agg(
        F.coalesce(F.sum("views"), F.lit(0)).cast("bigint").alias("sum_views")
    )


BATCH_VIEWS_JOB_SQL = _STATS_STREAM_SQL + """
SELECT batch_hour, CAST(stat_id % 5 AS INTEGER) AS shard, category_id,
       CAST(COALESCE(SUM(views), 0) AS BIGINT) AS sum_views
FROM batches WHERE category_id IS NOT NULL GROUP BY 1, 2, 3
"""


def peak_candidates(spark: SparkSession, root: str, category: int | None = 10, distinct: bool = True) -> DataFrame:
    """Rows the trailing-max jobs keep, with event time ``t`` and late flags (lag 0).

    ``distinct=False`` keeps re-delivered copies (identical, so in the same
    batch with the same flag) for consumers that drop them in their own shuffle.
    """
    stats = read_table(
        spark, root, VIDEO_STATS, "stat_id", "ingested_at", "category_id", "views", "publish_time"
    ).withColumn(STATS_BATCH, utc_floor("ingested_at", 3600))
    rows = stats.where(
        F.col("category_id").isNotNull() & F.col("publish_time").isNotNull() & F.col("views").isNotNull()
    )
    if category is not None:
        rows = rows.where(F.col("category_id") == F.lit(category))
    rows = rows.withColumn("t", epoch_ms("publish_time"))
    flagged = flag_late(rows, STATS_BATCH, "t", STATS_LAG_MS)
    return flagged.dropDuplicates(["stat_id"]) if distinct else flagged


def peak_views_job(spark: SparkSession, root: str, category: int = 10) -> DataFrame:
    """Per accepted row of one category: the largest views over ten seconds of publish time."""
    accepted = peak_candidates(spark, root, category, distinct=False).where(~F.col("late"))
    out = trailing_max(accepted, ["category_id"], MAX_WINDOW_MS)
    return out.select("stat_id", "category_id", "max_views", "begin_ms", "end_ms")


def _peak_sql(where: str, partition: str) -> str:
    return _STATS_STREAM_SQL + f"""
, kept AS (SELECT *, epoch_ms(publish_time) AS t FROM batches
           WHERE category_id IS NOT NULL AND publish_time IS NOT NULL AND views IS NOT NULL {where}),
marks AS (SELECT batch_hour, MAX(MAX(t)) OVER (ORDER BY batch_hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
          FROM kept GROUP BY batch_hour),
accepted AS (SELECT kept.* FROM kept JOIN marks USING (batch_hour) WHERE wm IS NULL OR t >= wm)
SELECT stat_id, category_id, MAX(views) OVER w AS max_views, MIN(t) OVER w AS begin_ms, t AS end_ms
FROM accepted
WINDOW w AS ({partition} ORDER BY t RANGE BETWEEN 9999 PRECEDING AND CURRENT ROW)
"""


PEAK_VIEWS_JOB_SQL = _peak_sql("AND category_id = 10", "")


def late_rows_by_hour(spark: SparkSession, root: str, category: int = 10) -> DataFrame:
    """Per hourly batch with kept rows: kept, late and accepted rows of the trailing-max job."""
    flagged = peak_candidates(spark, root, category)
    per_hour = flagged.groupBy(STATS_BATCH).agg(
        F.count(F.lit(1)).alias("kept_rows"), F.sum(F.col("late").cast("bigint")).alias("late_rows")
    )
    return per_hour.withColumn("accepted_rows", F.col("kept_rows") - F.col("late_rows"))


LATE_ROWS_BY_HOUR_SQL = _STATS_STREAM_SQL + """
, kept AS (SELECT *, epoch_ms(publish_time) AS t FROM batches
           WHERE category_id = 10 AND publish_time IS NOT NULL AND views IS NOT NULL),
marks AS (SELECT batch_hour, MAX(MAX(t)) OVER (ORDER BY batch_hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
          FROM kept GROUP BY batch_hour)
SELECT batch_hour, COUNT(*) AS kept_rows, COUNT(*) FILTER (WHERE t < wm) AS late_rows,
       COUNT(*) - COUNT(*) FILTER (WHERE t < wm) AS accepted_rows
FROM kept JOIN marks USING (batch_hour) GROUP BY batch_hour
"""


def peak_views_all_categories_stream(spark: SparkSession, root: str) -> DataFrame:
    """Trailing ten-second maximum of views for every category under one shared watermark."""
    accepted = peak_candidates(spark, root, None, distinct=False).where(~F.col("late"))
    out = trailing_max(accepted, ["category_id"], MAX_WINDOW_MS)
    return out.select("stat_id", "category_id", "max_views", "begin_ms", "end_ms")


PEAK_VIEWS_ALL_CATEGORIES_STREAM_SQL = _peak_sql("", "PARTITION BY category_id")


# ---------------------------------------------------------------- operations stream


def operations_stream(spark: SparkSession, root: str) -> DataFrame:
    """First arrival of each op_id with its one-minute micro-batch."""
    ops = read_table(spark, root, OPERATIONS, "op_id", "task_id", "operation", "ts_ms", "arrived_at")
    first = first_arrival(ops, "op_id", "arrived_at")
    return first.withColumn(OPS_BATCH, utc_floor("arrived_at", 60))


def flagged_operations(spark: SparkSession, root: str, distinct: bool = True) -> DataFrame:
    """Kept operations (first arrival, positive) with their watermark and late flag (lag 1 s).

    ``distinct=False`` keeps re-delivered copies (identical, so in the same
    batch with the same flag) for consumers that drop them in their own shuffle.
    """
    ops = read_table(spark, root, OPERATIONS, "op_id", "task_id", "operation", "ts_ms", "arrived_at")
    ops = ops.withColumn(OPS_BATCH, utc_floor("arrived_at", 60))
    flagged = flag_late(keep_positive(ops), OPS_BATCH, "ts_ms", OPERATIONS_LAG_MS)
    return flagged.dropDuplicates(["op_id"]) if distinct else flagged


def number_window_job(spark: SparkSession, root: str) -> DataFrame:
    """Per accepted operation: the sum of accepted operations over the trailing five seconds."""
    accepted = flagged_operations(spark, root, distinct=False).where(~F.col("late"))
    return trailing_sums(accepted).select("op_id", "sum_of_operations", "begin_ms", "end_ms")


_OPS_STREAM_SQL = """
WITH firsts AS (SELECT DISTINCT op_id, task_id, operation, ts_ms, arrived_at FROM operations),
kept AS (SELECT *, to_timestamp(floor(epoch(arrived_at) / 60) * 60) AS batch_minute FROM firsts WHERE operation > 0),
marks AS (SELECT batch_minute,
                 MAX(MAX(ts_ms)) OVER (ORDER BY batch_minute ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000
                   AS watermark_ms
          FROM kept GROUP BY batch_minute),
flagged AS (SELECT kept.*, watermark_ms, COALESCE(ts_ms < watermark_ms, false) AS late
            FROM kept JOIN marks USING (batch_minute))
"""

NUMBER_WINDOW_JOB_SQL = _OPS_STREAM_SQL + """
SELECT op_id, CAST(SUM(operation) OVER w AS BIGINT) AS sum_of_operations,
       MIN(ts_ms) OVER w AS begin_ms, ts_ms AS end_ms
FROM flagged WHERE NOT late
WINDOW w AS (ORDER BY ts_ms RANGE BETWEEN 4999 PRECEDING AND CURRENT ROW)
"""


def trailing_sum_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per accepted operation: the minute batch that could first emit its trailing sum, and the wait until then.

    A sum is final once the watermark before a batch lies beyond the event's time.
    Watermarks and events meet in minutes of event time: the first such batch is
    either among the watermarks of the event's own minute or the earliest of a later
    one, which a scan over one row per minute finds.
    """
    events = flagged_operations(spark, root).where(~F.col("late")).select("op_id", "ts_ms", OPS_BATCH)
    arrivals = read_table(spark, root, OPERATIONS, "operation", "ts_ms", "arrived_at").withColumn(OPS_BATCH, utc_floor("arrived_at", 60))
    marks = batch_watermarks(arrivals, OPS_BATCH, "ts_ms", OPERATIONS_LAG_MS, kept=F.col("operation") > 0).where("watermark_ms IS NOT NULL")
    marks = marks.select(F.col("watermark_ms").alias("ts_ms"), F.col(OPS_BATCH).alias("_release"))
    minute = F.floor(F.col("ts_ms") / F.lit(60_000))
    points = events.unionByName(marks, allowMissingColumns=True).withColumn("_minute", minute)
    later_minutes = Window.orderBy(F.desc("_minute")).rowsBetween(Window.unboundedPreceding, -1)
    per_minute = points.groupBy("_minute").agg(F.min("_release").alias("_first")).select("_minute", F.min("_first").over(later_minutes).alias("_later"))
    beyond = Window.partitionBy("_minute").orderBy(-F.col("ts_ms")).rangeBetween(Window.unboundedPreceding, -1)
    found = points.withColumn("_own", F.min("_release").over(beyond)).where("op_id IS NOT NULL").join(per_minute, ["_minute"])
    emitted = found.withColumn("emit_minute", F.coalesce("_own", "_later"))
    return emitted.select("op_id", "ts_ms", OPS_BATCH, "emit_minute", (epoch_ms("emit_minute") - epoch_ms(OPS_BATCH)).alias("wait_ms"))


TRAILING_SUM_LATENCY_SQL = _OPS_STREAM_SQL + """
, minutes AS (SELECT DISTINCT to_timestamp(floor(epoch(arrived_at) / 60) * 60) AS minute FROM operations),
steps AS (SELECT minute, MAX(kept.ts_ms) - 1000 AS watermark_ms FROM minutes JOIN kept ON kept.batch_minute < minute GROUP BY minute),
emitted AS (SELECT op_id, ts_ms, batch_minute, MIN(minute) AS emit_minute
            FROM flagged LEFT JOIN steps ON steps.watermark_ms > ts_ms WHERE NOT late GROUP BY op_id, ts_ms, batch_minute)
SELECT *, epoch_ms(emit_minute) - epoch_ms(batch_minute) AS wait_ms FROM emitted
"""


def late_operations(spark: SparkSession, root: str) -> DataFrame:
    """The operations the five-second window drops as late, with the watermark that rejected each.

    They are written to a quarantine folder; the result is what it holds.
    """
    late = flagged_operations(spark, root, distinct=False).where(F.col("late")).dropDuplicates(["op_id"])
    return written(late.select("op_id", "ts_ms", "arrived_at", F.col("watermark_ms").cast("bigint")), "late-operations")


LATE_OPERATIONS_SQL = _OPS_STREAM_SQL + """
SELECT op_id, ts_ms, arrived_at, CAST(watermark_ms AS BIGINT) AS watermark_ms FROM flagged WHERE late
"""


def watermark_progress(spark: SparkSession, root: str) -> DataFrame:
    """Per minute batch: rows received, kept and late, the largest kept time and the watermark in force."""
    raw = read_table(spark, root, OPERATIONS, "arrived_at").groupBy(
        utc_floor("arrived_at", 60).alias(OPS_BATCH)
    ).agg(F.count(F.lit(1)).alias("rows_in"))
    kept = flagged_operations(spark, root).groupBy(OPS_BATCH).agg(
        F.count(F.lit(1)).alias("kept_rows"),
        F.sum(F.col("late").cast("bigint")).alias("late_rows"),
        F.max("ts_ms").alias("max_ts_ms"),
    )
    per_minute = raw.join(kept, [OPS_BATCH], "left")
    earlier = Window.orderBy(OPS_BATCH).rowsBetween(Window.unboundedPreceding, -1)
    return per_minute.select(
        OPS_BATCH,
        "rows_in",
        F.coalesce("kept_rows", F.lit(0)).cast("bigint").alias("kept_rows"),
        F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late_rows"),
        "max_ts_ms",
        (F.max("max_ts_ms").over(earlier) - F.lit(OPERATIONS_LAG_MS)).alias("watermark_ms"),
    )


WATERMARK_PROGRESS_SQL = _OPS_STREAM_SQL + """
, raw AS (SELECT to_timestamp(floor(epoch(arrived_at) / 60) * 60) AS batch_minute, COUNT(*) AS rows_in FROM operations GROUP BY 1),
per AS (SELECT batch_minute, COUNT(*) AS kept_rows, COUNT(*) FILTER (WHERE late) AS late_rows, MAX(ts_ms) AS max_ts_ms
        FROM flagged GROUP BY 1)
SELECT batch_minute, rows_in, CAST(COALESCE(kept_rows, 0) AS BIGINT) AS kept_rows,
       CAST(COALESCE(late_rows, 0) AS BIGINT) AS late_rows, max_ts_ms,
       MAX(max_ts_ms) OVER (ORDER BY batch_minute ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000 AS watermark_ms
FROM raw LEFT JOIN per USING (batch_minute)
"""


def operations_dedup_stream(spark: SparkSession, root: str) -> DataFrame:
    """Each op_id once, as first delivered; nothing else is filtered.

    Deliveries are appended to a table unless it has their op_id, so one that is
    loaded again, after a stop for example, adds nothing.
    """
    table = work_folder(spark, "operations")
    insert_absent(spark, read_table(spark, root, OPERATIONS, "op_id", "task_id", "operation", "ts_ms", "arrived_at"), table, "op_id")
    return spark.read.parquet(table)


OPERATIONS_DEDUP_STREAM_SQL = "SELECT DISTINCT op_id, task_id, operation, ts_ms, arrived_at FROM operations"

OPERATION_RULES = ("replay", "null_operation", "out_of_range", "zero", "late")


def operations_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Per quality rule, how many operations break it; all five rules always present.

    One shuffle on ``op_id`` counts copies and keeps the first arrival; the
    per-minute watermarks (one row per minute) are joined back to flag late
    rows, and one global aggregate sums every rule.
    """
    ops = read_table(spark, root, OPERATIONS, "op_id", "operation", "ts_ms", "arrived_at")
    per_id = ops.groupBy("op_id").agg(
        F.count(F.lit(1)).alias("_copies"), F.min(F.struct("arrived_at", "operation", "ts_ms")).alias("_f")
    ).select("op_id", "_copies", "_f.*")
    per_id = per_id.withColumn(OPS_BATCH, utc_floor("arrived_at", 60))
    op = F.col("operation")
    marks = batch_watermarks(per_id, OPS_BATCH, "ts_ms", OPERATIONS_LAG_MS, kept=op > 0).drop("_batch_max_ms")
    flagged = per_id.join(marks, [OPS_BATCH], "left")
    late = (op > 0) & F.coalesce(F.col("ts_ms") < F.col("watermark_ms"), F.lit(False))

    def n(cond):
        return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0))

    counts = flagged.agg(
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).alias("replay"),
        n(op.isNull()).alias("null_operation"),
        n((op < 0) | (op > 100)).alias("out_of_range"),
        n(op == 0).alias("zero"),
        n(late).alias("late"),
    )
    return rule_counts(counts, OPERATION_RULES)


OPERATIONS_VALIDATION_REPORT_SQL = _OPS_STREAM_SQL + """
, counts AS (
  SELECT (SELECT COUNT(*) FROM operations) - (SELECT COUNT(DISTINCT op_id) FROM operations) AS replay,
         (SELECT COUNT(*) FROM firsts WHERE operation IS NULL) AS null_operation,
         (SELECT COUNT(*) FROM firsts WHERE operation < 0 OR operation > 100) AS out_of_range,
         (SELECT COUNT(*) FROM firsts WHERE operation = 0) AS zero,
         (SELECT COUNT(*) FROM flagged WHERE late) AS late)
SELECT rule, CAST(violations AS BIGINT) AS violations
FROM counts UNPIVOT (violations FOR rule IN (replay, null_operation, out_of_range, zero, late))
"""


# ---------------------------------------------------------------- landing files, one per batch


def accepted_landing_rows(spark: SparkSession, root: str) -> DataFrame:
    """The ingest's accepted rows; each file is one micro-batch, in file_path order."""
    return landing.accepted_videos(landing_lines(spark, root))


def csv_total_views_job(spark: SparkSession, root: str) -> DataFrame:
    """Per file and touched category: the running total of views over this and earlier files."""
    rows = accepted_landing_rows(spark, root)
    return running_changelog(
        rows, FILE_BATCH, ["category_id"], "views", "sum_views", how="sum"
    )


def csv_max_likes_job(spark: SparkSession, root: str) -> DataFrame:
    """Per file and touched category: the running maximum of likes, floored at zero."""
    rows = accepted_landing_rows(spark, root)
    return running_changelog(
        rows, FILE_BATCH, ["category_id"], "likes", "max_likes", how="max", floor=0
    )


def csv_batch_views_job(spark: SparkSession, root: str, shards: int = DEFAULT_SHARDS) -> DataFrame:
    """Views per category within each file's batch and shard; nothing carried between files."""
    rows = accepted_landing_rows(spark, root).withColumn("shard", F.pmod(F.col("line_no"), F.lit(shards)).cast("int"))
    return rows.groupBy(FILE_BATCH, "shard", "category_id").agg(F.sum(F.col("views").cast("bigint")).alias("sum_views"))


def csv_peak_views_job(spark: SparkSession, root: str, category: int = 10) -> DataFrame:
    """Per accepted landing row of one category: the largest views over ten seconds of publish time."""
    rows = accepted_landing_rows(spark, root).where(F.col("category_id") == F.lit(category))
    accepted = flag_late(rows, FILE_BATCH, "publish_time", 0).where(~F.col("late"))
    out = trailing_max(accepted.withColumn("t", F.col("publish_time")), ["category_id"], MAX_WINDOW_MS, dedup_key=None)
    return out.select("file_path", "line_no", "category_id", F.col("max_views").cast("int"), "begin_ms", "end_ms")
