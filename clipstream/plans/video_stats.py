"""Per-category, per-region, per-channel and per-video reports over the statistics feed.

Every job counts one copy per ``stat_id`` (the feed re-delivers rows with
identical values).  Maxima and latest-row picks are idempotent, so those jobs
skip the de-duplicating shuffle; sums, counts and means do not.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipstream.functions import bracket_line, epoch_ms, labelled_line
from clipstream.operators.aggregates import floored_max, mean, total
from clipstream.operators.custom import accumulate_by_group, combine_by_key
from clipstream.operators.sinks import write_lines, written
from clipstream.session import work_folder
from clipstream.sources.tables import VIDEO_STATS, first_stat_rows, read_table


def _counted(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    stats = read_table(spark, root, VIDEO_STATS, "stat_id", *columns)
    return first_stat_rows(stats).where(F.col("category_id").isNotNull())


def sum_views_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Total views per category: a 64-bit sum that never wraps, 0 when all views are null."""
    rows = _counted(spark, root, "category_id", "views")
    return rows.groupBy("category_id").agg(total("views").alias("sum_views"))


SUM_VIEWS_BY_CATEGORY_SQL = """
SELECT category_id, CAST(COALESCE(SUM(views), 0) AS BIGINT) AS sum_views
FROM (SELECT DISTINCT stat_id, category_id, views FROM video_stats)
WHERE category_id IS NOT NULL
GROUP BY category_id
"""


def max_likes_by_category(spark: SparkSession, root: str, floor: int | None = 0) -> DataFrame:
    """Largest likes per category, never below 0: the maximum starts from zero.

    A maximum does not change when a row is repeated, so re-delivered copies
    need no de-duplication and the job is a single partial-then-final aggregate.
    """
    rows = read_table(spark, root, VIDEO_STATS, "category_id", "likes").where(F.col("category_id").isNotNull())
    return rows.groupBy("category_id").agg(floored_max("likes", floor).alias("max_likes"))


MAX_LIKES_BY_CATEGORY_SQL = """
SELECT category_id, CAST(GREATEST(COALESCE(MAX(likes), 0), 0) AS BIGINT) AS max_likes
FROM video_stats
WHERE category_id IS NOT NULL
GROUP BY category_id
"""


def avg_views_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Mean views per category, each category with its own sum and count."""
    rows = _counted(spark, root, "category_id", "views")
    return rows.groupBy("category_id").agg(mean("views").alias("avg_views"))


AVG_VIEWS_BY_CATEGORY_SQL = """
SELECT category_id, CAST(SUM(views) AS DOUBLE) / COUNT(views) AS avg_views
FROM (SELECT DISTINCT stat_id, category_id, views FROM video_stats)
WHERE category_id IS NOT NULL
GROUP BY category_id
"""


def batch_and_shard(stat_id: str = "stat_id", batch_size: int = 1000, shards: int = 5):
    """Explicit batch and shard of a statistics row: ``stat_id // size`` and ``stat_id mod shards``."""
    sid = F.col(stat_id)
    return (
        F.floor(sid / F.lit(batch_size)).cast("bigint").alias("batch_id"),
        F.pmod(sid, F.lit(shards)).cast("int").alias("shard"),
    )


def partition_sum_views(spark: SparkSession, root: str, batch_size: int = 1000, shards: int = 5) -> DataFrame:
    """Views per category inside each explicit (batch, shard), never merged across them."""
    rows = _counted(spark, root, "category_id", "views")
    rows = rows.select(*batch_and_shard(batch_size=batch_size, shards=shards), "category_id", "views")
    return rows.groupBy("batch_id", "shard", "category_id").agg(total("views").alias("sum_views"))


PARTITION_SUM_VIEWS_SQL = """
SELECT CAST(floor(stat_id / 1000) AS BIGINT) AS batch_id, CAST(stat_id % 5 AS INTEGER) AS shard,
       category_id, CAST(COALESCE(SUM(views), 0) AS BIGINT) AS sum_views
FROM (SELECT DISTINCT stat_id, category_id, views FROM video_stats)
WHERE category_id IS NOT NULL
GROUP BY 1, 2, 3
"""


def normalised_region(region_code: str = "region_code"):
    """Trending region with surrounding white space removed and letters upper-cased."""
    return F.upper(F.regexp_replace(F.col(region_code), r"^\s+|\s+$", ""))


def region_category_totals(spark: SparkSession, root: str) -> DataFrame:
    """Row count, total views and zero-floored peak likes per (region, category)."""
    rows = _counted(spark, root, "category_id", "region_code", "views", "likes")
    rows = rows.withColumn("region", normalised_region())
    return rows.groupBy("region", "category_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        total("views").alias("sum_views"),
        floored_max("likes").alias("max_likes"),
    )


REGION_CATEGORY_TOTALS_SQL = """
SELECT upper(trim(region_code)) AS region, category_id, COUNT(*) AS row_count,
       CAST(COALESCE(SUM(views), 0) AS BIGINT) AS sum_views,
       CAST(GREATEST(COALESCE(MAX(likes), 0), 0) AS BIGINT) AS max_likes
FROM (SELECT DISTINCT stat_id, category_id, region_code, views, likes FROM video_stats)
WHERE category_id IS NOT NULL
GROUP BY 1, 2
"""


def latest_per_video(stats: DataFrame, *columns: str) -> DataFrame:
    """Each video's most recent snapshot: greatest ``snapshot_time``, ties to the greatest ``stat_id``.

    A max over a struct ordered by (snapshot_time, stat_id) is an ordinary
    partial-then-final aggregate, idempotent under re-delivered copies.
    """
    latest = F.max(F.struct("snapshot_time", "stat_id", *columns)).alias("latest")
    return stats.groupBy("video_id").agg(latest).select("video_id", "latest.*")


def channel_latest_views(spark: SparkSession, root: str) -> DataFrame:
    """Per channel: how many videos it has and the sum of each video's latest views.

    Two aggregates: latest row per video, then a count and a sum per channel.
    Both reduce map-side, so a channel holding a tenth of all rows is reduced
    inside every task before its single key is shuffled.
    """
    stats = read_table(spark, root, VIDEO_STATS, "video_id", "stat_id", "snapshot_time", "channel_id", "views")
    latest = latest_per_video(stats, "channel_id", "views")
    return latest.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("videos"), total("views").alias("latest_views")
    )


CHANNEL_LATEST_VIEWS_SQL = """
WITH latest AS (
  SELECT video_id, arg_max(channel_id, (snapshot_time, stat_id)) AS channel_id,
         arg_max_null(views, (snapshot_time, stat_id)) AS views
  FROM (SELECT DISTINCT stat_id, video_id, channel_id, snapshot_time, views FROM video_stats)
  GROUP BY video_id)
SELECT channel_id, COUNT(*) AS videos, CAST(COALESCE(SUM(views), 0) AS BIGINT) AS latest_views
FROM latest GROUP BY channel_id
"""


def video_view_growth(spark: SparkSession, root: str) -> DataFrame:
    """Per video: snapshot count, views at the first and latest snapshots and the gain."""
    stats = read_table(spark, root, VIDEO_STATS, "video_id", "stat_id", "snapshot_time", "views")
    grouped = stats.groupBy("video_id").agg(
        F.count_distinct("stat_id").alias("snapshots"),
        F.min(F.struct("snapshot_time", "stat_id", "views")).alias("first"),
        F.max(F.struct("snapshot_time", "stat_id", "views")).alias("last"),
    )
    return grouped.select(
        "video_id",
        "snapshots",
        F.col("first.snapshot_time").alias("first_time"),
        F.col("last.snapshot_time").alias("last_time"),
        F.col("first.views").alias("first_views"),
        F.col("last.views").alias("last_views"),
        (F.col("last.views") - F.col("first.views")).alias("gain"),
    )


VIDEO_VIEW_GROWTH_SQL = """
SELECT video_id, COUNT(DISTINCT stat_id) AS snapshots,
       min(snapshot_time) AS first_time, max(snapshot_time) AS last_time,
       arg_min_null(views, (snapshot_time, stat_id)) AS first_views,
       arg_max_null(views, (snapshot_time, stat_id)) AS last_views,
       arg_max_null(views, (snapshot_time, stat_id)) - arg_min_null(views, (snapshot_time, stat_id)) AS gain
FROM video_stats GROUP BY video_id
"""


def filter_category(spark: SparkSession, root: str, category: int = 10) -> DataFrame:
    """The statistics rows of one category, re-delivered copies kept; pushed down to the scan."""
    stats = read_table(spark, root, VIDEO_STATS, "stat_id", "category_id", "views", "likes", "publish_time")
    return stats.where(F.col("category_id") == F.lit(category))


FILTER_CATEGORY_SQL = """
SELECT stat_id, category_id, views, likes, publish_time FROM video_stats WHERE category_id = 10
"""


def sink_values(spark: SparkSession, root: str) -> DataFrame:
    """Each statistics row as ``[category_id, views, likes, publish_ms]``, nulls written as null.

    The lines are written as text beside the records that they come from.
    """
    rows = first_stat_rows(read_table(spark, root, VIDEO_STATS, "stat_id", "category_id", "views", "likes", "publish_time"))
    lines = written(rows.select("stat_id", bracket_line("category_id", "views", "likes", epoch_ms("publish_time")).alias("line")), "value-records")
    write_lines(lines, "line", work_folder(spark, "value-lines"))
    return lines


SINK_VALUES_SQL = """
SELECT stat_id,
       '[' || coalesce(CAST(category_id AS VARCHAR), 'null') || ', ' || coalesce(CAST(views AS VARCHAR), 'null')
       || ', ' || coalesce(CAST(likes AS VARCHAR), 'null') || ', '
       || coalesce(CAST(epoch_ms(publish_time) AS VARCHAR), 'null') || ']' AS line
FROM (SELECT DISTINCT stat_id, category_id, views, likes, publish_time FROM video_stats)
"""

TOTALS_LABEL = "PERSISTENT AGGREGATE RESULTS"


def sink_tap(spark: SparkSession, root: str) -> DataFrame:
    """Category totals with the labelled line a tap writes beside them; the totals pass on unchanged.

    The totals go to the main sink, and the lines to a text side output.
    """
    totals = written(sum_views_by_category(spark, root), "category-totals")
    write_lines(totals, labelled_line(TOTALS_LABEL, "category_id", "sum_views"), work_folder(spark, "category-lines"))
    return totals.withColumn("line", labelled_line(TOTALS_LABEL, "category_id", "sum_views"))


SINK_TAP_SQL = """
SELECT category_id, sum_views,
       'PERSISTENT AGGREGATE RESULTS: [' || CAST(category_id AS VARCHAR) || ', ' || CAST(sum_views AS VARCHAR) || ']' AS line
FROM (""" + SUM_VIEWS_BY_CATEGORY_SQL + ")"


def _larger(a: int, b: int) -> int:
    return a if a >= b else b


def combiner_aggregate(spark: SparkSession, root: str) -> DataFrame:
    """Zero-floored maximum of likes per category, run as a user-supplied combiner.

    ``init`` takes likes as a 64-bit integer, ``combine`` keeps the larger and
    ``zero`` is 0, so the result equals ``max_likes_by_category``.
    """
    rows = _counted(spark, root, "category_id", "likes")
    return combine_by_key(
        rows, ["category_id"], "likes",
        init=int, combine=_larger, zero=lambda: 0,
        result_name="max_likes", result_type="bigint",
    )


COMBINER_AGGREGATE_SQL = MAX_LIKES_BY_CATEGORY_SQL


def _add_numeric_text(state: int, row) -> int:
    """Accumulator step of the demo: add the views field's decimal text read as a 64-bit integer."""
    v = row.views
    if v is None:
        return state
    text = str(v)
    return state + int(text) if re.fullmatch(r"[+-]?[0-9]+", text) else state


def accumulator_aggregate(spark: SparkSession, root: str) -> DataFrame:
    """Views per (batch, shard, category) folded by a user accumulator with no merge step."""
    rows = _counted(spark, root, "category_id", "views")
    rows = rows.select(*batch_and_shard(), "category_id", "views")
    return accumulate_by_group(
        rows, ["batch_id", "shard", "category_id"],
        init=lambda: 0, aggregate=_add_numeric_text, complete=lambda s: s,
        result_name="sum_views", result_type="bigint",
    )


ACCUMULATOR_AGGREGATE_SQL = PARTITION_SUM_VIEWS_SQL
