"""Reports for publishers and editors: streaks on the trending lists, related tags, and daily totals with revisions."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clipstream.functions import utc_date
from clipstream.operators.custom import register_row_function
from clipstream.operators.upsert import insert_absent
from clipstream.plans.charts import tags_of
from clipstream.plans.video_stats import normalised_region
from clipstream.session import work_folder
from clipstream.sources.tables import VIDEO_STATS, first_stat_rows, read_table


def trending_streaks_job(spark: SparkSession, root: str) -> DataFrame:
    """Per region and video: each unbroken series of days on the trending list, and how long the video was away before.

    Rows shrink to one per region, video and day before anything is ordered.  A streak's
    days minus their places in order are all the same day, which names the streak.
    Repeated deliveries change neither the days nor a maximum.
    """
    rows = read_table(spark, root, VIDEO_STATS, "video_id", "region_code", "snapshot_time", "views").where("region_code IS NOT NULL")
    days = rows.groupBy(normalised_region().alias("region"), "video_id", utc_date("snapshot_time").alias("day")).agg(F.max("views").alias("views"))
    by_day = Window.partitionBy("region", "video_id").orderBy("day")
    series = days.withColumn("series", F.date_sub("day", F.row_number().over(by_day)))
    streaks = series.groupBy("region", "video_id", "series").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").cast("int").alias("days"), F.max("views").alias("peak_views")
    )
    in_order = Window.partitionBy("region", "video_id").orderBy("first_day")
    away = F.date_diff("first_day", F.lag("last_day").over(in_order)) - 1
    return streaks.select("region", "video_id", F.row_number().over(in_order).alias("streak"), "first_day", "last_day", "days", "peak_views", away.alias("days_away"))


TRENDING_STREAKS_JOB_SQL = r"""
WITH days AS (SELECT upper(regexp_replace(region_code, '^\s+|\s+$', '', 'g')) AS region, video_id, CAST(snapshot_time AS DATE) AS day, MAX(views) AS views
              FROM video_stats WHERE region_code IS NOT NULL GROUP BY ALL),
starts AS (SELECT *, CASE WHEN lag(day) OVER w = day - 1 THEN 0 ELSE 1 END AS starts FROM days WINDOW w AS (PARTITION BY region, video_id ORDER BY day)),
numbered AS (SELECT *, CAST(SUM(starts) OVER (PARTITION BY region, video_id ORDER BY day) AS INTEGER) AS streak FROM starts),
streaks AS (SELECT region, video_id, streak, MIN(day) AS first_day, MAX(day) AS last_day, CAST(COUNT(*) AS INTEGER) AS days, MAX(views) AS peak_views
            FROM numbered GROUP BY ALL)
SELECT *, CAST(first_day - lag(last_day) OVER (PARTITION BY region, video_id ORDER BY streak) - 1 AS INTEGER) AS days_away FROM streaks
"""


def tag_suggestions_job(spark: SparkSession, root: str, top: int = 5) -> DataFrame:
    """For every tag, the ``top`` other tags that stand with it on the most videos; ties go to the smaller tag.

    Pairs are formed within one video's tags, whose number the length of a tag list bounds.
    """
    rows = read_table(spark, root, VIDEO_STATS, "video_id", "tags").distinct()
    videos = rows.select("video_id", F.explode(tags_of("tags")).alias("tag")).groupBy("video_id").agg(F.collect_set("tag").alias("tags"))
    pairs = videos.select(F.explode("tags").alias("tag"), "tags").select("tag", F.explode("tags").alias("suggested_tag")).where("tag <> suggested_tag")
    counts = pairs.groupBy("tag", "suggested_tag").agg(F.count("*").alias("videos"))
    place = F.row_number().over(Window.partitionBy("tag").orderBy(F.desc("videos"), "suggested_tag"))
    return counts.withColumn("place", place).where(F.col("place") <= top).select("tag", "place", "suggested_tag", "videos")


TAG_SUGGESTIONS_JOB_SQL = r"""
WITH elements AS (SELECT DISTINCT video_id, unnest(string_split(tags, '|')) AS element FROM video_stats WHERE tags <> '[none]'),
tagged AS (SELECT DISTINCT video_id, lower(regexp_replace(regexp_replace(element, '^"(.*)"$', '\1', 's'), '^\s+|\s+$', '', 'g')) AS tag FROM elements),
counts AS (SELECT a.tag, b.tag AS suggested_tag, COUNT(*) AS videos FROM tagged a JOIN tagged b USING (video_id)
           WHERE a.tag <> b.tag AND a.tag <> '' AND b.tag <> '' GROUP BY ALL)
SELECT tag, CAST(row_number() OVER (PARTITION BY tag ORDER BY videos DESC, suggested_tag) AS INTEGER) AS place, suggested_tag, videos
FROM counts QUALIFY place <= 5
"""


def daily_revisions(stats: DataFrame) -> DataFrame:
    """Each day's rows and views per category as known at the end of every date on which more rows of it arrived."""
    day = utc_date("snapshot_time")
    rows = first_stat_rows(stats).where("category_id IS NOT NULL")
    news = rows.groupBy(day.alias("report_day"), "category_id", F.greatest(utc_date("ingested_at"), day).alias("published_day")).agg(
        F.count("*").alias("rows"), F.coalesce(F.sum("views"), F.lit(0)).alias("views")
    )
    by_date = Window.partitionBy("report_day", "category_id").orderBy("published_day")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, 0)
    revision = F.row_number().over(by_date)
    return news.select(
        "report_day", "category_id", revision.alias("revision"), "published_day",
        F.sum("rows").over(so_far).alias("row_count"), F.sum("views").over(so_far).alias("sum_views"),
        F.when(revision > 1, F.col("views")).alias("change"),
    )


def daily_totals_revisions_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily views per category with all revisions, as published in a stored table.

    A publication adds what the table lacks; rows that arrive later only make further
    revisions, so what was published stays as it is.
    """
    table = work_folder(spark, "daily-totals")
    stats = read_table(spark, root, VIDEO_STATS, "stat_id", "category_id", "views", "snapshot_time", "ingested_at")
    insert_absent(spark, daily_revisions(stats), table, ["report_day", "category_id", "revision"])
    return spark.read.parquet(table)


DAILY_TOTALS_REVISIONS_JOB_SQL = """
WITH firsts AS (SELECT DISTINCT stat_id, category_id, views, CAST(snapshot_time AS DATE) AS report_day, CAST(ingested_at AS DATE) AS arrived
                FROM video_stats WHERE category_id IS NOT NULL),
known AS (SELECT *, greatest(arrived, report_day) AS published_day FROM firsts),
dates AS (SELECT DISTINCT report_day, category_id, published_day FROM known),
totals AS (SELECT d.*, COUNT(*) AS row_count, CAST(COALESCE(SUM(k.views), 0) AS BIGINT) AS sum_views
           FROM dates d JOIN known k ON k.report_day = d.report_day AND k.category_id = d.category_id AND k.published_day <= d.published_day GROUP BY ALL)
SELECT report_day, category_id, CAST(row_number() OVER w AS INTEGER) AS revision, published_day, row_count, sum_views,
       sum_views - lag(sum_views) OVER w AS change
FROM totals WINDOW w AS (PARTITION BY report_day, category_id ORDER BY published_day)
"""


def split_tag_list(tags: str | None) -> Iterator[tuple[int, str]]:
    """The tags of a ``"a"|"b"`` list with their places, as written; empty ones keep their place but are left out."""
    for place, tag in enumerate([] if tags in (None, "[none]") else tags.split("|")):
        tag = tag[1:-1] if len(tag) > 1 and tag[0] == tag[-1] == '"' else tag
        if tag:
            yield place, tag


def sql_row_function(spark: SparkSession, root: str) -> DataFrame:
    """Every video row's tags, split by a registered function that the SQL query calls by name."""
    register_row_function(spark, "split_tag_list", split_tag_list, "pos int, tag string")
    stats = first_stat_rows(read_table(spark, root, VIDEO_STATS, "stat_id", "tags"))
    return spark.sql("SELECT s.stat_id, t.pos, t.tag FROM {stats} AS s, LATERAL split_tag_list(s.tags) AS t", stats=stats)


SQL_ROW_FUNCTION_SQL = r"""
WITH firsts AS (SELECT DISTINCT stat_id, string_split(tags, '|') AS parts FROM video_stats WHERE tags <> '[none]'),
elements AS (SELECT stat_id, CAST(unnest(range(len(parts))) AS INTEGER) AS pos, unnest(parts) AS element FROM firsts),
bare AS (SELECT stat_id, pos, regexp_replace(element, '^"(.*)"$', '\1', 's') AS tag FROM elements)
SELECT * FROM bare WHERE tag <> ''
"""
