"""Daily and weekly charts over the statistics feed: categories by likes, videos by gained views, tags by videos."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clipstream.functions import utc_date
from clipstream.operators.upsert import latest_by_key
from clipstream.plans.video_stats import normalised_region
from clipstream.sources.tables import VIDEO_STATS, read_table


def category_likes_ranking_job(spark: SparkSession, root: str) -> DataFrame:
    """Per day and category: the likes of all videos seen so far, each by its latest snapshot, and the category's place.

    Rows without a category or with null or negative likes do not count.  Each
    video's days become changes (its new likes in, its old ones out, maybe of
    another category), so that a day's standing is a running sum over one row per
    category and day, not a look back over all videos.
    """
    rows = read_table(spark, root, VIDEO_STATS, "stat_id", "video_id", "category_id", "likes", "snapshot_time")
    counted = rows.where(F.col("category_id").isNotNull() & (F.col("likes") >= 0)).withColumn("day", utc_date("snapshot_time"))
    latest = latest_by_key(counted, ["video_id", "day"], ["snapshot_time", "stat_id"])
    before = Window.partitionBy("video_id").orderBy("day")
    moves = latest.select("day", "category_id", "likes", F.lag("category_id").over(before).alias("old_category"), F.lag("likes").over(before).alias("old_likes"))
    changes = moves.selectExpr(
        "day", "stack(2, category_id, 1, likes, old_category, -1, -old_likes) AS (category_id, videos, likes)"
    ).where(F.col("category_id").isNotNull())
    per_day = changes.groupBy("day", "category_id").agg(F.sum("videos").alias("videos"), F.sum("likes").alias("likes"))

    # A category also stands on days that change nothing in it: up to the day before its next change.
    so_far = Window.partitionBy("category_id").orderBy("day")
    days = per_day.select(F.col("day").alias("rank_day")).distinct()
    last_day = F.max("day").over(Window.partitionBy())
    standing = per_day.select(
        "category_id",
        F.sum("videos").over(so_far).alias("videos"),
        F.sum("likes").over(so_far).alias("total_likes"),
        F.col("day").alias("from_day"),
        F.coalesce(F.date_sub(F.lead("day").over(so_far), 1), last_day).alias("to_day"),
    ).where(F.col("videos") > 0)
    each_day = standing.withColumn("rank_day", F.explode(F.sequence("from_day", "to_day")))
    ranked = each_day.join(days, ["rank_day"], "left_semi")
    place = F.rank().over(Window.partitionBy("rank_day").orderBy(F.desc("total_likes")))
    return ranked.select("rank_day", "category_id", "videos", "total_likes", place.alias("place"))


CATEGORY_LIKES_RANKING_JOB_SQL = """
WITH counted AS (SELECT DISTINCT stat_id, video_id, category_id, likes, snapshot_time FROM video_stats
                 WHERE category_id IS NOT NULL AND likes >= 0),
days AS (SELECT DISTINCT CAST(snapshot_time AS DATE) AS rank_day FROM counted),
standing AS (
  SELECT rank_day, video_id, arg_max(category_id, (snapshot_time, stat_id)) AS category_id,
         arg_max(likes, (snapshot_time, stat_id)) AS likes
  FROM days JOIN counted ON CAST(snapshot_time AS DATE) <= rank_day GROUP BY rank_day, video_id)
SELECT rank_day, category_id, COUNT(*) AS videos, CAST(SUM(likes) AS BIGINT) AS total_likes,
       CAST(rank() OVER (PARTITION BY rank_day ORDER BY SUM(likes) DESC) AS INTEGER) AS place
FROM standing GROUP BY rank_day, category_id
"""


def daily_top_videos_job(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """Per day and category: the ``top`` videos by views gained, with their place in the chart of the day before.

    A snapshot gains what its views exceed those of the video's snapshot before
    it.  Rows without a category or with null or negative views do not count, and
    only gains above zero are charted.  Ties go to the smaller video id.
    """
    rows = read_table(spark, root, VIDEO_STATS, "stat_id", "video_id", "category_id", "views", "snapshot_time")
    counted = rows.where(F.col("category_id").isNotNull() & (F.col("views") >= 0))
    # One shuffle on the video serves the removal of copies and the window.
    firsts = counted.repartition("video_id").dropDuplicates(["video_id", "stat_id"])
    gain = F.col("views") - F.lag("views").over(Window.partitionBy("video_id").orderBy("snapshot_time", "stat_id"))
    gained = firsts.select("video_id", "category_id", utc_date("snapshot_time").alias("chart_day"), gain.alias("gain"))
    per_video = gained.groupBy("chart_day", "category_id", "video_id").agg(F.sum("gain").alias("views_gained")).where("views_gained > 0")
    place = F.row_number().over(Window.partitionBy("chart_day", "category_id").orderBy(F.desc("views_gained"), "video_id"))
    chart = per_video.withColumn("place", place).where(F.col("place") <= top)
    earlier = Window.partitionBy("category_id", "video_id").orderBy("chart_day")
    day_before = F.lag("chart_day").over(earlier) == F.date_sub("chart_day", 1)
    return chart.select(
        "chart_day", "category_id", "place", "video_id", "views_gained", F.when(day_before, F.lag("place").over(earlier)).alias("previous_place")
    )


DAILY_TOP_VIDEOS_JOB_SQL = """
WITH counted AS (SELECT DISTINCT stat_id, video_id, category_id, views, snapshot_time FROM video_stats
                 WHERE category_id IS NOT NULL AND views >= 0),
gains AS (SELECT *, views - lag(views) OVER (PARTITION BY video_id ORDER BY snapshot_time, stat_id) AS gain FROM counted),
per AS (SELECT CAST(snapshot_time AS DATE) AS chart_day, category_id, video_id, CAST(SUM(gain) AS BIGINT) AS views_gained
        FROM gains GROUP BY ALL HAVING SUM(gain) > 0),
chart AS (SELECT *, CAST(row_number() OVER (PARTITION BY chart_day, category_id ORDER BY views_gained DESC, video_id) AS INTEGER) AS place
          FROM per QUALIFY place <= 10)
SELECT c.chart_day, c.category_id, c.place, c.video_id, c.views_gained, p.place AS previous_place
FROM chart c LEFT JOIN chart p
  ON p.chart_day = c.chart_day - 1 AND p.category_id = c.category_id AND p.video_id = c.video_id
"""


def tags_of(tags: str) -> Column:
    """The different tags of a ``"a"|"b"`` list, without quotes and surrounding white space, in lower case."""
    bare = lambda tag: F.lower(F.regexp_replace(F.regexp_replace(tag, r'(?s)\A"(.*)"\z', "$1"), r"\A\s+|\s+\z", ""))
    return F.when(F.col(tags) != "[none]", F.array_remove(F.array_distinct(F.transform(F.split(tags, r"\|"), bare)), ""))


def trending_tags_job(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """Per region and week (from Monday): the ``top`` tags by distinct videos that carry them.

    Tags are compared without their enclosing quotes, surrounding white space and
    letter case.  Ties go to the smaller tag.
    """
    rows = read_table(spark, root, VIDEO_STATS, "video_id", "region_code", "tags", "snapshot_time")
    rows = rows.where("region_code IS NOT NULL")
    tagged = rows.select(
        normalised_region().alias("region"),
        F.trunc(utc_date("snapshot_time"), "week").alias("week_start"),
        "video_id",
        F.explode(tags_of("tags")).alias("tag"),
    )
    counts = tagged.groupBy("region", "week_start", "tag").agg(F.count_distinct("video_id").alias("videos"))
    place = F.row_number().over(Window.partitionBy("region", "week_start").orderBy(F.desc("videos"), "tag"))
    return counts.withColumn("place", place).where(F.col("place") <= top).select("region", "week_start", "place", "tag", "videos")


TRENDING_TAGS_JOB_SQL = r"""
WITH elements AS (
  SELECT upper(regexp_replace(region_code, '^\s+|\s+$', '', 'g')) AS region, CAST(date_trunc('week', snapshot_time) AS DATE) AS week_start,
         video_id, unnest(string_split(tags, '|')) AS element
  FROM video_stats WHERE region_code IS NOT NULL AND tags <> '[none]'),
tagged AS (SELECT *, lower(regexp_replace(regexp_replace(element, '^"(.*)"$', '\1', 's'), '^\s+|\s+$', '', 'g')) AS tag FROM elements),
counts AS (SELECT region, week_start, tag, COUNT(DISTINCT video_id) AS videos FROM tagged WHERE tag <> '' GROUP BY ALL)
SELECT region, week_start, CAST(row_number() OVER (PARTITION BY region, week_start ORDER BY videos DESC, tag) AS INTEGER) AS place, tag, videos
FROM counts QUALIFY place <= 20
"""
