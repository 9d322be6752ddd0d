"""Keyed statistics tables and data-quality jobs over the statistics feed.

* ``stats_merge_job``: the feed loaded once per ``stat_id``.
* ``latest_video_stats_job``: one current row per video, newest snapshot wins.
* ``stats_clean_split``: clean rows versus quarantined rows with a reason.
* ``stats_validation_report``: per quality rule, how many rows break it.
* ``category_views_report``: per-category totals labelled with a region's titles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipstream.operators.aggregates import floored_max, mean, total
from clipstream.operators.sinks import write_records
from clipstream.operators.upsert import insert_absent, latest_by_key, upsert_latest
from clipstream.plans.categories import CATEGORY_INGEST_JOB_SQL, CATEGORY_UPSERT_JOB_SQL, DEFAULT_REGION, current_categories, listed_categories
from clipstream.session import work_folder
from clipstream.sources.tables import VIDEO_STATS, first_stat_rows, read_table

STATS_COLUMNS = (
    "stat_id", "video_id", "channel_id", "channel_title", "category_id", "region_code", "title", "tags",
    "publish_time", "snapshot_time", "ingested_at", "views", "likes", "dislikes", "comment_count",
    "comments_disabled", "ratings_disabled", "video_error_or_removed", "description",
)
COUNTERS = ("views", "likes", "dislikes", "comment_count")


def statistics(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return read_table(spark, root, VIDEO_STATS, *(columns or STATS_COLUMNS))


def stats_merge_job(spark: SparkSession, root: str) -> DataFrame:
    """The feed merged into a table keyed by ``stat_id``: one row per id with every column as delivered."""
    table = work_folder(spark, "statistics")
    run_stats_merge(spark, statistics(spark, root), table)
    return spark.read.parquet(table)


STATS_MERGE_JOB_SQL = "SELECT DISTINCT * FROM video_stats"


def run_stats_merge(spark: SparkSession, deliveries: DataFrame, table_root: str) -> None:
    """Add deliveries whose ``stat_id`` the table lacks; re-runs and restarts add no duplicates."""
    insert_absent(spark, deliveries.select(*STATS_COLUMNS), table_root, "stat_id")


LATEST_COLUMNS = ("title", "category_id", "views", "likes", "dislikes", "comment_count")
LATEST_ORDER = ("snapshot_time", "stat_id")


def latest_video_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per video, upserted: its newest snapshot (greatest snapshot_time, then greatest stat_id)."""
    table = work_folder(spark, "latest-statistics")
    run_latest_video_stats(spark, statistics(spark, root, "video_id", *LATEST_ORDER, *LATEST_COLUMNS), table)
    return latest_video_stats(spark, table)


def latest_video_stats(spark: SparkSession, table: str) -> DataFrame:
    """The current row of each video in an upserted table."""
    latest = latest_by_key(spark.read.parquet(table), ["video_id"], LATEST_ORDER)
    return latest.select("video_id", "stat_id", "snapshot_time", *LATEST_COLUMNS)


LATEST_VIDEO_STATS_JOB_SQL = """
SELECT video_id, arg_max(stat_id, (snapshot_time, stat_id)) AS stat_id, max(snapshot_time) AS snapshot_time,
       arg_max_null(title, (snapshot_time, stat_id)) AS title,
       arg_max_null(category_id, (snapshot_time, stat_id)) AS category_id,
       arg_max_null(views, (snapshot_time, stat_id)) AS views,
       arg_max_null(likes, (snapshot_time, stat_id)) AS likes,
       arg_max_null(dislikes, (snapshot_time, stat_id)) AS dislikes,
       arg_max_null(comment_count, (snapshot_time, stat_id)) AS comment_count
FROM video_stats GROUP BY video_id
"""


def run_latest_video_stats(spark: SparkSession, batch: DataFrame, table_root: str) -> None:
    """Upsert one batch into the per-video table; an older snapshot never replaces a newer one."""
    rows = batch.select("video_id", *LATEST_ORDER, *LATEST_COLUMNS)
    upsert_latest(spark, rows, table_root, ["video_id"], LATEST_ORDER)


CLEAN = "clean"
QUARANTINED = "quarantined"


def quarantine_reason():
    """First failing check, in order: null category, null publish time, null views, a negative counter."""
    negative = F.lit(False)
    for c in COUNTERS:
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
    return (
        F.when(F.col("category_id").isNull(), F.lit("null_category"))
        .when(F.col("publish_time").isNull(), F.lit("null_publish_time"))
        .when(F.col("views").isNull(), F.lit("null_views"))
        .when(negative, F.lit("negative_counter"))
    )


def checked_stats(stats: DataFrame) -> DataFrame:
    """First copy of each row with ``status`` and ``reason``."""
    rows = first_stat_rows(stats).withColumn("reason", quarantine_reason())
    return rows.withColumn("status", F.when(F.col("reason").isNull(), F.lit(CLEAN)).otherwise(F.lit(QUARANTINED)))


def stats_clean_split(spark: SparkSession, root: str) -> DataFrame:
    """Per stat_id: clean or quarantined, with the first failing reason.

    Both kinds are written as tables with all their columns; the result lists them.
    """
    table = work_folder(spark, "checked-statistics")
    run_stats_clean_split(statistics(spark, root), f"{table}/clean", f"{table}/quarantine")
    clean = spark.read.parquet(f"{table}/clean").select("stat_id", F.lit(CLEAN).alias("status"), F.lit(None).cast("string").alias("reason"))
    return clean.union(spark.read.parquet(f"{table}/quarantine").select("stat_id", F.lit(QUARANTINED), "reason"))


STATS_CLEAN_SPLIT_SQL = """
SELECT stat_id,
       CASE WHEN reason IS NULL THEN 'clean' ELSE 'quarantined' END AS status, reason
FROM (
  SELECT stat_id,
         CASE WHEN category_id IS NULL THEN 'null_category'
              WHEN publish_time IS NULL THEN 'null_publish_time'
              WHEN views IS NULL THEN 'null_views'
              WHEN views < 0 OR likes < 0 OR dislikes < 0 OR comment_count < 0 THEN 'negative_counter'
         END AS reason
  FROM (SELECT DISTINCT stat_id, category_id, publish_time, views, likes, dislikes, comment_count FROM video_stats))
"""


def run_stats_clean_split(stats: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write clean rows with all their columns, and quarantined rows with the reason."""
    checked = checked_stats(stats).persist()
    try:
        write_records(checked.where(F.col("status") == CLEAN).drop("status", "reason"), clean_path)
        write_records(checked.where(F.col("status") == QUARANTINED).drop("status"), quarantine_path)
    finally:
        checked.unpersist()


STATS_RULES = (
    "repeated_stat_id", "null_category", "unknown_category", "null_publish_time",
    "null_views", "negative_counter", "bad_region", "late_arrival",
)


def known_category_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every category id text named by a readable category list."""
    return listed_categories(spark, root).select(F.col("category_id").alias("_known_id")).distinct()


def rule_counts(counts: DataFrame, rules) -> DataFrame:
    """Turn one row of per-rule counts into one (rule, violations) row per rule."""
    pairs = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("violations")) for r in rules])
    return counts.select(F.inline(pairs))


def stats_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Per quality rule, the number of statistics rows breaking it; every rule always present.

    Every row's rule flags are computed where it is read (the known category
    ids, a few dozen rows, arrive by broadcast) and packed into one small
    bitmask, so the de-duplicating shuffle on ``stat_id`` carries two narrow
    columns instead of the checked fields.  Copies share their values, so a
    key's first mask is its mask; a global aggregate then sums every bit.
    """
    stats = statistics(
        spark, root, "stat_id", "category_id", "publish_time", "snapshot_time", "ingested_at", "region_code", *COUNTERS
    )
    known = known_category_ids(spark, root).withColumnRenamed("_known_id", "_id_text").withColumn("_known", F.lit(True))
    rows = stats.withColumn("_id_text", F.col("category_id").cast("string")).join(known, ["_id_text"], "left")
    negative = F.lit(False)
    for c in COUNTERS:
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
    checks = {
        "null_category": F.col("category_id").isNull(),
        "unknown_category": F.col("category_id").isNotNull() & F.col("_known").isNull(),
        "null_publish_time": F.col("publish_time").isNull(),
        "null_views": F.col("views").isNull(),
        "negative_counter": negative,
        "bad_region": ~F.coalesce(F.col("region_code").rlike(r"\A[A-Z]{2}\z"), F.lit(False)),
        "late_arrival": F.coalesce(F.col("ingested_at") > F.col("snapshot_time") + F.expr("INTERVAL 1 HOUR"), F.lit(False)),
    }
    mask = sum((F.when(cond, F.lit(1 << bit)).otherwise(F.lit(0)) for bit, cond in enumerate(checks.values())), F.lit(0))
    per_id = rows.select("stat_id", mask.cast("int").alias("_mask")).groupBy("stat_id").agg(
        F.count(F.lit(1)).alias("_copies"), F.first("_mask").alias("_mask")
    )
    counts = per_id.agg(
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).alias("repeated_stat_id"),
        *[
            F.coalesce(F.sum(F.when((F.col("_mask").bitwiseAND(1 << bit)) != 0, 1).otherwise(0)), F.lit(0)).alias(name)
            for bit, name in enumerate(checks)
        ],
    )
    return rule_counts(counts, STATS_RULES)


def category_views_report(spark: SparkSession, root: str, region: str = DEFAULT_REGION) -> DataFrame:
    """Per category: total and mean views and zero-floored peak likes, with the region's current title.

    The per-category aggregate and the region's category table are both a
    few dozen rows; they meet in a broadcast lookup.
    """
    stats = statistics(spark, root, "stat_id", "category_id", "views", "likes")
    rows = first_stat_rows(stats).where(F.col("category_id").isNotNull())
    per_category = rows.groupBy("category_id").agg(
        total("views").alias("sum_views"), mean("views").alias("avg_views"), floored_max("likes").alias("max_likes")
    )
    titles = current_categories(listed_categories(spark, root)).where(F.col("region_code") == region).select(
        F.col("category_id").alias("_id_text"), "title"
    )
    labelled = per_category.withColumn("_id_text", F.col("category_id").cast("string")).join(titles, ["_id_text"], "left")
    return labelled.select("category_id", "title", "sum_views", "avg_views", "max_likes")


STATS_VALIDATION_REPORT_SQL = """
WITH items AS (""" + CATEGORY_INGEST_JOB_SQL + """),
known AS (SELECT DISTINCT category_id AS id FROM items),
firsts AS (SELECT DISTINCT * FROM video_stats),
counts AS (
  SELECT
    (SELECT COUNT(*) FROM video_stats) - (SELECT COUNT(DISTINCT stat_id) FROM video_stats) AS repeated_stat_id,
    COUNT(*) FILTER (WHERE category_id IS NULL) AS null_category,
    COUNT(*) FILTER (WHERE category_id IS NOT NULL AND CAST(category_id AS VARCHAR) NOT IN (SELECT id FROM known))
      AS unknown_category,
    COUNT(*) FILTER (WHERE publish_time IS NULL) AS null_publish_time,
    COUNT(*) FILTER (WHERE views IS NULL) AS null_views,
    COUNT(*) FILTER (WHERE views < 0 OR likes < 0 OR dislikes < 0 OR comment_count < 0) AS negative_counter,
    COUNT(*) FILTER (WHERE NOT coalesce(regexp_full_match(region_code, '[A-Z]{2}'), false)) AS bad_region,
    COUNT(*) FILTER (WHERE ingested_at > snapshot_time + INTERVAL 1 HOUR) AS late_arrival
  FROM firsts)
SELECT rule, CAST(violations AS BIGINT) AS violations
FROM counts UNPIVOT (violations FOR rule IN (repeated_stat_id, null_category, unknown_category, null_publish_time,
                                             null_views, negative_counter, bad_region, late_arrival))
"""

CATEGORY_VIEWS_REPORT_SQL = """
WITH cats AS (""" + CATEGORY_UPSERT_JOB_SQL + """),
firsts AS (SELECT DISTINCT stat_id, category_id, views, likes FROM video_stats WHERE category_id IS NOT NULL),
per AS (
  SELECT category_id, CAST(COALESCE(SUM(views), 0) AS BIGINT) AS sum_views,
         CAST(SUM(views) AS DOUBLE) / COUNT(views) AS avg_views,
         CAST(GREATEST(COALESCE(MAX(likes), 0), 0) AS BIGINT) AS max_likes
  FROM firsts GROUP BY category_id)
SELECT per.category_id, cats.title, sum_views, avg_views, max_likes
FROM per LEFT JOIN cats ON cats.region_code = 'US' AND cats.category_id = CAST(per.category_id AS VARCHAR)
"""


def category_title_views(spark: SparkSession, root: str, region: str = DEFAULT_REGION) -> DataFrame:
    """Views per category title as a region currently names them; ids sharing a title are merged.

    Category lists reuse a title for more than one id, so per-id totals split
    what readers see as one category.  Statistics rows count once per stat_id
    (null category ignored); ids the region's table does not name fall under a
    null title.  ``categories`` is the number of distinct ids merged.
    """
    stats = statistics(spark, root, "stat_id", "category_id", "views")
    per_id = first_stat_rows(stats).where(F.col("category_id").isNotNull()).groupBy("category_id").agg(
        total("views").alias("sum_views")
    )
    titles = current_categories(listed_categories(spark, root)).where(F.col("region_code") == region).select(
        F.col("category_id").alias("_id_text"), "title"
    )
    labelled = per_id.withColumn("_id_text", F.col("category_id").cast("string")).join(titles, ["_id_text"], "left")
    return labelled.groupBy("title").agg(
        F.count(F.lit(1)).alias("categories"), F.sum("sum_views").cast("bigint").alias("sum_views")
    )


CATEGORY_TITLE_VIEWS_SQL = """
WITH cats AS (""" + CATEGORY_UPSERT_JOB_SQL + """),
per AS (SELECT category_id, CAST(COALESCE(SUM(views), 0) AS BIGINT) AS sum_views
        FROM (SELECT DISTINCT stat_id, category_id, views FROM video_stats WHERE category_id IS NOT NULL)
        GROUP BY category_id)
SELECT cats.title, COUNT(*) AS categories, CAST(SUM(per.sum_views) AS BIGINT) AS sum_views
FROM per LEFT JOIN cats ON cats.region_code = 'US' AND cats.category_id = CAST(per.category_id AS VARCHAR)
GROUP BY cats.title
"""


def channel_category_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per (channel, category): statistics rows and total views, to see channels spread over categories.

    Rows count once per stat_id; a null category is its own group.  One
    aggregate with a map-side partial step, so the channel holding a tenth of
    all rows is reduced in every task before its keys are shuffled.
    """
    stats = statistics(spark, root, "stat_id", "channel_id", "category_id", "views")
    return first_stat_rows(stats).groupBy("channel_id", "category_id").agg(
        F.count(F.lit(1)).alias("row_count"), total("views").alias("sum_views")
    )


CHANNEL_CATEGORY_MIX_SQL = """
SELECT channel_id, category_id, COUNT(*) AS row_count, CAST(COALESCE(SUM(views), 0) AS BIGINT) AS sum_views
FROM (SELECT DISTINCT stat_id, channel_id, category_id, views FROM video_stats)
GROUP BY channel_id, category_id
"""
