"""Forecasts of a video's views at its next snapshot, learned from how videos grew before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clipstream.sources.tables import VIDEO_STATS, first_stat_rows, read_table

#: Videos with this many earlier snapshots or more share one growth factor.
STEPS = 10
MICROS_AN_HOUR = 3_600_000_000


def with_expected_gain(stats: DataFrame) -> DataFrame:
    """Each row that has an earlier one, with ``previous_views``, ``step`` and the gain to expect if growth stays as it was.

    Where a video has one earlier moment only, its rate is unknown; the gain is then in
    proportion to its views and to the hours passed (step 0).
    """
    at = F.unix_micros("snapshot_time")
    earlier = Window.partitionBy("video_id").orderBy(at).rangeBetween(Window.unboundedPreceding, -1)
    snapshot = F.struct(at.alias("at"), "stat_id", "views")
    rows = stats.where("views >= 0").select(
        "*", F.max(snapshot).over(earlier).alias("last"), F.min(snapshot).over(earlier).alias("first"), F.count("*").over(earlier).alias("known")
    )
    passed, watched = at - F.col("last.at"), F.col("last.at") - F.col("first.at")
    steady = (F.col("last.views") - F.col("first.views")) * (passed / F.nullif(watched, F.lit(0)))
    return rows.where("last IS NOT NULL").select(
        *stats.columns,
        F.col("last.views").alias("previous_views"),
        F.when(watched == 0, 0).otherwise(F.least("known", F.lit(STEPS))).cast("int").alias("step"),
        F.coalesce(steady, F.col("last.views") * (passed / MICROS_AN_HOUR)).alias("expected_gain"),
    )


def growth_factors(history: DataFrame) -> DataFrame:
    """Per step, the median of true to expected gain; at most ``STEPS`` + 1 rows."""
    ratio = (F.col("views") - F.col("previous_views")) / F.col("expected_gain")
    return history.where("expected_gain > 0").groupBy("step").agg(F.percentile_approx(ratio, 0.5).alias("factor"))


def view_forecast_job(spark: SparkSession, root: str, cut: str = "2024-03-01 00:00:00") -> DataFrame:
    """Every snapshot from ``cut`` (UTC) on that has an earlier one, with the views that were to be expected.

    The factors come from snapshots before the cut only, and a forecast sees nothing of its
    own or later counters.  It is never below the views known before.  Without anything to
    learn from, videos go on at their own rate, and those without a rate stay as they are.
    """
    stats = first_stat_rows(read_table(spark, root, VIDEO_STATS, "stat_id", "video_id", "snapshot_time", "views"))
    history = with_expected_gain(stats)
    start = F.unix_micros("snapshot_time") >= F.unix_micros(F.to_timestamp(F.lit(f"{cut}+00:00")))
    factor = F.coalesce("factor", F.when(F.col("step") == 0, 0.0).otherwise(1.0))
    forecast = F.col("previous_views") + F.greatest(factor * F.col("expected_gain"), F.lit(0.0))
    asked = history.where(start).join(F.broadcast(growth_factors(history.where(~start))), "step", "left")
    return asked.select("stat_id", "video_id", "snapshot_time", "views", "previous_views", forecast.alias("forecast_views"))


FORECAST_ROWS_SQL = """
WITH counted AS (SELECT DISTINCT stat_id, video_id, snapshot_time, views FROM video_stats WHERE views >= 0),
paired AS (SELECT c.*, (SELECT p.views FROM counted p WHERE p.video_id = c.video_id AND p.snapshot_time < c.snapshot_time
                        ORDER BY p.snapshot_time DESC, p.stat_id DESC LIMIT 1) AS previous_views FROM counted c)
SELECT * FROM paired WHERE previous_views IS NOT NULL AND snapshot_time >= '2024-03-01'
"""
