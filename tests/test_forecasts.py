import os
from statistics import median

import pytest
from pyspark.sql import functions as F

from clipstream.plans import forecasts
from clipstream.sources.tables import VIDEO_STATS, read_table
from tests.conftest import data_root
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_every_later_snapshot_has_a_forecast(spark, scale):
    root = os.path.join(data_root(), scale)
    found = forecasts.view_forecast_job(spark, root)
    assert_same(found.drop("forecast_views"), root, forecasts.FORECAST_ROWS_SQL)
    assert found.where("forecast_views IS NULL OR isnan(forecast_views) OR forecast_views < previous_views").count() == 0


def test_forecasts_err_far_less_than_the_last_known_views(spark, sf01):
    rows = forecasts.view_forecast_job(spark, sf01).collect()
    error = lambda column: median(abs(r[column] - r.views) / max(r.views, 1) for r in rows)
    assert error("forecast_views") < 0.25 * error("previous_views")


def test_own_and_later_counters_do_not_matter(spark, sf001, scratch):
    before = {r.stat_id: r.forecast_views for r in forecasts.view_forecast_job(spark, sf001).collect()}
    late = F.col("snapshot_time") >= "2024-03-15"
    changed = read_table(spark, sf001, VIDEO_STATS).withColumn("views", F.when(late & (F.col("views") >= 0), F.col("views") * 7 + 3).otherwise(F.col("views")))
    changed.write.parquet(f"{scratch}/video_stats.parquet")
    firsts = changed.where(late).groupBy("video_id").agg(F.min("snapshot_time").alias("snapshot_time"))
    after = forecasts.view_forecast_job(spark, scratch)
    same = after.where(~late).unionByName(after.join(firsts, ["video_id", "snapshot_time"], "left_semi").select(after.columns)).collect()
    assert len(same) > 50 and all(before[r.stat_id] == r.forecast_views for r in same)


def test_without_history_videos_go_on_at_their_own_rate(spark, scratch):
    # Snapshots made up for this test; the second and third share a moment.
    rows = [(1, "a", "2024-03-02 00:00:00", 100), (2, "a", "2024-03-02 10:00:00", 150), (3, "a", "2024-03-02 10:00:00", 200), (4, "a", "2024-03-02 15:00:00", 0)]
    table = spark.createDataFrame(rows, "stat_id long, video_id string, snapshot_time string, views long")
    table.withColumn("snapshot_time", F.to_timestamp("snapshot_time")).write.parquet(f"{scratch}/video_stats.parquet")
    found = forecasts.view_forecast_job(spark, scratch).select("stat_id", "previous_views", "forecast_views").collect()
    assert sorted(map(tuple, found)) == [(2, 100, 100.0), (3, 100, 100.0), (4, 200, 250.0)]
