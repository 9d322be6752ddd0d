import os
from datetime import timezone

import pytest
from pyspark.sql import functions as F

from clipstream.operators.upsert import insert_absent
from clipstream.plans import categories, charts, micro_batches, trends
from clipstream.sources.category_docs import category_items
from clipstream.sources.tables import VIDEO_STATS, read_table
from clipstream.streaming import surges
from clipstream.streaming.number_source import number_source_stream
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (charts.category_likes_ranking_job, charts.CATEGORY_LIKES_RANKING_JOB_SQL),
    (charts.daily_top_videos_job, charts.DAILY_TOP_VIDEOS_JOB_SQL),
    (charts.trending_tags_job, charts.TRENDING_TAGS_JOB_SQL),
    (trends.trending_streaks_job, trends.TRENDING_STREAKS_JOB_SQL),
    (trends.tag_suggestions_job, trends.TAG_SUGGESTIONS_JOB_SQL),
    (trends.daily_totals_revisions_job, trends.DAILY_TOTALS_REVISIONS_JOB_SQL),
    (trends.sql_row_function, trends.SQL_ROW_FUNCTION_SQL),
    (categories.category_titles_feed_by_region, categories.CATEGORY_TITLES_FEED_BY_REGION_SQL),
    (micro_batches.trailing_sum_latency, micro_batches.TRAILING_SUM_LATENCY_SQL),
    (surges.view_surge_job, surges.VIEW_SURGE_JOB_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb(spark, scale, query, sql):
    root = os.path.join(data_root(), scale)
    assert_same(query(spark, root), root, sql)


def test_published_revisions_stay_as_they_are(spark, sf001, scratch):
    stats = read_table(spark, sf001, VIDEO_STATS, "stat_id", "category_id", "views", "snapshot_time", "ingested_at")
    revisions, table, key = trends.daily_revisions, f"{scratch}/daily", ["report_day", "category_id", "revision"]
    insert_absent(spark, revisions(stats.where("ingested_at < '2024-02-15'")), table, key)
    first = set(map(tuple, spark.read.parquet(table).collect()))
    insert_absent(spark, revisions(stats), table, key)
    then = set(map(tuple, spark.read.parquet(table).collect()))
    assert first < then == set(map(tuple, revisions(stats).collect()))


def test_numbers_go_on_at_the_next_tick(spark, sf001):
    wanted = read_table(spark, sf001, "operations", "op_id").distinct().count()
    found = sorted(map(tuple, number_source_stream(spark, sf001, rows_per_batch=700).collect()))
    assert [r[0] for r in found] == list(range(wanted))
    assert all(r[1] == 1704067200000 + 1000 * r[0] and 0 <= r[2] <= 100 and r[4] == 10 for r in found)
    assert found == sorted(map(tuple, number_source_stream(spark, sf001).collect()))
    assert len({r[3] for r in found}) > wanted * 0.99


def test_each_small_batch_of_numbers_is_one_file(spark, sf001):
    wanted = read_table(spark, sf001, "operations", "op_id").distinct().count()
    files = number_source_stream(spark, sf001, rows_per_batch=300).select(F.input_file_name(), "seq").groupBy("input_file_name()").agg(F.min("seq").alias("first"))
    assert sorted(r["first"] for r in files.collect()) == list(range(0, wanted, 300))
