import os

import pytest

from clipstream.plans import stats_tables as st
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (st.stats_merge_job, st.STATS_MERGE_JOB_SQL),
    (st.latest_video_stats_job, st.LATEST_VIDEO_STATS_JOB_SQL),
    (st.stats_clean_split, st.STATS_CLEAN_SPLIT_SQL),
    (st.stats_validation_report, st.STATS_VALIDATION_REPORT_SQL),
    (st.category_views_report, st.CATEGORY_VIEWS_REPORT_SQL),
    (st.category_title_views, st.CATEGORY_TITLE_VIEWS_SQL),
    (st.channel_category_mix, st.CHANNEL_CATEGORY_MIX_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb(spark, scale, query, sql):
    root = os.path.join(data_root(), scale)
    assert_same(query(spark, root), root, sql)


def test_merge_job_is_idempotent_across_reruns(spark, sf01, scratch):
    from clipstream.operators.upsert import stored_rows

    stats = st.statistics(spark, sf01)
    root = f"{scratch}/stats"
    hours = stats.where("ingested_at < '2024-02-01'")
    st.run_stats_merge(spark, hours, root)
    st.run_stats_merge(spark, hours, root)
    st.run_stats_merge(spark, stats, root)
    table = stored_rows(spark, root)
    assert table.count() == table.select("stat_id").distinct().count() == stats.select("stat_id").distinct().count()


def test_latest_upsert_ignores_older_late_snapshots(spark, sf01, scratch):
    stats = st.statistics(spark, sf01)
    root = f"{scratch}/latest"
    st.run_latest_video_stats(spark, stats.where("snapshot_time >= '2024-02-10'"), root)
    st.run_latest_video_stats(spark, stats.where("snapshot_time < '2024-02-10'"), root)
    got = sorted(st.latest_video_stats(spark, root).select("video_id", "stat_id", "views").collect())
    want = sorted(st.latest_video_stats_job(spark, sf01).select("video_id", "stat_id", "views").collect())
    assert got == want


def test_clean_split_writes_both_tables(spark, sf01, scratch):
    stats = st.statistics(spark, sf01)
    st.run_stats_clean_split(stats, f"{scratch}/clean", f"{scratch}/quarantine")
    clean = spark.read.parquet(f"{scratch}/clean")
    quarantine = spark.read.parquet(f"{scratch}/quarantine")
    assert clean.count() + quarantine.count() == stats.select("stat_id").distinct().count()
    assert quarantine.where("reason IS NULL").count() == 0
    assert set(clean.columns) == set(stats.columns)
