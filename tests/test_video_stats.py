import os

import pytest

from clipstream.plans import video_stats as vs
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (vs.sum_views_by_category, vs.SUM_VIEWS_BY_CATEGORY_SQL),
    (vs.max_likes_by_category, vs.MAX_LIKES_BY_CATEGORY_SQL),
    (vs.avg_views_by_category, vs.AVG_VIEWS_BY_CATEGORY_SQL),
    (vs.partition_sum_views, vs.PARTITION_SUM_VIEWS_SQL),
    (vs.region_category_totals, vs.REGION_CATEGORY_TOTALS_SQL),
    (vs.channel_latest_views, vs.CHANNEL_LATEST_VIEWS_SQL),
    (vs.video_view_growth, vs.VIDEO_VIEW_GROWTH_SQL),
    (vs.filter_category, vs.FILTER_CATEGORY_SQL),
    (vs.sink_values, vs.SINK_VALUES_SQL),
    (vs.sink_tap, vs.SINK_TAP_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb(spark, scale, query, sql):
    root = os.path.join(data_root(), scale)
    assert_same(query(spark, root), root, sql)


def test_partials_add_up_to_totals(spark, sf01):
    parts = vs.partition_sum_views(spark, sf01).groupBy("category_id").sum("sum_views")
    totals = {r.category_id: r.sum_views for r in vs.sum_views_by_category(spark, sf01).collect()}
    assert {r[0]: r[1] for r in parts.collect()} == totals


def test_max_likes_floor_and_overflow(spark):
    rows = [(1, 10, -3, 5_000_000_000), (2, 10, None, 1), (3, 11, 7, 2), (3, 11, 7, 2), (4, 12, None, None)]
    df = spark.createDataFrame(rows, "stat_id long, category_id int, likes long, views long")
    from clipstream.operators.aggregates import floored_max, total
    from clipstream.sources.tables import first_stat_rows

    out = {
        r.category_id: (r.m, r.s)
        for r in first_stat_rows(df).groupBy("category_id").agg(floored_max("likes").alias("m"), total("views").alias("s")).collect()
    }
    assert out == {10: (0, 5_000_000_001), 11: (7, 2), 12: (0, 0)}


def test_user_combiner_and_accumulator_match_builtins(spark, sf01):
    assert_same(vs.combiner_aggregate(spark, sf01), sf01, vs.COMBINER_AGGREGATE_SQL)
    assert_same(vs.accumulator_aggregate(spark, sf01), sf01, vs.ACCUMULATOR_AGGREGATE_SQL)


def test_combiner_does_not_depend_on_partitioning(spark):
    from clipstream.operators.custom import combine_by_key

    rows = [(k % 3 if k % 7 else None, v) for k, v in enumerate([5, -2, None, 9, 1, 4, -8, 3, None, 7] * 20)]
    df = spark.createDataFrame(rows, "k int, v long")
    results = []
    for n in (1, 4, 9):
        out = combine_by_key(df.repartition(n), ["k"], "v", init=int, combine=lambda a, b: a + b, zero=lambda: 0,
                             result_name="s")
        results.append(sorted(out.collect(), key=lambda r: (r.k is None, r.k)))
    assert results[0] == results[1] == results[2]
    expected = {}
    for k, v in rows:
        expected[k] = expected.get(k, 0) + (v or 0)
    assert {r.k: r.s for r in results[0]} == expected


def test_accumulator_keeps_a_null_key_as_one_group(spark):
    from clipstream.operators.custom import accumulate_by_group

    rows = [(None, 1), (None, 2), (1, 5), (None, 4), (1, 6)]
    df = spark.createDataFrame(rows, "k int, v long")
    out = accumulate_by_group(df, ["k"], init=lambda: 0, aggregate=lambda s, r: s + int(r.v),
                              complete=lambda s: s, result_name="s")
    assert sorted(map(tuple, out.collect()), key=repr) == sorted([(None, 7), (1, 11)], key=repr)
