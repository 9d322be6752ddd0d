import os

import pytest
from pyspark.sql import functions as F
from clipstream.plans import operations as ops
from clipstream.plans import trailing as tr
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (ops.filter_positive, ops.FILTER_POSITIVE_SQL),
    (ops.row_function_filter, ops.ROW_FUNCTION_FILTER_SQL),
    (ops.sink_records, ops.SINK_RECORDS_SQL),
    (ops.generate_constant, ops.GENERATE_CONSTANT_SQL),
    (ops.full_int_sum_by_task, ops.FULL_INT_SUM_BY_TASK_SQL),
    (tr.trailing_sum, tr.TRAILING_SUM_SQL),
    (tr.trailing_sum_by_task, tr.TRAILING_SUM_BY_TASK_SQL),
    (tr.trailing_first_value, tr.TRAILING_FIRST_VALUE_SQL),
    (tr.trailing_window_rows, tr.TRAILING_WINDOW_ROWS_SQL),
    (tr.window_function, tr.WINDOW_FUNCTION_SQL),
    (tr.int_trailing_sum, tr.INT_TRAILING_SUM_SQL),
    (tr.trailing_max_views, tr.TRAILING_MAX_VIEWS_SQL),
    (tr.trailing_max_all_categories, tr.TRAILING_MAX_ALL_CATEGORIES_SQL),
    (tr.channel_trailing_max_views, tr.CHANNEL_TRAILING_MAX_VIEWS_SQL),
    (tr.constant_trailing_sum, tr.CONSTANT_TRAILING_SUM_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb(spark, scale, query, sql):
    root = os.path.join(data_root(), scale)
    assert_same(query(spark, root), root, sql)


# Operations fixture: zero filtered, rows exactly 5 s apart, a tie, a gap longer than the window.
F3_ROWS = [(5, 1000), (0, 2000), (7, 3000), (2, 6000), (-4, 6500), (3, 8000), (1, 8000), (4, 7000), (9, 2500), (6, 20000)]
F3_EXPECTED = sorted(
    [(5, 1000, 1000), (14, 1000, 2500), (21, 1000, 3000), (18, 2500, 6000), (22, 2500, 7000),
     (10, 6000, 8000), (10, 6000, 8000), (6, 20000, 20000)]
)


def test_window_plan_is_partitioned_by_bucket(spark, sf01):
    plan = tr.trailing_sum(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    assert "_bucket" in plan


def test_generators_are_reproducible_and_bounded(spark, sf01):
    a = ops.generate_bounded_int(spark, sf01)
    b = ops.generate_bounded_int(spark, sf01).repartition(3)
    rows_a = sorted(a.collect())
    assert rows_a == sorted(b.collect())
    values = [r.operation for r in rows_a]
    assert min(values) >= 0 and max(values) <= 100
    assert len({r.op_id for r in rows_a}) == len(rows_a)
    c = ops.generate_bounded_int(spark, sf01, seed=7).collect()
    assert sorted(c) != rows_a


def test_generators_are_uniform(spark):
    from clipstream.functions import seeded_full_int, seeded_uniform_int

    ticks = spark.range(1_000_000).select(F.col("id").alias("tick"))
    counts = ticks.groupBy(seeded_uniform_int(F.col("tick"), 0, 100, 42).alias("v")).count().collect()
    assert len(counts) == 101
    assert all(abs(r["count"] - 1_000_000 / 101) < 0.05 * 1_000_000 / 101 for r in counts)
    full = ticks.select(seeded_full_int(F.col("tick"), 42).cast("long").alias("v"))
    bins = full.groupBy(F.floor((F.col("v") + 2**31) / 2**28).alias("b")).count().collect()
    assert len(bins) == 16
    assert all(abs(r["count"] - 1_000_000 / 16) < 0.05 * 1_000_000 / 16 for r in bins)
    neg = full.where("v < 0").count()
    assert abs(neg / 1_000_000 - 0.5) < 0.01


def test_generated_number_window_laws(spark, sf01):
    out = tr.generated_number_window(spark, sf01)
    nums = ops.generate_bounded_int(spark, sf01).where("operation > 0")
    assert out.count() == nums.count()
    again = tr.generated_number_window(spark, sf01)
    assert sorted(out.collect()) == sorted(again.collect())
    assert out.where("sum_of_operations < 1 OR begin_ms > end_ms OR end_ms >= begin_ms + 5000").count() == 0


def test_stamp_arrival_time_within_run(spark, sf01):
    import time

    start = int(time.time() * 1000) - 1
    rows = ops.stamp_arrival_time(spark, sf01).collect()
    end = int(time.time() * 1000) + 1
    assert rows and all(start <= r.processed_ms <= end for r in rows)


@pytest.mark.parametrize("batch_rows", [3, 10000])
def test_frame_function_across_arrow_batches(spark, batch_rows):
    from clipstream.operators.custom import apply_to_trailing_frames

    # Made-up keyed events with ties, a null key and gaps, spread over several buckets.
    rows = [(k, i, (i * 37) % 23000, (i % 9) - 2) for i, k in enumerate(["a", "b", None] * 40)]
    df = spark.createDataFrame(rows, "k string, id long, ts long, v long")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    try:
        out = apply_to_trailing_frames(
            df, time_ms="ts", length_ms=5000, order=["ts", "id"], keys=["k"], bucket_ms=6000,
            fn=lambda f: {"s": int(f["v"].sum()), "first": int(f["id"][0])},
            schema="id long, s long, first long", keep=["id"],
        )
        got = {r.id: (r.s, r.first) for r in out.collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected = {}
    for k, i, ts, _ in rows:
        frame = sorted((t2, i2, v2) for k2, i2, t2, v2 in rows if k2 == k and ts - 5000 < t2 <= ts)
        expected[i] = (sum(x[2] for x in frame), frame[0][1])
    assert got == expected
