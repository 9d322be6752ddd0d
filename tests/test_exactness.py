"""Odd input that must come through unharmed.  All rows here are made up for the tests."""

import time

import pytest
from pyspark.sql import functions as F

from clipstream.functions import csv_fields
from clipstream.operators.custom import accumulate_by_group, apply_to_trailing_frames, combine_by_key, flat_map_rows
from clipstream.operators.upsert import insert_absent
from clipstream.sources.category_docs import parse_body
from clipstream.streaming import jobs

BIG = 2**53 + 1


@pytest.mark.parametrize("line, fields", [
    (",a,b", ["", "a", "b"]), ("a,,b", ["a", "", "b"]), ("a,b,", ["a", "b", ""]), (",,", ["", "", ""]), ('"x,""y""",,z', ['x,"y"', "", "z"]),
])
def test_empty_fields_count_wherever_they_stand(spark, line, fields):
    assert spark.createDataFrame([(line,)], "line string").select(csv_fields("line")).first()[0] == fields


@pytest.mark.parametrize("body, readable", [
    ('{"items": []}', True), ('{"items": [{"id": "1", "snippet": {"assignable": "yes"}}]}', True), ('{"items": []} junk', False),
    ('{"items": []}, {"items": []}', False), ("{'items': []}", False), ("", False), ("  ", False), ('{"items": [', False),
])
def test_a_document_is_one_json_value(spark, body, readable):
    docs = spark.createDataFrame([(body,)], "body string")
    assert (docs.select(parse_body("body")).first()[0] is not None) == readable
    if not readable:
        with pytest.raises(Exception, match="not valid JSON"):
            docs.select(parse_body("body", strict=True)).collect()


def test_user_functions_see_exact_integers_and_nulls(spark):
    rows = spark.createDataFrame([(1, 10, BIG), (1, 20, None)], "k int, t long, v long")
    assert combine_by_key(rows, ["k"], "v", init=int, combine=max, zero=lambda: 0, result_name="m").first().m == BIG
    total = accumulate_by_group(rows, ["k"], init=lambda: 0, aggregate=lambda s, r: s + (r.v or 0), complete=lambda s: s, result_name="s")
    assert total.first().s == BIG
    assert {tuple(r) for r in flat_map_rows(rows, lambda r: [(r.t, r.v)], "t long, v long").collect()} == {(10, BIG), (20, None)}
    last = apply_to_trailing_frames(rows, time_ms="t", length_ms=5, order=["t"], fn=lambda f: {"last": f["v"][-1]}, schema="t long, last long", keep=["t"])
    assert {tuple(r) for r in last.collect()} == {(10, BIG), (20, None)}


def test_a_file_that_comes_a_month_late_loses_and_repeats_nothing(spark, scratch):
    schema = "op_id long, arrived_at timestamp"
    days = ["2024-03-01", "2024-03-02", "2024-02-01", "2024-03-01"]
    for day, ids in zip(days, [[1, 2], [3], [4, 5], [1, 6]]):
        spark.createDataFrame([(i, day) for i in ids], "op_id long, day string").select("op_id", F.to_timestamp("day").alias("arrived_at")).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    for _ in range(2):
        jobs.run_available(jobs.dedup_stream_job(jobs.table_stream(spark, f"{scratch}/in", schema), out_path=f"{scratch}/out", checkpoint=f"{scratch}/state"))
    assert sorted(r.op_id for r in spark.read.parquet(f"{scratch}/out").collect()) == [1, 2, 3, 4, 5, 6]


def test_loading_again_adds_nothing(spark, scratch):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k long, v string")
    for part in (rows.limit(1), rows, rows):
        insert_absent(spark, part, f"{scratch}/t", "k")
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/t").collect()), key=str) == [(1, "a"), (2, None)]
