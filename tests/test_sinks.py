from clipstream.operators.sinks import tap, write_lines, write_records
from clipstream.plans import operations as ops
from clipstream.plans import video_stats as vs


def test_records_round_trip(spark, sf01, scratch):
    records = ops.sink_records(spark, sf01)
    write_records(records, f"{scratch}/records")
    back = spark.read.parquet(f"{scratch}/records")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, records.collect()))
    assert sorted(map(tuple, back.drop("source").collect())) == sorted(
        map(tuple, spark.read.parquet(f"{sf01}/operations.parquet").select(*ops.OPERATION_COLUMNS).collect())
    )


def test_value_lines_written_as_text(spark, sf01, scratch):
    values = vs.sink_values(spark, sf01)
    write_lines(values, "line", f"{scratch}/lines")
    text = sorted(r.value for r in spark.read.text(f"{scratch}/lines").collect())
    assert text == sorted(r.line for r in values.collect())
    assert all(t.startswith("[") and t.endswith("]") and t.count(", ") == 3 for t in text)


def test_tap_writes_side_output_and_passes_rows_on(spark, sf01, scratch):
    totals = vs.sink_tap(spark, sf01)
    passed = tap(totals, "line", f"{scratch}/side")
    try:
        write_records(passed.drop("line"), f"{scratch}/main")
    finally:
        passed.unpersist()
    side = sorted(r.value for r in spark.read.text(f"{scratch}/side").collect())
    assert side == sorted(r.line for r in totals.collect())
    main = sorted(map(tuple, spark.read.parquet(f"{scratch}/main").collect()))
    assert main == sorted(map(tuple, vs.sum_views_by_category(spark, sf01).collect()))


def test_title_feed_round_trip(spark, sf01, scratch):
    from clipstream.plans import categories as cat

    feed = cat.title_feed_job(spark, sf01, ticks=500)
    write_records(feed, f"{scratch}/feed")
    back = spark.read.parquet(f"{scratch}/feed")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, feed.collect()))
