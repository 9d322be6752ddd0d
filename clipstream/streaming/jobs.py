"""Structured Streaming jobs over the statistics feed, the operation stream and landing files.

Every job reads a watched folder as a file stream with a declared schema,
keeps its progress and state in a checkpoint folder, and writes idempotently,
so a stop and restart between micro-batches neither loses nor repeats output:

* running totals and maxima keep per-category state in the state store and
  emit, per micro-batch, the new value of each category the batch touched
  (``outputMode("update")``), plus a printed changelog line;
* per-batch sums carry no state and overwrite their batch's rows on a re-run;
* trailing windows keep one bucket of events per group state
  (``clipstream.streaming.trailing_state``);
* ingest jobs parse whole landing files inside the stream and append
  accepted rows and quarantined lines per batch.

``run_available`` drives a job over what the folder holds now and stops,
which is how back-fills and tests run them; on a cluster the same queries run
with a processing-time trigger.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clipstream.functions import epoch_ms, labelled_line
from clipstream.sources import landing
from clipstream.streaming.trailing_state import CHECK_MS, trailing_stream

TOTALS_LABEL = "PERSISTENT AGGREGATE RESULTS"
BATCH_LABEL = "AGGREGATE RESULTS"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
PARTITIONS = "spark.sql.shuffle.partitions"


# ---------------------------------------------------------------- sources


def table_stream(spark: SparkSession, folder: str, schema: StructType | str, files_per_batch: int = 1) -> DataFrame:
    """A folder of Parquet files as a stream, ``files_per_batch`` files per micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def landing_file_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Landing CSV files as a stream of whole files: ``file_path`` (relative to ``folder``) and ``content``.

    Files are read as text with a declared all-text schema, one row per file,
    so every file's header travels with its lines.
    """
    base = folder.rstrip("/") + "/"
    raw = (
        spark.readStream.schema("value string")
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .text(folder, wholetext=True)
    )
    path = F.regexp_replace(F.col("_metadata.file_path"), r"^file:", "")
    rel = F.when(path.startswith(base), F.substring(path, len(base) + 1, 1 << 30)).otherwise(path)
    return raw.select(rel.alias("file_path"), F.col("value").alias("content"))


def first_copies(stream: DataFrame, key: str) -> DataFrame:
    """Drop re-delivered copies of ``key`` inside the stream, however late either copy comes.

    The state holds every id seen and never expires, since a back-filled file may be
    months old.  For long streams keep it on disk (Spark's RocksDB state store).
    """
    return stream.dropDuplicates([key])


def parsed_landing_rows(files: DataFrame) -> DataFrame:
    """Every line of streamed landing files, typed and classified like the batch ingest."""
    return landing.classify(landing.typed_fields(landing.split_files(files)))


# ---------------------------------------------------------------- sinks


def _start(
    df: DataFrame, checkpoint: str, mode: str, batch_fn: Callable[[DataFrame, int], None], every_ms: int = 0, tasks: int | None = None
) -> StreamingQuery:
    """Start a query whose state, if any, is kept on disk (RocksDB), which timers need.

    Every micro-batch saves the state of every shuffle partition, with or without rows, so
    small batches need few: ``tasks`` of them, or as many as the session sets.
    """
    conf = df.sparkSession.conf
    conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    usual = conf.get(PARTITIONS)
    conf.set(PARTITIONS, tasks or usual)
    try:
        trigger = df.writeStream.trigger(processingTime=f"{every_ms} milliseconds")
        return trigger.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(batch_fn).start()
    finally:
        conf.set(PARTITIONS, usual)


def run_available(query: StreamingQuery) -> None:
    """Process everything available now, then stop the query (re-raising its failure, if any)."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def run_until(query: StreamingQuery, done: Callable[[dict], bool], batches: int = 2) -> None:
    """Stop the query after so many batches for whose progress reports ``done`` holds.

    Where it matters that a batch is new, one does not do: after a restart, the first batch
    may be one that was cut off before.
    """
    found = set()
    try:
        while query.isActive and len(found) < batches:
            time.sleep(0.1)
            last = query.lastProgress
            if last and done(last):
                found.add(last["batchId"])
    finally:
        query.stop()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def run_to_end(start: Callable[[bool], StreamingQuery]) -> None:
    """Run a trailing-window job over what its source holds, last frames included.

    ``start`` starts the job; its argument tells whether to release pending frames.  The
    job first takes in all input; then it is started again from its checkpoint until every
    group's timer has gone off.
    """
    run_until(start(False), lambda p: all(s["startOffset"] == s["endOffset"] for s in p["sources"] if "RatePerMicroBatch" not in s["description"]))
    last = datetime.now(timezone.utc) + timedelta(milliseconds=CHECK_MS)
    run_until(start(True), lambda p: datetime.fromisoformat(p["timestamp"]) > last)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``batch_id=N``, replacing them if the batch re-runs."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def _together(df: DataFrame, *writes: Callable[[], None]) -> None:
    """Do a micro-batch's writes side by side: each is short, and mostly waits for Spark and the file system."""
    with ThreadPoolExecutor(len(writes)) as pool:
        started = [pool.submit(inheritable_thread_target(df.sparkSession)(write)) for write in writes]
    for write in started:
        write.result()


def _write_lines(df: DataFrame, line: str, path: str, batch_id: int) -> None:
    """Write one micro-batch's rendered lines as text under ``batch_id=N``, replacing them on a re-run."""
    df.select(F.col(line).alias("value")).write.mode("overwrite").text(f"{path}/batch_id={batch_id}")


# ---------------------------------------------------------------- running aggregates


def running_aggregate_job(
    rows: DataFrame,
    *,
    key: str,
    value: str,
    name: str,
    how: str,
    batch_col: str,
    out_path: str,
    lines_path: str,
    checkpoint: str,
    floor: int | None = None,
    tasks: int | None = None,
) -> StreamingQuery:
    """Keep a running per-key total or maximum as checkpointed state and emit its changelog.

    Each micro-batch writes the new value of every key it touched, with the
    batch's ``batch_col`` value (its largest, as batches arrive in order), and
    the printed line ``PERSISTENT AGGREGATE RESULTS: [key, value]``.
    """
    v = F.col(value).cast("bigint")
    agg = F.coalesce(F.sum(v), F.lit(0)) if how == "sum" else F.max(v)
    state = rows.groupBy(key).agg(agg.alias(name), F.max(batch_col).alias(batch_col))
    if floor is not None:
        state = state.withColumn(name, F.greatest(F.coalesce(F.col(name), F.lit(floor)), F.lit(floor)))
    state = state.withColumn(name, F.col(name).cast("bigint"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(batch_col, key, name).persist()
        try:
            lines = out.select(labelled_line(TOTALS_LABEL, key, name).alias("line"))
            _together(out, lambda: _write_batch(out, out_path, batch_id), lambda: _write_lines(lines, "line", lines_path, batch_id))
        finally:
            out.unpersist()

    return _start(state, checkpoint, "update", sink, tasks=tasks)


def batch_sum_job(
    rows: DataFrame,
    *,
    batch_col: str,
    shard: str,
    key: str,
    value: str,
    out_path: str,
    lines_path: str,
    checkpoint: str,
    tasks: int | None = None,
) -> StreamingQuery:
    """Sum ``value`` per (batch, shard, key) inside each micro-batch, carrying nothing between batches.

    A re-run batch overwrites its own rows; each row is also printed as
    ``AGGREGATE RESULTS: [key, sum]``.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy(batch_col, shard, key).agg(
            F.coalesce(F.sum(F.col(value).cast("bigint")), F.lit(0)).cast("bigint").alias("sum_views")
        ).persist()
        try:
            lines = sums.select(labelled_line(BATCH_LABEL, key, "sum_views").alias("line"))
            _together(sums, lambda: _write_batch(sums, out_path, batch_id), lambda: _write_lines(lines, "line", lines_path, batch_id))
        finally:
            sums.unpersist()

    return _start(rows, checkpoint, "append", sink, tasks=tasks)


# ---------------------------------------------------------------- trailing windows


def trailing_window_job(
    events: DataFrame,
    *,
    time_ms: str,
    value: str,
    length_ms: int,
    how: str,
    keys: list[str],
    ids: list[str],
    lag_ms: int,
    out_path: str,
    checkpoint: str,
    late_path: str | None = None,
    line: Callable[[DataFrame], DataFrame] | None = None,
    lines_path: str | None = None,
    tag: str | None = None,
    final: bool = False,
    every_ms: int = CHECK_MS,
    tasks: int | None = None,
) -> StreamingQuery:
    """Per accepted event, the trailing aggregate; late events go to a quarantine folder.

    A micro-batch starts every ``every_ms``, with or without events; with 0, as soon as the
    last one is done, which suits a job that works through a backlog and is then stopped.

    ``final`` also releases frames that the watermark has not passed (see ``run_to_end``).
    ``tag`` adds a ``source`` column naming the producing component to the results.
    """
    results = trailing_stream(
        events, time_ms=time_ms, value=value, length_ms=length_ms, how=how, keys=keys, ids=ids, lag_ms=lag_ms, final=final
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if batch_id and batch.isEmpty():
                return
            ok = batch.where(~F.col("late")).drop("late", "watermark_ms")
            if tag is not None:
                ok = ok.withColumn("source", F.lit(tag))
            _write_batch(ok, out_path, batch_id)
            if late_path is not None:
                _write_batch(batch.where(F.col("late")).drop("late", "value", "begin_ms"), late_path, batch_id)
            if line is not None and lines_path is not None:
                _write_lines(line(ok), "line", lines_path, batch_id)
        finally:
            batch.unpersist()

    return _start(results, checkpoint, "append", sink, every_ms, tasks)


# ---------------------------------------------------------------- ingest, dedup, stamping


def landing_ingest_stream_job(
    files: DataFrame, *, checkpoint: str, accepted_path: str | None = None, quarantine_path: str | None = None, scan_path: str | None = None
) -> StreamingQuery:
    """Parse landing files as they arrive: accepted rows and quarantined lines, per micro-batch.

    ``scan_path`` gets every data line, typed.  Only the outputs that have a path are written.
    The checkpoint records which files were read, so a restart neither skips
    nor re-reads a file; a re-run batch overwrites its own output.
    """
    rows = parsed_landing_rows(files)

    status, video = F.col("status"), landing.VIDEO_COLUMNS
    outputs = {
        accepted_path: lambda lines: lines.where(status == landing.ACCEPTED).select(*video),
        quarantine_path: lambda lines: lines.where(status == landing.QUARANTINED).select("file_path", "line_no", F.col("line").alias("text"), "reason"),
        scan_path: lambda lines: lines.where(~status.isin(landing.HEADER, landing.BLANK)).select(*video),
    }
    outputs.pop(None, None)

    def sink(batch: DataFrame, batch_id: int) -> None:
        if len(outputs) > 1:
            batch = batch.persist()
        try:
            _together(batch, *[partial(_write_batch, part(batch), path, batch_id) for path, part in outputs.items()])
        finally:
            batch.unpersist()

    return _start(rows, checkpoint, "append", sink)


def dedup_stream_job(ops: DataFrame, *, out_path: str, checkpoint: str) -> StreamingQuery:
    """Append each op_id once, however often it is re-delivered; survives restarts via the checkpoint."""
    firsts = first_copies(ops, "op_id")
    return firsts.writeStream.outputMode("append").option("checkpointLocation", checkpoint).format("parquet").start(out_path)


def stamp_stream_job(ops: DataFrame, *, out_path: str, checkpoint: str) -> StreamingQuery:
    """Append every operation with the wall-clock milliseconds of the micro-batch that handled it."""
    stamped = ops.withColumn("processed_ms", F.unix_millis(F.current_timestamp()))
    return stamped.writeStream.outputMode("append").option("checkpointLocation", checkpoint).format("parquet").start(out_path)


def peak_line(df: DataFrame) -> DataFrame:
    """``[category_id, max_views, begin_ms, end_ms]`` text lines of trailing-max results."""
    from clipstream.functions import bracket_line

    return df.select(bracket_line("category_id", "value", "begin_ms", "end_ms").alias("line"))


def stats_event_time(rows: DataFrame) -> DataFrame:
    """Publish time as epoch milliseconds, the event time of the statistics windows."""
    return rows.withColumn("t", epoch_ms("publish_time"))
