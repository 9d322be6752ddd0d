"""Streaming jobs against the batch form of their micro-batch rules, across stops and restarts."""

import os
import time

import pandas as pd
import pytest
from clipstream.streaming import jobs


def stage_parquet(spark, frames, folder, start=0):
    """Write each pandas frame as one Parquet file, oldest first, so a file stream reads them in order."""
    os.makedirs(folder, exist_ok=True)
    now = time.time() - 10_000
    for i, pdf in enumerate(frames, start=start):
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        pdf.to_parquet(path, index=False)
        os.utime(path, (now + i, now + i))


def stage_text_files(files, folder, start=0):
    """Write landing files (relative path, lines) under ``folder``, oldest first."""
    now = time.time() - 10_000
    for i, (rel, lines) in enumerate(files, start=start):
        path = os.path.join(folder, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
        os.utime(path, (now + i, now + i))


OPS_SCHEMA = "wave int, op_id long, operation int, ts_ms long"

# Operations fixture in micro-batches: zero and negatives filtered, a tie, a row exactly one second
# behind the watermark (kept), a late row, a gap longer than the window.
F3_WAVES = [
    [(5, 1000), (0, 2000), (7, 3000)],
    [(2, 6000), (-4, 6500), (3, 8000), (1, 8000)],
    [(4, 7000)],
    [(9, 2500)],
    [(6, 20000)],
]


def _f3_frames():
    frames, op_id = [], 0
    for wave, rows in enumerate(F3_WAVES):
        recs = []
        for op, ts in rows:
            op_id += 1
            recs.append((wave, op_id, op, ts))
        frames.append(pd.DataFrame(recs, columns=["wave", "op_id", "operation", "ts_ms"]).astype(
            {"wave": "int32", "op_id": "int64", "operation": "int32", "ts_ms": "int64"}))
    return frames


def test_last_frames_come_out_once_across_restarts(spark, scratch):
    frames, src = _f3_frames(), f"{scratch}/ops"

    def run():
        stream = jobs.table_stream(spark, src, OPS_SCHEMA).where("operation > 0")
        jobs.run_to_end(lambda final: jobs.trailing_window_job(
            stream, time_ms="ts_ms", value="operation", length_ms=5000, how="sum", keys=[], ids=["op_id"],
            lag_ms=1000, out_path=f"{scratch}/out", checkpoint=f"{scratch}/ckpt", final=final,
        ))
        return sorted((r.op_id, r.value) for r in spark.read.parquet(f"{scratch}/out").collect())

    stage_parquet(spark, frames[:2], src)
    assert run() == [(1, 5), (3, 12), (4, 9), (6, 6), (7, 6)]
    assert run() == [(1, 5), (3, 12), (4, 9), (6, 6), (7, 6)]
    stage_parquet(spark, frames[2:], src, start=2)
    # What has come out stands; the events still count in later frames.
    assert run() == [(1, 5), (3, 12), (4, 9), (6, 6), (7, 6), (8, 13), (10, 6)]


def _landing_files(root):
    df = pd.read_parquet(os.path.join(root, "landing_lines.parquet")).sort_values(["file_path", "line_no"])
    return [(p, g.line.tolist()) for p, g in df.groupby("file_path", sort=True)]


def test_dedup_stream_emits_each_id_once(spark, sf001, scratch):
    ops = pd.read_parquet(os.path.join(sf001, "operations.parquet"), dtype_backend="numpy_nullable").sort_values("arrived_at").reset_index(drop=True)
    ops["wave"] = ops.index // 200
    frames = [g.drop(columns=["wave"]) for _, g in ops.groupby("wave")]
    src = f"{scratch}/ops"
    stage_parquet(spark, frames, src)
    schema = "op_id long, task_id int, operation int, ts_ms long, arrived_at timestamp"
    q = jobs.dedup_stream_job(jobs.table_stream(spark, src, schema), out_path=f"{scratch}/out", checkpoint=f"{scratch}/ckpt")
    jobs.run_available(q)
    out = spark.read.parquet(f"{scratch}/out")
    assert out.count() == out.select("op_id").distinct().count() == ops.op_id.nunique()


def test_shared_folder_lives_under_the_checkpoint_dir(spark):
    from clipstream.session import shared_folder

    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    a, b = shared_folder(spark, "stage"), shared_folder(spark, "stage")
    assert a != b and a.startswith(root.rstrip("/")) and "/stage-" in a


def test_dedup_stream_survives_restart_with_late_replays(spark, sf001, scratch):
    ops = pd.read_parquet(os.path.join(sf001, "operations.parquet"), dtype_backend="numpy_nullable")
    ops = ops.drop_duplicates("op_id").sort_values("arrived_at").reset_index(drop=True)
    first, second = ops.iloc[:400], ops.iloc[400:]
    replays = first.iloc[::7]  # made-up re-deliveries of already emitted ids, arriving after the restart
    src, out, ckpt = f"{scratch}/ops", f"{scratch}/out", f"{scratch}/ckpt"
    schema = "op_id long, task_id int, operation int, ts_ms long, arrived_at timestamp"
    stage_parquet(spark, [first], src)
    jobs.run_available(jobs.dedup_stream_job(jobs.table_stream(spark, src, schema), out_path=out, checkpoint=ckpt))
    stage_parquet(spark, [replays, second], src, start=1)
    jobs.run_available(jobs.dedup_stream_job(jobs.table_stream(spark, src, schema), out_path=out, checkpoint=ckpt))
    result = spark.read.parquet(out)
    assert result.count() == result.select("op_id").distinct().count() == len(ops)
