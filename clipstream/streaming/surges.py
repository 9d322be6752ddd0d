"""Alerts for videos whose views have multiplied since their last known snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from clipstream.operators.upsert import latest_by_key, stored_rows
from clipstream.session import table_path, work_folder
from clipstream.sources.tables import VIDEO_STATS
from clipstream.streaming import jobs
from clipstream.streaming.video_jobs import STATS_SCHEMA

SNAPSHOT = ("snapshot_time", "stat_id")


def surges(rows: DataFrame, known: DataFrame | None, factor: float = 2) -> DataFrame:
    """The rows whose views are at least ``factor`` times those of the newest snapshot that came before.

    ``rows`` count in order of ``ingested_at``, then ``stat_id``, all after
    ``known`` (one snapshot a video).  A copy of a row is never newer than the row
    itself, so re-deliveries raise nothing.
    """
    rows = rows.select("video_id", "ingested_at", *SNAPSHOT, "views")
    if known is not None:
        # Known snapshots have no arrival time, which sorts first.
        rows = rows.unionByName(known.select("video_id", *SNAPSHOT, "views"), allowMissingColumns=True)
    before = Window.partitionBy("video_id").orderBy("ingested_at", "stat_id").rowsBetween(Window.unboundedPreceding, -1)
    found = rows.withColumn("known", F.max(F.struct(*SNAPSHOT, "views")).over(before)).where(
        F.col("ingested_at").isNotNull() & (F.col("snapshot_time") > F.col("known.snapshot_time")) & (F.col("views") >= factor * F.col("known.views"))
    )
    return found.select(
        "stat_id", "video_id", "snapshot_time", "views", F.col("known.stat_id").alias("known_stat_id"), F.col("known.views").alias("known_views")
    )


def view_surge_stream(stats: DataFrame, *, out_path: str, state_path: str, checkpoint: str, factor: float = 2) -> StreamingQuery:
    """Write each micro-batch's surges, and the videos' newest snapshots as the state for later batches.

    Batches must come in order of arrival.  A batch reads only what earlier ones
    stored and replaces its own output when it runs again, so a stop at any point
    neither loses nor repeats an alert.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.where(F.col("views") >= 1).select("video_id", "ingested_at", *SNAPSHOT, "views").persist()
        try:
            stored = stored_rows(spark, state_path)
            if stored is not None:
                stored = latest_by_key(stored.where(F.col("batch_id") < batch_id).drop("batch_id"), ["video_id"], SNAPSHOT)
            surges(rows, stored, factor).write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")
            latest = latest_by_key(rows.drop("ingested_at"), ["video_id"], SNAPSHOT)
            latest.write.mode("overwrite").parquet(f"{state_path}/batch_id={batch_id}")
        finally:
            rows.unpersist()

    return stats.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink).start()


def view_surge_job(spark: SparkSession, root: str, factor: float = 2) -> DataFrame:
    """Alerts of the stream over the statistics that a data folder holds now, as one micro-batch."""
    folder = work_folder(spark, "view-surges")
    # Written as a pattern, the one way in which a stream also reads a table that is a single file.
    stats = spark.readStream.schema(STATS_SCHEMA).parquet(table_path(root, f"{{{VIDEO_STATS}}}"))
    jobs.run_available(view_surge_stream(stats, out_path=f"{folder}/alerts", state_path=f"{folder}/state", checkpoint=f"{folder}/checkpoint", factor=factor))
    return spark.read.parquet(f"{folder}/alerts").drop("batch_id")


VIEW_SURGE_JOB_SQL = """
WITH firsts AS (SELECT DISTINCT stat_id, video_id, snapshot_time, ingested_at, views FROM video_stats WHERE views >= 1),
seen AS (SELECT *, max({'at': snapshot_time, 'id': stat_id, 'views': views})
                     OVER (PARTITION BY video_id ORDER BY ingested_at, stat_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS known
         FROM firsts)
SELECT stat_id, video_id, snapshot_time, views, known.id AS known_stat_id, known.views AS known_views
FROM seen WHERE snapshot_time > known.at AND views >= 2 * known.views
"""
