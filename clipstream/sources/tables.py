"""Readers for the Parquet tables the jobs consume, and their first-copy views.

Two feeds deliver at least once: ``video_stats`` repeats a ``stat_id`` and
``operations`` repeats an ``op_id``, always with identical values.  Every
count or sum must see one copy per id, so those jobs go through
``first_stat_rows`` / ``first_arrivals``.  Both select the needed columns
first, so the de-duplicating shuffle moves only those columns; maxima and
minima are idempotent and skip it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clipstream.session import table_path

VIDEO_STATS = "video_stats"
LANDING_LINES = "landing_lines"
CATEGORY_DOCS = "category_docs"
OPERATIONS = "operations"
INT_READINGS = "int_readings"


def read_table(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """One table of a data folder, optionally pruned to ``columns`` at the scan."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def first_copies(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """One row per ``key``: copies of a key repeat every value, so any copy is the first.

    Planned as a hash aggregate on ``key`` with a map-side partial step, so
    repeated copies inside one input split collapse before the shuffle.
    """
    cols = [key, *[c for c in columns if c != key]] if columns else df.columns
    return df.select(*cols).dropDuplicates([key])


def first_stat_rows(stats: DataFrame, *columns: str) -> DataFrame:
    """The statistics feed with one row per ``stat_id``."""
    return first_copies(stats, "stat_id", *columns)


def first_arrivals(ops: DataFrame, *columns: str) -> DataFrame:
    """The operations stream with one row per ``op_id``."""
    return first_copies(ops, "op_id", *columns)
