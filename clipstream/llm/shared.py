"""Helpers that the corpus operators share: staged tables and text expressions."""

from __future__ import annotations

import tempfile
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipstream.session import shared_folder

#: Characters that separate words, as a Java character class body.
BLANK = r"\x20\x09-\x0D"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def work_folder(df: DataFrame, purpose: str) -> str:
    """A new folder that every executor can reach, for files a job makes on its way.

    It lies under ``spark.checkpoint.dir``.  Only a single-machine session may
    leave that unset; it then gets a temporary folder.
    """
    spark = df.sparkSession
    single_machine = spark.sparkContext.master.split("[")[0] == "local"
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    fallback = tempfile.mkdtemp(prefix="clipstream-") if single_machine and not configured else None
    return shared_folder(spark, purpose, fallback)


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet to a shared folder and read again.

    Cuts the lineage, so that later steps neither repeat the work nor lose it
    with an executor, and tells the optimizer the table's true size.
    """
    path = work_folder(df, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z, and no other letters, in lower case."""
    return F.translate(text, UPPER, LOWER)


def words(text: Column, separators: str = BLANK) -> Column:
    """The words of ``text`` between runs of ``separators``; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), f"[{separators}]+"), lambda w: w != "")


def indexes(first: Column | int, last: Column) -> Column:
    """The integers from ``first`` to ``last``; none if ``last`` is smaller."""
    first = F.lit(first) if isinstance(first, int) else first
    return F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
