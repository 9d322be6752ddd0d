"""Sinks: tagging records with their producer, text renderings and labelled taps.

Sinks write from the executors (``DataFrame.write`` / ``writeStream``); nothing
is printed on, or collected to, the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipstream.session import work_folder


def tag_source(df: DataFrame, component: str) -> DataFrame:
    """Add ``source``: the name of the component that produced the rows."""
    return df.withColumn("source", F.lit(component))


def write_records(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Write rows to a folder that reads back as the same multiset of rows."""
    df.write.mode(mode).format(fmt).save(path)


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write rows to a new shared folder and return them as that folder holds them."""
    path = work_folder(df.sparkSession, purpose)
    write_records(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_lines(df: DataFrame, line: Column | str, path: str, mode: str = "overwrite") -> None:
    """Write one text line per row."""
    col = F.col(line) if isinstance(line, str) else line
    df.select(col.alias("value")).write.mode(mode).text(path)


def tap(df: DataFrame, line: Column | str, side_path: str, mode: str = "append") -> DataFrame:
    """Write a labelled copy of the rows to a text side output and pass them on unchanged.

    The rows are persisted so that the side output and the main sink see one
    evaluation; the caller unpersists once the main sink is written.
    """
    df = df.persist()
    write_lines(df, line, side_path, mode=mode)
    return df
