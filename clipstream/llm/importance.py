"""Quality selection by importance resampling.

Two generative models count hashed words and word pairs: one the good documents, one
all documents.  The log of the ratio of their probabilities says how much more typical
a document is of the good ones.  Adding Gumbel noise and taking the k largest draws k
documents without replacement, with chances in proportion to that ratio.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipstream.llm.shared import staged
from clipstream.llm.word_hashes import WordHashes, rolled

BITS = 16
#: So many rows may be sorted in one task.
FEW = 100_000


def _buckets(text: str | None, seen: WordHashes) -> np.ndarray:
    """Buckets of the words and word pairs of a text."""
    hashes = seen.of((text or "").encode().split())
    return (np.concatenate([hashes, rolled(hashes, 2)]) >> np.uint64(64 - BITS)).astype(np.int64)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word and pair counts of one partition: of all documents, and of the good ones."""
    totals, seen = np.zeros((2, 1 << BITS), np.int64), WordHashes()
    for batch in batches:
        for text, good in zip(batch.column("text"), batch.column("good").to_pylist()):
            found = _buckets(text.as_py(), seen)
            np.add.at(totals[0], found, 1)
            if good:
                np.add.at(totals[1], found, 1)
    used = np.flatnonzero(totals[0])
    yield pa.RecordBatch.from_arrays([pa.array(used), *[pa.array(t[used]) for t in totals]], ["bucket", "n_all", "n_good"])


def log_ratios(docs: DataFrame, good: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> np.ndarray:
    """For each bucket the log of its probability in good documents over that in all.

    ``good`` holds the ids of the documents known to be good.
    """
    # Labels grow with the corpus, so they are never broadcast.
    marked = good.select(F.col(id_column).alias("_id")).distinct().hint("merge")
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(marked, F.col("id") == F.col("_id"), "left")
    counted = rows.select("text", F.col("_id").isNotNull().alias("good")).mapInArrow(_counts, "bucket long, n_all long, n_good long").groupBy("bucket").agg(F.sum("n_all").alias("n_all"), F.sum("n_good").alias("n_good")).toPandas()
    n = np.ones((2, 1 << BITS))
    n[:, counted.bucket.to_numpy(np.int64)] += counted[["n_good", "n_all"]].to_numpy(float).T
    return np.log(n[0] / n[0].sum()) - np.log(n[1] / n[1].sum())


def _largest(scored: DataFrame, k: int) -> DataFrame:
    """``scored`` with ``kept``: whether ``key`` is among the ``k`` largest, ties by the smaller id.

    Counts the keys by range, and again in the range that holds the k-th, until few are left.
    """
    low, high, left = *scored.agg(F.min("key"), F.max("key")).first(), k
    if low is None or k <= 0:
        return scored.withColumn("kept", F.lit(False))
    while True:
        inside = scored.filter(F.col("key").between(low, high))
        width = (high - low) / 1000
        if width <= 0 or low + width == low or inside.count() <= FEW:
            break
        counts = sorted(inside.groupBy(F.floor((F.col("key") - low) / width).alias("bin")).agg(F.count("*"), F.min("key"), F.max("key")).collect(), reverse=True)
        for _, n, lowest, highest in counts:
            low, high = lowest, highest
            if n >= left:
                break
            left -= n
    last = inside.orderBy(F.desc("key"), "id").limit(left).agg(F.min(F.struct("key", (-F.col("id")).alias("id"))).alias("x")).first().x
    return scored.withColumn("kept", (F.col("key") > last.key) | ((F.col("key") == last.key) & (-F.col("id") >= last.id)))


def resample(docs: DataFrame, good: DataFrame, share: float, id_column: str = "doc_id", text_column: str = "text", seed: int = 42) -> DataFrame:
    """One row per document: (id, log_weight, key, kept), ``share`` of all rows being kept.

    ``log_weight`` is the log importance weight and ``key`` the same with Gumbel noise,
    seeded by the id, or by the text where the id is null.  Null and empty texts weigh
    nothing (0).  Repeated rows get one key and are kept together.
    """
    ratios = log_ratios(docs, good, id_column, text_column)

    @F.pandas_udf("double")
    def weigh(texts: pd.Series) -> pd.Series:
        seen = WordHashes()
        return pd.Series([float(ratios[_buckets(t, seen)].sum()) for t in texts], dtype=float)

    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id"), 11) + 0.5) / float(1 << 53)
    unnamed = F.lit(1 << 62) + F.shiftrightunsigned(F.xxhash64(text_column), 2)
    scored = docs.select(F.col(id_column).alias("given"), F.coalesce(F.col(id_column), unnamed).alias("id"), weigh(F.col(text_column)).alias("log_weight"))
    scored = staged(scored.withColumn("key", F.col("log_weight") - F.log(-F.log(chance))), "importance")
    return _largest(scored, round(share * scored.count())).select(F.col("given").alias(id_column), "log_weight", "key", "kept")
