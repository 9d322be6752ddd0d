"""Removal of passages that repeat across documents, by Rabin-Karp window hashes.

Every window of ``window_words`` consecutive words gets a polynomial hash of its
words.  Spark groups the hashes into buckets; a window that also starts in a document
with a smaller id is a repeat, and repeated windows merge into maximal intervals that
are cut out.  The first copy of a passage stays where it is.

A passage may stand in a third of all documents.  So each slice of the input sends a
hash only once, for its smallest document; that the slice's other documents repeat it
is already certain and goes straight to those documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipstream.llm.word_hashes import WordHashes, rolled

#: Characters of text whose windows share a bucket, and bytes of text hashed at once.
BUCKET_CHARS = 8_000_000
SLICE_BYTES = 6_000_000
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def _packed(ids: np.ndarray, hashes: np.ndarray, buckets: np.ndarray, known: bool) -> pa.RecordBatch:
    """A row for each bucket with the ids and hashes that fall into it."""
    order = np.argsort(buckets, kind="stable")
    found, starts = np.unique(buckets[order], return_index=True)
    offsets = pa.array(np.append(starts, len(order)), pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, pa.array(x[order])) for x in (ids, hashes.view(np.int64))]
    return pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array([known] * len(found), pa.bool_()), *lists], ["bucket", "known", "ids", "hashes"])


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Ids and texts, ``SLICE_BYTES`` or a little more at a time."""
    for batch in batches:
        ids, texts = batch.column(0).to_numpy(), batch.column(1).cast(pa.binary())
        ends = np.cumsum(np.diff(np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]))
        for part in np.split(np.arange(len(ids)), np.flatnonzero(np.diff(ends // SLICE_BYTES)) + 1):
            if len(part):
                yield ids[part], texts.slice(part[0], len(part)).to_pylist()


def _windows(batches: Iterator[pa.RecordBatch], size: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Window hashes by bucket: one of each in a slice to compare, and the slice's known repeats."""
    seen = WordHashes()
    for ids, texts in _slices(batches):
        hashes, owners = [], []
        for i in np.argsort(ids, kind="stable"):
            hashes.append(rolled(seen.of(texts[i].split()), size))
            owners.append(len(hashes[-1]))
        hashes, owners = np.concatenate(hashes), np.repeat(np.sort(ids), owners)
        order = np.argsort(hashes, kind="stable")
        first = np.append(True, np.diff(hashes[order]) != 0)[: len(order)]
        smallest = owners[order[first]][np.cumsum(first) - 1] if len(order) else owners
        repeats = np.sort(order[owners[order] > smallest])
        firsts = np.sort(order[first])
        high = (hashes[firsts] >> np.uint64(32)).astype(np.int64)
        yield _packed(owners[firsts], hashes[firsts], high * buckets >> 32, False)
        yield _packed(owners[repeats], hashes[repeats], owners[repeats] % buckets, True)


def _repeats(bucket: pa.Table) -> pa.Table:
    """The (id, hash) pairs of a bucket whose hash a smaller id has too."""
    known = bucket.column("known").to_numpy()
    flat = [pa.chunked_array([c.flatten() for c in bucket.filter(pa.array(k)).column(n).chunks], pa.int64()).to_numpy() for k in (known, ~known) for n in ("ids", "hashes")]
    order = np.lexsort((flat[2], flat[3]))
    ids, hashes = flat[2][order], flat[3][order]
    first = np.append(True, np.diff(hashes) != 0)[: len(order)]
    again = ids > ids[first][np.cumsum(first) - 1] if len(order) else first
    return pa.table({"id": pa.array(np.append(flat[0], ids[again]), pa.int64()), "hash": pa.array(np.append(flat[1], hashes[again]), pa.int64())})


def repeated_windows(docs: DataFrame, id_column: str, text_column: str, window_words: int) -> DataFrame:
    """Per document with any: (id, hashes), the hashes of its windows that a smaller id has too."""
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).dropna()
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = 1 + chars // BUCKET_CHARS
    return (
        rows.mapInArrow(lambda b: _windows(b, window_words, buckets), "bucket long, known boolean, ids array<long>, hashes array<long>")
        .groupBy("bucket")
        .applyInArrow(_repeats, "id long, hash long")
        .groupBy("id")
        .agg(F.collect_list("hash").alias("hashes"))
    )


def cut(text: str, repeats: np.ndarray, window_words: int) -> tuple[str, int]:
    """``text`` without the words under a window whose hash is in ``repeats``, and their number.

    White space before a cut stays, that behind it goes with the words.
    """
    raw = text.encode()
    spans = [m.span() for m in _WORD.finditer(raw)]
    windows = rolled(WordHashes().of([raw[i:j] for i, j in spans]), window_words)
    edges = np.zeros(len(spans) + 1, np.int64)
    hit = np.flatnonzero(np.isin(windows, repeats))
    np.add.at(edges, hit, 1)
    np.add.at(edges, hit + window_words, -1)
    gone = np.cumsum(edges[:-1]) > 0
    turns = np.flatnonzero(np.diff(gone, prepend=False, append=False))
    kept, at = [], 0
    for i, j in turns.reshape(-1, 2):
        kept.append(raw[at : spans[i][0]])
        at = spans[j][0] if j < len(spans) else len(raw)
    return b"".join([*kept, raw[at:]]).decode(), int(gone.sum())


def _cut_column(text: Column, hashes: Column, window_words: int) -> Column:
    @F.pandas_udf("text string, n_removed long")
    def cut_texts(texts: pd.Series, repeats: pd.Series) -> pd.DataFrame:
        rows = [(t, 0) if t is None or r is None else cut(t, np.asarray(r, np.int64).view(np.uint64), window_words) for t, r in zip(texts, repeats)]
        return pd.DataFrame(rows, columns=["text", "n_removed"])

    return cut_texts(text, hashes)


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window_words: int = 13, removed_column: str = "n_removed") -> DataFrame:
    """The documents, each without the words that a document with a smaller id has too.

    A word goes if some ``window_words`` consecutive words around it also stand in a
    document with a smaller id; all windows are judged on the texts as they came.
    ``removed_column`` is added: the number of words cut.  Repeats within one document,
    texts shorter than a window, null texts and rows with a null id stay as they are;
    rows that share an id count as one document.
    """
    found = repeated_windows(docs, id_column, text_column, window_words).select(F.col("id").alias("_id"), F.col("hashes").alias("_repeats"))
    done = docs.join(found, F.col(id_column) == F.col("_id"), "left")
    # Out of an array of one, so that no later filter calls the function a second time.
    done = done.select("*", F.explode(F.array(_cut_column(F.col(text_column), F.col("_repeats"), window_words))).alias("_cut"))
    columns = [F.col("_cut.text").alias(c) if c == text_column else F.col(c) for c in docs.columns if c != removed_column]
    return done.select(*columns, F.col("_cut.n_removed").alias(removed_column))
