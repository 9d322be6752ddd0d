"""The best matching documents for each of many texts, by shared terms.

A term counts more the fewer documents have it, and the more often a document has it for
its length.  A document's score is the sum of what its terms add, in whole numbers, so that
equal documents score the same everywhere.

Documents are searched in blocks.  A block lists for each term the documents that have it,
with a sparse table that tells the largest addition in any stretch of the list.  For a
stretch of documents, the sum of these maxima over an item's terms is a score that none of
them exceeds.  The search takes the most promising stretches first, scores the document
with the largest single addition in each, and goes on with what lies left and right of it.
It ends where no stretch can hold a document good enough for the item's list.

Items are searched for in groups of at most ``ITEMS`` or so, since every task holds their terms.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipstream.llm.shared import staged

ITEMS = 1_000
BLOCK_DOCUMENTS, BLOCK_POSTINGS = 4_096, 1_000_000
#: Stretches looked at together.
_TOGETHER = 256
#: Letters and digits stay, A-Z in lower case; all other ASCII separates terms.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
_NO_ID = np.iinfo(np.int64).max


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order: runs of letters, digits and non-ASCII characters."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def _term_counts(batches: Iterator[pa.RecordBatch], numbers: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Each document's number of terms, and how often it has which of the numbered ones."""
    for batch in batches:
        found = [terms_of(t.as_py()) for t in batch.column("text")]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        codes = np.concatenate([np.zeros(0, np.int64)] + [np.fromiter(map(numbers.get, x, repeat(-1)), np.int64, len(x)) for x in found])
        places = np.repeat(np.arange(len(found)), sizes)[codes >= 0] * len(numbers) + codes[codes >= 0]
        places, counts = np.unique(places, return_counts=True)
        offsets = pa.array(np.searchsorted(places, np.arange(len(found) + 1) * len(numbers)), pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32())) for x in (places % max(1, len(numbers)), counts)]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes), *lists], ["id", "n", "terms", "counts"])


class Block:
    """Documents by ascending id, with a posting list and its range-maximum table for each term."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, documents: np.ndarray, terms: np.ndarray, added: np.ndarray, n_terms: int):
        """``added[i]`` is what ``terms[i]`` adds to the score of the document at place ``documents[i]``."""
        order = np.argsort(ids, kind="stable")
        self.ids, place = ids[order], np.argsort(order)[documents]
        by_term = np.lexsort((place, terms))
        self.documents, self.added = place[by_term], added[by_term]
        self.starts = np.searchsorted(terms[by_term], np.arange(n_terms + 1))
        levels = [np.arange(len(by_term))]
        for half in 2 ** np.arange(int(np.diff(self.starts).max(initial=1)).bit_length() - 1):
            left, right = levels[-1], levels[-1][half:]
            larger = self.added[right] > self.added[left[: len(right)]]
            levels.append(np.concatenate([np.where(larger, right, left[: len(right)]), left[len(right) :]]))
        #: largest[k, i] is the place of the largest addition among the 2**k postings from i on.
        self.largest = np.stack(levels)

    def best(self, terms: np.ndarray, repeats: np.ndarray, scores: np.ndarray, ids: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``top`` best of the given (scores, ids) and this block's documents, for an item's terms."""
        some = self.starts[terms + 1] > self.starts[terms]
        terms, repeats = terms[some], repeats[some][:, None]
        if not len(terms):
            return scores, ids
        before = np.zeros((len(terms), len(self.ids) + 1), np.int64)
        for row, term in zip(before, terms):
            row[self.documents[self.starts[term] : self.starts[term + 1]] + 1] = 1
        before = before.cumsum(axis=1) + self.starts[terms][:, None]

        def bounded(first: np.ndarray, end: np.ndarray) -> np.ndarray:
            """Stretches that hold postings as columns: (first, end, bound, document with the largest addition)."""
            a, b = before[:, first], before[:, end]
            level = np.frexp(np.maximum(b - a, 1))[1] - 1
            left, right = self.largest[level, np.minimum(a, len(self.added) - 1)], self.largest[level, np.maximum(b - (1 << level), 0)]
            at = np.where(self.added[right] > self.added[left], right, left)
            most = self.added[at] * repeats * (b > a)
            document = self.documents[at[most.argmax(axis=0), np.arange(len(first))]]
            found = np.stack([first, end, most.sum(axis=0), document])
            return found[:, found[2] > 0]

        open_ = bounded(np.array([0]), np.array([len(self.ids)]))
        while True:
            if len(scores) == top:
                open_ = open_[:, (open_[2] > scores[-1]) | ((open_[2] == scores[-1]) & (self.ids[open_[0]] < ids[-1]))]
            if not open_.shape[1]:
                return scores, ids
            if open_.shape[1] > _TOGETHER:
                open_ = open_[:, np.argpartition(-open_[2], _TOGETHER)]
            (first, end, _, document), rest = open_[:, :_TOGETHER], open_[:, _TOGETHER:]
            at = before[:, document]
            score = (self.added[np.minimum(at, len(self.added) - 1)] * repeats * (before[:, document + 1] > at)).sum(axis=0)
            scores, ids = np.append(scores, score), np.append(ids, self.ids[document])
            order = np.lexsort((ids, -scores))[:top]
            scores, ids = scores[order], ids[order]
            open_ = np.concatenate([rest, bounded(np.append(first, document + 1), np.append(document, end))], axis=1)


def _search(batches: Iterator[pa.RecordBatch], items: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, n_documents: int, n_terms: int, top: int) -> Iterator[pa.RecordBatch]:
    """The best documents of a partition for each item, by the item's place."""
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(items)
    for batch in batches:
        held = batch.column("terms")
        ends = held.offsets.to_numpy().astype(np.int64) - held.offsets[0].as_py()
        start = 0
        while start < batch.num_rows:
            end = min(start + BLOCK_DOCUMENTS, max(start + 1, int(np.searchsorted(ends, ends[start] + BLOCK_POSTINGS, "right")) - 1), batch.num_rows)
            part = batch.slice(start, end - start)
            sizes = part.column("n").to_numpy()
            terms, counts = (part.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
            documents = np.repeat(np.arange(end - start), np.diff(ends[start : end + 1]))
            long = 25 + 75 * sizes * n_documents // n_terms
            added = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * long[documents]))
            ids = part.column("id").fill_null(_NO_ID).to_numpy()
            if len(terms):
                block = Block(ids, sizes, documents, terms, added, len(weights))
                best = [block.best(*item, *found, top) for item, found in zip(items, best)]
            start = end
    ids = np.concatenate([np.zeros(0, np.int64)] + [i for _, i in best])
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.repeat(np.arange(len(best)), [len(i) for _, i in best]), pa.int32()), pa.array(ids, mask=ids == _NO_ID), pa.array(np.concatenate([np.zeros(0, np.int64)] + [s for s, _ in best]))],
        ["item", "id", "score"],
    )


def _best_documents(docs: DataFrame, items: list[list[bytes]], top: int) -> DataFrame:
    """(item, rank, id, score) for the items at these places."""
    numbers = {term: i for i, term in enumerate(sorted({t for item in items for t in item}))}
    counted = staged(docs.mapInArrow(lambda b: _term_counts(b, numbers), "id long, n long, terms array<int>, counts array<int>"), "term-counts")
    n_documents, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    having = np.zeros(len(numbers))
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        having[term] = n
    weights = np.floor(1000 * np.log((2 * n_documents + 2) / (2 * having + 1))).astype(np.int64)
    sought = [(np.array([numbers[t] for t in c], np.int64), np.array(list(c.values()), np.int64)) for c in map(Counter, items)]
    found = counted.mapInArrow(lambda b: _search(b, sought, weights, n_documents, max(1, n_terms), top), "item int, id long, score long")
    # First the best of groups of tasks, then of all, so that no task gets what every task found for an item.
    found = found.withColumn("part", F.spark_partition_id() % 100)
    for group in (["item", "part"], ["item"]):
        rank = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("score"), F.asc_nulls_last("id")))
        found = found.withColumn("rank", rank).filter(F.col("rank") <= top)
    return found.select("item", "rank", "id", "score")


def search(docs: DataFrame, items: DataFrame, top: int = 10, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """For each item its ``top`` best documents: (item id, rank, document id, score), ranks from 1.

    Only documents that share a term with the item count, equal scores by ascending id and
    null ids last.  Items and documents without terms match nothing.  Repeated documents are
    ranked one by one; an item row that is repeated counts once, and items that share an id
    but not their text have a list each.
    """
    spark = docs.sparkSession
    rows = items.select(F.col(item_column).alias("item_id"), F.col(item_text_column).alias("text")).distinct()
    groups = max(1, -(-rows.count() // ITEMS))
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    found = []
    for group in range(groups):
        chosen = rows.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).collect()
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(chosen)], f"item int, {item_column} {rows.schema['item_id'].dataType.simpleString()}")
        found.append(_best_documents(texts, [terms_of(r.text) for r in chosen], top).join(names, "item"))
    return reduce(DataFrame.union, found).select(item_column, "rank", F.col("id").alias(id_column), "score")
