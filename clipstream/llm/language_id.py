"""Language of documents, by sparse logistic regression on character n-grams.

Runs of one to three letters are counted in hashed buckets and weighed by how few
documents have them (TF-IDF).  The weights of each language are learned with the
follow-the-regularised-leader rule, whose elastic-net penalty leaves most of them zero.
A temperature, fitted on documents that the weights have not seen, makes the scores
match how often a prediction is right.

Document frequencies come from all training documents; the weights are fitted on a
sample of at most ``SAMPLE`` documents of each language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipstream.llm.shared import staged
from clipstream.llm.word_hashes import BASE

BITS = 14
SAMPLE = 400
UNKNOWN = "und"
_NO_LETTERS = re.compile(r"[\W\d_]+")
_SLICE = 1_000_000


@dataclass
class Model:
    """Weights by bucket and language, with the document frequencies' weights and the temperature."""

    languages: list[str]
    weights: np.ndarray
    rarity: np.ndarray
    temperature: float


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text's letter n-grams and their counts; none for a text without letters."""
    letters = _NO_LETTERS.sub(" ", (text or "").lower()).strip()
    if not any(map(str.isalpha, letters)):
        return np.zeros(0, np.int32), np.zeros(0, np.int32)
    counts = np.zeros(1 << BITS, np.int64)
    codes = np.frombuffer(f" {letters} ".encode("utf-32-le"), np.uint32)
    for i in range(0, len(codes), _SLICE):
        part = codes[i : i + _SLICE + 2].astype(np.uint64)
        gram = np.zeros(len(part), np.uint64)
        for _ in range(3):
            gram = gram[: len(part)] * np.uint64(1 << 21) + part
            counts += np.bincount(((gram * np.uint64(BASE)) >> np.uint64(64 - BITS)).astype(np.int64), minlength=1 << BITS)
            part = part[1:]
    found = np.flatnonzero(counts)
    return found.astype(np.int32), counts[found].astype(np.int32)


def _features(buckets: np.ndarray, counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    values = np.log1p(counts) * rarity[buckets]
    return values / max(np.linalg.norm(values), 1e-9)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For the documents of one partition: how many have each bucket, and at bucket -1 how many there are."""
    total, n = np.zeros(1 << BITS, np.int64), 0
    for batch in batches:
        for text in batch.column(0):
            total[ngram_counts(text.as_py())[0]] += 1
        n += batch.num_rows
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(found, -1), pa.int64()), pa.array(np.append(total[found], n), pa.int64())], ["bucket", "n"])


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [ngram_counts(t.as_py()) for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("place"), pa.array([b for b, _ in found], pa.list_(pa.int32())), pa.array([c for _, c in found], pa.list_(pa.int32()))], ["lang", "place", "buckets", "counts"])


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _fit(rows: list[tuple[np.ndarray, np.ndarray, int]], n_languages: int, epochs: int, rate: float, l1: float, l2: float) -> np.ndarray:
    """Weights learned by follow-the-regularised-leader, one document at a time."""
    z, n = np.zeros((2, 1 << BITS, n_languages))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        return np.where(np.abs(z[at]) > l1, (np.sign(z[at]) * l1 - z[at]) / ((1 + np.sqrt(n[at])) / rate + l2), 0.0)

    for _ in range(epochs):
        for buckets, values, language in rows:
            w = weights(buckets)
            wrong = _softmax(values @ w)
            wrong[language] -= 1
            slope = np.outer(values, wrong)
            z[buckets] += slope - (np.sqrt(n[buckets] + slope**2) - np.sqrt(n[buckets])) / rate * w
            n[buckets] += slope**2
    return weights(slice(None))


def train(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang", sample: int = SAMPLE, epochs: int = 4, rate: float = 1.0, l1: float = 0.001, l2: float = 0.001, seed: int = 42) -> Model:
    """A model learned from documents with a text and a language."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("lang")).filter("text is not null and lang is not null")
    seen = rows.select("text").mapInArrow(_document_frequencies, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    n_docs, seen = seen.n[seen.bucket < 0].sum(), seen[seen.bucket >= 0]
    rarity = np.full(1 << BITS, np.log(1.0 + n_docs))
    rarity[seen.bucket.to_numpy(np.int64)] = np.log((1.0 + n_docs) / (1.0 + seen.n.to_numpy(float))) + 0.1
    chosen = rows.select("id", "lang", F.pmod(F.xxhash64("id"), F.lit(100)).alias("part"))
    # First the sample of each of a hundred parts, then of all, so that no task gets what every task chose for a language.
    for group in (["lang", "part"], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy(F.xxhash64(F.lit(seed), "id"), "id"))
        chosen = chosen.withColumn("place", place).filter(F.col("place") <= sample)
    chosen = staged(chosen.select(F.col("id").alias("_id"), "place"), "language-sample")
    found = rows.join(chosen, F.col("id") == F.col("_id")).select("lang", "place", "text").mapInArrow(_sample_features, "lang string, place int, buckets array<int>, counts array<int>").toPandas()
    found = found[found.buckets.map(len) > 0].sort_values(["place", "lang"])
    languages = sorted(found.lang.unique())
    examples = [(b, _features(b, c, rarity), languages.index(x)) for x, b, c in zip(found.lang, found.buckets, found.counts)]
    unseen = [e for e, p in zip(examples, found.place) if p % 5 == 0]
    weights = _fit([e for e, p in zip(examples, found.place) if p % 5], len(languages), epochs, rate, l1, l2)
    temperature = 1.0
    if unseen:
        scores, truth = np.stack([v @ weights[b] for b, v, _ in unseen]), [y for *_, y in unseen]
        loss = lambda t: -np.log(_softmax(scores / t)[np.arange(len(truth)), truth] + 1e-12).sum()
        temperature = float(min(np.geomspace(0.02, 20, 200), key=loss))
    return Model(languages, weights, rarity, temperature)


def predict(text: Column, model: Model) -> Column:
    """A struct (lang, score) for a text column; ``und`` and 0 for null and for texts without a letter."""
    languages, weights, rarity, temperature = model.languages, model.weights, model.rarity, model.temperature

    @F.pandas_udf("lang string, score double")
    def language(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            buckets, counts = ngram_counts(text)
            if len(buckets) and languages:
                chances = _softmax(_features(buckets, counts, rarity) @ weights[buckets] / temperature)
                out.append((languages[int(chances.argmax())], float(chances.max())))
            else:
                out.append((UNKNOWN, 0.0))
        return pd.DataFrame(out, columns=["lang", "score"])

    return language(text)
