"""Benchmark passages inside documents, found by winnowing.

Both sides hash every run of k words and keep, from every window of w such hashes in a
row, the smallest.  Two texts that share a span of k + w - 1 words share a kept hash,
so joining the kept hashes misses no such span, at a fraction of the rows.  Every shared
hash is then extended: the windows of words around it in the document are looked up among
the windows of the items, word for word, which finds true hits and drops chance ones.
Each step grows with the length of the texts, however often these repeat themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipstream.llm.shared import bind, indexes, lower_ascii, staged, words

#: Everything in ASCII but letters and digits separates words.
SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
KEY = ["_key", "_twin"]


def tokens(text: Column) -> Column:
    """Words of ASCII letters and digits and all characters beyond ASCII; A-Z in lower case."""
    return words(lower_ascii(text), SEPARATORS)


def winnowed(text_words: Column, spans: list[int]) -> Column:
    """Kept hashes (span, hash, at) such that equal runs of ``span`` words keep an equal hash, for each of ``spans``."""

    def kept(word_hashes: Column, span: int) -> Column:
        k = (span + 1) // 2
        w = span - k + 1

        def smallest(hashes: Column, i: Column) -> Column:
            return bind(F.slice(hashes, i, w), lambda part: i + F.array_position(part, F.array_min(part)).cast("int") - 1)

        def marks(hashes: Column) -> Column:
            places = F.array_distinct(F.transform(indexes(1, F.size(hashes) - w + 1), lambda i: smallest(hashes, i)))
            return F.transform(places, lambda p: F.struct(F.lit(span).alias("span"), F.get(hashes, p - 1).alias("hash"), p.alias("at")))

        return bind(F.transform(indexes(1, F.size(word_hashes) - k + 1), lambda i: F.xxhash64(F.slice(word_hashes, i, k))), marks)

    return bind(F.transform(text_words, lambda word: F.xxhash64(word)), lambda h: F.concat(*[kept(h, s) for s in spans]))


def _window(text_words: Column, start: Column, span: Column) -> Column:
    """``span`` words from ``start`` on as one string; words hold no spaces, so equal strings are equal words."""
    return F.array_join(F.slice(text_words, start, span), " ")


def _windows_around(text_words: Column, marks: Column, window_words: int) -> Column:
    """Each window (start, span, window) of a text that holds one of ``marks``, once."""
    base = window_words + 1

    def starts(mark: Column) -> Column:
        furthest = mark.at - F.floor(mark.span / 2).cast("int")
        found = indexes(F.greatest(furthest, F.lit(1)), F.least(mark.at, F.size(text_words) - mark.span + 1))
        return F.transform(found, lambda i: i.cast("long") * base + mark.span)

    def window(code: Column) -> Column:
        start, span = F.floor(code / base).cast("int"), (code % base).cast("int")
        return F.struct(start.alias("start"), span.alias("span"), _window(text_words, start, span).alias("window"))

    # Start and length are one number here, because only plain values are made distinct by hashing.
    return F.transform(F.array_distinct(F.flatten(F.transform(marks, starts))), window)


def _verdicts(texts: DataFrame, items: DataFrame, spans: list[int], window_words: int) -> DataFrame:
    """n_hit and items of the texts (keys, text) that hold a window of an item."""
    item_marks = items.select(F.explode(winnowed(F.col("words"), spans)).alias("m"), "span").filter("m.span = span").select("m.span", "m.hash").distinct()
    marks = texts.select(*KEY, F.explode(winnowed(tokens(F.col("_text")), spans)).alias("m")).select(*KEY, "m.*")
    shared = marks.join(item_marks, ["span", "hash"], "left_semi").groupBy(*KEY).agg(F.collect_set(F.struct("span", "at")).alias("_marks"))
    # What is shared grows with the corpus, so it is never broadcast.
    around = texts.join(shared.hint("merge"), KEY).select(
        *KEY, F.explode(bind(tokens(F.col("_text")), lambda t: _windows_around(t, F.col("_marks"), window_words))).alias("w")
    )
    distinct = around.groupBy(*KEY, "w.window", "w.span").agg(F.collect_set("w.start").alias("starts"))
    item_windows = (
        items.select("item_id", "span", F.explode(F.transform(indexes(1, F.size("words") - F.col("span") + 1), lambda i: _window(F.col("words"), i, F.col("span")))).alias("window"))
        .groupBy("window", "span")
        .agg(F.collect_set("item_id").alias("ids"))
    )
    hits = distinct.join(item_windows, ["window", "span"])
    covered = F.flatten(F.transform("starts", lambda i: F.sequence(i, i + F.col("span") - 1)))
    found = hits.select(*KEY, covered.alias("covered"), "ids").groupBy(*KEY).agg(F.collect_list("covered").alias("covered"), F.collect_set("ids").alias("ids"))
    return found.select(
        *KEY,
        F.size(F.array_distinct(F.flatten("covered"))).cast("long").alias("_n_hit"),
        F.sort_array(F.array_distinct(F.flatten("ids"))).alias("_items"),
    )


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", window_words: int = 10) -> DataFrame:
    """The documents with n_words, n_hit, items (their ids as sorted strings) and contaminated.

    A window is ``window_words`` consecutive words of a benchmark item (item_id, text), or
    all words of a shorter item.  ``n_hit`` counts the document's words inside any
    occurrence of a window; ``contaminated`` says whether there are any.  Null and empty
    texts have no words and match nothing, nor do items without words or id.  Repeated
    rows get the same verdict each.  Columns of these names in ``docs`` are replaced.
    """
    items = staged(
        benchmark.filter("item_id is not null")
        .select(F.col("item_id").cast("string").alias("item_id"), tokens(F.col("text")).alias("words"))
        .filter(F.size("words") > 0)
        .withColumn("span", F.least(F.size("words"), F.lit(window_words))),
        "items",
    )
    spans = sorted(r.span for r in items.select("span").distinct().collect())
    own = docs.select(*[c for c in docs.columns if c not in ["n_words", "n_hit", "items", "contaminated"]])
    key = [F.xxhash64(F.lit(seed), id_column, text_column).alias(name) for seed, name in enumerate(KEY)]
    n_words = F.size(tokens(F.col(text_column))).cast("long")
    if not spans:
        none = F.array().cast("array<string>")
        return own.select("*", n_words.alias("n_words"), F.lit(0).cast("long").alias("n_hit"), none.alias("items"), F.lit(False).alias("contaminated"))
    # Copies of a row share their key, so one of them is judged for all.
    texts = own.select(*key, F.col(text_column).alias("_text"))
    verdicts = _verdicts(texts, items, spans, window_words)
    judged = own.select("*", n_words.alias("_n_words"), *key).join(verdicts.hint("merge"), KEY, "left")
    return judged.select(
        *own.columns,
        F.col("_n_words").alias("n_words"),
        F.coalesce("_n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("_items", F.array().cast("array<string>")).alias("items"),
        F.col("_n_hit").isNotNull().alias("contaminated"),
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents without those that hold a benchmark passage."""
    return find_contamination(docs, benchmark, **options).filter(~F.col("contaminated")).select(docs.columns)
