"""Quality rules for documents, with verdicts on the hosts they come from.

Rules fail single documents.  A host whose documents mostly fail is not worth keeping
at all, but a host with three documents says little by itself.  So each host's failure
rate is shrunk towards what hosts usually have: a beta prior is fitted to the rates of
all hosts by their mean and variance, and a host's own documents move it from there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipstream.llm.shared import bind, indexes, staged, words

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\x0c\r"
REPEAT_WINDOW = 8


def _covered(starts: Column, size: int) -> Column:
    """How many places windows of ``size`` cover that start at ``starts``, in order."""
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    step = lambda a, s: F.struct((s + size).alias("end"), (a.n + s + size - F.greatest(s, a.end)).alias("n"))
    return F.aggregate(starts, zero, step, lambda a: a.n)


def repeated_words(text_words: Column, size: int = REPEAT_WINDOW) -> Column:
    """The number of words in windows of ``size`` words that a text holds twice or more."""

    def starts(ranked: Column) -> Column:
        same = lambda i, j: F.coalesce(F.get(ranked, i).hash == F.get(ranked, j).hash, F.lit(False))
        twice = F.filter(indexes(0, F.size(ranked) - 1), lambda i: same(i, i - 1) | same(i, i + 1))
        return F.sort_array(F.transform(twice, lambda i: F.get(ranked, i).at))

    def count(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(_covered(bind(ranked, starts), size))

    return bind(text_words, lambda t: bind(F.transform(indexes(1, F.size(t) - size + 1), lambda i: F.xxhash64(F.slice(t, i, size))), count))


def _missing(text: Column, characters: str) -> Column:
    """How many of ``characters`` stand in ``text``."""
    return F.length(text) - F.length(F.translate(text, characters, ""))


def measure(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents with what the rules look at, and ``base_failed``.

    word_chars, n_symbols, n_lines and n_dup_lines (lines with a word; those equal to an
    earlier one) and n_repeat_words.  A document fails with under 20 words, or if over 30%
    of them stand in repeated 8-word windows.  Null and empty texts have no words and fail.
    Columns of these names are replaced.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, BLANKS, "")) > 0)
    by_words = bind(words(text), lambda t: F.struct(F.size(t).cast("long").alias("n_words"), repeated_words(t).cast("long").alias("n_repeat_words")))
    by_lines = bind(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    added = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "base_failed"]
    return docs.select(
        *[c for c in docs.columns if c not in added],
        F.explode(F.array(F.struct(by_words.alias("w"), by_lines.alias("l")))).alias("_m"),
        (F.length(text) - _missing(text, BLANKS)).cast("long").alias("word_chars"),
        _missing(text, SYMBOLS).cast("long").alias("n_symbols"),
    ).select(
        "*", "_m.w.*", "_m.l.*", ((F.col("_m.w.n_words") < 20) | (100 * F.col("_m.w.n_repeat_words") > 30 * F.col("_m.w.n_words"))).alias("base_failed")
    ).drop("_m")


def host_rates(measured: DataFrame, host_column: str = "source") -> DataFrame:
    """Per host: (host, n_docs, n_failed, failure_rate), the rate shrunk by the fitted prior.

    A document counts as failed if it failed the base rules, if over a tenth as many
    symbols as words stand in it, or if over 30% of its lines repeat an earlier one.
    """
    failed = F.col("base_failed") | (10 * F.col("n_symbols") > F.col("n_words")) | (100 * F.col("n_dup_lines") > 30 * F.col("n_lines"))
    hosts = staged(measured.groupBy(F.col(host_column).alias("host")).agg(F.count("*").alias("n_docs"), F.count_if(failed).alias("n_failed")), "hosts")
    mean, variance = hosts.agg(F.avg(F.col("n_failed") / F.col("n_docs")), F.var_pop(F.col("n_failed") / F.col("n_docs"))).first()
    mean, variance = mean or 0.0, variance or 0.0
    strength = min(max(mean * (1 - mean) / variance - 1, 1.0), 1000.0) if variance else 1000.0 * bool(0 < mean < 1) + 1.0
    return hosts.withColumn("failure_rate", (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength))


def judge(measured: DataFrame, host_column: str = "source", most_failures: float = 0.5) -> DataFrame:
    """Measured documents with ``host_failure_rate`` and ``kept``.

    Kept are documents that passed the base rules, from hosts whose shrunk failure rate is
    at most ``most_failures``.  Documents of null host form a host of their own.
    """
    measured = staged(measured.drop("host_failure_rate", "kept"), "measured")
    rates = staged(host_rates(measured, host_column).select(F.col("host").alias("_host"), F.col("failure_rate").alias("host_failure_rate")), "host-rates")
    joined = measured.join(rates, F.col(host_column).eqNullSafe(F.col("_host")), "left").drop("_host")
    return joined.withColumn("kept", ~F.col("base_failed") & (F.col("host_failure_rate") <= most_failures))


def keep_good_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source") -> DataFrame:
    """The documents that the rules and the verdict on their host let pass.

    Verdicts are worked out without the texts and found again by id and text digest, so
    rows that share an id are judged one by one.
    """
    digest = F.xxhash64(text_column)
    rows = docs.select(F.col(id_column).alias("_id"), F.col(host_column).alias("_source"), digest.alias("_digest"), F.col(text_column).alias("_text"))
    kept = judge(measure(rows, "_text").drop("_text"), "_source").filter("kept")
    return docs.join(kept, F.col(id_column).eqNullSafe(F.col("_id")) & F.col(host_column).eqNullSafe(F.col("_source")) & (digest == F.col("_digest")), "left_semi")
