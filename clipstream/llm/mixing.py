"""Mixing sources to target weights by capped water-filling.

Each source gets a share of the mix in proportion to its weight, but no more than
``max_epochs`` passes over what it holds.  What a clamped source cannot use is shared
among the others by weight, until none is above its limit.

A target of 1.3 passes means every document once and three tenths of the source once
more.  A seeded hash gives each document its place between 0 and 1 in its source; the
documents up to a cut take part once more, and those in the narrow bin at the cut with
a fraction of their words, so that the source meets its target whatever its sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipstream.llm.shared import BLANK, staged, words

BINS = 1024


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """``sources`` (source, source_size) with a ``weight``: by name in code point order, null last, the weights in turn."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (rank % len(weights) + 1).cast("int")))


def water_fill(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """``sources`` (source, source_size, weight) with a ``target``: shares of ``total``, at most ``max_epochs`` sizes each.

    The level is the target per unit of weight.  Every round clamps the sources above
    their limit and raises the level for the others.  If all are clamped, the mix is as
    large as the limits allow.
    """
    limit, level, clamped = F.col("source_size") * max_epochs, 0.0, -1
    while True:
        full = F.col("weight") * level >= limit
        free, used, n = sources.agg(F.sum(F.when(~full, F.col("weight"))), F.sum(F.when(full, limit)), F.count_if(full)).first()
        if n == clamped or not free:
            return sources.withColumn("target", F.least(F.col("weight") * level, limit) if free else limit.cast("double"))
        clamped, level = n, (total - (used or 0.0)) / free


def _sizes(docs: DataFrame, id_column: str, text_column: str, source_column: str) -> DataFrame:
    size = F.size(words(F.col(text_column))).cast("long")
    return staged(docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), size.alias("size")), "sizes")


def _place(id_column: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), id_column), F.lit(BINS))


def passes(sized: DataFrame, weights: tuple[float, ...], total_share: float, max_epochs: float, seed: int) -> DataFrame:
    """For each source and hash bin of ``sized`` (id, source, size): (_source, _bin, source_size, target, _passes)."""
    bins = staged(sized.groupBy("source", _place(F.col("id"), seed).alias("bin")).agg(F.sum("size").alias("words")), "bins")
    sources = staged(cyclic_weights(bins.groupBy("source").agg(F.sum("words").alias("source_size")), weights), "sources")
    total = total_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    before = F.coalesce(F.sum("words").over(Window.partitionBy("_source").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    whole = F.floor(F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    extra = F.col("target") - whole * F.col("source_size")
    part = F.when(F.col("words") > 0, (extra - F.col("before")) / F.col("words")).otherwise(0.0)
    found = (
        bins.select(F.col("source").alias("_source"), F.col("bin").alias("_bin"), "words")
        .withColumn("before", before)
        .join(water_fill(sources, total, max_epochs), F.col("_source").eqNullSafe(F.col("source")))
        .select("_source", "_bin", "source_size", "target", (whole + F.greatest(F.lit(0.0), F.least(F.lit(1.0), part))).alias("_passes"))
    )
    return staged(found, "passes")


def mix(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", weights: tuple[float, ...] = (5, 2, 1), total_share: float = 1.5, max_epochs: float = 2.0, seed: int = 42) -> DataFrame:
    """One row per document: id, source, size, source_size, target and ``taken``.

    Sizes are in words.  The mix holds ``total_share`` times all words; ``target`` is the
    part of the document's source.  ``taken`` is the number of words that the mix takes
    from the document, repeats counted: whole passes, and for some documents a part.
    Documents of null source form a source of their own; null and empty texts have size
    zero.  Repeated rows count as often as they come.  The same seed gives the same mix.
    """
    sized = _sizes(docs, id_column, text_column, source_column)
    shares = passes(sized, weights, total_share, max_epochs, seed)
    return sized.join(shares, F.col("source").eqNullSafe(F.col("_source")) & (_place(F.col("id"), seed) == F.col("_bin")), "left").select(
        F.col("id").alias(id_column), F.col("source").alias(source_column), "size", "source_size", "target", F.round(F.col("size") * F.col("_passes")).cast("long").alias("taken")
    )


def mixed_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", weights: tuple[float, ...] = (5, 2, 1), total_share: float = 1.5, max_epochs: float = 2.0, seed: int = 42) -> DataFrame:
    """The mix itself: the documents' columns and ``pass``, a row for each pass over a document.

    A pass over part of a document holds its text up to the end of a word.  Each row is
    taken by itself, so rows may share an id or have none.  Documents without words are left out.
    """
    shares = passes(_sizes(docs, id_column, text_column, source_column), weights, total_share, max_epochs, seed)
    # Out of an array of one, so that words are counted once however often the number is used.
    sized = docs.select("*", F.explode(F.array(F.size(words(F.col(text_column))))).alias("_size"))
    shared = sized.join(shares.drop("source_size", "target"), F.col(source_column).eqNullSafe(F.col("_source")) & (_place(F.col(id_column), seed) == F.col("_bin")))
    rows = shared.withColumn("_taken", F.round(F.col("_size") * F.col("_passes")).cast("long")).filter("_taken > 0")
    rows = rows.select("*", F.explode(F.sequence(F.lit(1), F.ceil(F.try_divide("_taken", "_size")).cast("int"))).alias("_pass"))
    left = F.least(F.col("_size"), F.col("_taken") - (F.col("_pass") - 1) * F.col("_size"))
    # Cut at word ends, so that every piece is a word with the white space before it.
    pieces = F.split(F.col(text_column), f"(?<=[^{BLANK}])(?=[{BLANK}])")
    text = F.when(left < F.col("_size"), F.array_join(F.slice(pieces, F.lit(1), left.cast("int")), "")).otherwise(F.col(text_column))
    return rows.select(*[text.alias(c) if c == text_column else F.col(c) for c in docs.columns if c != "pass"], F.col("_pass").alias("pass"))
