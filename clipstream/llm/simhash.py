"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A fingerprint has 64 bits; bit i is set if it is set in over half of the hashes of
the document's word shingles.  Texts that share most shingles differ in few bits.

Every distinct fingerprint gets its row of the distance table: its Hamming distances
to sixteen fixed reference fingerprints.  Two fingerprints within ``max_bits`` of each
other differ by at most ``max_bits`` in every coordinate (triangle inequality), so a
larger difference in any of them discards a pair before its bits are compared.

The table alone would still look at every pair, so fingerprints first meet in groups:
cut into ``max_bits + 2`` bands, two close fingerprints agree on two bands at least.
Each pair of bands is a group key, and no close pair is lost.  A group over
``GROUP_ROWS`` is split into parts that are compared two at a time.  A group returns
links that connect what is close, not all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipstream.llm.components import smallest_reachable
from clipstream.llm.shared import staged

SEED = 42
#: Sixteen reference fingerprints.
PIVOTS = [xxhash.xxh64_intdigest(str(i), SEED) for i in range(16)]
GROUP_ROWS = 16_384
_SLICE = 65_536


def fingerprint_of(text: str | None, shingle_words: int) -> int:
    """The fingerprint of one text as an unsigned integer; zero for a text without words."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined, lengths = b" ".join(found), np.fromiter(map(len, found), np.int64, len(found))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    n = max(1, len(found) - shingle_words + 1)
    bounds = zip(starts[:n].tolist(), ends[-n:].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[i:j], SEED) for i, j in bounds), ">u8", n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, _SLICE):
        ones += np.unpackbits(hashes[i : i + _SLICE].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprint(text: Column, shingle_words: int) -> Column:
    """SimHash of a text column as a long that holds the 64 bits."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint_of(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return simhash(text)


def _band_pairs(bits: Column, max_bits: int) -> Column:
    """A key for each pair of bands: the pair's number and the bits of both bands."""
    n = max_bits + 2
    edges = [64 * i // n for i in range(n + 1)]
    width = max(hi - lo for lo, hi in zip(edges, edges[1:]))
    bands = [F.shiftrightunsigned(bits, lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1)) for lo, hi in zip(edges, edges[1:])]
    return F.array(*[F.struct(F.lit(i).alias("bands"), (F.shiftleft(x, width) + y).alias("bits")) for i, (x, y) in enumerate(combinations(bands, 2))])


def _distance_table(bits: Column) -> list[Column]:
    """Distances to the reference fingerprints, a byte each, eight to a long."""
    signed = [p - (1 << 64) if p >> 63 else p for p in PIVOTS]
    far = [F.bit_count(bits.bitwiseXOR(F.lit(p))).cast("long") for p in signed]
    eights = [far[i : i + 8] for i in range(0, len(far), 8)]
    return [sum((F.shiftleft(d, 8 * i) for i, d in enumerate(e[1:], 1)), e[0]).alias(f"t{k}") for k, e in enumerate(eights)]


def _close(table: np.ndarray, bits: np.ndarray, row: int | np.ndarray, others: np.ndarray, max_bits: int) -> np.ndarray:
    """Which of ``others`` lie within ``max_bits`` of ``row`` (or of its own row each)."""
    near = np.abs(table[others] - table[row]).max(axis=1) <= max_bits
    near[near] = np.bitwise_count(bits[others[near]] ^ (bits[row] if np.isscalar(row) else bits[row[near]])) <= max_bits
    return near


def _links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """For each group of fingerprints, links that connect all that are close."""
    for batch in batches:
        groups = batch.column("members")
        flat = groups.flatten()
        offsets = groups.offsets.to_numpy() - groups.offsets[0].as_py()
        bits = flat.field("bits").to_numpy(zero_copy_only=False).view(np.uint64)
        ids = flat.field("id").to_numpy(zero_copy_only=False)
        table = np.stack([flat.field(f"t{k}").to_numpy(zero_copy_only=False) for k in range(len(PIVOTS) // 8)], axis=1)
        table = np.ascontiguousarray(table).view(np.int8).reshape(len(ids), -1)
        pairs = offsets[:-1][np.diff(offsets) == 2]
        pairs = pairs[_close(table, bits, pairs, pairs + 1, max_bits)]
        a, b = [ids[pairs]], [ids[pairs + 1]]
        for k in np.flatnonzero(np.diff(offsets) > 2):
            left = np.arange(offsets[k], offsets[k + 1])
            while len(left):
                queue, left = [left[0]], left[1:]
                while queue and len(left):
                    row = queue.pop()
                    near = _close(table, bits, row, left, max_bits)
                    if near.any():
                        a.append(np.full(near.sum(), ids[row]))
                        b.append(ids[left[near]])
                        queue.extend(left[near])
                        left = left[~near]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])


def close_links(classes: DataFrame, max_bits: int = 4, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Links (a, b) between the ids of distinct fingerprints that differ in ``max_bits`` bits or fewer.

    ``classes`` has one row per fingerprint: ``bits`` and a non-null ``id``.  Not every
    close pair gets a link of its own, but all are connected through links.
    """
    rows = classes.select("id", "bits", *_distance_table(F.col("bits")), F.explode(_band_pairs(F.col("bits"), max_bits)).alias("key"))
    shared = classes.select(F.explode(_band_pairs(F.col("bits"), max_bits)).alias("key")).groupBy("key").count().filter("count > 1")
    parts = F.ceil(F.col("count") / group_rows).cast("int")
    own = F.pmod(F.xxhash64("bits"), parts).cast("int")
    meets = F.transform(F.sequence(F.lit(0), parts - 1), lambda i: F.struct(F.least(i, own), F.greatest(i, own)))
    member = F.struct("bits", "id", *[f"t{k}" for k in range(len(PIVOTS) // 8)])
    groups = (
        rows.join(shared, "key")
        .select("key", member.alias("member"), F.explode(meets).alias("parts"))
        .groupBy("key", "parts")
        .agg(F.collect_list("member").alias("members"))
        .select("members")
    )
    return groups.mapInArrow(lambda batches: _links(batches, max_bits), "a long, b long")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: its id, its fingerprint (16 hex digits) and ``component_id``.

    Documents whose fingerprints differ in ``max_bits`` bits or fewer are linked; a
    component is what links connect, named by its smallest id.  Null and empty texts
    share the fingerprint zero.  Repeated rows are returned as often as they come.  A
    row with a null id is in a component but never names it.
    """
    prints = staged(docs.select(F.col(id_column).alias("id"), fingerprint(F.col(text_column), shingle_words).alias("bits")), "fingerprints")
    classes = staged(prints.groupBy("bits").agg(F.min("id").alias("id")).filter("id is not null"), "classes")
    roots = smallest_reachable(close_links(classes, max_bits))
    named = classes.join(roots, classes.id == roots.node, "left").select("bits", F.coalesce("root", "id").alias("component_id"))
    return prints.join(named, "bits", "left").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """The documents without near duplicates: of each component, the one with the smallest id.

    Null ids count as larger than all others.  Rows are told apart by id and text, so rows
    that share an id but not their text are documents of their own.
    """
    rows = docs.withColumn("_key", F.shiftrightunsigned(F.xxhash64(F.col(id_column).isNull(), id_column, F.col(text_column).isNull(), text_column), 1))
    found = near_duplicates(rows, "_key", text_column, **options).select("_key", "component_id")
    named = rows.select("_key", F.struct(F.col(id_column).isNull().alias("unnamed"), F.col(id_column).alias("id"), "_key").alias("_place")).distinct()
    kept = found.distinct().join(named, "_key").groupBy("component_id").agg(F.min("_place").alias("first")).select(F.col("first._key").alias("_key"))
    return rows.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select(docs.columns)
