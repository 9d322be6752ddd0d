"""Personal data in texts: e-mail addresses, IP addresses, card numbers and telephone numbers.

Two sorts of patterns read every text.  Strict ones, with a check of the digits, find spans
that always count.  Loose ones propose everything that could be meant as such data, however
it is written, so that proposals overlap each other.  Boosted trees then judge a proposal by
its form and by what stands around it.  They learn from the proposals themselves: those that
hold a strict span are examples, all others are counterexamples.  What makes a pattern
strict, such as the plus sign of a telephone number, is no feature, so that the trees also
recognise data written in another way.

Each kind has its own threshold.  It is the lowest score at which, among documents that the
trees have not seen, at least ``precision`` of the proposals from there on hold a strict span.

Features are small numbers, so all proposals of a corpus fall into at most ``CASES`` cases;
the trees learn from the counts of these cases, and their scores go to all tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipstream.llm.shared import bind, staged

KINDS = ("email", "ip", "card", "phone")
#: Possessive quantifiers and the look at the character before keep long texts from being read again and again.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:@|\x20?[(\[]at[)\]]\x20?)[A-Za-z0-9-]++(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:(?:\.|[(\[]\.[)\]])[0-9]++){3}",
    "card": r"(?<![0-9])[0-9](?:[\x20./-]{0,2}[0-9]){11,}+",
    "phone": r"(?<![0-9])[(+]{0,2}[0-9](?:[\x20()./-]{0,3}[0-9]){6,}+",
}
#: Words that announce each kind.
CUES = {
    "email": r"(?i)mail|contact|write|reach",
    "ip": r"(?i)\bip|host|server|address|gateway",
    "card": r"(?i)card|visa|credit|debit|amex|pay",
    "phone": r"(?i)phone|tel|call|mobile|cell|fax|dial",
}
FEATURES = {"kind": 4, "digits": 21, "groups": 8, "luhn": 2, "small": 2, "inside": 2, "announced": 2}
CASES = reduce(int.__mul__, FEATURES.values())
_CONTEXT = 24


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the last of a string's digits is right for a card number."""
    each = F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), F.lit(0))
    added = F.transform(each, lambda d, i: F.when(i % 2 == 1, F.translate(d, "0123456789", "0246813579")).otherwise(d).cast("int"))
    return F.aggregate(added, F.lit(0), lambda a, b: a + b) % 10 == 0


def _small_parts(match: Column) -> Column:
    """Whether all numbers in an IP address are 255 or less."""
    return match.rlike(r"^(?:[^0-9]*0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?![0-9])){4}$")


def _right(kind: str, match: Column) -> Column:
    """The check of a strict match."""
    n = F.length(_digits(match))
    if kind == "card":
        return F.when(n.between(16, 19), passes_luhn(_digits(match))).otherwise(False)
    return {"email": F.length(match) > 0, "ip": _small_parts(match), "phone": n.between(8, 15)}[kind]


def _matches(text: Column, kind: str, strict: bool) -> Column:
    """A pattern's matches in order, each with the length of the text between it and the one before."""
    pattern = (STRICT if strict else LOOSE)[kind]

    def described(between: Column, match: Column) -> Column:
        right = _right(kind, match if strict else F.regexp_extract(match, STRICT[kind], 0))
        digits = _digits(match)
        features = [
            F.lit(KINDS.index(kind)),
            F.least(F.length(digits), F.lit(FEATURES["digits"] - 1)),
            F.least(F.size(F.regexp_extract_all(match, F.lit("[0-9]+"), F.lit(0))), F.lit(FEATURES["groups"] - 1)),
            F.when(F.length(digits).between(12, 19), passes_luhn(digits)).otherwise(False).cast("int"),
            _small_parts(match).cast("int"),
            (between.before.rlike(r'[\p{L}\p{N}_=/"#-]$') | between.after.rlike(r"^[\p{L}\p{N}_]")).cast("int"),
            between.before.rlike(CUES[kind]).cast("int"),
        ]
        return F.struct(
            F.lit(strict).alias("strict"),
            F.lit(kind).alias("kind"),
            between.lead.alias("lead"),
            F.length(match).alias("size"),
            right.alias("right"),
            (F.lit(None).cast(f"struct<{','.join(f'{f}: int' for f in FEATURES)}>") if strict else F.struct(*[v.alias(f) for f, v in zip(FEATURES, features)])).alias("case"),
        )

    def paired(found: Column) -> Column:
        n = F.size(found.matches)
        context = lambda before, after: F.struct(F.length(before).alias("lead"), F.right(before, F.lit(_CONTEXT)).alias("before"), F.left(after, F.lit(1)).alias("after"))
        return F.zip_with(F.zip_with(F.slice(found.pieces, F.lit(1), n), F.slice(found.pieces, F.lit(2), n), context), found.matches, described)

    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return bind(F.struct(matches.alias("matches"), F.split(text, pattern).alias("pieces")), paired)


def _scores(proposals: DataFrame, precision: float) -> DataFrame | None:
    """The cases whose proposals count, with their scores; None if there is nothing to learn from."""
    n = proposals.groupBy("case", "fold").agg(F.count("*").alias("n"), F.sum(F.col("right").cast("long")).alias("right"))
    cases = staged(n.select("case.*", "fold", "n", "right"), "proposal-cases")
    seen = cases.filter("fold = 0")
    total = seen.agg(F.sum("right"), F.sum(F.col("n") - F.col("right"))).first()
    if not total[0] or not total[1]:
        return None
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    labelled = [seen.withColumns({"label": F.lit(label), "weight": weight.cast("double")}) for label, weight in ((1.0, F.col("right")), (0.0, F.col("n") - F.col("right")))]
    examples = assembler.transform(labelled[0].union(labelled[1]).filter("weight > 0").coalesce(1))
    trees = GBTClassifier(weightCol="weight", maxIter=10, maxDepth=4, seed=42).fit(examples)
    scored = trees.transform(assembler.transform(cases)).withColumn("score", vector_to_array("probability")[1])
    from_here_on = Window.partitionBy("kind").orderBy(F.desc("score")).rangeBetween(Window.unboundedPreceding, 0)
    held = F.when(F.col("fold") == 1, F.col("right")), F.when(F.col("fold") == 1, F.col("n"))
    exact = scored.withColumn("precision", F.sum(held[0]).over(from_here_on) / F.sum(held[1]).over(from_here_on))
    lowest = F.min(F.when(F.col("precision") >= precision, F.col("score"))).over(Window.partitionBy("kind"))
    return staged(exact.withColumn("lowest", lowest).filter("score >= lowest").select(F.struct(*FEATURES).alias("case"), "score").distinct(), "case-scores")


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", precision: float = 0.9) -> DataFrame:
    """One row per row of ``docs``: its id, the text's digest and ``spans``.

    A span is (kind, start, end, strict): places count characters from 0, ``end`` is the
    first one after it, and ``strict`` tells whether a strict pattern found it.  Spans are
    ordered by kind as in ``KINDS``, then by start.  Strict spans may overlap those of
    another kind; others overlap none.  Of proposals that overlap, the one that begins first
    is taken, then the one with the highest score.  Null and empty texts have no spans.
    """
    text = F.col(text_column)
    found = F.concat(*[_matches(text, k, strict) for strict in (True, False) for k in KINDS])
    scanned = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.sha2(text, 256).alias("digest"),
        F.when(text.rlike(r"[0-9@]|[(\[]at[)\]]"), found).alias("found"),
    )
    rows = staged(scanned, "proposals").select("row", "id", "digest", F.posexplode_outer("found").alias("place", "m"))
    rows = rows.select("row", "id", "digest", "place", "m.*", F.pmod(F.xxhash64("id"), F.lit(2)).alias("fold"))
    scores = _scores(rows.filter("NOT strict"), precision)
    rows = rows.withColumn("score", F.lit(None).cast("double")) if scores is None else rows.join(F.broadcast(scores), "case", "left")

    before = Window.partitionBy("row", "strict", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.repartition("row").withColumn("end", F.sum(F.col("lead") + F.col("size")).over(before)).withColumn("start", F.col("end") - F.col("size"))
    sure, taken = F.col("strict") & F.col("right"), F.col("score").isNotNull()
    by_start = Window.partitionBy("row").orderBy("start", F.desc("strict"), F.desc("score"), "kind", "end").rowsBetween(Window.unboundedPreceding, -1)
    from_end = Window.partitionBy("row").orderBy(F.desc("start"), "strict", "score", F.desc("kind"), F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    apart = placed.withColumns({"reached": F.max(F.when(sure | taken, F.col("end"))).over(by_start), "next": F.min(F.when(sure, F.col("start"))).over(from_end)})
    free = (F.coalesce("reached", F.lit(0)) <= F.col("start")) & F.coalesce(F.col("next") >= F.col("end"), F.lit(True))
    number = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.struct(number.alias("number"), "start", "end", "kind", "strict")
    spans = apart.groupBy("row").agg(F.first("id").alias(id_column), F.first("digest").alias("digest"), F.sort_array(F.collect_list(F.when(sure | (taken & free), span))).alias("spans"))
    return spans.select(id_column, "digest", F.transform("spans", lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end"), s.strict.alias("strict"))).alias("spans"))


def redact(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """The documents with the name of its kind in place of each span, as in ``[email]``.

    Where spans overlap, what the earlier one leaves of the later one goes without a name.
    """
    found = find_personal_data(docs, id_column, text_column, **options).filter(F.size("spans") > 0)
    found = found.select(F.col(id_column).alias("_id"), F.col("digest").alias("_digest"), F.array_sort(F.transform("spans", lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind")))).alias("_spans")).dropDuplicates(["_id", "_digest"])
    text = F.col(text_column)
    piece = lambda start, end: F.substring(text, start + 1, F.greatest(end - start, F.lit(0)))
    begun = F.struct(F.array().cast("array<string>").alias("pieces"), F.lit(0).cast("long").alias("at"))
    joined = F.reduce(
        "_spans", begun,
        lambda a, s: F.struct(F.concat(a.pieces, F.array(piece(a.at, s.start), F.when(s.start >= a.at, F.concat(F.lit("["), s.kind, F.lit("]"))).otherwise(""))).alias("pieces"), F.greatest(a.at, s.end).alias("at")),
        lambda a: F.concat(F.array_join(a.pieces, ""), piece(a.at, F.length(text))),
    )
    same = F.col(id_column).eqNullSafe(F.col("_id")) & (F.sha2(text, 256) == F.col("_digest"))
    return docs.join(found, same, "left").withColumn(text_column, F.when(F.col("_spans").isNotNull(), joined).otherwise(text)).select(docs.columns)
