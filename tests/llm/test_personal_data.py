"""Personal data found in texts.  All names, numbers and addresses are made up for the tests."""

import os
import re

import pytest

from clipstream.llm.personal_data import KINDS, find_personal_data, redact

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CARD = "4539 1488 0343 6467"


def right(kind, match):
    digits = [int(c) for c in match if c in "0123456789"]
    if kind == "card":
        doubled = [d * 2 - 9 * (d > 4) if i % 2 else d for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in match.split(".")), "phone": 8 <= len(digits) <= 15}[kind]


def strict_spans(text):
    return [(k, m.start(), m.end()) for k in KINDS for m in re.finditer(PATTERNS[k], text or "") if right(k, m[0])]


def found(df, strict=True):
    return sorted(((r.doc_id, [tuple(s)[:3] for s in r.spans if s.strict or not strict]) for r in df.collect()), key=str)


TEXTS = [
    None, "", "no data", "a@b.c_d@e.f x@y @z.com a..b%+@c-d.e.f. é@b.c ü.a@b.c!", "1.2.3.4.5.6.7.8 256.1.1.1 0255.0.00.1 1.2.3 001.2.3.4x9.9.9.9",
    f"é {CARD} {CARD.replace(' ', '-')} 4539  1488 0343 6467 {CARD[:-1]}8 {CARD} 1", "+1 (743) 555-3824. +49 30 (1) +123 +12345678901234567 ++1 234 567-8 +1.2.3.4.5.6.7.8",
    "1" * 50_000 + " " + "a" * 50_000 + "@" + "b." * 30_000, "+1" + " (" * 50_000, "1 " * 50_000, f"{CARD}\n+1 222 333 4444\n" * 2_000,
]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(None, TEXTS[3]), (3, TEXTS[3]), (3, TEXTS[5])]
    return rows, spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS row", "2 AS spans", "3 AS digest", "4 AS start")


def test_strict_spans_of_odd_texts(odd):
    rows, docs = odd
    assert found(find_personal_data(docs)) == sorted(((d, strict_spans(t)) for d, t in rows), key=str)
    assert find_personal_data(docs.limit(0)).count() == 0 == redact(docs.limit(0)).count()
    assert redact(docs).columns == docs.columns and redact(docs).count() == len(rows)


def test_strict_spans_of_all_documents(spark, sf01):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    assert found(find_personal_data(docs)) == sorted(((r.doc_id, strict_spans(r.text)) for r in docs.collect()), key=str)


def test_other_ways_to_write_data_are_learned(spark):
    rows = [(i, f"Call +1 (555) 010-{1000 + i} or mail ann{i}@example.com, order 2024-{i:04}-17-{i}, part 77.{i}.3") for i in range(400)]
    rows += [(1000, "Call 1 (555) 010-2222 or mail ann (at) example (dot) com, order 2024-0007-17-9"), (1001, "+1 (555) 010-2222, bob@example.com")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    texts = {r.doc_id: r.text for r in redact(docs).collect()}
    assert texts[1000] == "Call [phone] or mail [email], order 2024-0007-17-9" and texts[1001] == "[phone], [email]"
    assert texts[7] == "Call [phone] or mail [email], order 2024-0007-17-7, part 77.7.3"
