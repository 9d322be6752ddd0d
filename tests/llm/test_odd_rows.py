"""Nulls, empty texts, repeated rows, empty tables and clashing columns.  All texts are made up for the tests."""

import io
import re
import textwrap

import pytest
from pyspark.sql import functions as F

from clipstream.llm import chat, components, decontamination, importance, language_id, licenses, mixing, quality_rules, simhash, substrings, warc

WORDS = " ".join(f"w{i}" for i in range(40))
ROWS = [(1, WORDS, "a"), (1, WORDS, "a"), (2, None, None), (3, "", "b"), (4, WORDS + " more", None), (5, "x " * 30_000, "a")]
SCHEMA = "doc_id long, text string, source string"
CLASHING = ["n_words", "n_removed", "fingerprint", "kept", "items", "size", "target", "id", "bits", "hashes", "span", "hash", "bucket", "pass", "digest", "words", "host"]


@pytest.fixture(scope="module", params=["rows", "none"])
def docs(spark, request):
    table = spark.createDataFrame(ROWS if request.param == "rows" else [], SCHEMA)
    return table.withColumns({c: F.lit(7) for c in CLASHING})


def test_near_duplicates(docs):
    found = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    if found:
        assert found == {(1, 1), (2, 2), (3, 2), (4, 1), (5, 5)} or (4, 4) in found
        assert {r.doc_id for r in kept.collect()} == {b for _, b in found} and kept.count() == len({b for _, b in found})


def test_documents_without_an_id_stay_unless_they_are_copies(spark):
    rows = [(None, WORDS), (None, WORDS), (None, "another text"), (9, "a text of its own"), (None, "a text of its own")]
    found = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in found} == {(None, WORDS), (None, "another text"), (9, "a text of its own")} and len(found) == 3


def test_rows_that_share_an_id_stay_unless_they_are_copies(spark):
    rows = [(3, WORDS), (5, WORDS), (5, "a text of its own"), (5, "a text of its own"), (5, "quite another one")]
    found = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found)) == [(3, WORDS), (5, "a text of its own"), (5, "quite another one")]


def test_repeated_passages(docs):
    found = {r.doc_id: r for r in substrings.remove_repeated_passages(docs).collect()}
    if found:
        assert found[4].text == "more" and found[4].n_removed == 40
        assert found[1].text == WORDS and found[2].text is None and found[3].text == "" and found[5].n_removed == 0


def test_a_cut_leaves_other_white_space_alone(spark):
    first, second = (1, WORDS), (2, f"one\n two  {WORDS}\n\nthree\tfour \n")
    found = substrings.remove_repeated_passages(spark.createDataFrame([first, second], "doc_id long, text string"))
    assert {r.doc_id: r.text for r in found.collect()}[2] == "one\n two  three\tfour \n"


def test_contamination(spark, docs):
    items = spark.createDataFrame([("long", "W3 w4, w5 w6 w7 w8 w9 w10 w11 w12 w13"), ("short", "more"), ("none", None), (None, "w1")], "item_id string, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.find_contamination(docs, items).collect()}
    if found:
        assert found == {1: (40, 11, ["long"]), 2: (0, 0, []), 3: (0, 0, []), 4: (41, 12, ["long", "short"]), 5: (30_000, 0, [])}
    assert decontamination.find_contamination(docs, items.limit(0)).filter("contaminated").count() == 0
    assert decontamination.decontaminate(docs, items).columns == docs.columns


def test_contamination_of_texts_that_repeat_themselves(spark):
    long, other = "la " * 100_000, "do re mi " * 20_000
    docs = spark.createDataFrame([(1, long), (2, other + "fa " * 12), (3, "la " * 9)], "doc_id long, text string")
    items = spark.createDataFrame([("a", "la " * 1000), ("b", "re mi do " * 300), ("c", "fa"), ("d", "mi fa")], "item_id string, text string")
    found = {tuple(map(str, r)) for r in decontamination.find_contamination(docs, items).select("doc_id", "n_words", "n_hit", "items").collect()}
    assert found == {("1", "100000", "100000", "['a']"), ("2", "60012", "60012", "['b', 'c', 'd']"), ("3", "9", "0", "[]")}


def test_quality(docs):
    found = quality_rules.keep_good_documents(docs)
    assert found.columns == docs.columns and {r.doc_id for r in found.collect()} <= {1, 4}
    judged = {r.doc_id: r.base_failed for r in quality_rules.judge(quality_rules.measure(docs)).collect()}
    assert judged in ({}, {1: False, 2: True, 3: True, 4: False, 5: True})


def test_mixing(docs):
    found = mixing.mix(docs).collect()
    assert len(found) == docs.count() and all(0 <= r.taken <= 2 * r["size"] for r in found)
    assert mixing.mixed_documents(docs).count() >= min(1, len(found))


def test_the_mix_holds_the_words_that_it_takes(spark):
    rows = [(i, f"w{i} " * (i % 7), "abc"[i % 3]) for i in range(300)] + [(None, "one two", None), (5, "x y z", "c"), (5, "x y z", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = {r.doc_id: r.n for r in mixing.mix(docs).groupBy("doc_id").agg(F.sum("taken").alias("n")).collect() if r.n}
    held = mixing.mixed_documents(docs).groupBy("doc_id").agg(F.sum(F.size(F.split(F.trim("text"), " +"))).alias("n"))
    assert {r.doc_id: r.n for r in held.collect()} == taken


def test_a_partial_pass_keeps_white_space(spark):
    text = "\n".join(f"  w{i}\tx" for i in range(500))
    docs = spark.createDataFrame([(1, text, "a")], "doc_id long, text string, source string")
    part = next(r.text for r in mixing.mixed_documents(docs).collect() if r.text != text)
    assert len(part.split()) == 500 and text.startswith(part) and part.endswith("x")


def test_water_filling_reshares_what_clamped_sources_leave(spark):
    sources = spark.createDataFrame([("a", 10, 5.0), ("b", 100, 2.0), ("c", 100, 1.0)], "source string, source_size long, weight double")
    found = {r.source: r.target for r in mixing.water_fill(sources, 200.0, 2.0).collect()}
    assert found == pytest.approx({"a": 20, "b": 120, "c": 60})


def test_languages(spark, docs):
    model = language_id.train(docs.withColumn("lang", F.lit("xx")))
    rows = spark.createDataFrame([(None,), ("12 !",), ("",)], "text string")
    assert {tuple(r.p) for r in rows.select(language_id.predict(F.col("text"), model).alias("p")).collect()} == {("und", 0.0)}


def test_resampling_keeps_the_largest(spark, docs):
    found = importance.resample(docs, docs.select("doc_id").filter("doc_id = 1"), 0.5).collect()
    assert len(found) == docs.count()
    keys = sorted((r.key for r in found), reverse=True)
    assert all(r.kept == (r.key >= keys[len(found) // 2 - 1]) for r in found)


def test_resampling_scores_documents_without_an_id(spark):
    docs = spark.createDataFrame([(1, WORDS), (None, WORDS), (None, "another text"), (None, "another text")], "doc_id long, text string")
    found = importance.resample(docs, docs.select("doc_id").filter("doc_id = 1"), 1.0).collect()
    assert [r.doc_id for r in found].count(None) == 3 and all(r.kept for r in found) and len({r.key for r in found}) == 3


def test_licenses(spark):
    mit = licenses.KNOWN["MIT"][2].replace("(c) <year> <copyright holders>", "2020 Somebody").replace(", ", "  ,\n").upper()
    docs = spark.createDataFrame([(1, mit), (2, "text\nreleased under the MIT licence\n"), (3, None), (4, "text on the MIT License")], "doc_id long, text string")
    found = {r.doc_id: (r.document_license, r.notices) for r in licenses.find_licenses(docs, licenses.known_texts(spark)).collect()}
    assert found == {1: ("MIT", []), 2: (None, ["MIT"]), 3: (None, []), 4: (None, [])}


def wrapped(text, width):
    """``text`` with its paragraphs filled anew, and copyright statements on lines of their own."""
    lines = re.sub(r"(?m)^(\W*copyright (?:\(c\)|\[yyyy\]).*)$", r"\n\1\n", text, flags=re.I)
    return "\n\n".join(textwrap.fill(" ".join(p.split()), width, break_long_words=False, break_on_hyphens=False) for p in re.split(r"\n\s*\n", lines))


def test_licenses_are_found_however_their_lines_break(spark):
    texts = [(name, t) for name, found in licenses.KNOWN.items() for t in found]
    rows = [(f"{name} {i} {width}", wrapped(t, width), name) for i, (name, t) in enumerate(texts) for width in range(70, 81)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, name string")
    found = {r.doc_id: r.document_license for r in licenses.find_licenses(docs, licenses.known_texts(spark)).collect()}
    assert found == {i: name for i, _, name in rows}


def test_whole_licences_are_known_with_and_without_headings(spark):
    whole = {name: max(texts, key=len) for name, texts in licenses.KNOWN.items() if not name.startswith("CC-BY-")}
    assert {"Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "BSD-2-Clause", "BSD-3-Clause"} <= whole.keys()
    assert all(len(t) > 500 for t in whole.values())
    mit, bsd = whole["MIT"][whole["MIT"].index("Permission is") :], whole["BSD-3-Clause"][whole["BSD-3-Clause"].index("Redistribution") :]
    # A made-up company.
    bsd = bsd.replace("the copyright holder nor", "Example Corp. nor").replace("THE COPYRIGHT HOLDERS AND", "EXAMPLE CORP. AND")
    apache = whole["Apache-2.0"].split("APPENDIX")[0]
    rows = [(1, mit, "MIT"), (2, "The MIT License (MIT)\n\nCopyright (c) 2020 Ann\n\n" + mit, "MIT"), (3, bsd, "BSD-3-Clause"), (4, apache, "Apache-2.0"), (5, mit + "\nand more", None)]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string, name string"), licenses.known_texts(spark)).collect()
    assert {r.doc_id: r.document_license for r in found} == {i: name for i, _, name in rows}


def test_copyright_statements_do_not_count(spark):
    body = licenses.KNOWN["ISC"][1].split("\n", 1)[1]
    # Made-up holders.
    heads = ["Copyright (c) 2020 Ann", "Copyright Example Corp. and other contributors", "© Ann", "(c) 2019-2021 Ann", "# Copyright: 2020, Ann\n# All rights reserved.", "COPYRIGHT <YEAR> ANN"]
    docs = spark.createDataFrame(list(enumerate(h + "\n" + body for h in heads)), "doc_id long, text string")
    found = licenses.find_licenses(docs, licenses.known_texts(spark)).collect()
    assert {r.doc_id: r.document_license for r in found} == dict.fromkeys(range(len(heads)), "ISC")


def test_perspectives(spark):
    said = [(1, 0, "system", "be kind"), (1, 1, "ann", "hi <|end|>"), (1, 2, "bob", None), (1, 1, "ann", "hi <|end|>"), (1, None, "bob", "lost"), (1, 300, None, "later")]
    found = {(r.part, r.assistant): r for r in chat.rotate_perspectives(spark.createDataFrame(said, "conv_id long, turn int, role string, text string"), part_turns=256).collect()}
    assert set(found) == {(0, "ann"), (0, "bob"), (1, "unknown"), (1, "bob")}
    assert found[1, "bob"].text.endswith("<|user|>\nunknown: later<|end|>\n<|assistant|>\nlost<|end|>\n")
    ann = found[0, "ann"]
    assert ann.text == "<|system|>\nbe kind<|end|>\n<|assistant|>\nhi < |end|><|end|>\n<|user|>\nbob: <|end|>\n"
    at, learned = 0, []
    for run in ann.mask:
        learned += [ann.text[at : at + run.chars]] * run.learn
        at += run.chars
    assert at == len(ann.text) and learned == ["hi < |end|><|end|>\n"]


def test_later_parts_begin_with_the_system_messages(spark):
    # A made-up conversation.
    said = [(1, 0, "system", "be kind"), (1, 1, "ann", "hi"), (1, 5, "system", "be brief"), (1, 5, "bob", "yes"), (1, 9, "ann", "bye"), (2, 9, "ann", "alone")]
    found = {(r.conv_id, r.part, r.assistant): r for r in chat.rotate_perspectives(spark.createDataFrame(said, "conv_id long, turn int, role string, text string"), part_turns=4).collect()}
    assert set(found) == {(1, 0, "ann"), (1, 1, "bob"), (1, 2, "ann"), (2, 2, "ann")}
    last = found[1, 2, "ann"]
    assert last.text == "<|system|>\nbe kind<|end|>\n<|system|>\nbe brief<|end|>\n<|assistant|>\nbye<|end|>\n"
    assert last.n_turns == 1 and [r.chars for r in last["mask"] if r.learn] == [len("bye<|end|>\n")]
    assert found[1, 1, "bob"].text.startswith("<|system|>\nbe kind") and "system" not in found[2, 2, "ann"].text


def test_archives_give_back_every_page(spark, scratch):
    rows = [(1, "http://a", "same"), (2, None, "same"), (3, "http://c\n", None), (4, "http://d", ""), (4, "http://d", ""), (None, "http://e", "é" * 100_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives = warc.write_archives(pages, f"{scratch}/warc", "2024-01-01T00:00:00Z")
    found = {(r.page_id, r.payload_bytes, r.record_type, r.refers_to, None if r.payload is None else bytes(r.payload).decode()) for r in warc.read_archives(archives).collect()}
    assert found == {(1, 4, "response", None, "same"), (2, 4, "revisit", 1, None), (3, 0, "response", None, ""), (4, 0, "revisit", 3, None), (None, 200_000, "response", None, "é" * 100_000)}


def test_damaged_archives_are_refused():
    good = warc.record(1, "http://a", b"body", None, "2024-01-01T00:00:00Z")
    assert len(list(warc.read_records(io.BytesIO(good + good)))) == 2
    with pytest.raises(ValueError, match="ends inside"):
        list(warc.read_records(io.BytesIO(good + good[:-9])))


def test_long_chains_are_one_component(spark):
    links = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.createDataFrame([(900, 901), (901, 900), (7, 7)], "a long, b long"))
    found = {r.node: r.root for r in components.smallest_reachable(links).collect()}
    assert found == {**{i: 1 for i in range(2, 301)}, 901: 900}
