"""Long conversations and several archives, compared with plain Python.  All messages and pages are made up for the tests."""

import base64
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from clipstream.llm import chat, language_id, warc


def test_a_long_conversation_gives_one_dialogue_for_each_speaker(spark):
    draw = random.Random(3)
    speakers = ["ann", "bo", "cy", "system"]
    said = [(7, i, draw.choice(speakers), f"line {i} <|end|>" if i % 9 else "") for i in range(1_000)]
    messages = spark.createDataFrame(draw.sample(said, len(said)) + said[:50], "conv_id long, turn int, role string, text string").withColumn("part", F.lit("x"))
    expected = {}
    for speaker in speakers[:3]:
        pieces = []
        for *_, who, text in said:
            head = "<|assistant|>\n" if who == speaker else "<|system|>\n" if who == "system" else f"<|user|>\n{who}: "
            pieces += [(head, False), (text.replace("<|", "< |") + "<|end|>\n", who == speaker)]
        expected[speaker] = ("".join(t for t, _ in pieces), [(len(t), learn) for t, learn in pieces])
    found = chat.rotate_perspectives(messages).collect()
    assert len(found) == 3 and all(r.n_turns == 1_000 and r.part == 0 for r in found)
    assert {r.assistant: (r.text, [tuple(m) for m in r.mask]) for r in found} == expected
    assert chat.rotate_perspectives(messages, part_turns=100).count() == 30
    assert chat.rotate_perspectives(messages.limit(0)).count() == 0


def test_archives_are_read_side_by_side(spark, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 2_000)
    pages = [(i, f"http://a.example/{i % 5}", None if i % 50 == 0 else f"<p>é {i % 120}</p>" * (i % 7)) for i in range(400)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumns({"digest": F.lit(1), "first": F.lit(2)})
    found = warc.archive(table, date="2024-01-01T00:00:00Z")
    assert found.select(F.spark_partition_id()).distinct().count() > 4
    payloads = [(i, (html or "").encode()) for i, _, html in pages]
    first = {}
    for i, payload in payloads:
        first.setdefault(payload, i)
    expected = {
        (i, len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), "response" if first[p] == i else "revisit", None if first[p] == i else first[p])
        for i, p in payloads
    }
    rows = found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert len(rows) == len(pages) and set(map(tuple, rows)) == expected
    assert warc.archive(table.limit(0), date="2024-01-01T00:00:00Z").count() == 0


@pytest.mark.parametrize("text,letters", [("²", False), ("½ 3 _", False), ("x²", True), ("é", True)])
def test_numbers_are_not_letters(text, letters):
    assert (len(language_id.ngram_counts(text)[0]) > 0) == letters
