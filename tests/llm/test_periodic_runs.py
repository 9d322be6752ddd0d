"""Repeated stretches of words, compared with a search through all periods.  All texts are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from clipstream.llm.periodic_runs import collapse_repetitions, runs_of


def all_runs(words, least_words=6, least_periods=4):
    """Runs found by comparing the words with themselves at every distance."""
    found = {}
    for q in range(1, len(words) // least_periods + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                if i - start >= max(least_words, least_periods * q):
                    found.setdefault((start, i - start), q)
                start = i - q + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def by_start_and_period(runs):
    return sorted(runs, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("letters", [1, 2, 3, 6])
def test_random_words(letters):
    draw = random.Random(letters)
    for _ in range(600):
        words = []
        while len(words) < draw.randrange(1, 80):
            words += draw.choices("abcdef"[:letters], k=draw.randrange(1, 7)) * draw.choice([1, 1, 2, 4, 5, 9])
        for least_words, least_periods in [(6, 4), (1, 2), (9, 3)]:
            found = runs_of([w.encode() for w in words], least_words, least_periods)
            assert found == by_start_and_period(all_runs(words, least_words, least_periods)), " ".join(words)


def test_long_texts():
    draw = random.Random(5)
    words = [str(draw.randrange(3000)).encode() for _ in range(100_000)]
    words += words[:9_000] * 5 + [b"x"] * 100_000 + words[:7]
    runs = runs_of(words)
    assert runs == [(100_000, 45_000, 9_000), (145_000, 100_000, 1)]


def test_collapsed_texts(spark):
    rows = [(1, "say  it " * 4 + "now\n"), (1, "say  it " * 4 + "now\n"), (2, None), (None, ""), (3, "so so so so so"), (4, "é\u00a0é " * 6 + "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit(1))
    found = collapse_repetitions(docs)
    assert found.columns == ["doc_id", "text", "runs", "collapsed"]
    assert sorted((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()) == [
        (0, [], ""), (1, [(0, 8, 2)], "say it now"), (1, [(0, 8, 2)], "say it now"), (2, [], ""), (3, [], "so so so so so"), (4, [(0, 6, 1)], "é\u00a0é b"),
    ]
    assert collapse_repetitions(docs.limit(0)).count() == 0
