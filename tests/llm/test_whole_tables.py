"""The operators that have one right answer, compared with plain Python over whole tables."""

import os

import pytest

from clipstream.llm import queries
from tests.conftest import data_root
from tests.llm import brute


@pytest.fixture(scope="module")
def docs(spark, sf01):
    return [tuple(r) for r in spark.read.parquet(os.path.join(sf01, "documents.parquet")).select("doc_id", "text").collect()]


def rows(df):
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_near_duplicates(spark, sf01, docs):
    assert rows(queries.near_duplicate_documents(spark, sf01)) == brute.near_duplicates(docs)


def test_repeated_passages(spark, sf01, docs):
    assert rows(queries.repeated_passages(spark, sf01)) == brute.repeated_passages(docs)


def test_contamination(spark, sf01, docs):
    items = [tuple(r) for r in spark.read.parquet(os.path.join(sf01, "benchmark.parquet")).select("item_id", "text").collect()]
    found = rows(queries.benchmark_contamination(spark, sf01))
    assert found == brute.contamination(docs, items)
    assert any(r[-1] for r in found)


def test_quality_counts(spark, sf01, docs):
    assert rows(queries.quality_verdicts(spark, sf01).drop("kept", "host_failure_rate")) == brute.quality_counts(docs)


def test_source_mix_meets_its_targets(spark, sf01):
    found = queries.source_mix(spark, sf01).join(spark.read.parquet(os.path.join(sf01, "documents.parquet")).select("doc_id", "source"), "doc_id").collect()
    by_source = {}
    for r in found:
        assert 0 <= r.taken <= 2 * r.size
        size, target, taken, source_size = by_source.get(r.source, (0, r.target, 0, r.source_size))
        by_source[r.source] = (size + r.size, target, taken + r.taken, source_size)
    total = sum(r.size for r in found)
    assert sum(t for _, t, _, _ in by_source.values()) == pytest.approx(1.5 * total)
    for n, (source, (size, target, taken, source_size)) in enumerate(sorted(by_source.items())):
        assert size == source_size and target <= 2 * size
        assert taken == pytest.approx(target, rel=0.01)
    free = [(t / (5, 2, 1)[n % 3]) for n, (_, (s, t, _, _)) in enumerate(sorted(by_source.items())) if t < 2 * s]
    assert free and max(free) == pytest.approx(min(free))


def test_languages_of_unseen_documents(spark, sf01):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(os.path.join(sf01, "documents.parquet")).collect()}
    held_out = [r for r in queries.document_languages(spark, sf01).collect() if r.held_out and r.lang_pred != "und"]
    assert len(held_out) > 150
    assert sum(truth[r.doc_id] == r.lang_pred for r in held_out) >= 0.97 * len(held_out)
    assert all(0 <= r.score <= 1 for r in held_out)


def test_every_operator_takes_a_repeated_and_incomplete_table(spark):
    odd = os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no table with odd rows")
    for name in ("near_duplicate_documents", "source_mix", "benchmark_contamination", "document_licenses", "repeated_passages", "quality_verdicts", "document_languages", "quality_sample", "chat_perspectives", "web_archive"):
        assert getattr(queries, name)(spark, odd).count() > 0, name
