import json
import os

import pandas as pd
import pytest

from clipstream.plans import categories as cat
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (cat.json_items_scan, cat.JSON_ITEMS_SCAN_SQL),
    (cat.category_ingest_job, cat.CATEGORY_INGEST_JOB_SQL),
    (cat.category_upsert_job, cat.CATEGORY_UPSERT_JOB_SQL),
    (cat.cyclic_replay, cat.CYCLIC_REPLAY_SQL),
    (cat.title_feed_job, cat.TITLE_FEED_JOB_SQL),
]
from clipstream.sources.category_docs import parsed_documents


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb(spark, scale, query, sql):
    root = os.path.join(data_root(), scale)
    assert_same(query(spark, root), root, sql)


def _accepted_docs(root):
    docs = pd.read_parquet(os.path.join(root, "category_docs.parquet"))
    out = []
    for r in docs.itertuples():
        try:
            d = json.loads(r.body)
        except ValueError:
            continue
        if isinstance(d, dict) and isinstance(d.get("items"), list):
            out.append((r.doc_id, r.region_code, pd.Timestamp(r.fetched_at), d["items"]))
    return out


def test_category_history_matches_a_python_walk(spark, sf01):
    expected = []
    by_region = {}
    for doc in _accepted_docs(sf01):
        if doc[3]:
            by_region.setdefault(doc[1], []).append(doc)
    for region, docs in by_region.items():
        docs.sort(key=lambda d: (d[2], d[0]))
        ids = {it["id"] for d in docs for it in d[3]}
        for cid in ids:
            run = None
            for k, d in enumerate(docs):
                listed = [it for it in d[3] if it["id"] == cid]
                val = (listed[-1]["snippet"]["title"], listed[-1]["snippet"].get("assignable")) if listed else None
                if run is not None and (val is None or val != run[0]):
                    expected.append((region, cid, *run[0], run[1], d[2]))
                    run = None
                if val is not None and run is None:
                    run = (val, d[2])
            if run is not None:
                expected.append((region, cid, *run[0], run[1], None))
    got = []
    for r in cat.category_history(spark, sf01).collect():
        got.append((r.region_code, r.category_id, r.title, r.assignable, pd.Timestamp(r.valid_from, tz="UTC"),
                    None if r.valid_to is None else pd.Timestamp(r.valid_to, tz="UTC")))
    norm = lambda rows: sorted(rows, key=repr)
    assert norm(got) == norm(expected)


def test_bad_documents_are_quarantined(spark, sf01, scratch):
    docs = cat.documents(spark, sf01)
    cat.run_category_ingest(docs, f"{scratch}/items", f"{scratch}/rejects")
    rejects = {r.doc_id: r.reject for r in spark.read.parquet(f"{scratch}/rejects").collect()}
    valid = {d[0] for d in _accepted_docs(sf01)}
    all_ids = {r.doc_id for r in docs.select("doc_id").collect()}
    assert set(rejects) == all_ids - valid
    assert spark.read.parquet(f"{scratch}/items").count() == cat.category_ingest_job(spark, sf01).count()


def test_strict_reads_fail_on_malformed_and_empty(spark, sf01):
    bad = [r.doc_id for r in cat.documents(spark, sf01).collect() if not r.body.lstrip().startswith("{")]
    empty = [d[0] for d in _accepted_docs(sf01) if not d[3]]
    with pytest.raises(Exception):
        cat.json_items_scan(spark, sf01, doc_id=bad[0]).collect()
    with pytest.raises(Exception):
        cat.title_feed_job(spark, sf01, doc_id=bad[0]).collect()
    with pytest.raises(Exception):
        cat.title_feed_job(spark, sf01, doc_id=empty[0]).collect()
    assert cat.json_items_scan(spark, sf01, doc_id=empty[0]).count() == 0


def test_upsert_is_idempotent_and_keeps_newest(spark, sf01, scratch):
    docs = cat.documents(spark, sf01)
    root = f"{scratch}/categories"
    late = docs.where("fetched_at >= '2024-02-15'")
    early = docs.where("fetched_at < '2024-02-15'")
    cat.run_category_upsert(spark, late, root)
    cat.run_category_upsert(spark, early, root)
    first = sorted(cat.stored_categories(spark, root).collect())
    cat.run_category_upsert(spark, docs, root)
    again = sorted(cat.stored_categories(spark, root).collect())
    assert first == again
    expected = cat.category_upsert_job(spark, sf01)
    assert sorted(expected.select("region_code", "category_id", "last_fetched_at", "title", "assignable").collect()) == \
        sorted(cat.stored_categories(spark, root).select("region_code", "category_id", "last_fetched_at", "title", "assignable").collect())


def test_long_feed_is_generated_in_chunks_across_tasks(spark, sf01):
    feed = cat.title_feed_job(spark, sf01, ticks=250_000)
    assert feed.rdd.getNumPartitions() > 1
    assert feed.count() == 250_000
    assert feed.agg({"seq": "max"}).collect()[0][0] == 249_999
    titles = [r.title for r in cat.json_items_scan(spark, sf01).orderBy("pos").collect()]
    sample = {r.seq: r.title for r in feed.where("seq IN (0, 1, 123457, 249999)").collect()}
    assert sample == {s: titles[s % len(titles)] for s in (0, 1, 123457, 249999)}


def test_stand_in_category_list_replays_round_robin(spark):
    import datetime as dt

    # Made-up category list with a repeated title and an unassignable item.
    body = '''{"items": [
      {"id": "1",  "snippet": {"title": "Arts & Crafts", "assignable": true}},
      {"id": "10", "snippet": {"title": "Songs", "assignable": true}},
      {"id": "24", "snippet": {"title": "Songs", "assignable": false}}
    ]}'''
    doc = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), body)], "doc_id long, fetched_at timestamp, body string")
    rows = sorted(cat.title_feed(doc, ticks=5, start_ms=0).collect())
    assert [(r.seq, r.title, r.ts_ms, r.source) for r in rows] == [
        (0, "Arts & Crafts", 0, "title_feed"), (1, "Songs", 1000, "title_feed"), (2, "Songs", 2000, "title_feed"),
        (3, "Arts & Crafts", 3000, "title_feed"), (4, "Songs", 4000, "title_feed"),
    ]


@pytest.mark.parametrize("rest", ["]", "],[", "]junk", "]}", ", 1", "}", " x", ',"next":1}'])
def test_text_behind_a_document_makes_it_malformed(spark, rest):
    # Made-up documents: one whole, one with something behind it.
    whole = '{"items": [{"id": "1", "snippet": {"title": "a", "assignable": true}}]}'
    docs = spark.createDataFrame([(1, whole), (2, whole + rest), (3, whole + " \n")], "doc_id int, body string")
    assert {r.doc_id: r.reject for r in parsed_documents(docs).collect()} == {1: None, 2: "malformed_json", 3: None}
