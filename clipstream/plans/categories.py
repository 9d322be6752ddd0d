"""Category-list jobs: item scans, the per-region category table, its history and title feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clipstream.operators.sinks import tag_source, write_records, written
from clipstream.operators.upsert import latest_by_key, upsert_latest
from clipstream.session import work_folder
from clipstream.sources import category_docs as cd
from clipstream.sources.tables import CATEGORY_DOCS, read_table
from clipstream.sources.ticks import explode_ticks

DEFAULT_REGION = "US"
FEED_START_MS = 1704067200000
FEED_INTERVAL_MS = 1000


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CATEGORY_DOCS, "doc_id", "region_code", "fetched_at", "body")


def default_document(docs: DataFrame, region: str = DEFAULT_REGION) -> DataFrame:
    """The earliest-fetched document of a region (ties to the smallest doc_id)."""
    return docs.where(F.col("region_code") == region).orderBy("fetched_at", "doc_id").limit(1)


def one_document(spark: SparkSession, root: str, doc_id: int | None) -> DataFrame:
    docs = documents(spark, root)
    return default_document(docs) if doc_id is None else docs.where(F.col("doc_id") == F.lit(doc_id))


def json_items_scan(spark: SparkSession, root: str, doc_id: int | None = None) -> DataFrame:
    """One document's items in list order; a malformed document fails the query.

    Without ``doc_id`` the earliest-fetched US document is read.
    """
    doc = one_document(spark, root, doc_id).withColumn("_doc", cd.parse_body("body", strict=True))
    items = F.coalesce(F.col("_doc.items"), F.array().cast(f"array<{cd.ITEM_TYPE}>"))
    exploded = doc.select(F.posexplode(items).alias("pos", "item"))
    return exploded.select(
        F.col("pos").cast("int").alias("pos"),
        F.col("item.id").alias("category_id"),
        F.col("item.snippet.title").alias("title"),
        F.col("item.snippet.assignable").alias("assignable"),
    )


JSON_ITEMS_SCAN_SQL = """
WITH doc AS (SELECT body FROM category_docs WHERE region_code = 'US' ORDER BY fetched_at, doc_id LIMIT 1),
items AS (SELECT CAST(json_extract(body, '$.items') AS JSON[]) AS arr FROM doc)
SELECT CAST(i - 1 AS INTEGER) AS pos, json_extract_string(arr[i], '$.id') AS category_id,
       json_extract_string(arr[i], '$.snippet.title') AS title,
       CAST(json_extract(arr[i], '$.snippet.assignable') AS BOOLEAN) AS assignable
FROM items, generate_series(1, len(arr)) AS t(i)
"""


def listed_categories(spark: SparkSession, root: str) -> DataFrame:
    """Every listed category of every readable document, with its list position."""
    return cd.category_items(documents(spark, root))


def category_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """The listed categories as the ingest writes them, beside a quarantine of unreadable documents."""
    table = work_folder(spark, "categories")
    run_category_ingest(documents(spark, root), f"{table}/items", f"{table}/quarantine")
    return spark.read.parquet(f"{table}/items")


CATEGORY_INGEST_JOB_SQL = """
WITH ok AS (
  SELECT doc_id, region_code, fetched_at, CAST(json_extract(body, '$.items') AS JSON[]) AS arr
  FROM category_docs WHERE json_valid(body) AND json_type(json_extract(body, '$.items')) = 'ARRAY')
SELECT doc_id, region_code, fetched_at, CAST(i - 1 AS INTEGER) AS pos,
       json_extract_string(arr[i], '$.id') AS category_id,
       json_extract_string(arr[i], '$.snippet.title') AS title,
       CAST(json_extract(arr[i], '$.snippet.assignable') AS BOOLEAN) AS assignable
FROM ok, generate_series(1, len(arr)) AS t(i)
"""


def run_category_ingest(docs: DataFrame, items_path: str, quarantine_path: str) -> None:
    """Write the item table and the quarantined documents (by doc_id, with the reason)."""
    parsed = cd.parsed_documents(docs).persist()
    try:
        write_records(cd.item_rows(parsed), items_path)
        rejected = parsed.where(F.col("reject").isNotNull()).select(
            "doc_id", "region_code", "fetched_at", "reject", "body"
        )
        write_records(rejected, quarantine_path)
    finally:
        parsed.unpersist()


UPSERT_KEYS = ("region_code", "category_id")
UPSERT_ORDER = ("last_fetched_at", "doc_id", "pos")


def _upsert_rows(items: DataFrame) -> DataFrame:
    return items.select(
        "region_code", "category_id", F.col("fetched_at").alias("last_fetched_at"), "doc_id", "pos", "title", "assignable"
    )


def current_categories(items: DataFrame) -> DataFrame:
    """Per (region, category id): title and assignable from the latest-fetched list naming it."""
    latest = latest_by_key(_upsert_rows(items), UPSERT_KEYS, UPSERT_ORDER)
    return latest.select("region_code", "category_id", "title", "assignable", "last_fetched_at")


def category_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    """The per-region category table after merging every readable list into it."""
    table = work_folder(spark, "current-categories")
    run_category_upsert(spark, documents(spark, root), table)
    return stored_categories(spark, table)


def stored_categories(spark: SparkSession, table: str) -> DataFrame:
    """The current row of each region's categories in an upserted table."""
    latest = latest_by_key(spark.read.parquet(table), UPSERT_KEYS, UPSERT_ORDER)
    return latest.select("region_code", "category_id", "title", "assignable", "last_fetched_at")


CATEGORY_UPSERT_JOB_SQL = """
WITH items AS (""" + CATEGORY_INGEST_JOB_SQL + """)
SELECT region_code, category_id,
       arg_max(title, (fetched_at, doc_id, pos)) AS title,
       arg_max(assignable, (fetched_at, doc_id, pos)) AS assignable,
       max(fetched_at) AS last_fetched_at
FROM items GROUP BY region_code, category_id
"""


def run_category_upsert(spark: SparkSession, docs: DataFrame, table_root: str) -> None:
    """Merge the lists into the persistent per-region table; merging the same lists again changes nothing."""
    rows = _upsert_rows(cd.category_items(docs))
    upsert_latest(spark, rows, table_root, UPSERT_KEYS, UPSERT_ORDER)


def category_history(spark: SparkSession, root: str) -> DataFrame:
    """Validity intervals of each region's category titles and assignability.

    Documents with at least one item are numbered per region in fetch order.
    A version is a maximal run of consecutive documents listing an id with
    the same title and assignable: a gaps-and-islands pass with windows
    partitioned by (region, id), whose rows are one per listing document.
    """
    items = listed_categories(spark, root)
    listed_docs = items.select("doc_id", "region_code", "fetched_at").distinct()
    by_region = Window.partitionBy("region_code").orderBy("fetched_at", "doc_id")
    docs = listed_docs.select(
        "doc_id",
        F.row_number().over(by_region).alias("doc_seq"),
        F.lead("fetched_at").over(by_region).alias("next_fetched_at"),
    )
    # One listing per (document, id): a list naming an id twice keeps its later entry.
    per_doc = latest_by_key(items.select("doc_id", "region_code", "category_id", "pos", "fetched_at", "title", "assignable"),
                            ["doc_id", "region_code", "category_id"], ["pos"])
    rows = per_doc.join(docs, ["doc_id"])
    by_key = Window.partitionBy("region_code", "category_id").orderBy("doc_seq")
    prev_seq = F.lag("doc_seq").over(by_key)
    same_value = (F.lag("title").over(by_key).eqNullSafe(F.col("title"))) & (
        F.lag("assignable").over(by_key).eqNullSafe(F.col("assignable"))
    )
    starts = F.when(prev_seq.isNotNull() & (prev_seq == F.col("doc_seq") - 1) & same_value, 0).otherwise(1)
    rows = rows.withColumn("_start", starts)
    rows = rows.withColumn("_run", F.sum("_start").over(by_key.rowsBetween(Window.unboundedPreceding, 0)))
    runs = rows.groupBy("region_code", "category_id", "_run").agg(
        F.min(F.struct("doc_seq", "fetched_at", "title", "assignable")).alias("_first"),
        F.max(F.struct("doc_seq", "next_fetched_at")).alias("_last"),
    )
    return runs.select(
        "region_code",
        "category_id",
        F.col("_first.title").alias("title"),
        F.col("_first.assignable").alias("assignable"),
        F.col("_first.fetched_at").alias("valid_from"),
        F.col("_last.next_fetched_at").alias("valid_to"),
    )


def cyclic_replay(spark: SparkSession, root: str, ticks: int = 100) -> DataFrame:
    """Each readable non-empty list replayed round-robin for ``ticks`` one-second ticks from its fetch time."""
    parsed = cd.parsed_documents(documents(spark, root)).where(F.col("reject").isNull())
    titles = F.transform(F.col("_doc.items"), lambda it: it["snippet"]["title"])
    docs = parsed.select("doc_id", "fetched_at", titles.alias("_titles")).where(F.size("_titles") > 0)
    out = explode_ticks(docs, ticks, spread_by=["doc_id"])
    pick = F.element_at(F.col("_titles"), (F.pmod(F.col("seq"), F.size("_titles")) + 1).cast("int"))
    return out.select(
        "doc_id",
        F.col("seq").cast("bigint").alias("seq"),
        pick.alias("title"),
        (F.unix_millis("fetched_at") + F.col("seq") * F.lit(FEED_INTERVAL_MS)).alias("ts_ms"),
    )


CYCLIC_REPLAY_SQL = """
WITH ok AS (
  SELECT doc_id, fetched_at, CAST(json_extract(body, '$.items') AS JSON[]) AS arr
  FROM category_docs WHERE json_valid(body) AND json_type(json_extract(body, '$.items')) = 'ARRAY'
    AND json_array_length(json_extract(body, '$.items')) > 0)
SELECT doc_id, s AS seq, json_extract_string(arr[CAST(s % len(arr) AS INTEGER) + 1], '$.snippet.title') AS title,
       epoch_us(fetched_at) // 1000 + 1000 * s AS ts_ms
FROM ok, generate_series(0, 99) AS t(s)
"""


def title_feed(
    doc: DataFrame, ticks: int = 10_000, start_ms: int = FEED_START_MS, interval_ms: int = FEED_INTERVAL_MS
) -> DataFrame:
    """One document's titles replayed round-robin as ``ticks`` timed records tagged ``title_feed``.

    ``doc`` holds the document (``doc_id``, ``fetched_at``, ``body``).  Fails
    on a malformed document and on one without items.
    """
    titles = cd.strict_titles(doc)
    out = explode_ticks(titles, ticks, spread_by=["doc_id"])
    pick = F.element_at(F.col("titles"), (F.pmod(F.col("seq"), F.size("titles")) + 1).cast("int"))
    feed = out.select(
        F.col("seq").cast("bigint").alias("seq"),
        pick.alias("title"),
        (F.lit(start_ms) + F.col("seq") * F.lit(interval_ms)).cast("bigint").alias("ts_ms"),
    )
    return tag_source(feed, "title_feed")


def title_feed_job(
    spark: SparkSession,
    root: str,
    doc_id: int | None = None,
    ticks: int = 10_000,
    start_ms: int = FEED_START_MS,
    interval_ms: int = FEED_INTERVAL_MS,
) -> DataFrame:
    """One document's titles replayed round-robin as a timed feed tagged with its source, as written to a folder.

    Without ``doc_id`` the earliest-fetched US document is replayed.  Fails on
    a malformed document and on one without items.
    """
    return written(title_feed(one_document(spark, root, doc_id), ticks, start_ms, interval_ms), "title-feed")


TITLE_FEED_JOB_SQL = """
WITH doc AS (SELECT body FROM category_docs WHERE region_code = 'US' ORDER BY fetched_at, doc_id LIMIT 1),
items AS (SELECT CAST(json_extract(body, '$.items') AS JSON[]) AS arr FROM doc)
SELECT s AS seq, json_extract_string(arr[CAST(s % len(arr) AS INTEGER) + 1], '$.snippet.title') AS title,
       1704067200000 + 1000 * s AS ts_ms, 'title_feed' AS source
FROM items, generate_series(0, 9999) AS t(s)
"""


def category_titles_feed_by_region(
    spark: SparkSession, root: str, ticks: int = 10_000, start_ms: int = FEED_START_MS, interval_ms: int = FEED_INTERVAL_MS
) -> DataFrame:
    """Each region's latest usable category list replayed round-robin as a timed title feed of ``ticks`` records.

    Usable are valid documents with at least one item.  The feeds are written with
    one folder per region, so that a dashboard reads only its own.
    """
    usable = cd.parsed_documents(documents(spark, root)).where(F.col("reject").isNull() & (F.size("_doc.items") > 0))
    titles = F.transform(F.col("_doc.items"), lambda item: item["snippet"]["title"])
    latest = latest_by_key(usable.select("region_code", "fetched_at", "doc_id", titles.alias("titles")), ["region_code"], ["fetched_at", "doc_id"])
    feeds = explode_ticks(latest, ticks, spread_by=["region_code"]).select(
        "region_code",
        F.col("seq").cast("bigint").alias("seq"),
        F.element_at("titles", (F.pmod(F.col("seq"), F.size("titles")) + 1).cast("int")).alias("title"),
        (F.lit(start_ms) + F.col("seq") * F.lit(interval_ms)).cast("bigint").alias("ts_ms"),
    )
    path = work_folder(spark, "title-feeds")
    feeds.withColumn("region", F.col("region_code")).write.partitionBy("region").parquet(path)
    return spark.read.schema(feeds.schema).parquet(path).select(feeds.columns)


CATEGORY_TITLES_FEED_BY_REGION_SQL = """
WITH ok AS (
  SELECT region_code, doc_id, fetched_at, CAST(json_extract(body, '$.items') AS JSON[]) AS arr
  FROM category_docs WHERE json_valid(body) AND json_type(json_extract(body, '$.items')) = 'ARRAY'
    AND json_array_length(json_extract(body, '$.items')) > 0
  QUALIFY row_number() OVER (PARTITION BY region_code ORDER BY fetched_at DESC, doc_id DESC) = 1)
SELECT region_code, s AS seq, json_extract_string(arr[CAST(s % len(arr) AS INTEGER) + 1], '$.snippet.title') AS title,
       1704067200000 + 1000 * s AS ts_ms
FROM ok, generate_series(0, 9999) AS t(s)
"""
