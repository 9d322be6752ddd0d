"""Category-list documents: multi-line JSON bodies with an ordered ``items`` array.

A body must be one JSON value and nothing else; its fields are then read with a
declared nested schema, where a field of another type is null.  In the tolerant
mode a body that is not JSON gives null, so it can be quarantined by ``doc_id``
while the other documents still load; in the strict mode it fails the job.  Item order is meaningful and kept as ``pos``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ITEM_TYPE = (
    "struct<kind:string,etag:string,id:string,"
    "snippet:struct<channelId:string,title:string,assignable:boolean>>"
)
DOCUMENT_SCHEMA = f"kind string, etag string, items array<{ITEM_TYPE}>"

MALFORMED_JSON = "malformed_json"
NO_ITEMS = "no_items"


def parse_body(body: Column | str, strict: bool = False) -> Column:
    """The body as a struct; null, or with ``strict`` an error, if it is not one JSON value.

    Parsers stop at the end of the first value.  Inside brackets the same text must
    be a list of one, which text behind the value or a second value is not.  Since the
    body may close the bracket itself, a field that follows it must be readable too.
    """
    body = F.col(body) if isinstance(body, str) else body
    alone = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    one_value = F.try_parse_json(body).isNotNull() & F.try_variant_get(alone, "$[0]", "variant").isNotNull() & F.try_variant_get(alone, "$[1]", "variant").isNull()
    followed = F.try_parse_json(F.concat(F.lit('{"body":'), body, F.lit(',"next":1}')))
    one_value &= F.try_variant_get(followed, "$.next", "int") == 1
    malformed = F.raise_error(F.lit("category document is not valid JSON")) if strict else F.lit(None)
    return F.when(F.coalesce(one_value, F.lit(False)), F.from_json(body, DOCUMENT_SCHEMA)).otherwise(malformed)


def parsed_documents(docs: DataFrame) -> DataFrame:
    """Documents with ``_doc`` (parsed) and ``reject`` (null when the document is readable)."""
    parsed = docs.withColumn("_doc", parse_body("body"))
    reject = (
        F.when(F.col("_doc").isNull(), F.lit(MALFORMED_JSON))
        .when(F.col("_doc.items").isNull(), F.lit(NO_ITEMS))
    )
    return parsed.withColumn("reject", reject)


def item_rows(parsed: DataFrame, doc_columns=("doc_id", "region_code", "fetched_at")) -> DataFrame:
    """One row per element of ``items`` of every readable document, with its 0-based position."""
    ok = parsed.where(F.col("reject").isNull())
    exploded = ok.select(*doc_columns, F.posexplode("_doc.items").alias("pos", "item"))
    return exploded.select(
        *doc_columns,
        F.col("pos").cast("int").alias("pos"),
        F.col("item.id").alias("category_id"),
        F.col("item.snippet.title").alias("title"),
        F.col("item.snippet.assignable").alias("assignable"),
    )


def category_items(docs: DataFrame) -> DataFrame:
    """Every listed category of every readable document; empty lists give no rows."""
    return item_rows(parsed_documents(docs))


def rejected_documents(docs: DataFrame) -> DataFrame:
    """Documents that cannot be read, with the reason; an empty ``items`` list is not a reject."""
    parsed = parsed_documents(docs)
    return parsed.where(F.col("reject").isNotNull()).select("doc_id", "region_code", "fetched_at", "reject", "body")


def strict_titles(doc: DataFrame) -> DataFrame:
    """The document's item titles as an ordered array; fails on malformed JSON or no items."""
    parsed = doc.withColumn("_doc", parse_body("body", strict=True))
    titles = F.transform(F.col("_doc.items"), lambda it: it["snippet"]["title"])
    checked = F.when(
        F.coalesce(F.size(titles), F.lit(0)) <= 0,
        F.raise_error(F.concat(F.lit("category document has no items: doc_id="), F.col("doc_id").cast("string"))),
    ).otherwise(titles)
    return parsed.select("doc_id", "fetched_at", checked.alias("titles"))


def read_category_files(spark, path: str, strict: bool = True) -> DataFrame:
    """Category-list files (one multi-line JSON document each) as one row per item, in list order.

    ``strict`` fails the read on any malformed document; otherwise unreadable
    documents are skipped.  Columns: ``file_path``, ``pos``, ``category_id``,
    ``title``, ``assignable``.
    """
    reader = spark.read.schema(DOCUMENT_SCHEMA).option("multiLine", "true")
    reader = reader.option("mode", "FAILFAST" if strict else "DROPMALFORMED")
    docs = reader.json(path).withColumn("file_path", F.col("_metadata.file_path"))
    exploded = docs.select("file_path", F.posexplode(F.coalesce("items", F.array().cast(f"array<{ITEM_TYPE}>"))).alias("pos", "item"))
    return exploded.select(
        "file_path",
        F.col("pos").cast("int").alias("pos"),
        F.col("item.id").alias("category_id"),
        F.col("item.snippet.title").alias("title"),
        F.col("item.snippet.assignable").alias("assignable"),
    )
