"""JSON endpoint results: offset pages of records.

An endpoint answers ``{"value": [record, ...]}`` per page, a page being asked for
by its offset (``skip``). Pages are parsed with a declared record schema (never
inferred), so every page yields the same columns; a page that is not a JSON
object holding the record array is rejected, not read as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NOT_JSON = "NOT_JSON_PAGE"


def _page_schema(record_schema: T.StructType, array_field: str) -> T.StructType:
    return T.StructType([T.StructField(array_field, T.ArrayType(record_schema))])


def parse_json_pages(pages: DataFrame, record_schema: T.StructType, array_field: str = "value") -> DataFrame:
    """Every page (``page_id``, ``skip``, ``body``) with its parsed record array and a
    reject reason (null when the page holds the array)."""
    doc = F.from_json(F.col("body"), _page_schema(record_schema, array_field))
    parsed = pages.select("page_id", "skip", "body", F.inline(F.array(F.struct(doc.alias("doc")))))
    is_object = F.json_object_keys(F.col("body")).isNotNull()
    records = F.col("doc")[array_field]
    reason = F.when(~is_object | records.isNull(), F.lit(NOT_JSON))
    return parsed.select("page_id", "skip", F.col("doc")[array_field].alias("records"), reason.alias("reason"))


def read_json_pages(pages: DataFrame, record_schema: T.StructType, array_field: str = "value") -> DataFrame:
    """The records of all accepted pages as one table: ``page_id``, ``position``
    (the record's place in the whole result: ``skip`` plus its 1-based place in the
    page) and the declared record columns."""
    accepted = parse_json_pages(pages, record_schema, array_field).filter(F.col("reason").isNull())
    exploded = accepted.select("page_id", "skip", F.posexplode("records").alias("_pos", "_r"))
    return exploded.select("page_id", (F.col("skip") + F.col("_pos") + 1).cast("bigint").alias("position"), "_r.*")


def rejected_json_pages(pages: DataFrame, record_schema: T.StructType, array_field: str = "value") -> DataFrame:
    return parse_json_pages(pages, record_schema, array_field).filter(F.col("reason").isNotNull()).select("page_id", "skip", "reason")
