"""What the record platform answers over its JSON interface, as tables.

``platform_replies`` holds the replies as fetched: content records, workflow states and
result pages, told apart by ``endpoint``. ``field_defs`` defines the fields of every
application. Replies are parsed once; jobs that read them more than once write the parsed
rows first (:func:`latest_records`).

Field definitions and value lists are dimensions: they grow with the platform's
applications, not with its records. They are joined without hints from written tables, so
Spark broadcasts them while their measured size allows and shuffles them beyond that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.functions.json import parse_object
from ferry.operators.hierarchy import resolve_paths
from ferry.sinks.tables import write_table
from ferry.sources.tables import spread

CONTENT, WORKFLOW = "content", "workflow"

VALUE_LIST, PRINCIPALS, REFERENCE, SUBFORM = 4, 8, 9, 24

#: Reason of a reply that is not one JSON object with an id.
NOT_A_RECORD = "NOT_A_RECORD"

_CONTENT_SCHEMA = "struct<Id: bigint, LevelId: bigint, SequentialId: bigint, FieldContents: map<string, struct<Type: int, Value: {}>>>"
_VALUE_LIST = "struct<ValuesListIds: array<bigint>>"
_PRINCIPALS = "struct<UserList: array<struct<Id: bigint>>, GroupList: array<struct<Id: bigint>>>"


def parsed_records(replies: DataFrame, value: str = "string") -> DataFrame:
    """Every content reply: ``fetch_id``, ``record_id``, ``sequential_id``, ``level_id``,
    ``contents`` (field id as text to its type and value) and ``reason``, null if accepted.
    Values are text, or of the type ``value``: ``variant`` tells a number from its text."""
    doc = parse_object(F.col("body"), _CONTENT_SCHEMA.format(value))
    bodies = spread(replies.filter(F.col("endpoint") == CONTENT).select("fetch_id", "body"))
    parsed = bodies.select("fetch_id", F.inline(F.array(F.struct(doc.alias("doc")))))
    return parsed.select(
        "fetch_id",
        F.col("doc.Id").alias("record_id"),
        F.col("doc.SequentialId").alias("sequential_id"),
        F.col("doc.LevelId").alias("level_id"),
        F.col("doc.FieldContents").alias("contents"),
        F.when(F.col("doc.Id").isNull(), F.lit(NOT_A_RECORD)).alias("reason"),
    )


def latest_records(replies: DataFrame, out: str, value: str = "string") -> DataFrame:
    """The latest reply of every record, by ``fetch_id``; rejected replies go to a side table.

    Few records are fetched twice, so the replies that a later one supersedes are found on
    the ids alone and taken out; contents are never shuffled.
    """
    parsed = write_table(parsed_records(replies, value), f"{out}/parsed_replies")
    write_table(parsed.filter(F.col("reason").isNotNull()).select("fetch_id", "reason"), f"{out}/rejected_replies")
    accepted = parsed.filter(F.col("reason").isNull())
    last = accepted.groupBy("record_id").agg(F.max("fetch_id").alias("last"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    superseded = accepted.select("record_id", "fetch_id").join(last, "record_id").filter("fetch_id < last").select("fetch_id")
    return accepted.join(write_table(superseded, f"{out}/superseded_replies"), "fetch_id", "left_anti").drop("reason")


def field_rows(records: DataFrame) -> DataFrame:
    """One row per field of every record: ``record_id``, ``field_id``, ``value`` (text as it
    stands, anything else as JSON text) and the record's other columns."""
    rest = [c for c in records.columns if c != "contents"]
    rows = records.select(*rest, F.explode("contents").alias("_key", "_content"))
    return rows.select(*rest, F.col("_key").try_cast("bigint").alias("field_id"), F.col("_content.Type").alias("type"), F.col("_content.Value").alias("value"))


def selected_ids(value: str = "value"):
    """Ids selected in a value-list field; null if its value is null."""
    return F.from_json(value, _VALUE_LIST)["ValuesListIds"]


def selected_principals(value: str = "value"):
    """``UserList`` and ``GroupList`` of a users-and-groups field."""
    return F.from_json(value, _PRINCIPALS)


def active_fields(field_defs: DataFrame) -> DataFrame:
    """Definitions of active fields; a field whose flag is null is not active."""
    return field_defs.filter(F.col("is_active"))


def value_paths(fields: DataFrame) -> DataFrame:
    """``field_id`` and ``paths`` of every value-list field: value id to the names from the
    root to the value, joined by ``:`` (null if its parents form a circle)."""
    listed = fields.filter(F.col("type") == VALUE_LIST).select("field_id", F.posexplode("list_values").alias("_pos", "v"))
    first = listed.groupBy("field_id", F.col("v.value_id").alias("id")).agg(F.min_by("v", "_pos").alias("v"))
    within = lambda value: F.struct(F.col("field_id").alias("field_id"), value.alias("id"))
    values = first.select(
        within(F.col("id")).alias("value_id"),
        F.col("v.name").alias("name"),
        F.when(F.col("v.parent_id").isNotNull(), within(F.col("v.parent_id"))).alias("parent_id"),
    )
    paths = resolve_paths(values).select(F.col("value_id.field_id").alias("field_id"), F.struct(F.col("value_id.id"), "path").alias("entry"))
    return paths.groupBy("field_id").agg(F.map_from_entries(F.collect_list("entry")).alias("paths"))
