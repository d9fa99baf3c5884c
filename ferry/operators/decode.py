"""Decoders of report records: one DataFrame -> DataFrame step per value shape.

All of them start from :func:`ferry.sources.reports.top_records`, whose rows carry
the page catalog (``names``) and the record tree (``nodes``), so every decoder is a
projection plus ``explode`` of rows that are already in place: no joins, no
shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.sources.reports import (
    ATTACHMENT,
    REFERENCE_TYPES,
    SCALAR_TYPES,
    SUBFORM,
    USERS_GROUPS,
    VALUE_LIST,
    field_value,
    last_value,
    last_wins_map,
    named_fields,
    valued,
)


def _text(x: Column) -> Column:
    return F.coalesce(x["_VALUE"], F.lit(""))


def field_rows(records: DataFrame, types: Sequence[str] | None = None) -> DataFrame:
    """One row per named field of every record at any depth.

    Columns: ``page_id``, ``report``, ``top_position``, ``record_id``, ``level_id``,
    ``name``, ``type`` (text) and the raw element ``f``. Fields whose guid the page
    does not define are dropped.
    """
    nodes = records.select("page_id", "report", F.col("position").alias("top_position"), "names", F.explode("nodes").alias("n"))
    fields = nodes.select(
        "page_id",
        "report",
        "top_position",
        F.col("n.content_id").alias("record_id"),
        F.col("n.level_id").alias("level_id"),
        F.explode(named_fields(F.col("n.fields"), F.col("names"))).alias("t"),
    )
    out = fields.select(
        "page_id", "report", "top_position", "record_id", "level_id", F.col("t.name").alias("name"), F.col("t.f._type").alias("type"), F.col("t.f").alias("f")
    )
    if types is not None:
        out = out.filter(F.col("type").isin(*types))
    return out


def scalars(records: DataFrame) -> DataFrame:
    """Text of every scalar field (types 1, 2, 3, 6, 21, 22), kept exactly; ``''`` when empty."""
    rows = field_rows(records, SCALAR_TYPES)
    return rows.select(
        "page_id", "top_position", "record_id", "level_id", "name", F.col("type").try_cast("int").alias("type"), _text(F.col("f")).alias("value")
    )


def value_lists(records: DataFrame) -> DataFrame:
    """Selected ``(id, name)`` values of every value-list field, in document order."""
    rows = field_rows(records, [VALUE_LIST])
    values = F.transform(
        F.coalesce(F.col("f.ListValues.ListValue"), F.array()),
        lambda v: F.struct(v["_id"].try_cast("bigint").alias("id"), v["_displayName"].alias("name")),
    )
    return rows.select("page_id", "record_id", "name", values.alias("values")).select(
        "*", F.coalesce(F.try_element_at("values", F.lit(1))["name"], F.lit("")).alias("first_label")
    )


def references(records: DataFrame) -> DataFrame:
    """Referenced ``(id, text)`` pairs of reference fields (types 9 and 23), all of them."""
    rows = field_rows(records, REFERENCE_TYPES)
    refs = F.transform(
        F.coalesce(F.col("f.Reference"), F.array()), lambda r: F.struct(r["_id"].try_cast("bigint").alias("id"), _text(r).alias("text"))
    )
    return rows.select("page_id", "record_id", "name", refs.alias("refs"))


def principals(records: DataFrame) -> DataFrame:
    """Groups, then users, selected in user-and-group fields (type 8)."""
    rows = field_rows(records, [USERS_GROUPS])

    def tagged(items: Column, kind: str) -> Column:
        return F.transform(
            F.coalesce(items, F.array()),
            lambda x: F.struct(F.lit(kind).alias("kind"), x["_id"].try_cast("bigint").alias("id"), _text(x).alias("name")),
        )

    both = F.concat(tagged(F.col("f.Groups.Group"), "group"), tagged(F.col("f.Users.User"), "user"))
    return rows.select("page_id", "record_id", "name", both.alias("principals"))


def subforms(records: DataFrame) -> DataFrame:
    """One row per subform row of subform fields (type 24) with its named field texts,
    followed by the rows of the subforms inside it."""
    names = F.col("names")

    def rows_of(fields: Column, levels: int) -> Column:
        held = F.filter(named_fields(F.coalesce(fields, F.array()), names), lambda t: t["f"]["_type"] == SUBFORM)

        def row(field: Column, form: Column, position: Column) -> Column:
            pairs = F.transform(
                named_fields(F.coalesce(form["Field"], F.array()), names), lambda t: F.struct(t["name"].alias("name"), _text(t["f"]).alias("value"))
            )
            own = F.struct(
                field["name"].alias("name"),
                (position + 1).cast("int").alias("position"),
                form["_contentId"].try_cast("bigint").alias("content_id"),
                last_wins_map(pairs).alias("fields"),
            )
            return F.concat(F.array(own), rows_of(form["Field"], levels - 1)) if levels > 1 else F.array(own)

        return F.flatten(
            F.transform(held, lambda t: F.flatten(F.transform(F.coalesce(t["f"]["Subform"], F.array()), lambda s, i: row(t, s, i))))
        )

    nodes = records.select("page_id", "names", F.explode("nodes").alias("n"))
    levels = _subform_levels(nodes.select("n.fields").schema["fields"].dataType.elementType)
    rows = nodes.select("page_id", F.col("n.content_id").alias("record_id"), F.explode(rows_of(F.col("n.fields"), levels)).alias("s"))
    return rows.select("page_id", "record_id", "s.*")


def _subform_levels(field: T.StructType) -> int:
    """Levels of subforms that a field's type declares."""
    if "Subform" not in field.names:
        return 0
    return 1 + _subform_levels(field["Subform"].dataType.elementType["Field"].dataType.elementType)


def own_pairs(records: DataFrame, types: Sequence[str] | None = None) -> Column:
    """``(name, value)`` pairs of a top record's own named fields, in document order."""
    named = named_fields(F.get(F.col("nodes"), 0)["fields"], F.col("names"))
    if types is not None:
        named = F.filter(named, lambda t: t["f"]["_type"].isin(*types))
    return valued(named)


def merged_pairs() -> Column:
    """``(name, value)`` pairs of a top record followed by those of its descendants in
    document order, so that taking the last pair of a name lets the last child win."""
    per_node = F.transform(F.col("nodes"), lambda n: valued(named_fields(n["fields"], F.col("names"))))
    return F.flatten(per_node)


def widen(records: DataFrame) -> DataFrame:
    """One map of field name to value per top record (own fields only, last wins)."""
    return records.select("page_id", "position", last_wins_map(own_pairs(records)).alias("fields"))


def to_json_objects(records: DataFrame) -> DataFrame:
    """A JSON object of the own scalar and value-list fields of each top record."""
    pairs = own_pairs(records, list(SCALAR_TYPES) + [VALUE_LIST])
    return records.select("page_id", "position", F.to_json(last_wins_map(pairs)).alias("json"))


def collect_field(records: DataFrame, field: str) -> DataFrame:
    """Every value of ``field`` across a top record and its descendants, in document order.

    Records without the field are skipped; a record holding it twice gives its last
    value.
    """
    per_node = F.transform(F.col("nodes"), lambda n: last_value(valued(named_fields(n["fields"], F.col("names"))), field))
    values = F.filter(per_node, lambda v: v.isNotNull())
    return records.select("page_id", "position", "content_id", values.alias("values"))


def listed_files(fields: Column) -> Column:
    """``(file_id, file_name)`` of every ``File`` of the attachment fields among ``fields``."""
    attachment_fields = F.filter(fields, lambda f: f["_type"] == ATTACHMENT)
    return F.flatten(
        F.transform(
            attachment_fields,
            lambda f: F.transform(
                F.coalesce(f["File"], F.array()),
                lambda x: F.struct(x["_id"].try_cast("bigint").alias("file_id"), _text(x).alias("file_name")),
            ),
        )
    )


__all__ = [
    "field_rows",
    "scalars",
    "value_lists",
    "references",
    "principals",
    "subforms",
    "own_pairs",
    "merged_pairs",
    "widen",
    "to_json_objects",
    "collect_field",
    "listed_files",
    "field_value",
]
