"""Report result pages: parse, accept or reject, and flatten into records and fields.

A report run is fetched as pages; each page is one row of ``report_pages`` whose
``body`` is XML::

    <Records count="N">
      <Metadata><FieldDefinitions><FieldDefinition id guid name alias/>...</FieldDefinitions></Metadata>
      <Record contentId levelId moduleId>
        <Field id guid type>text | <ListValues><ListValue id displayName/></ListValues> | <File id>name</File>
                                 | <Reference id>text</Reference> | <Groups><Group id/></Groups><Users><User id/></Users>
                                 | <Subform contentId><Field .../></Subform></Field>
        <Record ...> child records of other levels </Record>
      </Record>
    </Records>

Each page is parsed once with Spark's ``from_xml``. Its schema declares as many levels of
nested records and subforms as the pages hold: :func:`page_levels` finds them first, in one
pass over the text. Everything after the parse is a
projection or an ``explode`` of that row: a page carries its own field catalog, so
names are resolved inside the row and decoding a page needs no shuffle. A page
holds a bounded number of records, so a parsed row stays small however large the
report grows; parallelism comes from the number of pages.

A page is accepted when its body is well-formed XML whose root element is
``Records`` with an integer ``count``.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.functions import xml
from ferry.sources.tables import spread


class Levels(NamedTuple):
    """Levels of ``Record`` and of ``Subform`` elements within each other."""

    records: int
    subforms: int


#: Levels that are declared even where the pages hold fewer, so that the columns of nested
#: records stay the same from one ordinary report to the next.
USUAL_LEVELS = Levels(3, 1)

#: Reasons a page is rejected.
NULL_BODY = "NULL_BODY"
MALFORMED = "MALFORMED_XML"
NOT_RECORDS = "NOT_RECORDS_ROOT"
BAD_COUNT = "BAD_COUNT"

#: Field type codes.
SCALAR_TYPES = ("1", "2", "3", "6", "21", "22")
VALUE_LIST = "4"
USERS_GROUPS = "8"
REFERENCE_TYPES = ("9", "23")
ATTACHMENT = "11"
SUBFORM = "24"

PAGE_COLUMNS = ["page_id", "report", "run_id", "page_no", "fetched_at"]

_S = T.StringType()


def _struct(*fields) -> T.StructType:
    return T.StructType([f if isinstance(f, T.StructField) else T.StructField(f, _S) for f in fields])


def _items(name: str) -> T.StructField:
    return T.StructField(name, T.ArrayType(_struct("_id", "_VALUE")))


def field_schema(subforms: int = USUAL_LEVELS.subforms) -> T.StructType:
    """One ``Field`` element with every value shape it may carry; all leaves as text."""
    fields = [
        "_id",
        "_guid",
        "_type",
        "_VALUE",
        T.StructField("ListValues", _struct(T.StructField("ListValue", T.ArrayType(_struct("_id", "_displayName", "_VALUE"))))),
        _items("File"),
        _items("Reference"),
        T.StructField("Groups", _struct(_items("Group"))),
        T.StructField("Users", _struct(_items("User"))),
    ]
    if subforms > 0:
        subform = _struct("_contentId", T.StructField("Field", T.ArrayType(field_schema(subforms - 1))))
        fields.append(T.StructField("Subform", T.ArrayType(subform)))
    return _struct(*fields)


def record_schema(levels: Levels = USUAL_LEVELS) -> T.StructType:
    fields = ["_contentId", "_levelId", "_moduleId", T.StructField("Field", T.ArrayType(field_schema(levels.subforms)))]
    if levels.records > 1:
        fields.append(T.StructField("Record", T.ArrayType(record_schema(levels._replace(records=levels.records - 1)))))
    return _struct(*fields)


def page_schema(levels: Levels = USUAL_LEVELS) -> T.StructType:
    definition = _struct("_id", "_guid", "_name", "_alias")
    metadata = _struct(T.StructField("FieldDefinitions", _struct(T.StructField("FieldDefinition", T.ArrayType(definition)))))
    return _struct(
        "_count",
        T.StructField("Metadata", metadata),
        T.StructField("Record", T.ArrayType(record_schema(levels))),
    )


_ROOT = "Records"


def page_levels(pages: DataFrame) -> Levels:
    """The deepest nesting among the pages, at least :data:`USUAL_LEVELS`."""
    body = F.col("body")
    deepest = pages.agg(F.max(xml.nesting(body, "Record")), F.max(xml.nesting(body, "Subform"))).first()
    return Levels(*(max(found or 0, usual) for found, usual in zip(deepest, USUAL_LEVELS)))


def parse_pages(pages: DataFrame, levels: Levels = USUAL_LEVELS) -> DataFrame:
    """Every page with its parsed document ``doc`` and a reject ``reason`` (null if accepted).

    ``doc`` holds nested records down to ``levels``. The parse sits under a one-row
    ``inline`` so that it is evaluated once per page even when later filters and
    projections refer to it several times.
    """
    if not pages.isStreaming:
        pages = spread(pages.select(*PAGE_COLUMNS, "body"))
    whole = xml.parse_whole(F.col("body"), _ROOT, page_schema(levels))
    parsed = pages.select(*PAGE_COLUMNS, F.col("body").isNull().alias("_empty"), F.inline(F.array(F.struct(whole.alias("_whole")))))
    doc = xml.root_element(F.col("_whole"), _ROOT)
    count = doc["_count"].try_cast("bigint")
    reason = (
        F.when(F.col("_empty"), F.lit(NULL_BODY))
        .when(~xml.well_formed(F.col("_whole"), _ROOT), F.lit(MALFORMED))
        .when(doc.isNull(), F.lit(NOT_RECORDS))
        .when(count.isNull(), F.lit(BAD_COUNT))
    )
    return parsed.select(*PAGE_COLUMNS, count.alias("total"), doc.alias("doc"), reason.alias("reason"))


def accepted_pages(pages: DataFrame, report: str | None = None, levels: Levels = USUAL_LEVELS) -> DataFrame:
    """Accepted pages (optionally of one report) with ``total`` and the parsed ``doc``."""
    if report is not None:
        pages = pages.filter(F.col("report") == report)
    return parse_pages(pages, levels).filter(F.col("reason").isNull()).drop("reason")


def rejected_pages(pages: DataFrame, report: str | None = None) -> DataFrame:
    """``page_id``, ``report``, ``run_id``, ``page_no`` and ``reason`` of every rejected page."""
    if report is not None:
        pages = pages.filter(F.col("report") == report)
    return parse_pages(pages).filter(F.col("reason").isNotNull()).select("page_id", "report", "run_id", "page_no", "reason")


def field_names(doc: Column) -> Column:
    """The page's catalog as a map guid -> ``(field_id, name)``, first definition winning.

    Built inside the row: a page carries few definitions, so a quadratic scan for
    earlier duplicates is cheap and avoids any shuffle.
    """
    defs = F.coalesce(doc["Metadata"]["FieldDefinitions"]["FieldDefinition"], F.array())
    defs = F.filter(defs, lambda d: d["_guid"].isNotNull())
    first = F.filter(
        defs,
        lambda d, i: ~F.exists(F.slice(defs, 1, F.greatest(i, F.lit(1))), lambda e: e["_guid"] == d["_guid"]) | (i == 0),
    )
    entry = F.transform(
        first,
        lambda d: F.struct(d["_guid"].alias("key"), F.struct(d["_id"].try_cast("bigint").alias("field_id"), d["_name"].alias("name"), d["_alias"].alias("alias")).alias("value")),
    )
    return F.map_from_entries(entry)


def _nodes(top: Column, depth: int) -> Column:
    """All records of one top-level record in document (pre-)order, as uniform nodes.

    A node is ``(path, depth, content_id, level_id, fields)``; ``path`` holds the
    0-based child positions from the top record, so sorting by it gives document
    order with each record before its descendants.
    """

    def node(rec: Column, path: Column, d: int) -> Column:
        return F.struct(
            path.alias("path"),
            F.lit(d).alias("depth"),
            rec["_contentId"].try_cast("bigint").alias("content_id"),
            rec["_levelId"].try_cast("bigint").alias("level_id"),
            F.coalesce(rec["Field"], F.array()).alias("fields"),
        )

    def below(rec: Column, path: Column, d: int) -> Column:
        if d > depth:
            return F.array()
        children = F.coalesce(rec["Record"], F.array())
        return F.flatten(
            F.transform(
                children,
                lambda c, i: F.concat(F.array(node(c, F.concat(path, F.array(i)), d)), below(c, F.concat(path, F.array(i)), d + 1)),
            )
        )

    empty_path = F.array().cast("array<int>")
    return F.concat(F.array(node(top, empty_path, 1)), below(top, empty_path, 2))


def page_records(pages: DataFrame, report: str | None = None) -> DataFrame:
    """One row per top-level record of every accepted page, plus one row per rejected page.

    Columns: page meta, ``reason`` (null on record rows), ``total``, ``names`` (the
    page catalog map), ``position`` (1-based), ``content_id``, ``level_id``,
    ``children`` (direct child records) and ``nodes`` (the record and its
    descendants in document order); a rejected page's row has only its meta and
    ``reason``. An accepted page without records gives no row.

    Jobs that decode records and also report the pages they could not read take
    both from this one frame, so every page is parsed once.
    """
    if report is not None:
        pages = pages.filter(F.col("report") == report)
    levels = page_levels(pages)
    parsed = parse_pages(pages, levels)
    accepted = F.col("reason").isNull()
    paged = parsed.select(
        *PAGE_COLUMNS, "reason", "total", F.when(accepted, field_names(F.col("doc"))).alias("names"), F.when(accepted, F.col("doc.Record")).alias("_recs")
    )
    exploded = paged.select(*PAGE_COLUMNS, "reason", "total", "names", F.posexplode_outer("_recs").alias("_pos", "_rec"))
    exploded = exploded.filter(F.col("reason").isNotNull() | F.col("_rec").isNotNull())
    rec = F.col("_rec")
    return exploded.select(
        *PAGE_COLUMNS,
        "reason",
        "total",
        "names",
        (F.col("_pos") + 1).cast("int").alias("position"),
        rec["_contentId"].try_cast("bigint").alias("content_id"),
        rec["_levelId"].try_cast("bigint").alias("level_id"),
        F.size(F.coalesce(rec["Record"], F.array())).cast("int").alias("children"),
        F.when(rec.isNotNull(), _nodes(rec, levels.records)).alias("nodes"),
    )


def nested_records(pages: DataFrame, levels: Mapping[int, str], report: str | None = None) -> DataFrame:
    """One row per top-level record of the accepted pages, its child records grouped
    under the name of their level, recursively.

    Columns: page meta, ``position`` (1-based) and ``record``: a struct of
    ``content_id``, ``level_id``, ``fields`` (field name to text, a later field of
    the same name replacing an earlier one) and, above the deepest declared level,
    ``children``: a map from level name to that level's child records in document
    order, each of the same shape one level down. ``levels`` maps level ids to
    names (the platform's level catalog); a level it lacks is named by its id.

    Children are grouped by one pass over each record's own child array per level,
    inside the row: no join and no shuffle, and the cost is linear in the children.
    """
    if report is not None:
        pages = pages.filter(F.col("report") == report)
    levels_held = page_levels(pages)
    names_of_levels = F.create_map(*[x for lvl, name in sorted(levels.items()) for x in (F.lit(int(lvl)), F.lit(name))]) if levels else None

    def level_name(rec: Column) -> Column:
        level = rec["_levelId"]
        if names_of_levels is None:
            return level
        return F.coalesce(F.try_element_at(names_of_levels, level.try_cast("int")), level)

    def node(rec: Column, d: int) -> Column:
        fields = [
            rec["_contentId"].try_cast("bigint").alias("content_id"),
            rec["_levelId"].try_cast("bigint").alias("level_id"),
            last_wins_map(valued(named_fields(F.coalesce(rec["Field"], F.array()), F.col("names")))).alias("fields"),
        ]
        if d < levels_held.records:
            kids = F.coalesce(rec["Record"], F.array())
            groups = F.array_distinct(F.transform(kids, level_name))
            entry = F.transform(
                groups,
                lambda g: F.struct(g.alias("key"), F.transform(F.filter(kids, lambda k: level_name(k) == g), lambda k: node(k, d + 1)).alias("value")),
            )
            fields.append(F.map_from_entries(entry).alias("children"))
        return F.struct(*fields)

    parsed = accepted_pages(pages, None, levels_held)
    catalogued = parsed.select(*PAGE_COLUMNS, field_names(F.col("doc")).alias("names"), F.col("doc.Record").alias("_recs"))
    tops = catalogued.select(*PAGE_COLUMNS, "names", F.posexplode("_recs").alias("_pos", "_rec"))
    return tops.select(*PAGE_COLUMNS, (F.col("_pos") + 1).cast("int").alias("position"), node(F.col("_rec"), 1).alias("record"))


def top_records(pages: DataFrame, report: str | None = None) -> DataFrame:
    """One row per top-level record of the accepted pages (:func:`page_records`
    without the rejected pages and without ``reason``)."""
    return page_records(pages, report).filter(F.col("reason").isNull()).drop("reason")


def rejects_of(records: DataFrame) -> DataFrame:
    """The rejected pages among :func:`page_records` rows (or a frame derived from
    them that keeps the page meta and ``reason``)."""
    return records.filter(F.col("reason").isNotNull()).select("page_id", "report", "run_id", "page_no", "reason")


def named_fields(fields: Column, names: Column) -> Column:
    """Fields whose guid the page defines, each with its ``name`` and raw element ``f``."""
    tagged = F.transform(fields, lambda f: F.struct(F.try_element_at(names, f["_guid"])["name"].alias("name"), f.alias("f")))
    return F.filter(tagged, lambda t: t["name"].isNotNull())


def field_value(f: Column) -> Column:
    """A field's value as text: first label of a value list, file names joined by
    ``','`` for attachments, the element text otherwise; ``''`` when empty."""
    first_label = F.try_element_at(F.coalesce(f["ListValues"]["ListValue"], F.array()), F.lit(1))["_displayName"]
    files = F.array_join(F.transform(F.coalesce(f["File"], F.array()), lambda x: F.coalesce(x["_VALUE"], F.lit(""))), ",")
    value = F.when(f["_type"] == VALUE_LIST, first_label).when(f["_type"] == ATTACHMENT, files).otherwise(f["_VALUE"])
    return F.coalesce(value, F.lit(""))


def valued(named: Column) -> Column:
    """``(name, value)`` pairs of named fields, in order."""
    return F.transform(named, lambda t: F.struct(t["name"].alias("name"), field_value(t["f"]).alias("value")))


def last_value(pairs: Column, name: str) -> Column:
    """Value of the last pair called ``name``, or null."""
    return F.try_element_at(F.filter(pairs, lambda p: p["name"] == F.lit(name)), F.lit(-1))["value"]


def last_wins_map(pairs: Column) -> Column:
    """Map of ``(name, value)`` pairs where a later pair replaces an earlier one."""
    keep = F.filter(
        pairs, lambda p, i: ~F.exists(F.slice(pairs, i + 2, F.greatest(F.size(pairs), F.lit(1))), lambda q: q["name"] == p["name"])
    )
    return F.map_from_entries(F.transform(keep, lambda p: F.struct(p["name"].alias("key"), p["value"].alias("value"))))
