"""Field catalogs, and changes written back to the platform.

A proposed change names fields, subforms and list values as people know them; the platform
takes ids. Every change becomes one JSON body:

* for a record, ``{"Content": {"Id"?, "LevelId", "FieldContents": {...}}}`` with value lists
  as ``{"ValuesListIds": [...]}`` and references as ``[{"ContentID": id}]``;
* for a subform row, the same with the subform's own level and fields, values as given, and
  the id of the subform field as ``SubformFieldId``.

``Id`` is there only when the record exists already. A change that names anything the
catalog lacks is rejected as a whole: leaving a value out would clear it on the platform.

The catalog of an application is one row (:func:`catalogs`), so a change meets it in a
single join on the application and is encoded inside its own row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.operators.ranking import last_by
from ferry.session import new_run_folder
from ferry.sinks.tables import write_table
from ferry.sources import platform
from ferry.sources.tables import Tables

#: Rejects, in the order they are checked.
NOT_AN_OBJECT, NO_FIELDS, NO_APPLICATION, NO_SUBFORM, UNKNOWN_FIELDS, UNKNOWN_VALUES = (
    "NOT_AN_OBJECT",
    "NO_FIELDS",
    "UNKNOWN_APPLICATION",
    "UNKNOWN_SUBFORM",
    "UNKNOWN_FIELDS",
    "UNKNOWN_VALUES",
)


def catalogs(field_defs: DataFrame) -> DataFrame:
    """One row per application: ``level_id``, ``fields`` (name to id, type and value ids by
    label) and ``subforms`` (field name to the field's id and the subform's level and fields).

    Only active fields count. Of fields with the same name the one listed last stands, of
    values with the same label the first.
    """
    active = platform.active_fields(field_defs)
    labels = F.coalesce("list_values", F.array())
    first = F.filter(labels, lambda v, i: F.array_position(labels["name"], v["name"]) == i + 1)
    values = F.map_from_entries(F.transform(F.filter(first, lambda v: v["name"].isNotNull()), lambda v: F.struct(v["name"], v["value_id"])))
    field = F.struct("field_id", "type", values.alias("values"))
    named = last_by(active.select("application_id", "name", "field_id", "level_id", "subform_id", field.alias("field")), ["application_id", "name"], ["field_id"])
    plain = named.groupBy("application_id").agg(
        F.max_by("level_id", "field_id").alias("level_id"), F.map_from_entries(F.collect_list(F.struct("name", "field"))).alias("fields")
    )
    inner = plain.select(F.col("application_id").alias("subform_id"), F.struct("level_id", "fields").alias("_inner"))
    links = named.filter(F.col("field.type") == platform.SUBFORM).select("application_id", "subform_id", "name", "field_id").join(inner, "subform_id")
    entry = F.struct("name", F.struct("field_id", F.col("_inner.level_id"), F.col("_inner.fields")).alias("subform"))
    subforms = links.groupBy("application_id").agg(F.map_from_entries(F.collect_list(entry)).alias("subforms"))
    return plain.join(subforms, "application_id", "left")


def _elements(value: Column) -> Column:
    """A JSON value as a list of texts: a list's elements, a single value alone, none for null."""
    several = F.try_variant_get(value, "$", "array<string>")
    alone = F.try_variant_get(value, "$", "string")
    return F.when(several.isNotNull(), several).when(alone.isNotNull(), F.array(alone)).otherwise(F.array().cast("array<string>"))


def encoded(changes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every proposed change with its ``reject`` reason, the ``unknown`` names behind it and
    ``entries``, its fields in the platform's terms: ``name``, ``field_id``, ``type``,
    ``ids`` (value lists and references of a record) and ``json``, the value to send."""
    body = F.try_variant_get(F.try_parse_json("body"), "$", "map<string,variant>")
    rows = changes.select("change_id", "application_id", "record_id", "subform", F.map_entries(body).alias("_given"))
    rows = rows.join(catalog.withColumn("_known", F.lit(True)), "application_id", "left")
    within = F.col("subform").isNotNull()
    target = F.try_element_at("subforms", "subform")
    rows = rows.select(
        *changes.select("change_id", "application_id", "record_id", "subform").columns,
        "_given",
        "_known",
        target["field_id"].alias("subform_field_id"),
        F.when(within, target["level_id"]).otherwise(F.col("level_id")).alias("level_id"),
        F.when(within, target["fields"]).otherwise(F.col("fields")).alias("_fields"),
    )

    def entry(given: Column) -> Column:
        field = F.try_element_at("_fields", given["key"])
        elements = _elements(given["value"])
        # ids may be given as numbers or as their text; only value lists also take labels
        ids = F.transform(elements, lambda e: F.coalesce(e.try_cast("bigint"), F.when(field["type"] == platform.VALUE_LIST, F.try_element_at(field["values"], e))))
        coerced = F.when(~within & field["type"].isin(platform.VALUE_LIST, platform.REFERENCE), ids)
        unknown = F.when(coerced.isNotNull(), F.filter(elements, lambda e: e.isNotNull() & e.try_cast("bigint").isNull() & F.try_element_at(field["values"], e).isNull()))
        listed = F.concat(F.lit('{"ValuesListIds":'), F.to_json(coerced), F.lit("}"))
        linked = F.to_json(F.transform(coerced, lambda i: F.struct(i.alias("ContentID"))))
        plain = F.coalesce(F.to_json(given["value"]), F.lit("null"))
        return F.struct(
            given["key"].alias("name"),
            field["field_id"].alias("field_id"),
            field["type"].alias("type"),
            coerced.alias("ids"),
            unknown.alias("unknown"),
            F.when(coerced.isNull(), plain).when(field["type"] == platform.VALUE_LIST, listed).otherwise(linked).alias("json"),
        )

    rows = rows.withColumn("entries", F.transform("_given", entry))
    nameless = F.filter("entries", lambda e: e["field_id"].isNull())["name"]
    valueless = F.flatten(F.filter(F.col("entries")["unknown"], lambda u: u.isNotNull()))
    rows = rows.withColumns({"_nameless": nameless, "_valueless": valueless})
    reject = (
        F.when(F.col("_given").isNull(), F.lit(NOT_AN_OBJECT))
        .when(F.size("_given") == 0, F.lit(NO_FIELDS))
        .when(F.col("_known").isNull(), F.lit(NO_APPLICATION))
        .when(within & F.col("subform_field_id").isNull(), F.lit(NO_SUBFORM))
        .when(F.size("_nameless") > 0, F.lit(UNKNOWN_FIELDS))
        .when(F.size("_valueless") > 0, F.lit(UNKNOWN_VALUES))
    )
    unknown = F.when(F.col("reject") == UNKNOWN_FIELDS, F.array_sort("_nameless")).when(F.col("reject") == UNKNOWN_VALUES, F.array_sort("_valueless"))
    return rows.withColumn("reject", reject).select(
        "change_id", "application_id", "record_id", "subform", "subform_field_id", "level_id", "reject", unknown.alias("unknown"), "entries"
    )


def payload(entries: Column, record_id: Column, level_id: Column, subform_field_id: Column | None = None) -> Column:
    """The write-back body of one change."""
    contents = F.transform(
        entries,
        lambda e: F.concat(
            F.lit('"'), e["field_id"].cast("string"), F.lit('":{"Type":'), e["type"].cast("string"), F.lit(',"Value":'), e["json"],
            F.lit(',"FieldId":'), e["field_id"].cast("string"), F.lit("}"),
        ),
    )
    head = F.when(record_id.isNotNull(), F.concat(F.lit('"Id":'), record_id.cast("string"), F.lit(","))).otherwise(F.lit(""))
    body = F.concat(
        F.lit('{"Content":{'), head, F.lit('"LevelId":'), level_id.cast("string"), F.lit(',"FieldContents":{'), F.array_join(contents, ","), F.lit("}}")
    )
    if subform_field_id is not None:
        body = F.concat(body, F.lit(',"SubformFieldId":'), subform_field_id.cast("string"))
    return F.concat(body, F.lit("}"))


def changed_fields(encoded_changes: DataFrame) -> DataFrame:
    """What the accepted changes of existing records ask for in the end: per record and field
    the value of the last change."""
    accepted = encoded_changes.filter(F.col("reject").isNull() & F.col("record_id").isNotNull())
    rows = accepted.select("record_id", "change_id", F.explode("entries").alias("e"))
    rows = rows.select("record_id", "e.field_id", "change_id", F.col("e.name").alias("field"), "e.type", "e.ids", "e.json")
    return last_by(rows, ["record_id", "field_id"], ["change_id"])


def _comparable(kind: Column, ids: Column, value: Column) -> Column:
    """A field's value as JSON text in which equal values are equal: ids sorted, without nulls
    and repeats, and numbers as numbers even if given as text; null for null."""
    number = F.try_variant_get(value, "$", "double")
    listed = F.to_json(F.array_sort(F.array_distinct(F.array_compact(F.coalesce(ids, F.array().cast("array<bigint>"))))))
    plain = F.when(F.is_variant_null(value), None).otherwise(F.to_json(value))
    return F.when(kind.isin(platform.VALUE_LIST, platform.REFERENCE), listed).when((kind == 2) & number.isNotNull(), number.cast("string")).otherwise(plain)


def real_changes(wanted: DataFrame, records: DataFrame) -> DataFrame:
    """The fields of :func:`changed_fields` whose value differs from the record's present one."""
    held = platform.field_rows(records.select("record_id", "contents")).select("record_id", "field_id", F.col("value").alias("_held"))
    rows = wanted.join(held, ["record_id", "field_id"], "left")
    values = F.try_variant_get("_held", "$.ValuesListIds", "array<bigint>")
    links = F.try_variant_get("_held", "$", "array<struct<ContentId: bigint>>")["ContentId"]
    old = _comparable(F.col("type"), F.when(F.col("type") == platform.VALUE_LIST, values).otherwise(links), F.col("_held"))
    new = _comparable(F.col("type"), F.col("ids"), F.try_parse_json("json"))
    rows = rows.select("record_id", "field_id", "field", "change_id", old.alias("old_value"), new.alias("new_value"))
    return rows.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))


# Jobs ------------------------------------------------------------------------------


def _encoded(spark: SparkSession, root: str, job: str, out: str | None) -> DataFrame:
    t = Tables(spark, root)
    catalog = write_table(catalogs(t.field_defs), f"{out or new_run_folder(spark, job)}/catalogs")
    return encoded(t.platform_changes.filter(F.col("application_id").isNotNull()), catalog)


def field_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every application's active fields; subform fields name the fields of their rows."""
    fields = platform.active_fields(Tables(spark, root).field_defs)
    rows = fields.groupBy(F.col("application_id").alias("subform_id")).agg(F.array_sort(F.collect_list(F.struct("field_id", "name", "type"))).alias("subform_fields"))
    columns = ["application_id", "application", "field_id", "name", "type", "level_id", "values_list_id", "list_values", "subform_id", "subform_fields", "formula"]
    return fields.join(rows, "subform_id", "left").select(*columns)


def validate_field_names(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Proposed changes that name fields their application or subform lacks, with those names."""
    rows = _encoded(spark, root, "validate_field_names", out).filter(F.col("reject") == UNKNOWN_FIELDS)
    return rows.select("change_id", "record_id", F.col("unknown").alias("unknown_fields"))


def encode_payloads(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The write-back body of every proposed record change, or why there is none."""
    rows = _encoded(spark, root, "encode_payloads", out).filter(F.col("subform").isNull())
    body = F.when(F.col("reject").isNull(), payload(F.col("entries"), F.col("record_id"), F.col("level_id")))
    return rows.select("change_id", "record_id", body.alias("payload"), "reject", "unknown")


def encode_subform_payloads(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The write-back body of every proposed subform row, or why there is none."""
    rows = _encoded(spark, root, "encode_subform_payloads", out).filter(F.col("subform").isNotNull())
    body = F.when(F.col("reject").isNull(), payload(F.col("entries"), F.col("record_id"), F.col("level_id"), F.col("subform_field_id")))
    return rows.select("change_id", "record_id", "subform", body.alias("payload"), "reject", "unknown")


def preview_updates(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """What the proposed changes would really alter on existing records, field by field."""
    out = out or new_run_folder(spark, "preview_updates")
    changes = _encoded(spark, root, "preview_updates", out).filter(F.col("subform").isNull())
    records = platform.latest_records(Tables(spark, root).platform_replies, out, value="variant")
    return real_changes(changed_fields(changes), records)
