"""Platform records made readable, and selected by what their value lists hold.

A content record names its fields, values and people by id only. These jobs put names in
their place, pick records by value-list conditions, choose workflow steps and read result
pages, from the replies as they were fetched.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.functions.json import parse_object
from ferry.operators import workflow
from ferry.session import new_run_folder
from ferry.sinks.tables import write_table
from ferry.sources import platform
from ferry.sources.tables import Tables


class ListCondition(NamedTuple):
    """A condition on all values selected in a value-list field.

    It holds if any selected value carries one of ``labels``, or if nothing is selected and
    ``include_empty`` is set; with ``excludes`` it holds exactly when it otherwise would not.
    So excluding no labels with ``include_empty`` asks for any selection at all.
    """

    field: str
    labels: Sequence[str] = ()
    excludes: bool = False
    include_empty: bool = False


#: Open matters of any area but two.
OPEN_MATTERS = (
    ListCondition("Situação", ("Aberto", "Em Análise")),
    ListCondition("Áreas", ("Vida", "Horas Extras"), excludes=True),
    ListCondition("Áreas", excludes=True, include_empty=True),
)


def readable(records: DataFrame, fields: DataFrame, people: DataFrame) -> DataFrame:
    """One row per active field of every record: ``record_id``, ``field_id``, ``field``,
    ``type`` and either ``labels`` (value paths or display names, in the order selected,
    null for an unknown id) or ``value``.

    ``fields`` has ``paths`` from :func:`ferry.sources.platform.value_paths`; ``people`` has
    ``user_id`` and ``display_name``.
    """
    named = fields.select("field_id", F.col("name").alias("field"), F.col("type").alias("_type"), "paths")
    rows = platform.field_rows(records.select("record_id", "contents")).drop("type").join(named, "field_id")
    rows = rows.select("record_id", "field_id", "field", F.col("_type").alias("type"), "value", "paths")
    keys = ["record_id", "field_id", "field", "type"]

    ids = platform.selected_ids()
    labels = F.when((F.col("type") == platform.VALUE_LIST) & (F.size(ids) > 0), F.transform(ids, lambda i: F.try_element_at("paths", i)))
    text = F.when(F.col("type") != platform.VALUE_LIST, F.col("value"))
    plain = rows.filter(F.col("type") != platform.PRINCIPALS).select(*keys, labels.alias("labels"), text.alias("value"))

    users = rows.filter(F.col("type") == platform.PRINCIPALS).select(*keys, platform.selected_principals()["UserList"]["Id"].alias("_ids"))
    listed = users.select(*keys, F.col("_ids").isNotNull().alias("_given"), F.posexplode_outer("_ids").alias("_pos", "user_id"))
    people = people.select("user_id", "display_name")
    found = listed.join(people, "user_id", "left").groupBy(*keys, "_given").agg(
        F.array_sort(F.collect_list(F.when(F.col("_pos").isNotNull(), F.struct("_pos", "display_name")))).alias("_names")
    )
    names = F.when(F.col("_given"), F.col("_names.display_name"))
    return plain.unionByName(found.select(*keys, names.alias("labels"), F.lit(None).cast("string").alias("value")))


def matching(records: DataFrame, fields: DataFrame, conditions: Sequence[ListCondition], shown: str) -> DataFrame:
    """``record_id`` of the records that meet all conditions, and ``selected``, the ids that
    they select in the field ``shown``.

    Only active value-list fields count. Each record is reduced to one row by one
    aggregation over the few fields that the conditions name.
    """
    wanted = {c.field for c in conditions} | {shown}
    lists = fields.filter((F.col("type") == platform.VALUE_LIST) & F.col("name").isin(*wanted))

    def ids_of(labels: Sequence[str]) -> Column:
        return F.filter("list_values", lambda v: v["name"].isin(*labels))["value_id"] if labels else F.array().cast("array<bigint>")

    lists = lists.select("field_id", "name", *[F.when(F.col("name") == c.field, ids_of(c.labels)).alias(f"_ids{i}") for i, c in enumerate(conditions)])
    rows = platform.field_rows(records.select("record_id", "contents")).join(lists, "field_id")
    rows = rows.withColumn("_selected", platform.selected_ids())
    any_selected = lambda name: F.coalesce(F.max((F.col("name") == name) & (F.size("_selected") > 0)), F.lit(False))
    judged = []
    for i, c in enumerate(conditions):
        hit = F.coalesce(F.max(F.arrays_overlap("_selected", f"_ids{i}")), F.lit(False))
        holds = hit | ~any_selected(c.field) if c.include_empty else hit
        judged.append(~holds if c.excludes else holds)
    met = F.lit(True)
    for one in judged:
        met &= one
    selected = F.first(F.when(F.col("name") == shown, F.col("_selected")), ignorenulls=True)
    # a record without any of the fields selects nothing in all of them
    everyone = records.select("record_id", F.lit(None).cast("string").alias("name"), F.lit(None).cast("array<bigint>").alias("_selected"))
    rows = rows.select("record_id", "name", "_selected", *[f"_ids{i}" for i in range(len(conditions))]).unionByName(everyone, allowMissingColumns=True)
    return rows.groupBy("record_id").agg(met.alias("_met"), selected.alias("selected")).filter("_met").select("record_id", "selected")


# Jobs ------------------------------------------------------------------------------


def readable_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Field names, value paths and people's names of every fetched record, in place of ids.

    Replies that are no records are listed under ``out/rejected_replies``.
    """
    t, out = Tables(spark, root), out or new_run_folder(spark, "readable_records")
    fields = platform.active_fields(t.field_defs)
    named = write_table(fields.join(platform.value_paths(fields), "field_id", "left").select("field_id", "name", "type", "paths"), f"{out}/fields")
    people = t.accounts.filter(F.col("kind") == "user").select(F.col("account_id").alias("user_id"), "display_name")
    return readable(platform.latest_records(t.platform_replies, out), named, people)


def filter_value_lists(
    spark: SparkSession, root: str, conditions: Sequence[ListCondition] = OPEN_MATTERS, shown: str = "Áreas", out: str | None = None
) -> DataFrame:
    """Records that meet value-list conditions, with the areas that they select."""
    t, out = Tables(spark, root), out or new_run_folder(spark, "filter_value_lists")
    found = matching(platform.latest_records(t.platform_replies, out), platform.active_fields(t.field_defs), conditions, shown)
    return found.withColumnRenamed("selected", "area_ids")


def decode_field_contents(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every field of the latest reply of each record by type: ids selected in value lists,
    ids of users and groups, or the value itself."""
    t, out = Tables(spark, root), out or new_run_folder(spark, "decode_field_contents")
    rows = platform.field_rows(platform.latest_records(t.platform_replies, out))
    ids, principals = platform.selected_ids(), platform.selected_principals()
    kind = F.col("type")
    return rows.select(
        "record_id",
        "sequential_id",
        "level_id",
        "field_id",
        "type",
        F.when((kind == platform.VALUE_LIST) & (F.size(ids) > 0), ids).alias("value_ids"),
        F.when(kind == platform.PRINCIPALS, principals["UserList"]["Id"]).alias("user_ids"),
        F.when(kind == platform.PRINCIPALS, principals["GroupList"]["Id"]).alias("group_ids"),
        F.when(~kind.isin(platform.VALUE_LIST, platform.PRINCIPALS), F.col("value")).alias("value"),
    )


def select_transitions(spark: SparkSession, root: str, step: str = "Aprovar") -> DataFrame:
    """The action that takes every record to the wanted workflow step, from its latest state."""
    replies = Tables(spark, root).platform_replies.filter((F.col("endpoint") == platform.WORKFLOW) & F.col("record_id").isNotNull())
    state = parse_object(F.col("body"), "struct<WorkflowNodeId: bigint, Actions: array<struct<WorkflowTransitionName: string, CompletionCode: int>>>")
    states = replies.select("record_id", "fetch_id", F.inline(F.array(F.struct(state.alias("state")))))
    latest = states.groupBy("record_id").agg(F.max_by("state", F.when(F.col("state").isNotNull(), F.col("fetch_id"))).alias("state"))
    actions = latest.select("record_id", F.col("state.WorkflowNodeId").alias("node_id"), F.posexplode_outer("state.Actions").alias("position", "action"))
    return workflow.select_transitions(
        actions.select("record_id", "position", "node_id", F.col("action.WorkflowTransitionName").alias("name"), F.col("action.CompletionCode").alias("completion_code")), step
    )


def read_json_pages(spark: SparkSession, root: str) -> DataFrame:
    """Records of all result pages: their endpoint, id, number, title, amount and areas.

    Of a page that was fetched again the latest copy with records counts. Every endpoint
    names the id after itself, so records are read as maps.
    """
    pages = Tables(spark, root).platform_replies.filter(~F.col("endpoint").isin(platform.CONTENT, platform.WORKFLOW))
    parsed = pages.select("endpoint", "fetch_id", "skip", F.inline(F.array(F.struct(parse_object(F.col("body"), "struct<value: array<map<string,string>>>").alias("doc")))))
    accepted = parsed.filter(F.col("doc.value").isNotNull())
    latest = accepted.groupBy("endpoint", "skip").agg(F.max_by("doc.value", "fetch_id").alias("value"))
    rows = latest.select("endpoint", "skip", F.posexplode("value").alias("_pos", "r"))
    record = F.col("r")
    return rows.select(
        "endpoint",
        (F.col("skip") + F.col("_pos") + 1).alias("position"),
        F.try_element_at("r", F.concat("endpoint", F.lit("_Id"))).try_cast("bigint").alias("record_id"),
        record["Numero"].alias("number"),
        record["Titulo"].alias("title"),
        record["Valor"].try_cast("double").alias("amount"),
        F.from_json(record["Areas"], "array<string>").alias("areas"),
    )
