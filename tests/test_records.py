"""Platform records against plain Python over whole tables, odd ones included."""

import json

import pytest

from ferry.plans import records
from tests.conftest import data_dir

TABLES = pytest.mark.parametrize("scale", ["sf0.01", "odd"])


def rows_of(spark, root, name):
    return spark.read.parquet(f"{root}/{name}.parquet").collect()


def contents(spark, root):
    """Latest FieldContents per record, and fetch ids of replies that are no records."""
    latest, rejected = {}, set()
    for r in sorted((r for r in rows_of(spark, root, "platform_replies") if r.endpoint == "content"), key=lambda r: r.fetch_id):
        try:
            doc = json.loads(r.body or "")
        except ValueError:
            doc = None
        if isinstance(doc, dict) and doc.get("Id") is not None:
            latest[doc["Id"]] = doc["FieldContents"] or {}
        else:
            rejected.add(r.fetch_id)
    return latest, rejected


def path(values, value_id):
    names, seen = [], set()
    while value_id in values:
        if value_id in seen:
            return None
        seen.add(value_id)
        names.insert(0, values[value_id].name)
        value_id = values[value_id].parent_id
    return ":".join(names) if names else None


@TABLES
def test_readable_records(spark, scale, tmp_path):
    root = data_dir(scale)
    latest, rejected = contents(spark, root)
    fields = {f.field_id: f for f in rows_of(spark, root, "field_defs") if f.is_active}
    people = {a.account_id: a.display_name for a in rows_of(spark, root, "accounts") if a.kind == "user"}
    lists = {}
    for f in fields.values():
        for v in f.list_values or []:
            lists.setdefault(f.field_id, {}).setdefault(v.value_id, v)
    wanted = {}
    for record, entries in latest.items():
        for key, content in entries.items():
            f, value, labels = fields.get(int(key)), content["Value"], None
            if f is None:
                continue
            if f.type == 4:
                labels = [path(lists[f.field_id], i) for i in (value or {}).get("ValuesListIds") or []] or None
            elif f.type == 8:
                labels = None if value is None else [people.get(u["Id"]) for u in value["UserList"]]
            wanted[record, f.field_id] = (f.name, f.type, labels, None if f.type in (4, 8) else value)
    found = records.readable_records(spark, root, out=str(tmp_path)).collect()
    assert len(found) == len(wanted) > 0
    for r in found:
        name, kind, labels, value = wanted[r.record_id, r.field_id]
        assert (r.field, r.type, r.labels) == (name, kind, labels)
        assert r.value == value if isinstance(value, str | None) else json.loads(r.value) == value
    assert {r.fetch_id for r in spark.read.parquet(str(tmp_path / "rejected_replies")).collect()} == rejected


@TABLES
@pytest.mark.parametrize(
    "conditions",
    [records.OPEN_MATTERS, [records.ListCondition("Áreas", ["Vida"], include_empty=True)], [records.ListCondition("Situação Antiga", excludes=True)]],
)
def test_filter_value_lists(spark, scale, conditions):
    root = data_dir(scale)
    latest, _ = contents(spark, root)
    fields = {str(f.field_id): f for f in rows_of(spark, root, "field_defs") if f.is_active and f.type == 4}

    def selected(entries, name):
        return [(fields[k], i) for k, c in entries.items() if k in fields and fields[k].name == name for i in (c["Value"] or {}).get("ValuesListIds") or []]

    def holds(entries, c):
        chosen = selected(entries, c.field)
        hit = any(i in [v.value_id for v in f.list_values if v.name in c.labels] for f, i in chosen)
        return (hit or (c.include_empty and not chosen)) != c.excludes

    wanted = {r: [i for _, i in selected(e, "Áreas")] for r, e in latest.items() if all(holds(e, c) for c in conditions)}
    found = {r.record_id: r.area_ids or [] for r in records.filter_value_lists(spark, root, conditions).collect()}
    assert found == wanted and found


@TABLES
def test_field_contents(spark, scale):
    latest, _ = contents(spark, data_dir(scale))
    found = {(r.record_id, r.field_id): r for r in records.decode_field_contents(spark, data_dir(scale)).collect()}
    assert set(found) == {(r, int(k)) for r, e in latest.items() for k in e}
    for (record, field), r in found.items():
        content = latest[record][str(field)]
        value = content["Value"]
        if content["Type"] == 4:
            assert r.value_ids == ((value or {}).get("ValuesListIds") or None)
        elif content["Type"] == 8:
            assert r.user_ids == (value and [u["Id"] for u in value["UserList"]])
        else:
            assert r.value == value if isinstance(value, str | None) else json.loads(r.value) == value


@TABLES
def test_transitions_take_the_last_matching_action(spark, scale):
    root, wanted = data_dir(scale), {}
    for r in sorted((r for r in rows_of(spark, root, "platform_replies") if r.endpoint == "workflow" and r.record_id is not None), key=lambda r: r.fetch_id):
        try:
            state = json.loads(r.body or "")
        except ValueError:
            state = None
        wanted.setdefault(r.record_id, None)
        if isinstance(state, dict):
            hits = [a for a in state["Actions"] or [] if "Aprovar" in (a["WorkflowTransitionName"] or "")]
            wanted[r.record_id] = (state["WorkflowNodeId"], hits[-1]["CompletionCode"]) if hits else None
    found = {r.record_id: None if r.reject else (r.node_id, r.completion_code) for r in records.select_transitions(spark, root).collect()}
    assert found == wanted


@TABLES
def test_result_pages(spark, scale):
    root, pages = data_dir(scale), {}
    for r in sorted((r for r in rows_of(spark, root, "platform_replies") if r.endpoint not in ("content", "workflow")), key=lambda r: r.fetch_id):
        try:
            doc = json.loads(r.body or "")
        except ValueError:
            continue
        if isinstance(doc, dict) and doc.get("value") is not None:
            pages[r.endpoint, r.skip] = doc["value"]
    wanted = {
        (e, skip + i): (x.get(f"{e}_Id"), x.get("Numero"), x.get("Titulo"), x.get("Valor"), x.get("Areas"))
        for (e, skip), page in pages.items()
        for i, x in enumerate(page, 1)
    }
    found = {(r.endpoint, r.position): (r.record_id, r.number, r.title, r.amount, r.areas) for r in records.read_json_pages(spark, root).collect()}
    assert found == wanted and found
