"""Write-back bodies and previews against plain Python over whole tables, odd ones included."""

import json

import pytest

from ferry.plans import catalog
from tests.conftest import data_dir
from tests.test_records import contents, rows_of

TABLES = pytest.mark.parametrize("scale", ["sf0.01", "odd"])


def fields_by_name(spark, root):
    applications = {}
    for f in sorted((f for f in rows_of(spark, root, "field_defs") if f.is_active), key=lambda f: f.field_id):
        applications.setdefault(f.application_id, {})[f.name] = f
    return applications


def coerce(field, value):
    """Ids of a value list or reference; unknown labels are returned apart."""
    ids, unknown = [], []
    for x in value if isinstance(value, list) else [] if value is None else [value]:
        known = next((v.value_id for v in field.list_values or [] if v.name == x), None) if field.type == 4 else None
        if x is None or str(x).isdigit():
            ids.append(None if x is None else int(x))
        elif known is None:
            unknown.append(x)
        else:
            ids.append(known)
    return ids, unknown


def bodies(spark, root, subforms):
    """Expected body or reject of every change, by change id (repeated rows agree)."""
    applications, found = fields_by_name(spark, root), {}
    for c in rows_of(spark, root, "platform_changes"):
        if c.application_id is None or (c.subform is not None) != subforms:
            continue
        try:
            body = json.loads(c.body or "")
        except ValueError:
            found[c.change_id] = (None, catalog.NOT_AN_OBJECT)
            continue
        fields, outer = applications.get(c.application_id), None
        if subforms:
            outer = fields.get(c.subform)
            fields = applications.get(outer.subform_id) if outer else None
        unknown, sent = [], {}
        for name, value in body.items() if fields else []:
            f = fields.get(name)
            if f is None:
                unknown = None
                break
            if not subforms and f.type in (4, 9):
                ids, bad = coerce(f, value)
                unknown += bad
                value = {"ValuesListIds": ids} if f.type == 4 else [{"ContentID": i} for i in ids]
            sent[str(f.field_id)] = {"Type": f.type, "Value": value, "FieldId": f.field_id}
        reject = (
            catalog.NO_FIELDS if not body
            else catalog.NO_SUBFORM if fields is None
            else catalog.UNKNOWN_FIELDS if unknown is None
            else catalog.UNKNOWN_VALUES if unknown
            else None
        )
        if reject is None:
            content = {"LevelId": next(iter(fields.values())).level_id, "FieldContents": sent} | ({} if c.record_id is None else {"Id": c.record_id})
            sent = {"Content": content} | ({"SubformFieldId": outer.field_id} if subforms else {})
        found[c.change_id] = (None if reject else sent, reject)
    return found


@TABLES
@pytest.mark.parametrize("subforms", [False, True])
def test_payloads(spark, scale, subforms):
    root = data_dir(scale)
    job = catalog.encode_subform_payloads if subforms else catalog.encode_payloads
    found = {r.change_id: (json.loads(r.payload) if r.payload else None, r.reject) for r in job(spark, root).collect()}
    wanted = bodies(spark, root, subforms)
    assert found == wanted
    assert {None, catalog.NOT_AN_OBJECT, catalog.NO_FIELDS} <= {reject for _, reject in found.values()}


def test_unknown_fields_are_listed(spark, sf001):
    applications, wanted = fields_by_name(spark, sf001), {}
    rejected = {i for s in (False, True) for i, (_, reject) in bodies(spark, sf001, s).items() if reject == catalog.UNKNOWN_FIELDS}
    for c in rows_of(spark, sf001, "platform_changes"):
        if c.change_id in rejected:
            fields = applications[c.application_id]
            fields = applications[fields[c.subform].subform_id] if c.subform else fields
            wanted[c.change_id] = sorted(set(json.loads(c.body)) - set(fields))
    assert {r.change_id: r.unknown_fields for r in catalog.validate_field_names(spark, sf001).collect()} == wanted and wanted


def test_catalog_lists_active_fields(spark, sf001):
    fields = {f.field_id: f for f in rows_of(spark, sf001, "field_defs") if f.is_active}
    found = {r.field_id: r for r in catalog.field_catalog(spark, sf001).collect()}
    assert set(found) == set(fields)
    for i, r in found.items():
        inner = [(f.field_id, f.name, f.type) for f in sorted(fields.values(), key=lambda f: f.field_id) if f.application_id == fields[i].subform_id]
        assert (r.formula, r.subform_id, [tuple(x) for x in r.subform_fields or []]) == (fields[i].formula, fields[i].subform_id, inner)


def comparable(kind, value, ids):
    if kind in (4, 9):
        return sorted({i for i in ids or [] if i is not None})
    if kind == 2 and value is not None:
        return float(value)
    return value


@TABLES
def test_previews(spark, scale):
    root = data_dir(scale)
    fields = {f.field_id: f for a in fields_by_name(spark, root).values() for f in a.values()}
    last, (held, _) = {}, contents(spark, root)
    for change, (body, _) in sorted(bodies(spark, root, False).items()):
        content = body["Content"] if body else {}
        for key, sent in content["FieldContents"].items() if "Id" in content else []:
            last[content["Id"], int(key)] = (change, sent["Value"])
    wanted = {}
    for (record, field), (change, value) in last.items():
        kind, old = fields[field].type, held.get(record, {}).get(str(field), {}).get("Value")
        new_ids = value["ValuesListIds"] if kind == 4 else [x["ContentID"] for x in value] if kind == 9 else None
        old_ids = (old or {}).get("ValuesListIds") if kind == 4 else [x["ContentId"] for x in old or []] if kind == 9 else None
        one, two = comparable(kind, old, old_ids), comparable(kind, value, new_ids)
        if one != two:
            wanted[record, field] = (fields[field].name, change, one, two)
    read = lambda text: None if text is None else json.loads(text)
    found = {(r.record_id, r.field_id): (r.field, r.change_id, read(r.old_value), read(r.new_value)) for r in catalog.preview_updates(spark, root).collect()}
    assert found == wanted and found
