"""Child records grouped by level, and the deletion manifest limited to recent
tombstones, checked against brute-force Python and DuckDB."""

from datetime import datetime

import pytest
from pyspark.sql import types as T

from ferry.plans import reconcile
from ferry.sources import reports as pages_source
from tests import xml_oracle
from tests.conftest import data_dir
from tests.oracle import assert_same

DEPTH = pages_source.USUAL_LEVELS.records


def brute_nested(rec, names, levels, d=1):
    """A record as nested dicts: own fields (a later name wins), then its children
    grouped under their level's name, for every level above the deepest."""
    out = {
        "content_id": xml_oracle.to_int(rec.get("contentId")),
        "level_id": xml_oracle.to_int(rec.get("levelId")),
        "fields": dict(xml_oracle.own_pairs(rec, names)),
    }
    if d < DEPTH:
        groups = {}
        for child in rec.findall("./Record"):
            level = child.get("levelId")
            name = levels.get(xml_oracle.to_int(level), level)
            groups.setdefault(name, []).append(brute_nested(child, names, levels, d + 1))
        out["children"] = groups
    return out


def spark_nested(df):
    return {(r.page_id, r.position): r.record.asDict(recursive=True) for r in df.collect()}


def test_nest_levels_odd_shapes(spark):
    # made-up page for the test: a repeated field name, an undefined guid, a level
    # missing from the level names, a grandchild, and a record without fields
    body = (
        '<Records count="2"><Metadata><FieldDefinitions>'
        '<FieldDefinition id="1" guid="g1" name="title"/><FieldDefinition id="2" guid="g2" name="note"/>'
        "</FieldDefinitions></Metadata>"
        '<Record contentId="10" levelId="1">'
        '<Field guid="g1" type="1">first</Field><Field guid="g1" type="1">second</Field><Field guid="zz" type="1">lost</Field>'
        '<Record contentId="11" levelId="2"><Field guid="g2" type="1">a</Field>'
        '<Record contentId="12" levelId="3"><Field guid="g2" type="1">deep</Field></Record></Record>'
        '<Record contentId="13" levelId="9"/>'
        '<Record contentId="14" levelId="2"><Field guid="g2" type="1"/></Record>'
        "</Record>"
        '<Record contentId="20" levelId="1"/>'
        "</Records>"
    )
    schema = "page_id bigint, report string, run_id bigint, page_no int, fetched_at timestamp_ntz, body string"
    page = spark.createDataFrame([(1, "made_up", 1, 1, None, body)], schema)
    got = spark_nested(pages_source.nested_records(page, {2: "child", 3: "grandchild"}))
    leaf = {"content_id": 12, "level_id": 3, "fields": {"note": "deep"}}
    assert got[(1, 1)] == {
        "content_id": 10,
        "level_id": 1,
        "fields": {"title": "second"},
        "children": {
            "child": [
                {"content_id": 11, "level_id": 2, "fields": {"note": "a"}, "children": {"grandchild": [leaf]}},
                {"content_id": 14, "level_id": 2, "fields": {"note": ""}, "children": {}},
            ],
            "9": [{"content_id": 13, "level_id": 9, "fields": {}, "children": {}}],
        },
    }
    assert got[(1, 2)] == {"content_id": 20, "level_id": 1, "fields": {}, "children": {}}


def test_deleted_since_is_strictly_after_midnight(spark):
    schema = T.StructType([T.StructField("filing_id", T.LongType()), T.StructField("created_at", T.TimestampNTZType())])
    rows = [
        (1, datetime(2025, 1, 1, 0, 0, 0)),
        (2, datetime(2025, 1, 1, 0, 0, 1)),
        (3, datetime(2024, 12, 31, 23, 59, 59)),
        (4, None),
        (5, datetime(2024, 12, 25, 0, 0, 1)),
        (6, datetime(2024, 12, 25, 0, 0, 0)),
    ]
    tombstones = spark.createDataFrame(rows, schema)
    today = {r.filing_id for r in reconcile.deleted_since(tombstones, "2025-01-01").collect()}
    week = {r.filing_id for r in reconcile.deleted_since(tombstones, "2025-01-01", 7).collect()}
    assert today == {2}
    assert week == {1, 2, 3, 5}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_deletion_manifest_since_days_matches_sql(spark, scale, tmp_path):
    root = data_dir(scale)
    everything = "FROM tombstones WHERE filing_id IS NOT NULL"
    assert everything in reconcile.DELETION_MANIFEST_SQL
    recent = reconcile.DELETION_MANIFEST_SQL.replace(everything, everything + " AND created_at > TIMESTAMP '2024-11-02 00:00:00'")
    got = reconcile.deletion_manifest(spark, root, run_date="2025-01-01", out=str(tmp_path), since_days=60)
    assert_same(got, root, recent)
