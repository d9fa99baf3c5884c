"""Documents are read whole: records and subforms at any depth, and nothing beside the root.
All pages and envelopes here are made up for the test."""

import pytest
from pyspark.sql import functions as F

from ferry.functions import xml
from ferry.operators import decode
from ferry.sources import reports

PAGE = "page_id bigint, report string, run_id bigint, page_no int, fetched_at timestamp_ntz, body string"
DEFS = '<Metadata><FieldDefinitions><FieldDefinition id="1" guid="g" name="note"/><FieldDefinition id="2" guid="s" name="rows"/></FieldDefinitions></Metadata>'
LEVELS = 6


def pages_of(spark, *bodies):
    return spark.createDataFrame([(i, "x", 1, i, None, body) for i, body in enumerate(bodies)], PAGE)


def nested(level=1):
    below = nested(level + 1) if level < LEVELS else ""
    values = f'<Field guid="g" type="1">n{level}</Field><Field guid="g" type="4"><ListValues><ListValue id="{level}" displayName="v"/></ListValues></Field>'
    return f'<Record contentId="{level}" levelId="{level}">{values}{below}</Record>'


def test_every_level_of_records_is_decoded(spark):
    # the tags in the comment close nothing
    page = pages_of(spark, f'<Records count="1">{DEFS}<!-- </Record></Record></Record> -->{nested()}</Records>')
    records = reports.top_records(page).cache()
    everything = list(range(1, LEVELS + 1))
    assert sorted((r.record_id, r.value) for r in decode.scalars(records).collect()) == [(i, f"n{i}") for i in everything]
    assert sorted(r["values"][0].id for r in decode.value_lists(records).collect()) == everything
    record = reports.nested_records(page, {}).first().record
    for level in everything[:-1]:
        assert record.content_id == level
        record = record.children[str(level + 1)][0]
    assert record.content_id == LEVELS


def test_subforms_inside_subforms(spark):
    inner = '<Field guid="s" type="24"><Subform contentId="3"><Field guid="g" type="1">in</Field></Subform></Field>'
    forms = f'<Subform contentId="1"><Field guid="g" type="1">out</Field>{inner}</Subform><Subform contentId="2"/>'
    page = pages_of(spark, f'<Records count="1">{DEFS}<Record contentId="9"><Field guid="s" type="24">{forms}</Field></Record></Records>')
    got = [(r.record_id, r.name, r.position, r.content_id, r.fields.get("note")) for r in decode.subforms(reports.top_records(page)).collect()]
    assert got == [(9, "rows", 1, 1, "out"), (9, "rows", 1, 3, "in"), (9, "rows", 2, 2, None)]


ROOT = '<Records count="1"><Record contentId="1"/></Records>'


@pytest.mark.parametrize(
    "body, reason",
    [
        (ROOT, None),
        ("﻿" + '<?xml version="1.0"?>' + ROOT, None),
        ("<!-- first -->" + ROOT + "\n", None),
        (ROOT + "tail", reports.MALFORMED),
        (ROOT + ROOT, reports.MALFORMED),
        (ROOT + "<Other/>", reports.MALFORMED),
        ("plain text", reports.MALFORMED),
        ("", reports.MALFORMED),
        ("<!DOCTYPE html><html><body/></html>", reports.NOT_RECORDS),
    ],
)
def test_only_whole_documents_are_accepted(spark, body, reason):
    assert reports.parse_pages(pages_of(spark, body)).first().reason == reason


@pytest.mark.parametrize(
    "body, levels",
    [("<R/>", 1), ("<R><R a='>'/></R>", 2), ("<Rs><R></R><R/></Rs>", 1), ("<R><R>", 0), ("<a/>", 0), ("<R><![CDATA[<R>]]></R>", 1)],
)
def test_nesting(spark, body, levels):
    assert pages_of(spark, body).select(xml.nesting(F.col("body"), "R").alias("n")).first().n == levels
