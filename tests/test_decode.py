import pytest

from ferry.operators import decode
from ferry.plans import filings, requests
from ferry.sources import reports as pages_source
from tests import xml_oracle
from tests.conftest import data_dir
from tests.oracle import key, rows_of


def same(spark_df, expected):
    got = sorted(rows_of(spark_df), key=key)
    want = sorted([tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in expected], key=key)
    assert len(got) == len(want), (len(got), len(want))
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, diffs[:3]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request):
    root = data_dir(request.param)
    return root, xml_oracle.load_pages(root)


def test_filing_records(spark, scale, tmp_path):
    root, pages = scale
    same(filings.filing_records(spark, root, out=str(tmp_path)), xml_oracle.filing_records(pages))


def test_report_files(spark, scale):
    root, pages = scale
    same(filings.report_files(spark, root), xml_oracle.report_files(pages))


def test_request_records(spark, scale):
    root, pages = scale
    same(requests.request_records(spark, root), xml_oracle.request_records(pages))


# Hand-written pages: shapes the tables do not hold (made up for the test) -------------

DEFS = (
    '<Metadata><FieldDefinitions>'
    '<FieldDefinition id="1" guid="g1" name="title" alias="title"/>'
    '<FieldDefinition id="2" guid="g2" name="kind" alias="kind"/>'
    '<FieldDefinition id="3" guid="g3" name="refs" alias="refs"/>'
    '<FieldDefinition id="4" guid="g4" name="people" alias="people"/>'
    '<FieldDefinition id="5" guid="g5" name="rows" alias="rows"/>'
    '<FieldDefinition id="6" guid="g6" name="note" alias="note"/>'
    '<FieldDefinition id="9" guid="g1" name="shadowed" alias="shadowed"/>'
    "</FieldDefinitions></Metadata>"
)

GOOD = (
    '<?xml version="1.0" encoding="utf-16"?><Records count="2">' + DEFS + '<Record contentId="10" levelId="1">'
    '<Field id="1" guid="g1" type="1"> keep  spaces &amp; entities </Field>'
    '<Field id="2" guid="g2" type="4"><ListValues><ListValue id="71" displayName="A"/><ListValue id="72" displayName="B"/></ListValues></Field>'
    '<Field id="3" guid="g3" type="9"><Reference id="501">first</Reference><Reference id="502"/></Field>'
    '<Field id="4" guid="g4" type="8"><Groups><Group id="7">Admins</Group></Groups><Users><User id="8">Ana</User><User id="9"/></Users></Field>'
    '<Field id="5" guid="g5" type="24"><Subform contentId="900"><Field guid="g6" type="1">x</Field><Field guid="g6" type="1">y</Field></Subform>'
    '<Subform contentId="901"><Field guid="g6" type="1"/><Field guid="zz" type="1">dropped</Field></Subform></Field>'
    '<Field id="6" guid="g6" type="1">007</Field>'
    '<Field id="8" guid="unknown" type="1">dropped</Field>'
    '<Field id="6" guid="g6" type="1">last</Field>'
    '<Record contentId="11" levelId="2"><Field guid="g6" type="1">child</Field>'
    '<Record contentId="12" levelId="3"><Field guid="g6" type="3">grandchild</Field></Record></Record>'
    '<Record contentId="13" levelId="2"><Field guid="g1" type="1">other</Field></Record>'
    "</Record>"
    '<Record contentId="20" levelId="1"><Field guid="g3" type="23"/><Field guid="g4" type="8"/><Field guid="g2" type="4"/></Record>'
    "</Records>"
)

BAD = [
    (2, None, "NULL_BODY"),
    (3, "<html><body><p>Service unavailable</body></html>", "MALFORMED_XML"),
    (4, "<html><body>Service unavailable</body></html>", "NOT_RECORDS_ROOT"),
    (5, '<Other count="1"><Record contentId="1"/></Other>', "NOT_RECORDS_ROOT"),
    (6, '<Records count="many"><Record contentId="1"/></Records>', "BAD_COUNT"),
    (7, '<Records><Record contentId="1"/></Records>', "BAD_COUNT"),
]


@pytest.fixture(scope="module")
def hand_pages(spark):
    rows = [(1, "x", 1, 1, GOOD)] + [(pid, "x", 1, pid, body) for pid, body, _ in BAD] + [(8, "x", 1, 8, '<Records count="0"/>')]
    from datetime import datetime

    data = [(pid, rep, run, pno, datetime(2024, 1, 1), body) for pid, rep, run, pno, body in rows]
    return spark.createDataFrame(data, "page_id bigint, report string, run_id bigint, page_no int, fetched_at timestamp_ntz, body string")


def test_reject_reasons(hand_pages):
    got = {r.page_id: r.reason for r in pages_source.rejected_pages(hand_pages).collect()}
    assert got == {pid: reason for pid, _, reason in BAD}


def test_hand_written_decoders(hand_pages):
    records = pages_source.top_records(hand_pages)
    assert [(r.position, r.content_id, r.children) for r in records.orderBy("position").collect()] == [(1, 10, 2), (2, 20, 0)]

    scalars = {(r.record_id, r.name, r.value) for r in decode.scalars(records).collect()}
    assert (10, "title", " keep  spaces & entities ") in scalars
    assert (10, "note", "007") in scalars and (12, "note", "grandchild") in scalars
    assert not any(v == "dropped" for _, _, v in scalars)
    assert not any(n == "shadowed" for _, n, _ in scalars)

    lists = {r.record_id: (r["values"], r.first_label) for r in decode.value_lists(records).collect()}
    assert [tuple(v) for v in lists[10][0]] == [(71, "A"), (72, "B")] and lists[10][1] == "A"
    assert lists[20] == ([], "")

    refs = {r.record_id: [tuple(x) for x in r.refs] for r in decode.references(records).collect()}
    assert refs == {10: [(501, "first"), (502, "")], 20: []}

    people = {r.record_id: [tuple(x) for x in r.principals] for r in decode.principals(records).collect()}
    assert people == {10: [("group", 7, "Admins"), ("user", 8, "Ana"), ("user", 9, "")], 20: []}

    subforms = sorted((r.position, r.content_id, dict(r.fields)) for r in decode.subforms(records).collect())
    assert subforms == [(1, 900, {"note": "y"}), (2, 901, {"note": ""})]

    wide = {r.position: dict(r.fields) for r in decode.widen(records).collect()}
    assert wide[1]["note"] == "last" and wide[1]["kind"] == "A" and "shadowed" not in wide[1]

    collected = {r.position: list(r["values"]) for r in decode.collect_field(records, "note").collect()}
    assert collected == {1: ["last", "child", "grandchild"], 2: []}


def test_single_definition_and_unknown_type_keep_raw_text(spark):
    # made-up page for the test: one field definition and a field type no decoder knows
    body = (
        '<Records count="1"><Metadata><FieldDefinitions><FieldDefinition id="1" guid="g1" name="odd" alias="odd"/>'
        '</FieldDefinitions></Metadata><Record contentId="5" levelId="1"><Field id="1" guid="g1" type="99"> raw text </Field></Record></Records>'
    )
    page = spark.createDataFrame([(1, "x", 1, 1, None, body)], "page_id bigint, report string, run_id bigint, page_no int, fetched_at timestamp_ntz, body string")
    records = pages_source.top_records(page)
    assert [dict(r.fields) for r in decode.widen(records).collect()] == [{"odd": " raw text "}]
    assert [(r.name, r.type) for r in decode.field_rows(records).collect()] == [("odd", "99")]
