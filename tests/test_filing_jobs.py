"""Filing-report jobs and export outcomes against brute-force versions built with
Python's XML parser and DuckDB."""

import json
from datetime import datetime

import duckdb
import pytest

from ferry.plans import filings
from tests import xml_oracle
from tests.conftest import data_dir
from tests.oracle import key, rows_of

SCALAR_OR_LIST = ("1", "2", "3", "6", "21", "22", "4")


def _col(name):
    """Position of a decoded text column in an oracle filing row."""
    return 2 + xml_oracle.FILING_TEXT.index(name)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    """The tables each job is checked on: a regular set and one with nulls,
    repeated rows and repeated keys."""
    return data_dir(request.param)


@pytest.fixture(scope="module")
def pages(tables):
    return xml_oracle.load_pages(tables)


def test_business_key_map_brute_force(spark, tables, pages):
    kept = xml_oracle._kept((k, o, (o, r)) for k, o, r, _ in xml_oracle.filing_copies(pages))
    best = {}
    for filing_id, (order, row) in kept.items():
        claim = row[_col("claim_number")]
        if claim != "":
            bkey = "CLM" + claim
            if bkey not in best or order > best[bkey][0]:
                best[bkey] = (order, filing_id)
    want = sorted((k, v[1]) for k, v in best.items())
    got = sorted((r.business_key, r.filing_id) for r in filings.business_key_map(spark, tables).collect())
    assert got == want


def test_backfill_filings_brute_force(spark, tables, pages):
    staged = duckdb.sql(f"SELECT filing_id, case_number, filing_type, client, created_at FROM read_parquet('{tables}/filings.parquet')").fetchall()
    as_of = datetime(2025, 1, 1)
    appended = [
        (r[0], r[_col("case_number")], r[_col("filing_type")], r[_col("client")], as_of) for _, _, r, _ in xml_oracle.filing_copies(pages)
    ]
    got = filings.backfill_filings(spark, tables, as_of="2025-01-01 00:00:00")
    assert sorted(rows_of(got), key=key) == sorted(staged + appended, key=key)


def test_sync_attachment_names_brute_force(spark, tables, pages):
    source = {f: (g, n) for f, g, n in xml_oracle.report_files(pages)}
    rows = duckdb.sql(f"SELECT file_id, filing_id, file_name, migration_status FROM read_parquet('{tables}/attachment_names.parquet')").fetchall()
    want = [(f, *source[f], m) if f in source else (f, g, n, m) for f, g, n, m in rows]
    present = {r[0] for r in rows}
    want += [(f, g, n, None) for f, (g, n) in source.items() if f not in present]
    got = filings.sync_attachment_names(spark, tables)
    assert sorted(rows_of(got), key=key) == sorted(want, key=key)


def _ids(root, table, column):
    con = duckdb.connect()
    return {r[0] for r in con.execute(f"SELECT DISTINCT {column} FROM read_parquet('{root}/{table}.parquet') WHERE {column} IS NOT NULL").fetchall()}


def test_filings_run_summary_brute_force(spark, tables, pages, tmp_path):
    staged = _ids(tables, "filings", "filing_id")
    kept = [r[0] for r in xml_oracle.filing_records(pages)]
    known_files = _ids(tables, "attachments", "file_id")
    listed = {file_id for file_id, _, _ in xml_oracle.report_files(pages)}
    rejected = sum(1 for _, rep, _, _, body in pages if rep == "filings" and xml_oracle.parse(body) is None)
    want = (
        sum(1 for k in kept if k not in staged),
        sum(1 for k in kept if k in staged),
        len(listed - known_files),
        rejected,
    )
    got = filings.filings_run_summary(spark, tables, out=str(tmp_path)).collect()
    assert [tuple(r) for r in got] == [want]
    assert want[0] + want[1] > 0


def test_request_attempt_log_brute_force(spark, tables, pages):
    from ferry.plans import requests

    staged = _ids(tables, "requests", "request_id")
    decoded = [r[0] for r in xml_oracle.request_records(pages)]
    want = sorted((1, rid, "updated" if rid in staged else "inserted") for rid in decoded)
    got = sorted((r.run_id, r.request_id, r.outcome) for r in requests.request_attempt_log(spark, tables).collect())
    assert want and got == want


def test_request_attempt_log_without_requests_has_one_failure(spark, tables):
    from ferry.plans import requests
    from ferry.sources.tables import Tables

    empty = requests.decoded_requests(Tables(spark, tables).report_pages.where("false"))
    got = [(r.run_id, r.request_id, r.outcome) for r in requests.attempt_log(empty, Tables(spark, tables).requests, 3).collect()]
    assert got == [(3, None, "failed")]


def test_load_new_attachments_brute_force(spark, tables, pages):
    con = duckdb.connect()
    staged = con.execute(f"SELECT file_id, filing_id, status FROM read_parquet('{tables}/attachments.parquet')").fetchall()
    known = {r[0] for r in staged}
    added = [(f, g, "NULL") for f, g, _ in xml_oracle.report_files(pages) if f not in known]
    got = sorted(rows_of(filings.load_new_attachments(spark, tables)), key=key)
    assert added and got == sorted(staged + added, key=key)


def _typed_fields(pages, types):
    """(page_id, record_id, name, element) of every own field of the given types of
    every record, at any depth, in accepted pages."""
    for page_id, _, _, _, body in pages:
        doc = xml_oracle.parse(body)
        if doc is None:
            continue
        names = xml_oracle.catalog(doc)
        for top in doc.findall("./Record"):
            for node in xml_oracle.preorder(top):
                for f in node.findall("./Field"):
                    if f.get("guid") in names and f.get("type") in types:
                        yield page_id, xml_oracle.to_int(node.get("contentId")), names[f.get("guid")][1], f
