"""Request syncs, relations and the filing-report views, checked row by row
against brute-force versions built on the Python decoder."""

from datetime import datetime, timedelta

import duckdb
import pytest

from ferry.plans import filings, requests
from tests import xml_oracle
from tests.conftest import data_dir
from tests.oracle import key, rows_of

AS_OF = datetime(2025, 1, 1)


def table(root, name):
    cur = duckdb.connect().execute(f"SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def same(df, expected):
    got = sorted(rows_of(df), key=key)
    want = sorted([tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in expected], key=key)
    assert got == want


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request):
    root = data_dir(request.param)
    pages = xml_oracle.load_pages(root)
    return root, pages, xml_oracle.request_records(pages)


def test_sync_requests(spark, scale, tmp_path):
    root, _, source = scale
    src = {r[0]: r for r in source}
    out = []
    staged = set()
    for row in table(root, "requests"):
        staged.add(row["request_id"])
        s = src.get(row["request_id"])
        if s:
            row.update(case_id=s[2], sequence=s[1], client=s[3], updated_at=AS_OF)
        out.append((row["request_id"], row["case_id"], row["sequence"], row["client"], row["created_at"], row["updated_at"]))
    for rid, s in src.items():
        if rid not in staged:
            out.append((rid, s[2], s[1], s[3], AS_OF, None))
    same(requests.sync_requests(spark, root, out=str(tmp_path)), out)
    log = spark.read.parquet(str(tmp_path / "attempt_log")).collect()
    assert sorted((r.request_id, r.outcome) for r in log) == sorted((rid, "updated" if rid in staged else "inserted") for rid in src)


def test_sync_request_links(spark, scale, tmp_path):
    root, _, source = scale
    best = {}
    for rid, *_, linked in source:
        for fid in linked:
            best[fid] = max(best.get(fid, rid), rid)
    out, staged = [], set()
    for row in table(root, "request_filings"):
        staged.add(row["filing_id"])
        if row["filing_id"] in best:
            row.update(request_id=best[row["filing_id"]], updated_at=AS_OF)
        out.append((row["filing_id"], row["request_id"], row["created_at"], row["updated_at"]))
    out += [(fid, rid, AS_OF, None) for fid, rid in best.items() if fid not in staged]
    same(requests.sync_request_links(spark, root, out=str(tmp_path)), out)


def test_childless_and_last_request(spark, scale):
    root, _, source = scale
    same(requests.childless_requests(spark, root), [(r[0],) for r in source if not r[4]])


def _greatest_client(root):
    rows = {}
    for r in table(root, "filings"):
        cols = ["case_id", "case_number", "filing_type", "division", "business_line", "product", "tax_id", "client", "claim_number", "archive_id", "created_at", "updated_at"]
        k = tuple((r[c] is not None, r[c] if r[c] is not None else 0) for c in cols)
        if r["filing_id"] not in rows or k > rows[r["filing_id"]][0]:
            rows[r["filing_id"]] = (k, r["client"])
    return {fid: v[1] for fid, v in rows.items()}


def test_relations(spark, scale):
    root, _, source = scale
    clients = _greatest_client(root)
    optional = []
    for rid, _, case_id, _, linked in source:
        found = sorted({f for f in linked if f in clients})
        optional += [(rid, f, clients[f]) for f in found] or [(rid, None, None)]
    same(requests.relate_optional(spark, root), optional)
    required = [(rid, case_id, len({f for f in linked if f in clients})) for rid, _, case_id, _, linked in source if case_id is not None and any(f in clients for f in linked)]
    same(requests.relate_required(spark, root), required)


def test_link_subrecords(spark, scale):
    root, _, source = scale
    existing = {}
    for row in table(root, "request_filings"):
        existing.setdefault(row["request_id"], set()).add(row["filing_id"])
    reported = {r[0]: r[4] for r in source}
    out = []
    for rid in set(existing) | set(reported):
        have = sorted(existing.get(rid, ()))
        new = []
        for f in reported.get(rid, ()):
            if f not in have and f not in new:
                new.append(f)
        if have or new:
            out.append((rid, have + new))
    same(requests.link_subrecords(spark, root), out)


def test_backfill_clients(spark, scale, tmp_path):
    root, pages, _ = scale
    copies = {}
    for (page_id, _, run_id, page_no), pos, rec, names in xml_oracle.top_records(pages, "cases"):
        own = dict(xml_oracle.own_pairs(rec, names))
        fid = xml_oracle.to_int(own.get("filing_id") or "")
        if fid is None:
            continue
        order = (run_id, page_no, pos, page_id)
        if fid in copies and copies[fid][0] > order:
            continue
        children = rec.findall("./Record")
        cases = [c for c in children if c.get("levelId") == "12"]
        client = ""
        if cases:
            vals = [v for n, v in xml_oracle.own_pairs(cases[0], names) if n == "client"]
            client = vals[0] if vals else ""
        copies[fid] = (order, client, bool(children))
    out = []
    for row in table(root, "filings"):
        c = copies.get(row["filing_id"])
        if c and c[2]:
            out.append((row["filing_id"], c[1], AS_OF))
        else:
            out.append((row["filing_id"], row["client"], row["updated_at"]))
    same(requests.backfill_clients(spark, root, out=str(tmp_path)), out)


def test_filing_views(spark, scale):
    root, pages, _ = scale
    records = sorted(xml_oracle.filing_records(pages))
    same(filings.report_page(spark, root, page=2, size=7), [(i + 8, r[0], r[8]) for i, r in enumerate(records[7:14])])
    staged = {r["filing_id"] for r in table(root, "filings")}
    same(filings.classify_filing_changes(spark, root), [(r[0], "update" if r[0] in staged else "insert") for r in records])
    fetch = [(r[0], r[3], r[8]) for r in records if r[0] in staged and str(r[0]).endswith("7")]
    same(filings.fetch_records(spark, root), fetch)

    def parse(text):
        try:
            return datetime.strptime(text, "%d/%m/%Y %H:%M:%S")
        except ValueError:
            return None

    dates = []
    for r in records:
        t = parse(r[10])
        dates.append((r[0], t.strftime("%m/%d/%Y") if t else None, (t + timedelta(hours=3)).strftime("%m/%d/%Y %H:%M") if t else None))
    same(filings.report_dates(spark, root), dates)
    as_of = datetime(2024, 7, 1)
    clients = filings.DAILY_CLIENTS
    daily = [
        (r[0], r[8], r[11])
        for r in records
        if r[2] != "" and r[8] in clients and r[3] != "" and parse(r[11]) is not None and as_of - timedelta(hours=24 * 90) <= parse(r[11]) <= as_of
    ]
    same(filings.filter_daily_filings(spark, root, as_of="2024-07-01 00:00:00", hours=24 * 90), daily)
