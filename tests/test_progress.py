import json

import pytest

from ferry.operators.ranking import greatest_row
from ferry.plans import progress, requests
from ferry.sources.tables import Tables
from tests import xml_oracle
from tests.conftest import data_dir
from tests.oracle import assert_same, key, rows_of

TABLES = pytest.mark.parametrize("scale", ["sf0.01", "odd"])


@TABLES
@pytest.mark.parametrize(
    "job, sql",
    [
        (progress.migration_progress, progress.MIGRATION_PROGRESS_SQL),
        (progress.lost_archive_files, progress.LOST_ARCHIVE_FILES_SQL),
        (progress.case_documents, progress.CASE_DOCUMENTS_SQL),
    ],
)
def test_matches_reference_sql(spark, scale, job, sql):
    assert_same(job(spark, data_dir(scale)), data_dir(scale), sql)


def test_register_with_split_filings(spark, sf001):
    t = Tables(spark, sf001)
    args = (t.filings, t.attachments, t.attachment_names, t.request_filings, t.tombstones)
    split, plain = (sorted(rows_of(progress.document_register(*args, piece_rows=n)), key=key) for n in (20, 10**9))
    assert split == plain


def test_an_empty_inventory_loses_every_live_file(spark, sf001):
    t = Tables(spark, sf001)
    live = progress.live_files(t.attachments, t.tombstones)
    assert progress.missing_files(t.attachments, live, t.inventory.limit(0)).count() == live.count()


@TABLES
def test_client_conflicts(spark, scale):
    root = data_dir(scale)
    staged = {r.filing_id: r.client for r in greatest_row(Tables(spark, root).filings, "filing_id").collect()}
    latest = {}
    for (page_id, _, run_id, page_no), position, rec, names in xml_oracle.top_records(xml_oracle.load_pages(root), "cases"):
        filing = xml_oracle.to_int(dict(xml_oracle.own_pairs(rec, names)).get("filing_id"))
        cases = [c for c in rec.findall("./Record") if c.get("levelId") == "12"]
        clients = [next((v for n, v in xml_oracle.own_pairs(c, names) if n == "client"), "") for c in cases]
        if filing is not None:
            latest[filing] = max(latest.get(filing, ((-1,), [])), ((run_id, page_no, position, page_id), clients))
    wanted = {
        (filing, tuple(sorted(set(named) - {""})), named[0], named[-1], staged.get(filing))
        for filing, (_, named) in latest.items()
        if len(set(named) - {""}) > 1
    }
    found = requests.client_conflicts(spark, root).collect()
    assert {(r.filing_id, tuple(r.clients), r.first_client, r.last_client, r.staged_client) for r in found} == wanted and wanted
    assert len(found) == len(wanted)
