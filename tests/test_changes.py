import os
import shutil
from datetime import datetime

import duckdb
import pytest

from ferry.operators import changes
from ferry.plans import filings, requests
from ferry.streaming import jobs
from tests import xml_oracle
from tests.conftest import data_dir
from tests.oracle import assert_same, key, rows_of

AS_OF = datetime(2025, 1, 1)


def table(root, name):
    con = duckdb.connect()
    cur = con.execute(f"SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def brute_sync_filings(root):
    """Expected filings table after the daily load, row by row."""
    records = {r[0]: r for r in xml_oracle.filing_records(xml_oracle.load_pages(root))}
    cols, rows = table(root, "filings")
    supplied = filings.SUPPLIED
    out = []
    for row in rows:
        d = dict(zip(cols, row))
        rec = records.get(d["filing_id"])
        if rec is not None:
            src = dict(zip(["filing_id", "case_id"] + filings.TEXT_FIELDS, rec))
            d.update({c: src[c] for c in supplied})
        out.append(tuple(d[c] for c in cols))
    staged = {r[cols.index("filing_id")] for r in rows}
    for fid, rec in records.items():
        if fid not in staged:
            src = dict(zip(["filing_id", "case_id"] + filings.TEXT_FIELDS, rec))
            d = {c: None for c in cols}
            d.update({c: src[c] for c in supplied})
            d.update(filing_id=fid, created_at=AS_OF)
            out.append(tuple(d[c] for c in cols))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sync_filings_matches_brute_force(spark, scale, tmp_path):
    root = data_dir(scale)
    got = sorted(rows_of(filings.sync_filings(spark, root, out=str(tmp_path))), key=key)
    assert got == sorted(brute_sync_filings(root), key=key)
    summary = spark.read.parquet(str(tmp_path / "run_summary")).first()
    records = {r[0] for r in xml_oracle.filing_records(xml_oracle.load_pages(root))}
    staged = {r[0] for r in table(root, "filings")[1]}
    assert (summary.inserted, summary.updated) == (len(records - staged), len(records & staged))


def test_sync_filings_is_idempotent(spark, sf001, tmp_path):
    first = filings.sync_filings(spark, sf001, out=str(tmp_path / "a"))
    t = filings.Tables(spark, sf001)
    kept = filings.kept_copies(t.report_pages)
    again = filings.upsert_filings(first, filings.records_of(kept))
    assert sorted(rows_of(again), key=key) == sorted(rows_of(first), key=key)


def test_upsert_updates_every_copy_and_inserts(spark):
    target = spark.createDataFrame([(1, "a", "x"), (1, "b", "y"), (2, "c", "z")], "k bigint, v string, other string")
    source = spark.createDataFrame([(1, ""), (3, "new")], "k bigint, v string")
    got = sorted(tuple(r) for r in changes.upsert(target, source, "k", ["v"]).collect())
    assert got == [(1, "", "x"), (1, "", "y"), (2, "c", "z"), (3, "new", None)]


def test_load_new_attachments_adds_once(spark, sf001):
    t = filings.Tables(spark, sf001)
    files = filings.files_of(filings.kept_copies(t.report_pages))
    once = filings.queue_new_files(t.attachments, files)
    twice = filings.queue_new_files(once, files)
    assert once.count() == twice.count()
    assert once.select("file_id").distinct().count() == once.count()


def test_request_links_keep_highest_request(spark, sf001):
    pages = xml_oracle.load_pages(sf001)
    expected = {}
    for request_id, *_rest, linked in xml_oracle.request_records(pages):
        for fid in linked:
            expected.setdefault(fid, set()).add(request_id)
    got = {r.filing_id: (r.request_id, r.requests) for r in requests.last_request_per_filing(spark, sf001).collect()}
    assert got == {fid: (max(ids), len(ids)) for fid, ids in expected.items()}


def land(df, tmp_path, landing, name):
    """Write ``df`` as one Parquet file and move it into the landing folder."""
    stage = tmp_path / f"stage_{name}"
    df.coalesce(1).write.parquet(str(stage))
    shutil.move(str(next(stage.glob("*.parquet"))), str(landing / f"{name}.parquet"))


def test_stream_callbacks_equals_batch_across_restart(spark, sf001, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    out = str(tmp_path / "out")
    df = spark.read.parquet(f"{sf001}/callbacks.parquet")
    early, late = df.filter("arrival % 2 = 0"), df.filter("arrival % 2 = 1")
    land(late, tmp_path, landing, "a")
    first = jobs.stream_callbacks(spark, sf001, source=str(landing), out=out)
    first.count()
    land(early, tmp_path, landing, "b")
    streamed = jobs.stream_callbacks(spark, sf001, source=str(landing), out=out)

    from ferry.plans import callbacks as cb

    t = filings.Tables(spark, sf001)
    batch = cb.apply_archive_ids(t.filings, cb.latest_per_filing(cb.validate(t.callbacks))).select("filing_id", "archive_id", "updated_at")
    assert sorted(rows_of(streamed), key=key) == sorted(rows_of(batch), key=key)
    assert_same(streamed, sf001, cb.APPLIED_CALLBACKS_SQL)
    assert os.path.isdir(os.path.join(out, "rejected"))


def test_stream_sync_filings_equals_batch(spark, sf001, tmp_path):
    landing = tmp_path / "pages"
    landing.mkdir()
    out = str(tmp_path / "out")
    df = spark.read.parquet(f"{sf001}/report_pages.parquet")
    # later pages land first, in two files and two runs of the stream
    for i, part in enumerate([df.filter("page_id > 5"), df.filter("page_id <= 5")]):
        land(part, tmp_path, landing, str(i))
        streamed = jobs.stream_sync_filings(spark, sf001, source=str(landing), out=out)
    batch = filings.sync_filings(spark, sf001, out=str(tmp_path / "batch")).select(*jobs.STREAM_COLUMNS)
    assert sorted(rows_of(streamed), key=key) == sorted(rows_of(batch), key=key)


def test_filing_batch_replay_applies_once(spark, sf001, tmp_path):
    t = filings.Tables(spark, sf001)
    pages = t.report_pages
    versions = str(tmp_path / "versions")
    later = filings.decode_filing_pages(pages.filter("page_id > 5"))
    earlier = filings.decode_filing_pages(pages.filter("page_id <= 5"))
    jobs.apply_filing_batch(t.filings, later, versions, 0)
    once = sorted(rows_of(jobs.apply_filing_batch(t.filings, earlier, versions, 1)), key=key)
    # a failure after the version was written replays the same batch id
    replayed = sorted(rows_of(jobs.apply_filing_batch(t.filings, earlier, versions, 1)), key=key)
    batch = filings.sync_filings(spark, sf001, out=str(tmp_path / "batch"))
    want = sorted(rows_of(batch), key=key)
    assert once == want
    assert replayed == want


def test_stream_sync_filings_upserts_every_batch(spark, sf001, tmp_path):
    landing = tmp_path / "pages"
    landing.mkdir()
    out = str(tmp_path / "out")
    df = spark.read.parquet(f"{sf001}/report_pages.parquet")
    parts = [df.filter("page_id > 5"), df.filter("page_id <= 5")]
    for i, part in enumerate(parts):
        land(part, tmp_path, landing, str(i))
    jobs.stream_sync_filings(spark, sf001, source=str(landing), out=out, max_files=1, merge_every=1)
    assert jobs._committed_versions(spark, f"{out}/versions") == [0, 1]
    first = spark.read.parquet(f"{out}/versions/batch_id=0/filings")
    t = filings.Tables(spark, sf001)
    only_first = filings.upsert_filings(t.filings, filings.records_of(filings.kept_copies(parts[0])))
    assert sorted(rows_of(first), key=key) == sorted(rows_of(only_first), key=key)


def test_stream_batches_write_only_their_changes(spark, sf001, tmp_path):
    landing = tmp_path / "pages"
    landing.mkdir()
    out = str(tmp_path / "out")
    df = spark.read.parquet(f"{sf001}/report_pages.parquet")
    parts = [df.filter("page_id > 5"), df.filter("page_id <= 5")]
    for i, part in enumerate(parts):
        land(part, tmp_path, landing, str(i))
    streamed = jobs.stream_sync_filings(spark, sf001, source=str(landing), out=out, max_files=1)
    assert jobs._committed_versions(spark, f"{out}/versions") == [1]  # merged once, when the stream stopped
    for i, part in enumerate(parts):
        assert spark.read.parquet(f"{out}/log/batch_id={i}").count() == filings.kept_copies(part).count()
    batch = filings.sync_filings(spark, sf001, out=str(tmp_path / "batch")).select(*jobs.STREAM_COLUMNS)
    assert sorted(rows_of(streamed), key=key) == sorted(rows_of(batch), key=key)


def test_upsert_leaves_the_target_in_place(spark, sf001, tmp_path):
    """A small load is broadcast: the filings are neither shuffled nor sorted."""
    t = filings.Tables(spark, sf001)
    source = filings.write_table(filings.records_of(filings.kept_copies(t.report_pages)), str(tmp_path / "source"))
    rows = filings.upsert_filings(t.filings, source)
    rows.count()
    rows.write.format("noop").mode("overwrite").save()
    plan = rows._jdf.queryExecution().executedPlan().toString()
    updated = plan[plan.index("Union") : plan.index("LeftAnti")]
    assert "LeftOuter, BuildRight" in updated and "SortMergeJoin" not in updated


def test_replace_and_requeue_brute_force(spark, sf001):
    last = xml_oracle.last_listed_files(xml_oracle.load_pages(sf001))
    rows = duckdb.sql(f"SELECT file_id, filing_id, status FROM read_parquet('{sf001}/attachments.parquet')").fetchall()
    want = [(last[g], g, "NULL") if g in last else (f, g, s) for f, g, s in rows]
    present = {g for _, g, _ in rows}
    want += [(f, g, "NULL") for g, f in last.items() if g not in present]
    got = filings.replace_and_requeue(spark, sf001)
    assert sorted(rows_of(got), key=key) == sorted(want, key=key)
