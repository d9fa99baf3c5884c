"""Properties that hold for any input: upserts match a plain dictionary merge and
keep keys unique, every page is either accepted or rejected, and the way rows are
partitioned changes no result."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ferry.operators import changes
from ferry.plans import filings as fl
from ferry.sources import reports
from ferry.sources.tables import Tables
from tests.conftest import data_dir
from tests.oracle import key, rows_of

TARGET_SCHEMA = "k bigint, v string, keep string"
SOURCE_SCHEMA = "k bigint, v string"

keys = st.integers(min_value=-3, max_value=12)
texts = st.one_of(st.none(), st.sampled_from(["", "a", "b", "ç", " x "]))
targets = st.dictionaries(keys, st.tuples(texts, texts), max_size=10)
sources = st.dictionaries(keys, texts, max_size=10)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=targets, source=sources, parts=st.integers(min_value=1, max_value=5))
def test_upsert_matches_a_dictionary_merge(spark, target, source, parts):
    t = spark.createDataFrame([(k, v, keep) for k, (v, keep) in target.items()], TARGET_SCHEMA).repartition(parts)
    s = spark.createDataFrame(list(source.items()), SOURCE_SCHEMA)
    once = changes.upsert(t, s, "k", ["v"])
    want = {k: (v, keep) for k, (v, keep) in target.items()}
    for k, v in source.items():
        want[k] = (v, want.get(k, (None, None))[1])
    got = rows_of(once)
    assert len({r[0] for r in got}) == len(got)
    assert sorted(got, key=key) == sorted([(k, v, keep) for k, (v, keep) in want.items()], key=key)
    twice = changes.upsert(once, s, "k", ["v"])
    assert sorted(rows_of(twice), key=key) == sorted(got, key=key)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_page_is_accepted_or_rejected(spark, scale):
    pages = Tables(spark, data_dir(scale)).report_pages
    parsed = reports.parse_pages(pages)
    accepted = {r.page_id for r in parsed.filter(F.col("reason").isNull()).select("page_id").collect()}
    rejected = {r.page_id for r in parsed.filter(F.col("reason").isNotNull()).select("page_id").collect()}
    everything = [r.page_id for r in pages.select("page_id").collect()]
    assert parsed.count() == len(everything)
    assert not accepted & rejected
    assert accepted | rejected == set(everything)
    assert rejected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_partitioning_changes_no_result(spark, scale):
    t = Tables(spark, data_dir(scale))

    def load(pages, attachments, names):
        kept = fl.latest_copies(fl.decode_filing_pages(pages))
        files = fl.files_of(kept)
        return (
            rows_of(fl.upsert_filings(t.filings, fl.records_of(kept))),
            rows_of(fl.queue_new_files(attachments, files)),
            rows_of(fl.upsert_names(names, files)),
        )

    one = load(t.report_pages.coalesce(1), t.attachments.coalesce(1), t.attachment_names.coalesce(1))
    many = load(t.report_pages.repartition(7), t.attachments.repartition(5, "filing_id"), t.attachment_names.repartition(3))
    for a, b in zip(one, many):
        assert a
        assert sorted(a, key=key) == sorted(b, key=key)
