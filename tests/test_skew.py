import pytest

from ferry.operators.skew import hot_keys, shared_hot_keys, spread_join
from ferry.plans import export, reconcile
from ferry.sources.tables import Tables
from tests.oracle import key, rows_of

# key 1 is hot (12 rows); key 2 is repeated on both sides; null keys on both sides;
# key 5 exists only on the large side, key 9 only on the other side
BIG = [(i, 1, f"x{i % 3}") for i in range(12)] + [(20, 2, "a"), (21, 2, "a"), (22, None, "n"), (23, 5, "c"), (23, 5, "c")]
OTHER = [(1, "one"), (2, "two"), (2, "two again"), (None, "null"), (9, "nine"), (1, "one again")]


@pytest.fixture(scope="module")
def sides(spark):
    big = spark.createDataFrame(BIG, "row bigint, k bigint, tag string")
    other = spark.createDataFrame(OTHER, "k bigint, label string")
    return big, other


def test_hot_keys_pieces(sides):
    big, _ = sides
    assert [(r.k, r._salts) for r in hot_keys(big, "k", piece_rows=5).collect()] == [(1, 3)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("piece_rows", [1, 2, 5, 1000])
def test_spread_join_equals_plain_join(sides, how, piece_rows):
    big, other = sides
    got = spread_join(big, other, "k", how, piece_rows=piece_rows)
    want = big.join(other, "k", how)
    assert got.columns == want.columns
    assert sorted(rows_of(got), key=key) == sorted(rows_of(want), key=key)
    shared = spread_join(big, other, "k", how, hot=shared_hot_keys([other, big], "k", piece_rows))
    assert sorted(rows_of(shared), key=key) == sorted(rows_of(want), key=key)


def test_manifest_reads_attachments_twice(spark, sf001):
    """Once for the hot filings of all joins, and once for the join itself."""
    t = Tables(spark, sf001)
    rows = reconcile.manifest_rows(t.filings, t.attachments, t.attachment_names, t.tombstones)
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation" in line and ",status#" in line for line in plan.splitlines()) == 1


def test_spread_join_refuses_full_outer(sides):
    big, other = sides
    with pytest.raises(ValueError):
        spread_join(big, other, "k", "full_outer")


@pytest.mark.parametrize("route", [export.ROUTE_A, export.ROUTE_B])
def test_export_candidates_with_split_keys(spark, sf001, route):
    t = Tables(spark, sf001)
    split = export.export_candidates(t.filings, t.attachments, route, piece_rows=50)
    plain = export.export_candidates(t.filings, t.attachments, route, piece_rows=10**9)
    assert sorted(rows_of(split), key=key) == sorted(rows_of(plain), key=key)
    assert hot_keys(t.attachments, "filing_id", 50).count() > 0


def test_reconcile_with_split_keys(spark, sf001):
    t = Tables(spark, sf001)
    args = (t.filings, t.attachments, t.attachment_names, t.tombstones)
    split = reconcile.manifest_rows(*args, piece_rows=20)
    plain = reconcile.manifest_rows(*args, piece_rows=10**9)
    assert sorted(rows_of(split), key=key) == sorted(rows_of(plain), key=key)
    for job in (reconcile.live_files, reconcile.deleted_files):
        split = job(t.attachments, t.tombstones, piece_rows=20)
        plain = job(t.attachments, t.tombstones, piece_rows=10**9)
        assert sorted(rows_of(split), key=key) == sorted(rows_of(plain), key=key)
