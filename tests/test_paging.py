import pytest

from ferry.operators.paging import ranked
from ferry.plans import filings
from ferry.sources.paged import read_paged


def page_of(total, size):
    """A made-up source of ``total`` numbered records."""
    return lambda page: ((i, f"r{i}") for i in range((page - 1) * size, min(page * size, total)))


@pytest.mark.parametrize("total, pages", [(0, 0), (250, 1), (251, 2)])
def test_every_page_is_read_once(spark, total, pages):
    rows = sorted(tuple(r) for r in read_paged(spark, page_of(total, 250), "id long, name string", total).collect())
    assert rows == [(i // 250 + 1, i % 250 + 1, i, f"r{i}") for i in range(total)]
    assert len({r[0] for r in rows}) == pages


def test_a_failing_page_fails_the_read(spark):
    def fetch(page):
        if page == 2:
            raise OSError("made-up failure")
        return [(page,)]

    with pytest.raises(Exception, match="made-up failure"):
        read_paged(spark, fetch, "id long", total=3, page_size=1).collect()


@pytest.mark.parametrize("piece_rows", [7, 1000])
@pytest.mark.parametrize("first, last", [(1, None), (1, 10), (38, 61), (95, 120), (200, None)])
def test_ranks_across_pieces(spark, tmp_path, piece_rows, first, last):
    rows = spark.range(100).selectExpr("(id * 37) % 100 * 3 AS id", "id AS other")
    found = ranked(rows, "id", str(tmp_path / "sorted"), first, last, piece_rows).select("rank", "id").collect()
    assert sorted(map(tuple, found)) == [(i + 1, 3 * i) for i in range(100)][first - 1 : last]


def test_report_pages_continue_each_other(spark, sf001):
    pages = [filings.report_page(spark, sf001, page, 40).orderBy("rank").collect() for page in (1, 2)]
    one = filings.report_page(spark, sf001, 1, 80).orderBy("rank").collect()
    assert [r for page in pages for r in page] == one and len(one) == 80
