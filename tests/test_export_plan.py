import pytest

from ferry.plans import export
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_route_b_matches_reference(spark, scale):
    from tests.conftest import data_dir

    root = data_dir(scale)
    assert_same(export.export_plan(spark, root), root, export.EXPORT_PLAN_SQL)


def test_route_a_matches_reference(spark, sf001):
    assert_same(export.export_plan_route_a(spark, sf001), sf001, export.EXPORT_PLAN_ROUTE_A_SQL)


def test_queue_sizes_match_reference(spark, sf001):
    assert_same(export.route_queue_sizes(spark, sf001), sf001, export.ROUTE_QUEUE_SIZES_SQL)


def test_subtypes_match_reference(spark, sf001):
    assert_same(export.subtype_by_type_view(spark, sf001), sf001, export.SUBTYPE_BY_TYPE_SQL)


def test_odd_tables(spark):
    from tests.conftest import data_dir

    root = data_dir("odd")
    assert_same(export.export_plan(spark, root), root, export.EXPORT_PLAN_SQL)
    assert_same(export.export_plan_route_a(spark, root), root, export.EXPORT_PLAN_ROUTE_A_SQL)


def test_route_collation_matches_case_and_trailing_spaces(spark):
    from dataclasses import replace
    from datetime import datetime

    # made-up rows for the test: clients and statuses that differ only in case and trailing spaces
    filings = spark.createDataFrame(
        [(1, "ATLAS AUTO", datetime(2024, 1, 1)), (2, "Atlas Auto  ", datetime(2024, 1, 2)), (3, "atlas", datetime(2024, 1, 3)), (4, None, None)],
        "filing_id bigint, client string, created_at timestamp_ntz",
    )
    attachments = spark.createDataFrame(
        [(10, 1, "NULL"), (20, 2, "null "), (21, 2, ""), (30, 3, "NULL"), (40, 4, "NULL"), (11, 1, "MIGRADO")],
        "file_id bigint, filing_id bigint, status string",
    )

    def planned(route):
        return sorted(r.file_id for r in export.export_candidates(filings, attachments, route).select("file_id").collect())

    assert planned(export.ROUTE_B) == [10]
    assert planned(replace(export.ROUTE_B, collation="UTF8_LCASE_RTRIM")) == [10, 20, 21]
    sizes = export.queue_sizes(filings, attachments, routes=(replace(export.ROUTE_B, collation="UTF8_LCASE_RTRIM"),))
    assert [(r.route, r.pending) for r in sizes.collect()] == [("B", 3)]
