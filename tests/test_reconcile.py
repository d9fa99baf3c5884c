import pytest

from ferry.plans import reconcile, staging
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = [
    (reconcile.name_forms_view, reconcile.NAME_FORMS_SQL),
    (reconcile.migration_report, reconcile.MIGRATION_REPORT_SQL),
    (reconcile.live_migrated_files, reconcile.LIVE_MIGRATED_FILES_SQL),
    (reconcile.files_of_deleted_filings, reconcile.FILES_OF_DELETED_FILINGS_SQL),
    (reconcile.flag_deleted_inventory, reconcile.FLAG_DELETED_INVENTORY_SQL),
    (reconcile.flag_orphan_inventory, reconcile.FLAG_ORPHAN_INVENTORY_SQL),
    (reconcile.purge_deleted_filings, reconcile.PURGE_DELETED_FILINGS_SQL),
    (reconcile.search_names_view, reconcile.SEARCH_NAMES_SQL),
    (reconcile.deletion_manifest, reconcile.DELETION_MANIFEST_SQL),
    (staging.filing_type_ids, staging.FILING_TYPE_IDS_SQL),
    (staging.filing_attachment_lists, staging.FILING_ATTACHMENT_LISTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, scale, query, sql):
    root = data_dir(scale)
    assert_same(query(spark, root), root, sql)


def test_name_form_examples(spark):
    rows = [
        (42, "Petição Inicial.pdf"),
        (42, "Ofício nº 1.PDF"),
        (42, "laudo.v2.docx"),
        (42, "anexos.7z"),
        (42, "contrato"),
        (42, "a" * 60 + ".pdf"),
        (42, ""),
        (42, "abc"),
        (42, "Straße.pdf"),
        (42, None),
    ]
    df = spark.createDataFrame(rows, "file_id bigint, file_name string")
    got = {r.file_name: r for r in reconcile.name_forms(df).collect()}
    assert len(got) == 9
    assert got["Petição Inicial.pdf"].package_name == "42_PETICAOINICIAL.pdf"
    assert got["Ofício nº 1.PDF"].package_name == "42_OFICIONo1.PDF"
    assert got["laudo.v2.docx"].package_name == "42_LAUDOV2.docx"
    assert got["anexos.7z"].package_name == "42_ANEXO.7z"
    assert got["contrato"].package_name == "42_CONT.contrato"
    long = got["a" * 60 + ".pdf"]
    assert long.package_name == "42_" + "A" * 51 + ".pdf"
    assert long.manifest_name == "42_" + "A" * 54 + ".pdf"
    assert (got[""].extension, got[""].clean_stem) == ("", "")
    assert got["abc"].clean_stem == ""
    assert got["Straße.pdf"].clean_stem == "STRASSE"


def test_null_aware_live_files(spark):
    attachments = spark.createDataFrame([(1, 10, "MIGRADO"), (2, 11, "MIGRADO"), (3, 12, "NULL")], "file_id bigint, filing_id bigint, status string")
    tombstones = spark.createDataFrame([(10, None), (None, None)], "filing_id bigint, created_at timestamp_ntz")
    assert [r.file_id for r in reconcile.live_files(attachments, tombstones).collect()] == [2]
    assert reconcile.live_files(attachments, tombstones, null_aware=True).count() == 0


def test_flags_keep_other_rows(spark):
    inventory = spark.createDataFrame(
        [("5_A.pdf", False), ("5_A.pdf", False), ("05_A.pdf", None), (" 5_A.pdf", False), (None, None), ("7-B.pdf", True)],
        "file_name string, deleted boolean",
    )
    deleted = spark.createDataFrame([(5, "5")], "file_id bigint, file_text string")
    got = sorted(reconcile.flag_deleted(inventory, deleted).collect(), key=lambda r: (str(r[0]), str(r[1])))
    assert [tuple(r) for r in got] == sorted(
        [("5_A.pdf", True), ("5_A.pdf", True), ("05_A.pdf", None), (" 5_A.pdf", False), (None, None), ("7-B.pdf", True)],
        key=lambda r: (str(r[0]), str(r[1])),
    )
    live = spark.createDataFrame([(5,)], "file_id bigint")
    orphans = {(r.file_name, r.deleted) for r in reconcile.flag_orphans(inventory, live).collect()}
    assert ("5_A.pdf", False) in orphans and ("05_A.pdf", True) in orphans and (None, None) in orphans
