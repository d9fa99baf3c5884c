"""Odd inputs of single functions; all texts are made up for the tests."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.functions import dates, xml
from ferry.operators.workflow import NO_MATCH, select_transitions
from ferry.plans.callbacks import EMPTY, REQUIRED_KEYS, validate
from ferry.sinks import packages
from ferry.sinks.packages import write_packages


def test_only_a_single_json_object_is_a_callback(spark):
    whole = "{" + ", ".join(f'"{key}": 7' for key in REQUIRED_KEYS) + "}"
    bodies = [whole, f" {whole}\n", f"{whole} more", whole + whole, f"{whole}, {whole}", whole.replace('"', "'"), f"[{whole}]", "", None]
    rows = validate(spark.createDataFrame(list(enumerate(bodies)), "arrival long, body string")).orderBy("arrival").collect()
    assert [r.reject for r in rows] == [None, None] + [EMPTY] * 7


def test_callbacks_may_repeat_keys(spark):
    rest = ", ".join(f'"{key}": null' for key in REQUIRED_KEYS if key not in ("id-hcp", "id_registro"))
    bodies = [
        '{"id-hcp": "A1", "id-hcp": "A2", "id_registro": "7", %s}' % rest,
        '{"id-hcp": 5, "id_registro": 8, "nested": {"a": 1, "a": 2}, %s}' % rest,
        '{"id-hcp": null, "id_registro": 9.5, %s}]' % rest,
    ]
    rows = validate(spark.createDataFrame(list(enumerate(bodies)), "arrival long, body string")).orderBy("arrival").collect()
    assert [tuple(r)[1:] for r in rows] == [(None, 7, "A2"), (None, 8, "5"), (EMPTY, None, None)]


def test_times_shift_across_a_daylight_saving_gap(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.createDataFrame([("9/3/2024 23:30:00",)], "t string").select(dates.shifted(F.col("t")), dates.month_first_date(F.col("t"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(row) == ("03/10/2024 02:30", "03/09/2024")


def test_actions_without_names_are_rejected(spark):
    actions = spark.createDataFrame([(1, 1, 5, None, 9)], "record_id long, position int, node_id long, name string, completion_code int")
    row = select_transitions(actions, "close").first()
    assert (row.node_id, row.reject) == (None, NO_MATCH)


def test_package_names_may_hold_slashes(spark, tmp_path):
    columns = "file_id long, package_name string, content binary, sidecar_name string, sidecar string"
    files = spark.createDataFrame([(1, "1_Laudo 12/2024.pdf", bytearray(b"x"), "1_Laudo 12/2024.xml", "<a/>")], columns)
    assert write_packages(files, str(tmp_path)).filter("written").count() == 1
    assert (tmp_path / "DATA" / "1_Laudo 12" / "2024.pdf").read_bytes() == b"x"


def test_packages_without_a_scheme_go_where_tables_go(spark, tmp_path):
    assert packages.qualified(spark, str(tmp_path)) == f"file:{tmp_path}"
    assert packages.qualified(spark, f"file:{tmp_path}") == f"file:{tmp_path}"


def test_well_formed_documents(spark):
    texts = {
        "<?xml version='1.0'?>\n<!-- a > b --><!DOCTYPE r><r/>": True,
        '<!DOCTYPE r [<!ELEMENT r ANY> <!-- ] -->\n<!ENTITY x "]>">]><r>t</r>': True,
        '<!DOCTYPE r SYSTEM "a>b.dtd" [ ] ><?note?><r/>': True,
        "\ufeff<?xml version='1.0'?><r/>": True,
        "\n<?xml version='1.0'?><r/>": False,
        "<!DOCTYPE r><!DOCTYPE r><r/>": False,
        "<r/><r/>": False,
        "<r>": False,
        "": False,
    }
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").withColumn("whole", xml.parse_whole(F.col("t"), "r", T.StructType([T.StructField("_VALUE", T.StringType())])))
    assert {r.t: r.ok for r in rows.select("t", xml.well_formed(F.col("whole"), "r").alias("ok")).collect()} == texts
