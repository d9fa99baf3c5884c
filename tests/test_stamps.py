"""Printed times do not depend on the session's time zone."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ferry.functions import dates
from ferry.plans import requests
from tests.conftest import data_dir
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_format_stamps_matches_sql(spark, scale):
    root = data_dir(scale)
    assert_same(requests.format_stamps(spark, root), root, requests.FORMAT_STAMPS_SQL)


def test_stamps_in_a_daylight_saving_gap(spark):
    times = spark.createDataFrame([(datetime(2024, 3, 10, 2, 5, 0, 999999),)], "t timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        t = F.col("t")
        got = times.select(dates.audit_stamp(t), dates.folder_stamp(t), dates.day_stamp(t)).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(got) == ("2024-03-10 02:05:00", "2024-03-10_02-05-00", "2024_03_10")
