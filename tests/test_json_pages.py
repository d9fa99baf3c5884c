from pyspark.sql import types as T

from ferry.sources import json_pages


def test_json_page_reader(spark):
    # made-up endpoint pages: two good pages, one cut off, one of another shape
    pages = spark.createDataFrame(
        [
            (1, 0, '{"value": [{"Id": 1, "name": "a"}, {"Id": 2, "name": null}]}'),
            (2, 1000, '{"value": [{"Id": 3, "name": "c", "extra": true}]}'),
            (3, 2000, '{"value": [{"Id": 4'),
            (4, 3000, '[{"Id": 5}]'),
            (5, 4000, None),
        ],
        "page_id bigint, skip bigint, body string",
    )
    schema = T.StructType([T.StructField("Id", T.LongType()), T.StructField("name", T.StringType())])
    got = sorted(tuple(r) for r in json_pages.read_json_pages(pages, schema).collect())
    assert got == [(1, 1, 1, "a"), (1, 2, 2, None), (2, 1001, 3, "c")]
    assert sorted(r.page_id for r in json_pages.rejected_json_pages(pages, schema).collect()) == [3, 4, 5]
