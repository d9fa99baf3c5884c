"""Results that can only be read page by page, through a function of the caller.

A remote report tells how many records it has and gives one page per request. Here every
page is one partition of a Spark data source, so pages are fetched by the executors, as many
at a time as the cluster has cores, and a page is fetched again by Spark's own task retries.
A page whose fetch keeps failing fails the read; it is never left out.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PAGE_SIZE = 250


def read_paged(
    spark: SparkSession, fetch: Callable[[int], Iterable[tuple]], schema: str | T.StructType, total: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """The records of pages 1 to ``total / page_size``, rounded up: ``page_no``, ``position``
    (1-based in the page) and the columns of ``schema``.

    ``fetch`` takes a page number and gives the page's records as tuples in the order of
    ``schema``. It runs on the executors, so it must be picklable and reach the source there.
    """
    record = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    whole = T.StructType([T.StructField("page_no", T.IntegerType()), T.StructField("position", T.IntegerType()), *record.fields])
    pages = -(-total // page_size)
    if pages == 0:
        return spark.createDataFrame([], whole)
    source = f"pages-{uuid.uuid4().hex}"

    # defined here so that the classes travel to the workers together with ``fetch``
    class Pages(DataSourceReader):
        def partitions(self) -> list[InputPartition]:
            return [InputPartition(page) for page in range(1, pages + 1)]

        def read(self, partition: InputPartition) -> Iterable[tuple]:
            for position, row in enumerate(fetch(partition.value), 1):
                yield (partition.value, position, *row)

    class PagedSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return source

        def schema(self) -> T.StructType:
            return whole

        def reader(self, schema: T.StructType) -> DataSourceReader:
            return Pages()

    spark.dataSource.register(PagedSource)
    return spark.read.format(source).load()
