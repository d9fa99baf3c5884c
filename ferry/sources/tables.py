"""Staging tables as DataFrames.

The staging database is modelled as one Parquet dataset per table under a root
folder (``<root>/<name>.parquet``). Columns are pruned and filters pushed into the
scan by Catalyst, so readers here return the whole table lazily.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Declared schema of an archive inventory: package name and deleted flag.
INVENTORY_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("deleted", T.BooleanType())]
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One staging table (Parquet) under ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_inventory(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The archive's list of held files, read with a declared schema (never inferred).

    ``fmt`` is ``parquet`` for a landed table or ``csv`` for the file the archive
    sends (with a header row).
    """
    reader = spark.read.schema(INVENTORY_SCHEMA)
    if fmt == "csv":
        return reader.option("header", "true").option("mode", "PERMISSIVE").csv(path)
    return reader.parquet(path)


def spread(rows: DataFrame) -> DataFrame:
    """Rows of a scan spread over the cluster's parallelism when the scan gives fewer tasks.

    Report pages and attachment envelopes are large rows that are costly to
    decode, and a table of few files can arrive as a single partition; then the rows
    are shuffled round-robin so the decoding runs in parallel. A scan that is
    already split finely is left as it is (no shuffle). Meant for plain scans and
    filters: the partition count is read from the physical plan without running it.
    """
    target = rows.sparkSession.sparkContext.defaultParallelism
    if rows.rdd.getNumPartitions() < target:
        return rows.repartition(target)
    return rows


class Tables:
    """Lazy accessors for the staging tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name == "inventory":
            return read_inventory(self.spark, table_path(self.root, "inventory"))
        return read_table(self.spark, self.root, name)
