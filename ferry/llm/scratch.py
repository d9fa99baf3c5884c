"""Intermediate tables of one job, in a folder of its own on shared storage."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from ferry.session import new_run_folder

#: Spark's setting to delete a query's shuffle files when the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Writes tables and reads them back, which cuts their lineage, survives lost
    executors and lets the planner choose joins by their measured size."""

    def __init__(self, spark: SparkSession, job: str):
        self._spark, self._folder, self._count = spark, new_run_folder(spark, job), 0

    def write(self, rows: DataFrame, split: str | None = None) -> DataFrame:
        """``split`` names a column whose values get folders of their own, for :meth:`remove_split`."""
        self._count += 1
        path = f"{self._folder}/{self._count}"
        rows.write.parquet(path, partitionBy=split)
        return self._spark.read.schema(rows.schema).parquet(path)

    def write_last(self, rows: DataFrame) -> DataFrame:
        """:meth:`write` for rows that are not computed again: their shuffle files are deleted
        once the table is written. Otherwise they stay until the driver collects garbage."""
        before = self._spark.conf.get(SHUFFLE_CLEANUP, "false")
        self._spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            return self.write(rows)
        finally:
            self._spark.conf.set(SHUFFLE_CLEANUP, before)

    def remove(self) -> None:
        """Delete the tables written here; frames that read them must not be used again."""
        self._delete(self._folder)

    def remove_split(self, split: str, value: int) -> None:
        """Delete the rows with this value from the table written last."""
        self._delete(f"{self._folder}/{self._count}/{split}={value}")

    def _delete(self, folder: str) -> None:
        hadoop = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        hadoop.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop, True)


def block_numbers() -> Iterator[int]:
    """Numbers for the blocks that a task writes. No other task gives them, whatever its rows,
    and a task that runs again gives the same."""
    return count(TaskContext.get().partitionId() << 32)
