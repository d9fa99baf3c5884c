"""Table writers that cut lineage: write once, read the written copy back.

Each writer overwrites its own target folder, so re-running a job after a failure
gives the same files instead of duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and return the written table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to the Parquet table at ``path`` (audit logs, rejects)."""
    df.write.mode("append").parquet(path)


def write_dated_csv(df: DataFrame, root: str, run_date: str) -> str:
    """Write ``df`` as CSV with a header under ``root/run_date=<date>/``.

    Only that date's folder is replaced, so manifests of other days stay.
    """
    path = f"{root.rstrip('/')}/run_date={run_date}"
    df.write.mode("overwrite").option("header", "true").csv(path)
    return path


def stamp(df: DataFrame, **constants) -> DataFrame:
    """Add constant columns (run id, run date) to every row."""
    return df.select("*", *[F.lit(v).alias(k) for k, v in constants.items()])
