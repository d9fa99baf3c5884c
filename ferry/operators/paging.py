"""Places in a sorted table, without sorting it in one task.

Rows are dealt to pieces by ranges of the sort key and written once. The pieces' row counts
tell where each begins, so a row's place is its piece's beginning plus its place inside, and a
page needs only the pieces that hold it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Rows per piece; also what one task sorts.
PIECE_ROWS = 1_000_000


def ranked(rows: DataFrame, key: str, folder: str, first: int = 1, last: int | None = None, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """The rows at places ``first`` to ``last`` (1-based; to the end by default) in ascending
    order of ``key``, with their ``rank``.

    ``rows`` is read three times (counted, sampled and written): pass a written table. Keys
    should be distinct; rows with equal keys go to one task, and their order is undefined.
    """
    pieces = max(1, -(-rows.count() // piece_rows))
    dealt = rows.repartitionByRange(pieces, key).withColumn("_piece", F.spark_partition_id())
    dealt.write.mode("overwrite").partitionBy("_piece").parquet(folder)
    written = rows.sparkSession.read.schema(dealt.schema).parquet(folder)
    counts = written.groupBy("_piece").agg(F.count(F.lit(1)).alias("_count"))
    # one row per piece, so a window over all of them is small
    begins = counts.select("_piece", "_count", (F.sum("_count").over(Window.orderBy("_piece")) - F.col("_count")).alias("_before"))
    held = begins.filter(F.col("_before") + F.col("_count") >= first)
    if last is not None:
        held = held.filter(F.col("_before") < last)
    placed = written.join(F.broadcast(held.select("_piece", "_before")), "_piece")
    rank = F.col("_before") + F.row_number().over(Window.partitionBy("_piece").orderBy(key))
    found = placed.withColumn("rank", rank.cast("long")).filter(F.col("rank") >= first)
    if last is not None:
        found = found.filter(F.col("rank") <= last)
    return found.select("rank", *rows.columns)
