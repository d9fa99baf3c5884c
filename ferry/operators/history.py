"""Field history: the distinct earlier values a field of a record has held.

Audit rows give a record, a position (audit order) and the value the field held
before the change. Values that mean "nothing" are skipped, the rest are kept
once each, in the order in which they first appeared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Original values that count as empty: the text forms of nothing, zero, false and
#: empty collections.
EMPTY_VALUES = ("", "0", "false", "[]", "{}")


def distinct_history(audits: DataFrame, record: str = "record_id", position: str = "position", value: str = "original_value") -> DataFrame:
    """``(record_id, values)``: each record's distinct non-empty earlier values, in
    order of first position.

    The first aggregation reduces the audits to one row per (record, value) with
    partial aggregation on every mapper, so a record with many audits is reduced
    before its values are gathered.
    """
    kept = audits.select(F.col(record).alias("record_id"), F.col(position).alias("_pos"), F.col(value).cast("string").alias("_value"))
    kept = kept.filter(F.col("_value").isNotNull() & ~F.col("_value").isin(*EMPTY_VALUES))
    firsts = kept.groupBy("record_id", "_value").agg(F.min("_pos").alias("_first"))
    ordered = firsts.groupBy("record_id").agg(F.array_sort(F.collect_list(F.struct("_first", "_value"))).alias("_seen"))
    return ordered.select("record_id", F.transform("_seen", lambda s: s["_value"]).alias("values"))
