"""First/last per key, greatest row per key and ordered child lists.

All of these are aggregations with a partial (map-side) step, so a key that holds
a large share of the rows is reduced on every mapper before the shuffle instead of
landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def greatest_row(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """One row per key: the greatest row, comparing all columns in order, nulls lowest.

    Used where a key appears more than once in a staging table and one row has to
    stand for it. Rows that are exact copies collapse into one.
    """
    keys = _cols(key)
    rest = [c for c in df.columns if c not in keys]
    packed = F.max(F.struct(*[F.col(c) for c in rest])).alias("_row")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])


def last_by(df: DataFrame, key: str | Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (last write wins)."""
    keys = _cols(key)
    rest = [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    picked = F.max_by(F.struct(*[F.col(c) for c in rest]), F.struct(*order_cols)).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])


def first_by(df: DataFrame, key: str | Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` tuple (``TOP 1 ... ORDER BY``)."""
    keys = _cols(key)
    rest = [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    picked = F.min_by(F.struct(*[F.col(c) for c in rest]), F.struct(*order_cols)).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])


def collect_ordered(df: DataFrame, key: str | Sequence[str], order: Sequence[str], values: Sequence[str], name: str) -> DataFrame:
    """Children of each parent as one array sorted by ``order`` (ties by the values).

    The array is the result itself, so a parent's whole list is built in one task;
    partial lists are merged from every mapper first.
    """
    keys = _cols(key)
    packed = F.struct(*[F.col(c) for c in list(order) + [v for v in values if v not in order]])
    sorted_list = F.array_sort(F.collect_list(packed))
    return df.groupBy(*keys).agg(
        F.transform(sorted_list, lambda x: F.struct(*[x[v].alias(v) for v in values])).alias(name)
    )
