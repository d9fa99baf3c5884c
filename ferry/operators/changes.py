"""Table changes: upserts keyed by one column, appends and queueing.

Parquet has no ``MERGE``, so an upsert returns the whole new table as a DataFrame
to be written to a new path: the target's rows keep their columns except those the
source supplies, and keys only the source has become new rows. The source must hold
each key once; the target may hold a key several times, and then every row of it is
updated. Replaying the same source gives the same table, which is what makes a
restarted load safe.

A load changes few of a table's rows. So the target is the outer side of a left join,
which Spark carries out without moving it while the source is small enough to be
broadcast, and new keys are found against the target's keys that the source names, not
against all of them. The source is read several times: pass a written table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: str,
    supplied: Sequence[str],
    on_update: Mapping[str, Column] | None = None,
    on_insert: Mapping[str, Column] | None = None,
) -> DataFrame:
    """``target`` with ``source`` applied, in ``target``'s column order.

    ``supplied`` columns come from the source on both update and insert;
    ``on_update`` and ``on_insert`` give further values (audit stamps) for matched
    and new keys. Other columns of new rows are null.
    """
    on_update = dict(on_update or {})
    on_insert = dict(on_insert or {})
    src = source.select(F.col(key).alias("_src_key"), *[F.col(c).alias(f"_src_{c}") for c in supplied], F.lit(True).alias("_src_hit"))
    joined = target.join(src, F.col(key) == F.col("_src_key"), "left")
    new = source.join(named_keys(target, source, key), key, "left_anti")
    hit = F.col("_src_hit").isNotNull()
    updated, inserted = [], []
    for c in target.columns:
        dtype = target.schema[c].dataType
        if c == key:
            old, fresh = F.col(key), F.col(key)
        elif c in supplied:
            old, fresh = F.when(hit, F.col(f"_src_{c}")).otherwise(F.col(c)), F.col(c)
        else:
            old = F.when(hit, on_update[c]).otherwise(F.col(c)) if c in on_update else F.col(c)
            fresh = on_insert.get(c, F.lit(None))
        updated.append(old.cast(dtype).alias(c))
        inserted.append(fresh.cast(dtype).alias(c))
    return joined.select(*updated).unionByName(new.select(*inserted))


def named_keys(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Distinct keys of ``target`` that ``source`` names."""
    return target.select(key).join(source.select(key), key, "left_semi").distinct()


def change_kind(keys: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Each source key with ``change`` = ``'update'`` when the target holds it, else ``'insert'``."""
    present = named_keys(target, keys, key).withColumn("_present", F.lit(True))
    joined = keys.select(key).join(present, key, "left")
    return joined.select(key, F.when(F.col("_present"), F.lit("update")).otherwise(F.lit("insert")).alias("change"))


def add_missing(target: DataFrame, candidates: DataFrame, key: str, defaults: Mapping[str, Column]) -> DataFrame:
    """``target`` plus the ``candidates`` rows whose key it lacks (insert-only).

    New rows take their columns from ``candidates`` where it has them, then from
    ``defaults``; the rest are null.
    """
    new = candidates.join(named_keys(target, candidates, key), key, "left_anti")
    cols = []
    for c in target.columns:
        dtype = target.schema[c].dataType
        if c in defaults:
            value = defaults[c]
        elif c in candidates.columns:
            value = F.col(c)
        else:
            value = F.lit(None)
        cols.append(value.cast(dtype).alias(c))
    return target.unionByName(new.select(*cols))
