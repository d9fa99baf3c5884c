"""Joins that stay balanced when one key holds a large share of the rows.

A shuffle join sends every row of a key to one task, so a key holding a third of a
table makes one task do a third of the work (and spill it). :func:`spread_join`
finds such hot keys with a count that is reduced on every mapper before its
shuffle, gives each hot key as many salts as it needs for pieces of about
``piece_rows`` rows, sends every row of the large side to one salt chosen by a
hash of its own columns, and repeats the other side's rows of that key once per
salt. Cold keys keep the single salt 0, so their join is the ordinary one.

A job with several such joins finds its hot keys once, in one pass over the key columns of
all its large tables (:func:`shared_hot_keys`), and hands them to every join. Without any,
the joins are ordinary ones.

The salt is a hash, not a random number, so a task that is run again after an
executor is lost sends its rows to the same place. The hot-key list is broadcast:
it holds at most ``rows / piece_rows`` keys, a bound that follows from the large
side's size and the piece size, not from the data's shape.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.session import checkpoint_root

#: Rows of one key above which the key is split, and the size of each piece.
PIECE_ROWS = 1_000_000

_SALTABLE = ("inner", "left", "left_outer", "leftouter", "left_semi", "leftsemi", "semi", "left_anti", "leftanti", "anti")


def hot_keys(df: DataFrame, key: str, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """``(key, _salts)`` for every key of ``df`` holding more than ``piece_rows`` rows,
    with the number of pieces its rows are split into."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    hot = counts.filter(F.col(key).isNotNull() & (F.col("_rows") > piece_rows))
    return hot.select(key, F.ceil(F.col("_rows") / F.lit(piece_rows)).cast("int").alias("_salts"))


class HotKeys(NamedTuple):
    """Hot keys found beforehand; ``table`` is null when there are none."""

    table: DataFrame | None


def shared_hot_keys(frames: Sequence[DataFrame], key: str, piece_rows: int = PIECE_ROWS) -> HotKeys:
    """The keys that are hot in any of ``frames``, split as the frame with most rows of them
    needs. Runs at once and keeps the result as a checkpoint."""
    checkpoint_root(frames[0].sparkSession)
    found = reduce(DataFrame.union, [hot_keys(frame, key, piece_rows) for frame in frames])
    table = found.groupBy(key).agg(F.max("_salts").alias("_salts")).checkpoint()
    return HotKeys(None if table.isEmpty() else table)


def spread_join(
    big: DataFrame,
    other: DataFrame,
    key: str,
    how: str = "inner",
    spread: Sequence[str] | None = None,
    piece_rows: int = PIECE_ROWS,
    hot: HotKeys | None = None,
) -> DataFrame:
    """``big.join(other, key, how)`` with the hot keys of ``big`` split over salts.

    ``hot`` holds hot keys that the job found before; otherwise they are found in ``big``.

    ``how`` is one whose result is decided row by row of ``big`` (inner, left outer,
    left semi, left anti), so each of its rows may meet the other side in any one
    piece. ``spread`` names the columns of ``big`` hashed to pick a row's piece
    (all of them by default). The other side's rows of hot keys are repeated once
    per piece; rows of cold keys are not repeated.
    """
    if how.lower() not in _SALTABLE:
        raise ValueError(f"a join of type {how!r} cannot be split by salts of one side")
    if hot is not None and hot.table is None:
        return big.join(other, key, how)
    hot = F.broadcast(hot.table if hot else hot_keys(big, key, piece_rows))
    salts = F.coalesce(F.col("_salts"), F.lit(1))
    hashed = F.xxhash64(*[F.col(c) for c in (spread or big.columns)])
    left = big.join(hot, key, "left").select(*big.columns, F.pmod(hashed, salts).cast("int").alias("_salt"))
    right = other.join(hot, key, "left").select(*other.columns, F.explode(F.sequence(F.lit(0), salts - 1)).alias("_salt"))
    return left.join(right, [key, "_salt"], how).drop("_salt")
