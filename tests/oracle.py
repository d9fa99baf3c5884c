"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

import glob
import math
import os
from datetime import datetime

import duckdb


def duck(root: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict(recursive=False).items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of(df):
    return [tuple(_norm(x) for x in tuple(r)) for r in df.collect()]


def key(row):
    return tuple((x is None, str(type(x)), repr(x)) for x in row)


def assert_same(spark_df, root: str, sql: str):
    cols, expected = duck(root, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = sorted(rows_of(spark_df), key=key)
    want = sorted([tuple(_norm(x) for x in r) for r in expected], key=key)
    assert len(got) == len(want), (len(got), len(want))
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, diffs[:5]
