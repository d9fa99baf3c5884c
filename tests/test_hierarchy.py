"""Value paths of any depth, and values without a root (made-up value lists)."""

from ferry.operators.hierarchy import resolve_paths


def test_deep_paths_and_cycles(spark):
    chain = [(i, f"v{i}", i - 1 if i else None) for i in range(10)]
    # 20 is its own parent; 30, 31 and 32 form a ring that 33 and 34 hang from; 99 is missing
    cycles = [(20, "self", 20), (30, "a", 32), (31, "b", 30), (32, "c", 31), (33, "d", 30), (34, "e", 33)]
    values = spark.createDataFrame([*chain, *cycles, (40, "orphan", 99)], "value_id bigint, name string, parent_id bigint").coalesce(1)
    got = {r.value_id: (r.path, r.depth) for r in resolve_paths(values).collect()}
    want = {i: (":".join(f"v{j}" for j in range(i + 1)), i + 1) for i in range(10)}
    assert got == want | {i: (None, None) for i, _, _ in cycles} | {40: ("orphan", 1)}
