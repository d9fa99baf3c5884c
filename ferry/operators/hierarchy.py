"""Value-list paths: resolve each value of a leveled value list to its full
``Root:Child:Leaf`` label path.

A value list is a forest of ``(value_id, name, parent_id)``. Paths are built by
repeated joins of the unresolved rows with the values, one level per round, so
the number of rounds is the depth of the forest, not its size. The values side
of each join is a dimension and is broadcast by Spark while it is small; every
round ends in a ``checkpoint()``, so no level is computed again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.session import checkpoint_root


def resolve_paths(values: DataFrame, separator: str = ":") -> DataFrame:
    """``(value_id, path, depth)`` of every value.

    A parent id that names no value ends the path there. Names are used as stored.
    A value whose parents form a cycle has no path: ``path`` and ``depth`` are null.
    """
    checkpoint_root(values.sparkSession)
    nodes = values.select("value_id", "name", "parent_id")
    parents = nodes.select(F.col("value_id").alias("_pid"), F.col("name").alias("_pname"), F.col("parent_id").alias("_pparent"))
    # _mark is an ancestor seen earlier; coming back to it means that the parents form a cycle
    current = nodes.select(
        "value_id", F.col("name").alias("path"), F.lit(1).alias("depth"), F.col("parent_id").alias("_next"), F.col("parent_id").alias("_mark")
    )
    level = 1
    while not current.filter(F.col("_next").isNotNull()).isEmpty():
        joined = current.join(parents, F.col("_next") == F.col("_pid"), "left")
        found = F.col("_pid").isNotNull()
        cyclic = found & F.coalesce(F.col("_pparent") == F.col("_mark"), F.lit(False))
        level += 1
        # the marks move on at powers of two, so that they reach every cycle and then outlast a turn of it
        moves = level & (level - 1) == 0
        current = joined.select(
            "value_id",
            F.when(cyclic, None).when(found, F.concat(F.col("_pname"), F.lit(separator), F.col("path"))).otherwise(F.col("path")).alias("path"),
            F.when(cyclic, None).when(found, F.col("depth") + 1).otherwise(F.col("depth")).alias("depth"),
            F.when(found & ~cyclic, F.col("_pparent")).alias("_next"),
            (F.col("_pparent") if moves else F.col("_mark")).alias("_mark"),
        ).checkpoint()
    return current.select("value_id", "path", F.col("depth").cast("int"))
