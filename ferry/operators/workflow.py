"""Workflow transitions: which action to take on each record.

Each record has a list of available workflow actions, in order. The transition
to take is the last action whose name contains the wanted step; it gives the
workflow node and the completion code, and the body that asks the platform to
take it. A record without such an action is rejected, not guessed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NO_MATCH = "NO_MATCH"


def select_transitions(actions: DataFrame, step: str) -> DataFrame:
    """One row per record of ``actions`` (``record_id``, ``position``, ``node_id``,
    ``name``, ``completion_code``): the chosen ``node_id`` and ``completion_code``,
    the JSON ``payload`` to save the action, and ``reject`` when nothing matches.

    One aggregation per record; the match test runs inside it, so no join is
    needed to find records without a match.
    """
    matches = F.col("name").contains(F.lit(step))
    chosen = actions.groupBy("record_id").agg(
        F.max_by(F.struct("node_id", "completion_code"), F.when(matches, F.struct("position", "node_id", "completion_code"))).alias("_t"),
        F.max(matches.cast("int")).alias("_any"),
    )
    hit = F.coalesce(F.col("_any") == 1, F.lit(False))  # null if no action has a name
    node = F.when(hit, F.col("_t.node_id"))
    code = F.when(hit, F.col("_t.completion_code"))
    payload = F.when(
        hit,
        F.to_json(F.struct(F.col("record_id").alias("ContentId"), code.alias("CompletionCode"), node.alias("WorkflowNodeId"))),
    )
    return chosen.select("record_id", node.alias("node_id"), code.alias("completion_code"), payload.alias("payload"), F.when(~hit, F.lit(NO_MATCH)).alias("reject"))
