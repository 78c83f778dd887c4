"""Connected components of an edge list with DataFrame joins.

Minimum-label propagation with pointer jumping: each round every node takes the smallest
label among itself and its neighbours, then the label of its label. Labels are node ids of
the same component, so the result is each component's smallest id. Every round is a join
and a grouped minimum, and its output is checkpointed so the lineage stays one round long
and a lost executor costs one round, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component) for every node; ``nodes`` has ``id``, ``edges`` has ``src``, ``dst``."""
    sym = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    sym = sym.where(F.col("src") != F.col("dst")).distinct().checkpoint()
    labels = nodes.select("id").distinct().select("id", F.col("id").alias("label")).checkpoint()
    while True:
        nbr = (
            sym.join(labels.select(F.col("id").alias("dst"), F.col("label").alias("nl")), "dst")
            .groupBy(F.col("src").alias("id")).agg(F.min("nl").alias("nl"))
        )
        step = labels.join(nbr, "id", "left").select("id", F.least("label", F.coalesce("nl", "label")).alias("label"))
        jump = step.alias("a").join(step.alias("b"), F.col("a.label") == F.col("b.id")).select(
            F.col("a.id").alias("id"), F.least(F.col("a.label"), F.col("b.label")).alias("label")
        )
        jump = jump.checkpoint()
        changed = jump.alias("n").join(labels.alias("o"), "id").where(F.col("n.label") != F.col("o.label")).limit(1).count()
        labels = jump
        if changed == 0:
            return labels.select("id", F.col("label").alias("component"))
