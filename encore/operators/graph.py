"""Connected components of an undirected graph held as DataFrames.

Min-label propagation with pointer jumping: every node starts labelled with
its own id; each round a node takes the smallest label among itself and its
neighbours, then jumps to the label of its label. Labels only ever decrease
and the round count grows with the logarithm of the component diameter
rather than the diameter itself. The edge list and each round's labels are
checkpointed to the shared checkpoint folder, which cuts the lineage and
survives lost executors.

Nodes whose label did not change in a round offer it no more, so later
rounds touch only the parts of the graph that still move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import ensure_checkpoint_dir


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, component`` for every node; ``component`` is the smallest id of
    the node's component (string order for text ids).

    ``nodes`` has an ``id`` column; ``edges`` has ``src`` and ``dst``. Runs
    rounds until no label changes.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    both = (
        edges.select("src", "dst")
        .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .distinct()
        .checkpoint()
    )
    labels = (
        nodes.select("id", F.col("id").alias("component")).distinct().withColumn("moved", F.lit(True)).checkpoint()
    )
    # Labels only decrease and are bounded below, so the loop ends.
    while True:
        offered = both.join(
            labels.where("moved").select(F.col("id").alias("src"), F.col("component").alias("offer")), "src"
        )
        least = offered.groupBy(F.col("dst").alias("id")).agg(F.min("offer").alias("offer"))
        lowered = labels.join(least, "id", "left").select(
            "id", F.col("component").alias("before"), F.least("component", "offer").alias("component")
        )
        # A label is itself a node; few distinct labels are looked up, each
        # once, so a giant component is no hot join key on that side.
        parent = lowered.where(F.col("id") != F.col("component")).select(
            F.col("id").alias("component"), F.col("component").alias("up")
        )
        labels = (
            lowered.join(parent, "component", "left")
            .select("id", "before", F.coalesce("up", "component").alias("component"))
            .select("id", "component", (F.col("component") < F.col("before")).alias("moved"))
            .checkpoint()
        )
        if labels.where("moved").isEmpty():
            return labels.drop("moved")
