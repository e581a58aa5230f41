"""Connected components by alternating large-star and small-star steps.

A large star links every larger neighbour of a node to the smallest node
around it; a small star does the same for the node and its smaller neighbours.
Both keep what is connected connected. In turn they flatten any graph, however
long its paths, into stars whose centres are the smallest nodes, in a number of
rounds that grows with the logarithm of its size.

The centre of a large group has a large share of all links, so nodes are looked
up with joins that don't bring all links of a node to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.columns import discard, written
from encore.operators.skew import join_evenly


def _large_star(edges: DataFrame) -> DataFrame:
    ends = edges.select(F.col("low").alias("node"), F.col("high").alias("other"), F.lit(1).alias("larger")).unionAll(
        edges.select(F.col("high").alias("node"), F.col("low").alias("other"), F.lit(0).alias("larger"))
    )
    least = F.least("node", F.min("other")).alias("least")
    nodes = ends.groupBy("node").agg(least, F.sum("larger").alias("n")).where("n > 0").withColumnRenamed("node", "low")
    nodes = written(nodes, "component-nodes")
    moved = written(join_evenly(edges, nodes, "low", "n").select(F.col("least").alias("low"), "high"), "component-edges")
    discard(nodes)
    return moved


def _small_star(edges: DataFrame) -> DataFrame:
    nodes = edges.groupBy("high").agg(F.min("low").alias("least"), F.count(F.lit(1)).alias("n"))
    nodes = written(nodes, "component-nodes")
    own = nodes.select(F.col("least").alias("low"), "high")
    others = join_evenly(edges, nodes.where("n > 1"), "high", "n").where(F.col("low") != F.col("least"))
    links = own.unionAll(others.select(F.col("least").alias("low"), F.col("low").alias("high"))).distinct()
    links = written(links, "component-edges")
    discard(nodes)
    return links


def components(links: DataFrame) -> DataFrame:
    """``id, component`` of every node of ``links`` (``src``, ``dst``).

    ``component`` is the smallest node reachable. Links from a node to itself
    are ignored, as are repeated ones; without links the result is empty.
    """
    edges = links.select(F.least("src", "dst").alias("low"), F.greatest("src", "dst").alias("high"))
    edges = written(edges.where("low < high").distinct(), "component-edges")
    state = None
    while True:
        found = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("low", "high"))).first()
        if found == state:
            break
        state = found
        large = _large_star(edges)
        flatter = _small_star(large)
        discard(edges, large)
        edges = flatter
    centres = edges.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct()
    return centres.unionAll(edges.select(F.col("high").alias("id"), F.col("low").alias("component")))


def smallest_in_component(members: DataFrame, parts: DataFrame, key: str) -> DataFrame:
    """``members`` with ``component_id``, the smallest ``first`` of their component.

    ``parts`` comes from :func:`components` and names members by ``key``; those
    without a link are a component of their own. The result is stored, without
    the column ``first``.
    """
    grouped = members.join(parts.withColumnRenamed("id", key), key, "left").withColumn(
        "component", F.coalesce("component", key)
    )
    grouped = written(grouped, "component-members")
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"), F.count(F.lit(1)).alias("n"))
    smallest = written(smallest, "component-smallest")
    named = written(join_evenly(grouped, smallest, "component", "n").drop("component", "first"), "component-named")
    discard(grouped, smallest)
    return named
