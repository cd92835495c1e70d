"""Connected components of the agent handoff graph.

Labels start as each vertex's own id. Every round a vertex takes the smallest
label among itself and its neighbours, then jumps to the label of its label
(pointer jumping), which shortens long chains geometrically. Rounds repeat
until no label changes; each round is cut from the lineage of the previous
one so a long run neither grows its plan nor replays old rounds after a lost
executor. Only a count of changed labels reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.session import materialize


def undirected_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(vertex, component)`` with component the smallest vertex id connected
    to the vertex, itself included."""
    e = materialize(undirected_edges(edges, src, dst))
    labels = materialize(e.select(F.col("src").alias("vertex")).distinct().withColumn("label", F.col("vertex")))
    while True:
        neighbour_min = e.join(labels.withColumnRenamed("vertex", "dst"), "dst").groupBy("src").agg(
            F.min("label").alias("_n"))
        step = labels.join(neighbour_min, labels["vertex"] == neighbour_min["src"], "left").select(
            "vertex", F.least("label", F.coalesce("_n", "label")).alias("label"))
        hop = step.select(F.col("vertex").alias("_l"), F.col("label").alias("_ll"))
        jumped = step.join(hop, step["label"] == hop["_l"], "left").select(
            "vertex", F.least("label", F.coalesce("_ll", "label")).alias("label"))
        jumped = materialize(jumped)
        changed = jumped.join(labels.withColumnRenamed("label", "_old"), "vertex").filter(
            F.col("label") != F.col("_old")).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels.withColumnRenamed("label", "component")


def agent_handoff_components(log: DataFrame) -> DataFrame:
    """Groups of agents linked by handoffs (assigner to a different assignee,
    either direction): each agent with its component's smallest id and size."""
    from deskpulse.operators.timeline import dedupe_log

    handoffs = dedupe_log(log).filter(
        F.col("assigned_by").isNotNull() & F.col("assigned_to").isNotNull()
        & (F.col("assigned_by") != F.col("assigned_to"))
    ).select(F.col("assigned_by").alias("src"), F.col("assigned_to").alias("dst"))
    comp = connected_components(handoffs)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("vertex").alias("agent_id"), "component", "component_size")
