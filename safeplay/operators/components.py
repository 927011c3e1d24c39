"""Connected components of a graph given as an edge DataFrame.

Labels start as the smallest of a node and its neighbours.  Each round a node
takes the smallest label around it, then its label's label, which shortens
long chains geometrically.  The loop runs until no label changes, so every
component ends labelled with its smallest node.

In a large component nearly all nodes carry one label, and a hub has many
edges.  Both are hot join keys.  Every joined table is therefore read back
from storage, so that both sides of the join are shuffled and adaptive
execution can split the hot key over many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from safeplay.session import stored


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node that appears in ``edges``; the
    component is the smallest node of its connected component.  Edges with a
    null end are ignored.  Nodes may be of any orderable type."""
    keep = lambda df: stored(df, "components")
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull())
    adjacency = keep(e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = keep(adjacency.groupBy("a").agg(F.min("b").alias("m"))
                  .select(F.col("a").alias("node"), F.least("a", "m").alias("label")))
    while True:
        around = (adjacency.join(labels.select(F.col("node").alias("b"), F.col("label").alias("near")), "b")
                  .groupBy(F.col("a").alias("node")).agg(F.min("near").alias("near")))
        step = keep(labels.join(around, "node")
                    .select("node", F.least("label", "near").alias("label"),
                            (F.col("near") < F.col("label")).alias("changed")))
        if step.where("changed").isEmpty():
            return step.select("node", F.col("label").alias("component"))
        parents = step.select(F.col("node").alias("label"), F.col("label").alias("parent"))
        labels = keep(step.join(parents, "label").select("node", F.col("parent").alias("label")))
