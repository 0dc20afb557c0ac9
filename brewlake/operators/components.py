"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Label every node that has an edge with the smallest node it can reach.

    Returns ``node, component``. Nodes may be of any ordered type; edges with
    a NULL end, self loops and repeated edges change nothing.

    Every node keeps a parent no larger than itself. A round looks up each
    parent's parent, offers the smallest one found next door both to the node
    and to its parent, and takes the minimum. Parents' parents halve the
    distance to the root, so rounds grow with the logarithm of the longest
    chain. The loop ends when a round changes nothing; there is no round
    limit. Aggregations are minima, which combine before the shuffle, so a
    node with very many edges needs no special care, and each round's state is
    written to the shared checkpoint folder.
    """
    ends = edges.select(F.col(left).alias("node"), F.col(right).alias("other")).where("node <> other")
    links = ends.unionByName(ends.select(F.col("other").alias("node"), F.col("node").alias("other"))).distinct().checkpoint()
    parents = links.groupBy("node").agg(F.min("other").alias("_low")).select(
        "node", F.least("node", "_low").alias("parent")
    ).checkpoint()
    while True:
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("grand"))
        known = parents.join(above, "parent").select("node", "parent", "grand")
        near = (
            links.join(known.select(F.col("node").alias("other"), "grand"), "other")
            .groupBy("node").agg(F.min("grand").alias("low"))
        )
        seen = known.join(near, "node")
        offers = seen.select("node", "parent", F.least("grand", "low").alias("offer")).unionByName(
            seen.select(F.col("parent").alias("node"), F.lit(None).cast(parents.schema["parent"].dataType).alias("parent"),
                        F.col("low").alias("offer"))
        )
        updated = (
            offers.groupBy("node").agg(F.min("parent").alias("_before"), F.min("offer").alias("_offer"))
            .select("node", F.least("_before", "_offer").alias("parent"), (F.col("_offer") < F.col("_before")).alias("_changed"))
            .checkpoint()
        )
        parents = updated.select("node", "parent")
        if updated.where("_changed").limit(1).count() == 0:
            return parents.select("node", F.col("parent").alias("component"))
