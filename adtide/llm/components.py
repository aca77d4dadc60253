"""Connected components of a link table, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Links or nodes per partition; small tables thereby stay in few tasks and files.
PARTITION_ROWS = 250_000


def connected_components(links: DataFrame, rounds: int | None = None) -> DataFrame:
    """``node, root`` for every node of ``a, b`` links; the root is the component's smallest node.

    ``links`` is read once a round, so it should be a written table. With ``rounds`` given, nodes
    of one root are connected, but a component may still have several roots; one round is enough
    for components whose nodes all link to one centre.

    Each round a node takes the smallest root among its neighbours, then that root's own root, so
    the rounds grow with the logarithm of a chain's length. Only a count of changes returns to
    the driver. An empty link table gives an empty result.
    """
    parts = 1 + links.count() // PARTITION_ROWS
    links = links.coalesce(parts)
    both = links.select("a", "b").union(links.select("b", "a"))
    roots = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
    roots = roots.withColumn("root", F.least("node", "root")).coalesce(parts).checkpoint()
    while rounds != 0:
        near = (
            both.join(roots.select(F.col("node").alias("b"), "root"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("root").alias("near"))
        )
        least = roots.join(near, "node").select("node", F.col("root").alias("was"), F.least("root", "near").alias("root"))
        jumped = least.join(roots.select(F.col("node").alias("root"), F.col("root").alias("next")), "root").select(
            "node", "was", F.least("root", "next").alias("root")
        )
        found = jumped.coalesce(parts).checkpoint()
        roots = found.select("node", "root")
        if rounds is not None:
            rounds -= 1
        elif found.where("root <> was").isEmpty():
            break
    return roots
