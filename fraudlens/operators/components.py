"""Connected components of a large graph as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.session import stage_table


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node, from edges ``a``, ``b`` in either direction.

    Returns node and root for every node that has an edge. Each round takes the
    smallest root among a node's neighbours and then that root's own root, so
    paths halve and few rounds are needed. The rounds' tables are written to the
    shared folder; only a count of changes reaches the driver.
    """
    both = stage_table(edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct(), "edges")
    roots = stage_table(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
                        .select("node", F.least("node", "least").alias("root")), "roots")
    while True:
        near = both.join(roots.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        nearer = roots.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("up"))
        jump = roots.select(F.col("node").alias("up"), F.col("root").alias("top"))
        moved = stage_table(nearer.join(jump, "up", "left").select("node", "old", F.least("up", "top").alias("root")), "roots")
        changed = moved.where("old <> root").limit(1).count()
        roots = moved.select("node", "root")
        if not changed:
            return roots
