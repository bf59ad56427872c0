"""Connected components of an edge table as a chain of checkpointed Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tripworks.session import checkpoint_root

EDGES_PER_TASK = 500_000


def _towards_minimum(edges: DataFrame, upwards: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node among them and itself.

    `upwards` keeps the larger neighbours of a node, otherwise the smaller ones and the node itself.
    """
    both = edges.union(edges.select("high", "low")).toDF("node", "other") if upwards else edges.select("high", "low").toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    linked = both.join(least, "node")
    if upwards:
        moved = linked.where("other > node").select(F.col("least").alias("low"), F.col("other").alias("high"))
    else:
        moved = linked.select(F.col("least").alias("low"), F.col("other").alias("high")).union(
            least.select(F.col("least").alias("low"), F.col("node").alias("high")))
    return moved.where("low < high").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b), the component being its smallest node.

    Repeated edges and edges from a node to itself add nothing; an edge with a null end is ignored.  Each
    round writes its edges to the session's checkpoint folder, so lost executors cost at most one round.
    The number of rounds grows with the logarithm of the longest path.
    """
    checkpoint_root(edges.sparkSession)
    current = (edges.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
               .where("a IS NOT NULL AND b IS NOT NULL AND a != b").distinct().checkpoint())
    state = None
    while True:
        totals = current.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if tuple(totals) == state or not totals[0]:
            break
        state = tuple(totals)
        # Few edges in many tasks would mostly move file headers.
        tasks = 1 + totals[0] // EDGES_PER_TASK
        halfway = _towards_minimum(current.coalesce(tasks), True).coalesce(tasks).checkpoint()
        current = _towards_minimum(halfway, False).coalesce(tasks).checkpoint()
    return current.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        current.select("low", "low").distinct())
