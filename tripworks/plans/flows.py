"""Zone importance in the trip flow graph: a random-walk (PageRank) score.

The graph is aggregated from the trips (one row per zone pair), checkpointed
once, and each iteration joins it with the current scores, which hold one row
per zone and are broadcast.  Every iteration's scores are checkpointed to the
shared checkpoint folder, so the lineage stays one step long however many
iterations convergence takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripworks.session import checkpoint_root


def zone_pairs(clean: DataFrame) -> DataFrame:
    """``pu, do, w``: trips per pickup and drop-off id, NULL ids included."""
    return clean.groupBy(F.col("pu_location_id").alias("pu"), F.col("do_location_id").alias("do")).agg(
        F.count(F.lit(1)).cast("double").alias("w"))


def flow_edges(pairs: DataFrame) -> DataFrame:
    """``src, dst, w``: trips between two known zones, self-loops included."""
    return pairs.where(F.col("pu").isNotNull() & F.col("do").isNotNull()).select(
        F.col("pu").alias("src"), F.col("do").alias("dst"), "w")


def flow_nodes(pairs: DataFrame) -> DataFrame:
    """Every known pickup or drop-off zone."""
    ends = pairs.select(F.explode(F.array("pu", "do")).alias("node"))
    return ends.where(F.col("node").isNotNull()).distinct()


def zone_flow_rank(clean: DataFrame, damping: float = 0.85, tolerance: float = 1e-10,
                   max_iterations: int = 1000, broadcast_row_limit: int = 1_000_000) -> DataFrame:
    """``location_id, score``: stationary scores of the damped random walk over trips.

    Walkers follow trips in proportion to their counts; from a zone without
    outgoing trips they jump to any zone.  Scores sum to 1.  Iterates until
    the L1 change is below ``tolerance``, and fails if ``max_iterations`` don't get there.
    """
    checkpoint_root(clean.sparkSession)
    # The trips are aggregated to zone pairs once; everything after reads that checkpoint.
    pairs = zone_pairs(clean).checkpoint()
    edges = flow_edges(pairs)
    out = edges.groupBy("src").agg(F.sum("w").alias("out"))
    edges = edges.join(out, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p")).checkpoint()
    nodes = flow_nodes(pairs).join(out.withColumnRenamed("src", "node"), "node", "left").select(
        "node", F.col("out").isNull().alias("dangling")).checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").cast("smallint").alias("location_id"), F.lit(0.0).alias("score"))
    # Scores hold one row per zone; they are broadcast only while that count is small.
    share = F.broadcast if n <= broadcast_row_limit else (lambda df: df)
    scores = nodes.select("node", "dangling", F.lit(1.0 / n).alias("s")).checkpoint()
    # Mass on zones without outgoing trips, spread evenly; a scalar carried between iterations.
    dangling = scores.agg(F.coalesce(F.sum(F.when(F.col("dangling"), F.col("s"))), F.lit(0.0))).first()[0]
    for _ in range(max_iterations):
        flow = edges.join(share(scores.select(F.col("node").alias("src"), "s")), "src").groupBy("dst").agg(
            F.sum(F.col("s") * F.col("p")).alias("inflow"))
        new = (
            scores.join(share(flow.withColumnRenamed("dst", "node")), "node", "left")
            .select(
                "node", "dangling", F.col("s").alias("old"),
                (F.lit((1.0 - damping) / n)
                 + F.lit(damping) * (F.coalesce(F.col("inflow"), F.lit(0.0)) + F.lit(dangling / n))).alias("s"),
            )
            .checkpoint()
        )
        stats = new.agg(
            F.sum(F.abs(F.col("s") - F.col("old"))).alias("change"),
            F.coalesce(F.sum(F.when(F.col("dangling"), F.col("s"))), F.lit(0.0)).alias("dangling"),
        ).first()
        scores, dangling = new.select("node", "dangling", "s"), stats["dangling"]
        if stats["change"] < tolerance:
            return scores.select(F.col("node").cast("smallint").alias("location_id"), F.col("s").alias("score"))
    raise RuntimeError(f"scores still change by {stats['change']} after {max_iterations} iterations")
