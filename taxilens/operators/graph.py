"""Zone importance in the trip flow graph by weighted PageRank.

Nodes are location ids; the weight of edge (u, v) is the number of trips
picked up in u and dropped off in v. One aggregation over trips yields the
(pickup, dropoff) pair counts, from which both the edges and the node set
are derived, so trips are read once and the working set is bounded by the
square of the zone count, never by the trip count. Power iteration then runs on that small table: every step joins
the rank vector to the edges and sums contributions per destination. The
lineage is cut with reliable checkpoints (to ``spark.checkpoint.dir``) every
few steps, where convergence is also checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.operators.common import MAX_BROADCAST_ROWS
from taxilens.session import checkpoint_root

DAMPING = 0.85
TOLERANCE = 1e-10
MAX_ITERATIONS = 400
CHECK_EVERY = 4


def zone_pairs(trips: DataFrame) -> DataFrame:
    """Trips per (pickup id, dropoff id), null ids included: the only pass over trips."""
    return trips.groupBy(
        F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst")
    ).agg(F.count(F.lit(1)).cast("double").alias("w"))


def flow_edges(pairs: DataFrame) -> DataFrame:
    """Weighted edges: the pairs whose two ids are both present."""
    return pairs.where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def flow_nodes(pairs: DataFrame) -> DataFrame:
    """Every non-null location id seen as a pickup or a dropoff."""
    ids = pairs.select(F.explode(F.array(F.col("src"), F.col("dst"))).alias("zone_id"))
    return ids.where(F.col("zone_id").isNotNull()).distinct()


def _step(
    scores: DataFrame, links: DataFrame, nodes: DataFrame, n: int, damping: float, small: bool
) -> DataFrame:
    """One step of x <- d * P^T x + (1 - d) / N, where dangling nodes pass nothing on.

    With the same uniform vector for teleporting and for redistributing the
    mass of dangling nodes, PageRank is this fixed point scaled to sum to 1
    (the linear-system form of PageRank). Each step reads the previous
    scores once, so a block of steps stays a linear plan.
    """
    if small:
        scores = F.broadcast(scores)
    contrib = (
        scores.join(links, scores["zone_id"] == links["src"])
        .groupBy(F.col("dst").alias("zone_id"))
        .agg(F.sum(F.col("score") * F.col("p")).alias("c"))
    )
    if small:
        contrib = F.broadcast(contrib)
    return nodes.join(contrib, "zone_id", "left").select(
        "zone_id",
        (F.lit((1.0 - damping) / n) + F.lit(damping) * F.coalesce(F.col("c"), F.lit(0.0))).alias("score"),
    )


def zone_flow_rank(
    trips: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Weighted PageRank of every location id, ranks summing to 1.

    Each step is a contraction by ``damping`` in L1 norm, so when a block of
    ``CHECK_EVERY`` steps moves the ranks by less than ``tolerance``, the
    distance to the exact ranks is below ``tolerance`` × d^k / (1 − d^k) with
    k = ``CHECK_EVERY`` (about ``tolerance`` itself for the defaults). Short blocks keep
    each plan shallow, which costs less to analyse than extra checkpoints.
    """
    spark = trips.sparkSession
    checkpoint_root(spark)
    pairs = zone_pairs(trips).checkpoint()
    edges = flow_edges(pairs)
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    links = (
        edges.join(out_weight, "src")
        .select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
        .checkpoint()
    )
    nodes = flow_nodes(pairs).checkpoint()
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "zone_id int, rank double")
    small = n <= MAX_BROADCAST_ROWS
    scores = nodes.select("zone_id", F.lit(1.0 / n).alias("score"))
    done = 0
    while done < max_iterations:
        prev = scores
        for _ in range(min(CHECK_EVERY, max_iterations - done)):
            scores = _step(scores, links, nodes, n, damping, small)
            done += 1
        scores = scores.checkpoint()
        change = (
            scores.alias("a")
            .join(prev.alias("b"), "zone_id")
            .agg(F.sum(F.abs(F.col("a.score") - F.col("b.score"))))
            .first()[0]
        )
        if change is None or change < tolerance:
            break
    total = scores.agg(F.sum("score")).scalar()
    return scores.select(F.col("zone_id").cast("int"), (F.col("score") / total).alias("rank"))
