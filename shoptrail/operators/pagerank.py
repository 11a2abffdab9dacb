"""Weighted PageRank by power iteration over joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
)

from shoptrail.operators.joins import lookup_join, union_by_name
from shoptrail.storage.scratch import cached, materialize, release

# Iterations chained into one plan between convergence checks. Longer plans cost more to optimise than they save.
_STEPS_PER_CHECK = 5

# A high-degree node's edges are salted into chunks of this size, and its score is replicated to each.
_LINKS_PER_CHUNK = 100_000


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from ``(source, target, weight)`` edges.

    The random walk follows an edge with probability ``damping``, in proportion to its weight.
    Otherwise, or at a dangling node, it teleports to a random node. Scores sum to 1, and iteration
    stops when a step's L1 change is below ``tolerance``. Scores stay distributed throughout. Nodes
    are indexed and edges partitioned up front, so no iteration shuffles node names or edges.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    outflow = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("outflow"),
        ceil(count("*") / _LINKS_PER_CHUNK).alias("pieces"),
    )
    node_stats = nodes.join(outflow, "node", "left").fillna({"pieces": 1})
    nodes = materialize(
        node_stats.withColumn("id", monotonically_increasing_id()), "nodes"
    )
    node_count, dangling_count = nodes.agg(
        count("*"), count_if(isnull("outflow"))
    ).first()
    if node_count == 0:
        return nodes.select("node", lit(0.0).alias("score"))

    transitions = materialize(_build_transitions(nodes, edges), "links")
    scores = nodes.select("id", "pieces", lit(1 / node_count).alias("score"))
    old_checkpoints = []
    dangling_mass = dangling_count / node_count
    delta = float("inf")
    with cached(
        transitions.repartition("id", "piece").sortWithinPartitions("id", "piece")
    ) as cached_transitions:
        while delta >= tolerance:
            # Refresh the teleport term only at convergence checks to avoid an aggregation per iteration.
            teleport = (1 - damping + damping * dangling_mass) / node_count
            for _ in range(_STEPS_PER_CHECK):
                scores = _update_scores(cached_transitions, scores, damping, teleport)
            checkpoint = materialize(scores, "scores")
            release(*old_checkpoints)
            old_checkpoints = [checkpoint]
            total, dangling_total, delta = checkpoint.selectExpr(
                "sum(score)", "sum(if(dead_end, score, 0))", "sum(abs(score - before))"
            ).first()
            scores = checkpoint.select(
                "id", "pieces", (col("score") / total).alias("score")
            )
            dangling_mass = dangling_total / total
    release(transitions)
    return nodes.join(scores, "id").select("node", "score")


def _build_transitions(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return transition probabilities, plus zero-weight self-loops that keep all nodes in every iteration."""
    indexed = lookup_join(
        edges,
        nodes.selectExpr("node AS source", "id", "outflow", "pieces"),
        ["source"],
        "inner",
    )
    indexed = lookup_join(
        indexed,
        nodes.selectExpr("node AS target", "id AS next_id"),
        ["target"],
        "inner",
    )
    return union_by_name(
        nodes.selectExpr(
            "id",
            "id AS next_id",
            "0D AS share",
            "0L AS piece",
            "pieces",
            "isnull(outflow) AS dead_end",
        ),
        indexed.selectExpr(
            "id",
            "next_id",
            "weight / outflow AS share",
            "pmod(xxhash64(next_id), pieces) AS piece",
        ),
    )


def _update_scores(
    transitions: DataFrame, scores: DataFrame, damping: float, teleport: float
) -> DataFrame:
    salted_scores = scores.selectExpr(
        "id", "explode(sequence(0L, pieces - 1)) AS piece", "score"
    )
    return (
        transitions.join(salted_scores, ["id", "piece"])
        .groupBy("next_id")
        .agg(
            expr(f"{teleport!r}D + {damping!r}D * sum(score * share) AS score"),
            expr("max(if(dead_end IS NOT NULL, score, NULL)) AS before"),
            expr("max(dead_end) AS dead_end"),
            expr("max(pieces) AS pieces"),
        )
        .withColumnRenamed("next_id", "id")
    )
