"""Iterative graph algorithms over `source, target` edge tables.

Each iteration writes its state to the shared checkpoint directory, which truncates lineage and limits the cost
of a lost executor to one iteration. Edges join that state through `lookup`, which handles skew from hub nodes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from tagcue.operators.joins import lookup
from tagcue.session import get_shuffle_partitions
from tagcue.sources.scratch import RollingScratch, Stored, store


def normalize_edge_weights(edges: Stored) -> DataFrame:
    """Return `source, target, share`, where `share` is the edge's fraction of its source's total `weight`."""
    totals = edges.part(
        edges.rows.groupBy("source").agg(F.sum("weight").alias("total"))
    )
    share = col("weight") / col("total")
    return lookup(edges, totals, ["source"]).select(
        "source", "target", share.alias("share")
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return `node, label` with one label per component. Each edge must be listed in both directions.

    Uses randomised contraction (Boegeholz, Brand and Todor 2020): each node merges into the lowest-hash node among
    itself and its neighbours. The graph shrinks by a constant factor per iteration, even if it is a single path.
    """
    labels = nodes.select("node", col("node").alias("label"))
    remaining = store(edges.select("source", "target"))
    iteration = 0
    while remaining.count:
        lowest = F.min(
            least(
                _hash_priority("source", iteration), _hash_priority("target", iteration)
            )
        )
        mapping = store(
            remaining.rows.groupBy(col("source").alias("label")).agg(
                lowest.node.alias("leader")
            )
        )
        labels = _replace_with_representatives(labels, mapping, "label")
        merged = _replace_with_representatives(
            _replace_with_representatives(remaining, mapping, "source").distinct(),
            mapping,
            "target",
        )
        remaining = store(merged.where(col("source") != col("target")).distinct())
        iteration = iteration + 1
    return labels


def propagate_labels(nodes: DataFrame, edges: DataFrame, iterations: int) -> DataFrame:
    """Return `node, label` from synchronous weighted label propagation. Each edge must be listed in both directions.

    Each node also votes for its own label with its maximum edge weight. Ties go to the smallest label.
    """
    neighbours = store(edges).rows
    self_weights = neighbours.groupBy("target").agg(F.max("weight").alias("weight"))
    all_edges = store(
        neighbours.unionByName(self_weights.withColumn("source", col("target")))
    )
    messages = all_edges.rows.withColumn("label", col("source"))
    checkpoints = RollingScratch(edges.sparkSession)
    for _ in range(iterations):
        votes = messages.groupBy("target", "label").agg(
            F.sum("weight").alias("votes"),
            bool_or(col("source") == col("target")).alias("held"),
        )
        winner = F.min(struct(-col("votes"), "label", "held")).alias("winner")
        winners = votes.groupBy(col("target").alias("node")).agg(winner)
        with checkpoints.next():
            labels = store(
                winners.select("node", "winner.label", "winner.held"),
                changed=count_if(~col("held")),
            )
            if not labels.metrics["changed"]:
                break
            messages = lookup(all_edges, labels.renamed(node="source"), ["source"])
    return nodes.join(labels.rows, "node", "left").select(
        "node", coalesce("label", "node").alias("label")
    )


def find_nearest_seeds(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each reachable node's nearest seed as `node, hops, seed`, using BFS. Ties go to the smallest seed."""
    stored_edges = store(edges.select("source", "target"))
    hops = 0
    candidates = seeds.select(
        "node", lit(0).cast("bigint").alias("hops"), col("node").alias("seed")
    )
    checkpoints = RollingScratch(edges.sparkSession)
    while True:
        nearest = candidates.groupBy("node").agg(
            F.min(struct("hops", "seed")).alias("nearest")
        )
        with checkpoints.next():
            visited = store(
                nearest.select("node", "nearest.*"),
                frontier=count_if(col("hops") == hops),
            )
            if not visited.metrics["frontier"]:
                return visited.rows
            frontier = visited.part(visited.rows.where(col("hops") == hops)).renamed(
                node="source"
            )
            neighbours = lookup(stored_edges, frontier, ["source"]).select(
                "target", col("hops") + 1, "seed"
            )
        candidates = visited.rows.union(neighbours)
        hops = hops + 1


def random_walk_with_restart(
    seeds: DataFrame, edges: DataFrame, steps: int, restart_prob: float
) -> DataFrame:
    """Return `seed, node, probability` after `steps` steps. Each edge must be listed in both directions.

    Such a graph has no dangling nodes, so exactly `restart_prob` of the probability mass restarts at each step.
    Seeds without edges are excluded.
    """
    transitions = store(
        normalize_edge_weights(store(edges)).repartition(
            get_shuffle_partitions(edges.sparkSession), "target"
        )
    )
    starts = store(
        seeds.join(
            transitions.rows.select(col("source").alias("node")).distinct(),
            "node",
            "semi",
        )
    )

    def assign_seed_mass(probability: float) -> DataFrame:
        return starts.rows.select(
            col("node").alias("seed"), "node", lit(probability).alias("probability")
        )

    distribution = starts.part(assign_seed_mass(1.0))
    checkpoints = RollingScratch(edges.sparkSession)
    for _ in range(steps):
        propagated = lookup(
            transitions, distribution.renamed(node="source"), ["source"]
        ).select(
            "seed", "target", (1 - restart_prob) * col("probability") * col("share")
        )
        contributions = (
            assign_seed_mass(restart_prob).union(propagated).groupBy("seed", "node")
        )
        with checkpoints.next():
            distribution = store(
                contributions.agg(F.sum("probability").alias("probability"))
            )
    return distribution.rows


def page_rank(
    nodes: DataFrame, edges: Stored, iterations: int, damping: float
) -> DataFrame:
    """Return weighted PageRank as `node, value`. Dangling nodes distribute their rank evenly over all nodes."""
    transitions = store(normalize_edge_weights(edges))
    sources = edges.rows.select(
        col("source").alias("node"), lit(True).alias("sends")
    ).distinct()
    is_dangling = col("sends").isNull()
    all_nodes = store(nodes.join(sources, "node", "left"), idle=count_if(is_dangling))
    num_nodes = max(all_nodes.count, 1)
    ranks = all_nodes.part(
        all_nodes.rows.select("node", lit(1 / num_nodes).alias("value"))
    )
    dangling_mass = all_nodes.metrics["idle"] / num_nodes
    checkpoints = RollingScratch(nodes.sparkSession)
    for _ in range(iterations):
        propagated = lookup(
            transitions, ranks.renamed(node="source"), ["source"]
        ).select(
            col("target").alias("node"),
            (damping * col("value") * col("share")).alias("value"),
        )
        base_ranks = all_nodes.rows.withColumn(
            "value", lit((1 - damping + damping * dangling_mass) / num_nodes)
        )
        contributions = base_ranks.unionByName(
            propagated, allowMissingColumns=True
        ).groupBy("node")
        with checkpoints.next():
            ranks = store(
                contributions.agg(
                    F.sum("value").alias("value"), F.max("sends").alias("sends")
                ),
                unsent=F.sum(when(is_dangling, col("value"))),
            )
        dangling_mass = ranks.metrics["unsent"] or 0.0
    return ranks.rows.select("node", "value")


def _hash_priority(node_col: str, iteration: int) -> Column:
    return struct(
        xxhash64(node_col, lit(iteration)).alias("place"), col(node_col).alias("node")
    )


def _replace_with_representatives(
    df: DataFrame | Stored, mapping: Stored, column: str
) -> DataFrame:
    """Replace each node in `column` with its representative from `mapping`, if it has one."""
    joined = lookup(df, mapping.renamed(label=column), [column], "left")
    return joined.withColumn(column, coalesce("leader", column)).drop("leader")
