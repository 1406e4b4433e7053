"""Graph algorithms as iterative joins. Intermediate results are materialized to cut lineage and survive executor loss."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreline.operators.joins import null_safe_join, with_group_aggregates
from scoreline.sources.workspace import materialize


def _select_leader(node: str) -> Column:
    """Select the node with the lowest hash. Ordering by id would shrink a chain by only one node per iteration."""
    return F.min_by(node, F.xxhash64(node))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with the ``leader`` of its connected component.

    Each iteration merges every node into the leader of its neighbourhood and continues on the contracted graph.
    A chain of n nodes takes about log n iterations (randomised contraction; Bögeholz, Brand, Todor 2020).
    """
    leader_mappings: list[DataFrame] = []
    edges = materialize(edges.select("a", "b"), "edges")
    while not leader_mappings or not edges.isEmpty():
        endpoints = edges.selectExpr(
            "explode(array(a, b)) AS node",
            "IF(xxhash64(a) < xxhash64(b), a, b) AS best",
        )
        leaders = materialize(
            endpoints.groupBy("node").agg(_select_leader("best").alias("leader")),
            "leaders",
        )
        leader_mappings.append(leaders)
        contracted = (
            edges.join(leaders.toDF("a", "x"), "a")
            .join(leaders.toDF("b", "y"), "b")
            .filter("x != y")
            .selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
        )
        edges = materialize(contracted.distinct(), "edges")

    def compose_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
        joined = earlier.join(later.toDF("leader", "final"), "leader", "left")
        return joined.selectExpr("node", "coalesce(final, leader) AS leader")

    return reduce(compose_mappings, reversed(leader_mappings))


def with_component_id(df: DataFrame, node: str, node_keys: DataFrame) -> DataFrame:
    """Add a ``group_id`` that identifies each row's connected component, where nodes that share a key are connected.

    ``node_keys`` has two columns: a node and one of its keys. Nodes with the same key are linked to one leader
    instead of pairwise, so a key shared by n nodes produces n - 1 edges.
    """
    edges = with_group_aggregates(
        node_keys.toDF("a", "key"), ["key"], b=_select_leader("a")
    )
    leaders = connected_components(edges.filter("a != b")).toDF(node, "leader")
    return df.join(leaders, node, "left").select(
        *df.columns, F.coalesce("leader", node).alias("group_id")
    )


def resolve_chains(links: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Follow the ``next`` pointers from every ``node`` to the end of its chain, within groups of ``group_keys``.

    ``next`` is null at the end of a chain and must not form a cycle. The result has each node's ``length`` (the number
    of nodes visited) and the ``value`` of the last node. Pointer jumping doubles the distance covered per iteration.
    """
    paths = materialize(links.withColumn("length", F.lit(1)), "walks")
    while not (unresolved := paths.filter("next IS NOT NULL")).isEmpty():
        successors = paths.selectExpr(
            *group_keys, "node AS next", "struct(next, length, value) AS rest"
        )
        extended = unresolved.join(successors, [*group_keys, "next"]).withColumns(
            {
                "next": F.col("rest.next"),
                "length": F.expr("length + rest.length"),
                "value": F.col("rest.value"),
            }
        )
        paths = materialize(
            paths.filter("next IS NULL").unionByName(extended.drop("rest")), "walks"
        )
    return paths.drop("next")


def page_rank(
    edges: DataFrame, damping: float, iterations: int, checkpoint_interval: int = 5
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from the edges (``source``, ``target``, ``weight``).

    An edge of weight 0 only adds its nodes to the graph. The result also has ``weight_in`` and ``weight_out``.
    Dangling nodes distribute their score over all nodes. Their total is tracked in a virtual node with a null id,
    whose edges describe how that total changes between iterations, so each iteration is one join and one sum.
    """
    edges = materialize(edges, "links")
    endpoints = edges.selectExpr(
        "stack(2, source, 0L, weight, target, weight, 0L) AS (node, weight_in, weight_out)"
    )
    nodes = materialize(
        endpoints.groupBy("node")
        .sum("weight_in", "weight_out")
        .toDF(*endpoints.columns),
        "nodes",
    )
    n_nodes, n_dangling = nodes.selectExpr(
        "greatest(count(*), 1)", "count_if(weight_out = 0)"
    ).first()

    # Uniform distribution over the nodes, plus a virtual node with the combined share of the dangling nodes.
    uniform_scores = nodes.select("node", F.lit(1 / n_nodes).alias("score")).union(
        edges.sparkSession.range(1, numPartitions=1).select(
            F.lit(None), F.lit(n_dangling / n_nodes)
        )
    )
    transitions = (
        edges.filter("weight > 0")
        .join(nodes.selectExpr("node AS source", "weight_out"), "source")
        .join(
            nodes.selectExpr("node AS target", "weight_out = 0 AS dead_end"), "target"
        )
        .selectExpr(
            "source AS node",
            "explode(IF(dead_end, array(target, NULL), array(target))) AS target",
            "weight / weight_out AS share",
            "0D AS restart",
        )
    )
    flows = materialize(
        transitions.union(uniform_scores.selectExpr("NULL", "node", "score", "score")),
        "flows",
    )

    new_score = F.sum(
        damping * F.col("share") * F.col("score") + (1 - damping) * F.col("restart")
    )
    scores = uniform_scores
    for iteration in range(1, iterations + 1):
        scores = (
            null_safe_join(flows, scores, ["node"])
            .groupBy("target")
            .agg(new_score)
            .toDF("node", "score")
        )
        if iteration % checkpoint_interval == 0:
            scores = materialize(scores, "scores")
    return nodes.join(scores, "node")
