"""Community detection: groups of airports with more flights between them than expected from their traffic.

Implements the Louvain method (Blondel et al., 2008) with joins and aggregations. Nodes move to the neighbouring
community with the largest modularity gain; on convergence, each community is collapsed into a node and the
process repeats on the smaller graph. Nodes only ever join neighbours, so no community spans two components.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.execution import materialize, materialize_with_metrics

_MIN_GAIN = 1e-12


class _CommunityAssignment(NamedTuple):
    """Each node's ``community`` and best move, plus the expected gains of moves to larger and smaller communities."""

    nodes: DataFrame
    modularity: float
    upward_gain: float
    downward_gain: float
    best_node: str


def find_communities(edges: DataFrame, tolerance: float = 0.003) -> DataFrame:
    """Return each ``airport`` with its flight count, ``community`` (smallest airport code) and community size.

    Edges are treated as undirected and self-loops are dropped. Local moving stops once the total expected
    gain falls below ``tolerance`` times the current modularity.
    """
    symmetric_edges = edges.filter("origin != dest").selectExpr(
        "stack(2, origin, dest, dest, origin) AS (node, neighbour)", "weight"
    )
    links, metrics = materialize_with_metrics(
        _merge_links(symmetric_edges), total=F.expr("coalesce(sum(weight), 0)")
    )
    airports = _init_singleton_communities(links).selectExpr(
        "node AS airport", "strength AS airport_flights", "node"
    )
    while (
        metrics["total"]
        and (membership := _move_nodes(links, metrics["total"], tolerance)) is not None
    ):
        airports = _map_to_communities(airports, "node", membership)
        links = materialize(
            _merge_links(
                _map_to_communities(
                    _map_to_communities(links, "node", membership),
                    "neighbour",
                    membership,
                )
            )
        )

    airports = materialize(airports)
    communities = airports.groupBy("node").agg(
        F.expr("min(airport) AS community"), F.expr("count(*) AS community_airports")
    )
    return airports.join(communities, "node").drop("node")


def _move_nodes(
    links: DataFrame, total_weight: int, tolerance: float
) -> DataFrame | None:
    """Run the local moving phase. Return each ``node`` and its ``community``, or None if nothing improved.

    Simultaneous moves can cancel each other's gains. Each step therefore moves nodes only to larger communities
    or only to smaller ones, and is accepted only if modularity increases. If the gain is far below the estimate,
    later steps sample fewer nodes. The best move is always applied, and on its own always increases modularity.
    """
    initial = current = _evaluate_assignment(
        links, materialize(_init_singleton_communities(links)), total_weight
    )
    num_buckets, step = 1, 0
    while current.upward_gain + current.downward_gain > max(
        tolerance * current.modularity, _MIN_GAIN
    ):
        step += 1
        is_sampled = F.pmod(F.xxhash64("node", F.lit(step)), F.lit(num_buckets)) == 0
        matches_direction = F.col("is_upward") == (
            current.upward_gain >= current.downward_gain
        )
        should_move = (matches_direction & is_sampled) | (
            F.col("node") == current.best_node
        )
        community = (
            F.when(should_move, F.col("target"))
            .otherwise(F.col("community"))
            .alias("community")
        )
        proposed = _evaluate_assignment(
            links, current.nodes.select("node", "strength", community), total_weight
        )

        actual_gain = proposed.modularity - current.modularity
        if (
            actual_gain
            < max(current.upward_gain, current.downward_gain) / num_buckets / 10
        ):
            if num_buckets > total_weight:
                break
            num_buckets *= 2
        if actual_gain > 0:
            current = proposed
    return None if current is initial else current.nodes.select("node", "community")


def _evaluate_assignment(
    links: DataFrame, membership: DataFrame, total_weight: int
) -> _CommunityAssignment:
    """Compute the modularity of an assignment and the best move for each node.

    A node's ``affinity`` to a community is its edge weight to that community minus the weight expected by chance.
    """
    sizes = membership.groupBy(F.col("community").alias("candidate")).agg(
        F.expr("sum(strength) AS size")
    )
    own_filter = "FILTER (WHERE candidate = community)"
    candidate_moves = (
        links.join(
            membership.selectExpr("node AS neighbour", "community AS candidate"),
            "neighbour",
        )
        .groupBy("node", "candidate")
        .agg(
            F.expr("sum(weight) AS weight"),
            F.expr("sum(if(node = neighbour, weight, 0)) AS loop"),
        )
        .join(sizes, "candidate")
        .join(membership, "node")
        .selectExpr(
            "*",
            f"weight - loop - strength / {total_weight} * (size - if(candidate = community, strength, 0)) AS affinity",
            "struct(affinity, struct(size, xxhash64(candidate) AS lot) AS standing, candidate) AS option",
        )
        .groupBy("node", "strength", "community")
        .agg(
            F.expr("max(option) AS best"),
            F.expr(f"max(option) {own_filter} AS own"),
            F.expr(
                f"sum(weight - strength / {total_weight} * size) {own_filter} / {total_weight} AS modularity"
            ),
        )
    )
    nodes, metrics = materialize_with_metrics(
        candidate_moves.selectExpr(
            "* EXCEPT (best, own)",
            f"2 * (best.affinity - own.affinity) / {total_weight} AS gain",
            "if(gain > 0, best.candidate, community) AS target",
            "best.standing > own.standing AS is_upward",
        ),
        modularity=F.sum("modularity"),
        upward_gain=F.expr("sum(if(is_upward, gain, 0))"),
        downward_gain=F.expr("sum(if(is_upward, 0, gain))"),
        best_node=F.expr("max(struct(gain, node)).node"),
    )
    return _CommunityAssignment(nodes, **metrics)


def _merge_links(links: DataFrame) -> DataFrame:
    """Sum weights per node pair, adding zero-weight self-loops so a node's own community is always a candidate."""
    with_loops = links.selectExpr(
        "node", "stack(2, neighbour, weight, node, 0L) AS (neighbour, weight)"
    )
    return with_loops.groupBy("node", "neighbour").agg(F.expr("sum(weight) AS weight"))


def _init_singleton_communities(links: DataFrame) -> DataFrame:
    return (
        links.groupBy("node")
        .agg(F.expr("sum(weight) AS strength"))
        .withColumn("community", F.col("node"))
    )


def _map_to_communities(df: DataFrame, column: str, membership: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their communities."""
    joined = df.join(membership.withColumnRenamed("node", column), column)
    return joined.drop(column).withColumnRenamed("community", column)
