"""Weighted PageRank for multiple graphs at once, using power iteration.

An airport's rank is 1 plus the damped contributions from its incoming routes. Rank from dangling nodes (airports
without departures) would be distributed uniformly, like the constant 1, so it only scales the result and is
accounted for by normalising at the end. Once an iteration changes no rank by more than ``tolerance``, every rank
is within that relative error of its limit.

Routes are partitioned once and never reshuffled. Each iteration shuffles only aggregated contributions.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.execution import IterationState, materialize, partitioned
from skyledger.graphs.routes import airport_nodes

# Number of iterations between checkpoints.
_STEPS = 6


def pagerank(
    edges: DataFrame,
    group_cols: Sequence[str],
    damping: float = 0.85,
    tolerance: float = 1e-5,
) -> DataFrame:
    """Compute the ``pagerank`` of each ``airport`` per ``group_cols``, to within the relative ``tolerance``."""
    if not 0 <= damping < 1:
        raise ValueError(f"The damping must be at least 0 and below 1, not {damping}")
    group_cols, node_keys = list(group_cols), [*group_cols, "airport"]
    state, decay = IterationState(), damping**_STEPS
    with partitioned(
        _build_transitions(materialize(edges), group_cols, damping), node_keys
    ) as transitions:
        ranks, prev_delta = transitions.filter("stays").selectExpr(
            *node_keys, f"{1 / (1 - damping)}D AS rank"
        ), float("inf")
        for checkpoint_num in count(1):
            ranks = ranks.selectExpr(*node_keys, "rank", "rank AS first")
            for _ in range(_STEPS):
                ranks = _update_ranks(ranks, transitions, group_cols)
            ranks, metrics = state.advance(
                ranks, change=F.expr("nvl(max(abs(rank - before)), 0)")
            )
            if metrics["change"] <= tolerance:
                break
            # The slowest-decaying error comes from rank sinks (closed sets of airports). Its decay rate is known, so
            # extrapolation can remove it (Haveliwala et al., 2003). Under these conditions no other error is amplified.
            if checkpoint_num % 2 == 0 and decay < 0.4:
                rate = min(metrics["change"] / prev_delta, decay)
                ranks = ranks.withColumn(
                    "rank", (F.col("rank") - rate * F.col("first")) / (1 - rate)
                )
            prev_delta = metrics["change"]
    totals = ranks.groupBy(*group_cols).agg(F.expr("sum(rank) AS total"))
    return ranks.join(totals, group_cols).selectExpr(
        *node_keys, "rank / total AS pagerank"
    )


def _build_transitions(
    edges: DataFrame, group_cols: list[str], damping: float
) -> DataFrame:
    """Compute each route's damped transition probability as ``share``.

    Each airport also gets a zero-weight self-loop, flagged ``stays``, that carries its state to the next iteration.
    """
    departures = edges.groupBy(*group_cols, "origin").agg(
        F.expr("sum(weight) AS departures")
    )
    transitions = edges.join(departures, [*group_cols, "origin"]).selectExpr(
        *group_cols,
        "origin AS airport",
        "dest",
        f"{damping}D * weight / departures AS share",
        "false AS stays",
    )
    return transitions.union(
        airport_nodes(edges, group_cols).selectExpr(
            *group_cols, "airport", "airport", "0D", "true"
        )
    )


def _update_ranks(
    ranks: DataFrame, transitions: DataFrame, group_cols: list[str]
) -> DataFrame:
    contributions = transitions.join(
        ranks.hint("shuffle_hash"), [*group_cols, "airport"]
    )
    return contributions.groupBy(*group_cols, F.col("dest").alias("airport")).agg(
        F.expr("1 + sum(rank * share) AS rank"),
        F.expr("max(if(stays, rank, NULL)) AS before"),
        F.expr("max(if(stays, first, NULL)) AS first"),
    )
