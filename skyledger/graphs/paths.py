"""All-pairs shortest paths between airports. Pairs are found by traversing routes, without a cross join."""

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.execution import materialize, materialize_with_metrics, partitioned
from skyledger.session import create_temp_workspace


def shortest_paths(edges: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the minimum total ``weight`` from each ``origin`` to every other reachable ``dest``.

    ``edges`` must have one row per ``group_cols`` and route, with a positive weight. Each hop extends only the
    frontier (the paths found or improved by the previous hop) and materializes only the new frontier. The routes
    and earlier frontiers are partitioned once and never reshuffled.
    """
    path_keys = [*group_cols, "origin", "dest"]
    edges = materialize(
        edges.filter("origin != dest").selectExpr(
            *path_keys, "CAST(weight AS double) AS weight"
        )
    )
    workspace = create_temp_workspace(edges.sparkSession, "frontiers")
    with ExitStack() as stack:
        stack.callback(workspace.remove)
        next_hops = edges.selectExpr(
            *group_cols, "origin AS dest", "dest AS next", "weight AS step"
        )
        next_hops = stack.enter_context(partitioned(next_hops, [*group_cols, "dest"]))
        frontier, known_paths, hops = (
            edges,
            stack.enter_context(partitioned(edges, path_keys)),
            1,
        )
        while True:
            extended = frontier.join(next_hops, [*group_cols, "dest"]).filter(
                "origin != next"
            )
            extended = extended.selectExpr(
                *group_cols, "origin", "next AS dest", "weight + step AS weight"
            )
            candidates = extended.groupBy(*path_keys).agg(
                F.expr("min(weight) AS offer")
            )
            shortest = known_paths.groupBy(*path_keys).agg(
                F.expr("min(weight) AS weight")
            )
            improved = candidates.join(
                shortest.hint("shuffle_hash"), path_keys, "left"
            ).filter("weight IS NULL OR offer < weight")
            hops += 1
            frontier, metrics = materialize_with_metrics(
                improved.selectExpr(*path_keys, "offer AS weight"),
                f"{workspace.path}/{hops}",
                paths=F.count("*"),
            )
            if not metrics["paths"]:
                return materialize(shortest)
            known_paths = known_paths.union(
                stack.enter_context(partitioned(frontier, path_keys))
            )
