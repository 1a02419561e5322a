"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.execution import IterationState


def find_component_roots(
    edges: DataFrame, endpoint_cols: tuple[str, str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component, per ``group_cols``.

    Edges are rewired towards smaller nodes until every component is a star. The edge count never grows, and
    the number of iterations depends on the logarithm of a component's size, not on its diameter.
    Neighbours are only ever aggregated or joined, so no task has to hold a high-degree node's adjacency list.
    """
    group_cols = list(group_cols)
    endpoints_sql = ", ".join(endpoint_cols)
    links = edges.selectExpr(
        *group_cols,
        f"greatest({endpoints_sql}) AS node",
        f"least({endpoints_sql}) AS root",
    ).filter("node != root")
    state = IterationState()
    links, metrics = state.advance(links.distinct(), moved=F.count("*"))
    while metrics["moved"]:
        links, metrics = state.advance(
            _small_star(_large_star(links, group_cols), group_cols),
            moved=F.count_if("moved"),
        )
    return links.select(*group_cols, "node", "root")


def _large_star(links: DataFrame, group_cols: list[str]) -> DataFrame:
    """Replace the smaller endpoint of each link with that endpoint's smallest neighbour, if it is smaller."""
    min_neighbours = (
        links.groupBy(*group_cols, "node")
        .agg(F.expr("min(root) AS onward"))
        .withColumnRenamed("node", "root")
    )
    return links.join(min_neighbours, [*group_cols, "root"], "left").selectExpr(
        *group_cols,
        "node",
        "coalesce(onward, root) AS root",
        "onward IS NOT NULL AS moved",
    )


def _small_star(links: DataFrame, group_cols: list[str]) -> DataFrame:
    """Link each node and all its smaller neighbours to the smallest of those neighbours."""
    min_neighbours = links.groupBy(*group_cols, "node").agg(
        F.expr("min(root) AS smallest")
    )
    rewired = links.join(min_neighbours, [*group_cols, "node"]).selectExpr(
        *group_cols,
        "if(root = smallest, node, root) AS node",
        "smallest AS root",
        "moved OR root != smallest AS moved",
    )
    return rewired.groupBy(*group_cols, "node", "root").agg(
        F.expr("any(moved) AS moved")
    )
