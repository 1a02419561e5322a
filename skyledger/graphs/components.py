"""Connected components of multiple graphs at once. Edges are treated as undirected."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.execution import materialize
from skyledger.graphs.routes import airport_nodes
from skyledger.graphs.stars import find_component_roots


def connected_components(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each ``airport`` with its ``component`` (smallest airport code) and component size."""
    edges = materialize(edges.select(*group_cols, "origin", "dest"))
    roots = find_component_roots(
        edges, ("origin", "dest"), group_cols
    ).withColumnRenamed("node", "airport")
    labels = airport_nodes(edges, group_cols).join(
        roots, [*group_cols, "airport"], "left"
    )
    labels = labels.selectExpr(
        *group_cols, "airport", "coalesce(root, airport) AS component"
    )
    sizes = roots.groupBy(*group_cols, F.col("root").alias("component")).agg(
        F.expr("count(*) AS others")
    )
    return labels.join(sizes, [*group_cols, "component"], "left").selectExpr(
        *group_cols,
        "airport",
        "component",
        "coalesce(others, 0) + 1 AS component_airports"
    )
