"""Aggregates flights into the edges of the route network. Cancelled flights are excluded."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flown_routes(flights: DataFrame, group_cols: Iterable[str] = ()) -> DataFrame:
    """Return one edge per ``group_cols``, ``origin`` and ``dest``, with the flight count as ``weight``."""
    return (
        flights.filter("NOT cancelled")
        .groupBy(*group_cols, "origin", "dest")
        .agg(F.expr("count(*) AS weight"))
    )


def route_lengths(flights: DataFrame) -> DataFrame:
    """Return one edge per route, with its most frequently reported distance (smallest on ties) as ``weight``."""
    return (
        flights.filter(
            "NOT cancelled AND distance > 0 AND distance < double('Infinity')"
        )
        .groupBy("origin", "dest", "distance")
        .count()
        .groupBy("origin", "dest")
        .agg(F.expr("min(struct(-count, distance)).distance AS weight"))
    )


def airport_nodes(edges: DataFrame, group_cols: Iterable[str]) -> DataFrame:
    """Return the distinct nodes of each graph as ``airport``."""
    return edges.selectExpr(
        *group_cols, "explode(array(origin, dest)) AS airport"
    ).distinct()
