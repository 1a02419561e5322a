"""Graph queries on the route network."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.execution import materialize
from skyledger.graphs.communities import find_communities
from skyledger.graphs.components import connected_components
from skyledger.graphs.pagerank import pagerank
from skyledger.graphs.paths import shortest_paths
from skyledger.graphs.routes import flown_routes, route_lengths
from skyledger.queries import inputs
from skyledger.schemas import PERIOD_SCHEMA


def airport_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each airport's PageRank in each month's route network."""
    return pagerank(
        flown_routes(inputs.load_flights(spark, folder), PERIOD_SCHEMA),
        list(PERIOD_SCHEMA),
    )


def carrier_network_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of each carrier's monthly route network."""
    group_keys = [*PERIOD_SCHEMA, "reporting_airline"]
    return connected_components(
        flown_routes(inputs.load_flights(spark, folder), group_keys), group_keys
    )


def fewest_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the minimum number of legs between every reachable pair of airports in each year's network."""
    routes_df = flown_routes(
        inputs.load_flights(spark, folder), ["report_year"]
    ).withColumn("weight", F.lit(1))
    paths_df = shortest_paths(routes_df, ["report_year"])
    return paths_df.selectExpr(
        "report_year", "origin", "dest AS destination", "CAST(weight AS int) AS legs"
    )


def shortest_itinerary_miles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shortest-path distance for each airport pair, alongside the direct route distance, if any."""
    routes_df = materialize(route_lengths(inputs.load_flights(spark, folder)))
    return (
        shortest_paths(routes_df)
        .join(
            routes_df.withColumnRenamed("weight", "direct_miles"),
            ["origin", "dest"],
            "left",
        )
        .selectExpr(
            "origin", "dest AS destination", "weight AS shortest_miles", "direct_miles"
        )
    )


def airport_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities of airports with more flights between them than their sizes would predict."""
    return find_communities(flown_routes(inputs.load_flights(spark, folder)))
