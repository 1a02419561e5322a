"""Tests for the graph algorithms against brute-force reference implementations on adjacency matrices."""

from random import Random

import numpy as np
import pandas as pd
import pytest

from skyledger.graphs.communities import find_communities
from skyledger.graphs.components import connected_components
from skyledger.graphs.pagerank import pagerank
from skyledger.graphs.paths import shortest_paths
from skyledger.schemas import PERIOD_SCHEMA
from tests.comparing import collect_by_key, parametrize_query

# Covers a multi-hop path shorter than the direct edge, a sink, a self-loop, and a component with non-ASCII codes.
ROUTES = {
    ("A", "B"): 1,
    ("B", "A"): 4,
    ("B", "C"): 2,
    ("A", "C"): 9,
    ("C", "D"): 1,
    ("E", "E"): 3,
    ("\U0001f6eb", "Ａ"): 1,
}


def make_edges_df(spark, graphs):
    edges = [
        (graph_id, *route, weight)
        for graph_id, weights in graphs.items()
        for route, weight in weights.items()
    ]
    return spark.createDataFrame(
        edges, "graph int, origin string, dest string, weight bigint"
    )


def build_adjacency_matrix(weights, absent=0.0):
    codes = sorted({code for route in weights for code in route})
    index_by_code = {code: index for index, code in enumerate(codes)}
    matrix = np.full((len(codes), len(codes)), absent)
    for (origin, dest), weight in weights.items():
        matrix[index_by_code[origin], index_by_code[dest]] = weight
    return codes, matrix


def exact_pagerank(weights, damping=0.85):
    codes, matrix = build_adjacency_matrix(weights)
    matrix[matrix.sum(axis=1) == 0] = 1
    damped_transitions = damping * (matrix / matrix.sum(axis=1, keepdims=True)).T
    ranks = np.linalg.solve(
        np.eye(len(codes)) - damped_transitions,
        np.full(len(codes), (1 - damping) / len(codes)),
    )
    return dict(zip(codes, ranks, strict=True))


def exact_distances(weights):
    codes, matrix = build_adjacency_matrix(weights, absent=np.inf)
    for via in range(len(codes)):
        matrix = np.minimum(matrix, matrix[:, [via]] + matrix[[via], :])
    return {
        (codes[i], codes[j]): matrix[i, j]
        for i, j in np.argwhere(np.isfinite(matrix))
        if i != j
    }


def normalized_link_weights(weights):
    codes, matrix = build_adjacency_matrix(weights)
    return codes, (matrix + matrix.T) / (2 * matrix.sum())


def modularity(weights, community_by_airport):
    codes, link_weights = normalized_link_weights(weights)
    _, labels = np.unique(
        [community_by_airport[code] for code in codes], return_inverse=True
    )
    modularity_matrix = link_weights - np.outer(
        link_weights.sum(axis=0), link_weights.sum(axis=0)
    )
    return modularity_matrix[labels[:, None] == labels].sum()


def greedy_modularity(weights):
    """Return the modularity reached by greedily merging communities, from singletons until no merge improves it."""
    _, link_weights = normalized_link_weights(weights)
    modularity_matrix = link_weights - np.outer(
        link_weights.sum(axis=0), link_weights.sum(axis=0)
    )
    while (gains := np.triu(modularity_matrix, 1)).max() > 0:
        target, source = np.unravel_index(gains.argmax(), gains.shape)
        modularity_matrix[target] += modularity_matrix[source]
        modularity_matrix[:, target] += modularity_matrix[:, source]
        modularity_matrix = np.delete(
            np.delete(modularity_matrix, source, axis=0), source, axis=1
        )
    return np.trace(modularity_matrix)


def count_operated_by_route(flights):
    return flights[~flights.cancelled].groupby(["origin", "dest"]).size().to_dict()


def as_dict(table, key, value):
    return table.to_pandas().set_index(key, verify_integrity=True)[value].to_dict()


@pytest.mark.parametrize("damping", [0, 0.3, 0.85])
def test_pagerank_matches_reference_for_multiple_graphs(spark, damping):
    cycle_with_source = dict.fromkeys(
        map(tuple, ["XA", "AB", "BC", "CD", "DE", "EA"]), 1
    )
    graphs = {1: ROUTES, 2: {("A", "B"): 1}, 3: cycle_with_source}
    ranks_df = pagerank(make_edges_df(spark, graphs), ["graph"], damping=damping)
    expected = {
        (n, code): rank
        for n, routes in graphs.items()
        for code, rank in exact_pagerank(routes, damping).items()
    }
    assert collect_by_key(ranks_df, ["graph", "airport"], "pagerank") == pytest.approx(
        expected, rel=1e-4
    )


def test_shortest_paths_match_reference_for_multiple_graphs(spark):
    graphs = {1: ROUTES, 2: {("D", "A"): 1}}
    paths_df = shortest_paths(make_edges_df(spark, graphs), ["graph"])
    expected = {
        (n, *pair): length
        for n, routes in graphs.items()
        for pair, length in exact_distances(routes).items()
    }
    assert collect_by_key(paths_df, ["graph", "origin", "dest"], "weight") == expected


def test_connected_components_handles_disconnected_graph_and_long_chain(spark):
    chain = Random(3).sample([f"N{index:02}" for index in range(300)], 300)
    graphs = {
        1: ROUTES,
        2: dict.fromkeys(zip(chain, chain[1:], strict=False), 1),
        3: {("B", "A"): 1},
    }
    components_df = connected_components(make_edges_df(spark, graphs), ["graph"])
    groups = [
        (1, list("ABCD")),
        (1, ["E"]),
        (1, ["Ａ", "\U0001f6eb"]),
        (2, chain),
        (3, ["A", "B"]),
    ]
    expected = {
        (graph_id, code): (min(codes), len(codes))
        for graph_id, codes in groups
        for code in codes
    }
    assert (
        collect_by_key(
            components_df, ["graph", "airport"], "component", "component_airports"
        )
        == expected
    )


def test_find_communities_separates_triangles_joined_by_one_edge(spark):
    routes = dict.fromkeys(
        map(tuple, ["AB", "BC", "CA", "CD", "DE", "EF", "FD", "XY", "ZZ"]), 5
    )
    communities_df = find_communities(make_edges_df(spark, {1: routes}))
    assert collect_by_key(communities_df, "airport", "community") == dict(
        zip("ABCDEFXY", "AAADDDXX", strict=True)
    )


@parametrize_query("airport_pagerank", "sf0.01", "awkward")
def test_airport_pagerank(result, accepted):
    months = accepted[~accepted.cancelled].groupby(list(PERIOD_SCHEMA))
    expected = {
        (*month, code): rank
        for month, flights in months
        for code, rank in exact_pagerank(count_operated_by_route(flights)).items()
    }
    assert as_dict(result, [*PERIOD_SCHEMA, "airport"], "pagerank") == pytest.approx(
        expected, rel=1e-4
    )


@parametrize_query("fewest_legs", "sf0.01", "awkward")
def test_fewest_legs(result, accepted):
    expected = {
        (year, *pair): legs
        for year, flights in accepted.groupby("report_year")
        for pair, legs in exact_distances(
            dict.fromkeys(count_operated_by_route(flights), 1)
        ).items()
    }
    assert as_dict(result, ["report_year", "origin", "destination"], "legs") == expected


@parametrize_query("shortest_itinerary_miles", "sf0.01", "awkward")
def test_shortest_itinerary_miles(result, accepted):
    valid_flights = accepted[
        ~accepted.cancelled & (accepted.distance > 0) & np.isfinite(accepted.distance)
    ]
    route_miles = (
        valid_flights.groupby(["origin", "dest"])
        .distance.agg(lambda miles: miles.mode().min())
        .to_dict()
    )
    assert as_dict(
        result, ["origin", "destination"], "shortest_miles"
    ) == pytest.approx(exact_distances(route_miles))
    direct_miles = {
        route: miles for route, miles in route_miles.items() if route[0] != route[1]
    }
    assert (
        as_dict(result.drop_null(), ["origin", "destination"], "direct_miles")
        == direct_miles
    )


@parametrize_query("airport_communities", "sf0.01", "awkward")
def test_airport_communities_are_connected_and_near_greedy_modularity(result, accepted):
    flights = accepted[~accepted.cancelled & (accepted.origin != accepted.dest)]
    routes = count_operated_by_route(flights)
    airports = result.to_pandas()
    endpoints = pd.concat([flights.origin, flights.dest])
    assert (
        as_dict(result, "airport", "airport_flights")
        == endpoints.value_counts().to_dict()
    )

    members = airports.groupby("community").airport
    assert (members.transform("min") == airports.community).all()
    assert (members.transform("size") == airports.community_airports).all()

    community_by_airport = as_dict(result, "airport", "community")
    reachable = exact_distances(routes | {(dest, origin): 1 for origin, dest in routes})
    assert all(
        airport == label or (airport, label) in reachable
        for airport, label in community_by_airport.items()
    )
    assert modularity(routes, community_by_airport) >= 0.9 * greedy_modularity(routes)
