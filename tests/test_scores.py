"""Tests for route and airport scores against a reference implementation using exact rational arithmetic."""

import math
from bisect import bisect_left
from fractions import Fraction

import pandas as pd

from skyledger.operators.scores import compute_route_scores
from skyledger.schemas import PERIOD_SCHEMA
from tests.comparing import collect_by_key, parametrize_query


def round_half_up(score):
    return math.floor(100 * score + Fraction(1, 2)) / 100


def exact_scores(counts, on_time_weight, completion_weight, percentile_weights):
    """Score ``counts``, indexed by period and key. ``percentile_weights`` maps each ranked column to its weight."""
    scores = {}
    for _, month_counts in counts.groupby(list(PERIOD_SCHEMA)):
        sorted_values = {
            column: sorted(month_counts[column]) for column in percentile_weights
        }
        for key, row in month_counts.to_dict("index").items():
            score = completion_weight * (
                1 - Fraction(row["cancelled"], row["scheduled"])
            )
            for column, weight in percentile_weights.items():
                score += weight * Fraction(
                    bisect_left(sorted_values[column], row[column]),
                    max(len(month_counts) - 1, 1),
                )
            if row["results"]:
                scores[key] = round_half_up(
                    score + on_time_weight * (1 - Fraction(row["late"], row["results"]))
                )
    return scores


def aggregate_flight_counts(flights, *key_columns):
    aggregations = {
        "cancelled": ("cancelled", "sum"),
        "results": ("has_result", "sum"),
        "late": ("is_late", "sum"),
    }
    return flights.groupby([*PERIOD_SCHEMA, *key_columns]).agg(
        scheduled=("cancelled", "size"), reach=("dest", "nunique"), **aggregations
    )


def scores_by_key(result, score_column, *key_columns):
    return (
        result.to_pandas()
        .set_index([*PERIOD_SCHEMA, *key_columns])[score_column]
        .dropna()
        .to_dict()
    )


def test_scores_round_half_up_and_large_counts_do_not_overflow(spark):
    # 45 * 7/8 + 35 * 8/10 = 67.375; 45 * 1/8 + 35 * 1 + 20 * 1 = 60.625; the third is 4.5e-11 below a rounding tie.
    routes = [
        (1, "a", 10, 2, 8, 1),
        (1, "b", 16, 0, 16, 14),
        (2, "c", 10**12, 0, 10**12, 875 * 10**9 + 1),
    ]
    counts_schema = "scheduled_flights long, cancelled_flights long, arrival_result_flights long, delayed_flights long"
    summary_df = spark.createDataFrame(
        routes, f"month int, origin string, {counts_schema}"
    ).selectExpr("*", "'z' AS destination")
    assert collect_by_key(
        compute_route_scores(summary_df, ["month"]), "origin", "route_score"
    ) == {"a": 67.38, "b": 60.63, "c": 40.62}


@parametrize_query("route_score", "sf0.01", "sf0.1")
def test_route_scores(result, accepted):
    route_counts = aggregate_flight_counts(
        accepted.assign(has_result=accepted.has_arrival, is_late=accepted.is_delayed),
        "origin",
        "dest",
    )
    assert scores_by_key(
        result, "route_score", "origin", "destination"
    ) == exact_scores(route_counts, 45, 35, {"scheduled": 20})


@parametrize_query("airport_score", "sf0.01", "sf0.1")
def test_airport_scores(result, accepted):
    departures = accepted.assign(
        airport=accepted.origin,
        has_result=accepted.has_departure,
        is_late=accepted.left_late,
    )
    arrivals = accepted.assign(
        airport=accepted.dest,
        has_result=accepted.has_arrival,
        is_late=accepted.is_delayed,
        dest=None,
    )
    airport_counts = aggregate_flight_counts(
        pd.concat([departures, arrivals]), "airport"
    )
    assert scores_by_key(result, "airport_score", "airport") == exact_scores(
        airport_counts, 35, 30, {"reach": 20, "scheduled": 15}
    )
