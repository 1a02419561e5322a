"""Weighted scores from 0 to 100 that combine reliability and size.

Each score component is a ratio of two counts. The weighted sum is computed as a single exact fraction before
rounding, because floating-point error could put a sum just below a midpoint that should round up.

Percentiles rank summary rows within a month, so a window partition holds one row per route or airport
regardless of flight volume.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from skyledger.operators.summaries import AIRPORT_DETAILS_SCHEMA
from skyledger.schemas import PERIOD_SCHEMA

# The components of each score, with their weights in percent.
ROUTE_WEIGHTS = {"on_time_rate": 45, "completion_rate": 35, "volume_percentile": 20}
AIRPORT_WEIGHTS = {
    "on_time_rate": 35,
    "completion_rate": 30,
    "connectivity_percentile": 20,
    "volume_percentile": 15,
}


class _Fraction(NamedTuple):
    """SQL expressions for the numerator (``top``) and denominator (``bottom``) of a ratio of counts."""

    top: str
    bottom: str


def format_score_formula(weights: Mapping[str, int]) -> str:
    """Format the score formula as it appears in quality records."""
    terms = " + ".join(
        f"{weight / 100} * {component}" for component, weight in weights.items()
    )
    return f"round(100 * ({terms}), 2)"


def compute_route_scores(
    routes: DataFrame, by: Iterable[str] = PERIOD_SCHEMA
) -> DataFrame:
    """Score each row of a route summary. A route with no arrival results gets a null score but is still ranked."""
    components = {
        "on_time_rate": _Fraction(
            "arrival_result_flights - delayed_flights", "arrival_result_flights"
        ),
        "completion_rate": _Fraction(
            "scheduled_flights - cancelled_flights", "scheduled_flights"
        ),
        "volume_percentile": _percent_rank("scheduled_flights", by),
    }
    passthrough_columns = [
        *by,
        "origin",
        "destination",
        "scheduled_flights",
        "arrival_result_flights",
    ]
    return _compute_weighted_score(
        routes, passthrough_columns, components, ROUTE_WEIGHTS, "route_score"
    )


def compute_airport_scores(
    airports: DataFrame, by: Iterable[str] = PERIOD_SCHEMA
) -> DataFrame:
    """Score each airport summary row on departures and arrivals combined. Requires ``unique_destinations``."""
    airport_totals = airports.selectExpr(
        "*",
        "scheduled_departures + scheduled_arrivals AS scheduled_flights",
        "departure_result_flights + arrival_result_flights AS delay_result_flights",
    )
    components = {
        "on_time_rate": _Fraction(
            "delay_result_flights - delayed_departures - delayed_arrivals",
            "delay_result_flights",
        ),
        "completion_rate": _Fraction(
            "operated_departures + operated_arrivals", "scheduled_flights"
        ),
        "connectivity_percentile": _percent_rank("unique_destinations", by),
        "volume_percentile": _percent_rank("scheduled_flights", by),
    }
    passthrough_columns = [
        *by,
        "airport",
        *AIRPORT_DETAILS_SCHEMA,
        "scheduled_flights",
        "delay_result_flights",
        "unique_destinations",
    ]
    return _compute_weighted_score(
        airport_totals,
        passthrough_columns,
        components,
        AIRPORT_WEIGHTS,
        "airport_score",
    )


def _percent_rank(column: str, by: Iterable[str]) -> _Fraction:
    """Return the percent rank as an exact fraction. Ties share a rank, and a single-row partition gets 0."""
    partition_clause = f"PARTITION BY {', '.join(by)}"
    return _Fraction(
        f"rank() OVER ({partition_clause} ORDER BY {column}) - 1",
        f"greatest(count(*) OVER ({partition_clause}) - 1, 1)",
    )


def _compute_weighted_score(
    df: DataFrame,
    passthrough_columns: Sequence[str],
    components: Mapping[str, _Fraction],
    weights: Mapping[str, int],
    score_column: str,
) -> DataFrame:
    """Select ``passthrough_columns``, each component as a double, and the score rounded half up to two decimals."""
    count_exprs = []
    score_numerator = "0"
    score_denominator = "1"
    for component, fraction in components.items():
        count_exprs += [
            f"{fraction.top} AS {component}_top",
            f"nullif({fraction.bottom}, 0) AS {component}_bottom",
        ]
    for denominator in dict.fromkeys(
        fraction.bottom for fraction in components.values()
    ):
        matching_components = [
            component
            for component, fraction in components.items()
            if fraction.bottom == denominator
        ]
        weighted_sum = " + ".join(
            f"{weights[component]}L * {component}_top"
            for component in matching_components
        )
        factor = f"CAST({matching_components[0]}_bottom AS decimal(38, 0))"
        score_numerator = (
            f"({score_numerator} * {factor} + ({weighted_sum}) * {score_denominator})"
        )
        score_denominator = f"({score_denominator} * {factor})"
    return df.selectExpr(*passthrough_columns, *count_exprs).selectExpr(
        *passthrough_columns,
        *[
            f"{component}_top / {component}_bottom AS {component}"
            for component in components
        ],
        f"((200 * {score_numerator} + {score_denominator}) DIV (2 * {score_denominator})) / 100D AS {score_column}",
    )
