"""Shared definitions of the punctuality measures.

``with_additive_measures`` derives additive counts and totals from flights. Every measure is a sum of these
columns or a ratio of two such sums, so it gives the same result on individual flights and on pre-aggregated
rows. Rates are therefore never averaged, and partial aggregation reduces a hub airport to a few rows per
task before the shuffle.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.schemas import require_columns

DELAY_THRESHOLD_MINUTES = 15

# A diverted flight counts as operated, and a delay reported for a cancelled flight is ignored.
_ADDITIVE_MEASURES = {
    "scheduled_flights": "1L",
    "cancelled_flights": "if(cancelled, 1L, 0L)",
    "arrival_result_flights": "if(NOT cancelled AND arr_delay IS NOT NULL, 1L, 0L)",
    "delayed_flights": "if(NOT cancelled AND arr_delay >= {threshold}, 1L, 0L)",
    "total_arrival_delay": "if(cancelled, NULL, arr_delay)",
    "departure_result_flights": "if(NOT cancelled AND dep_delay IS NOT NULL, 1L, 0L)",
    "delayed_departures": "if(NOT cancelled AND dep_delay >= {threshold}, 1L, 0L)",
    "total_departure_delay": "if(cancelled, NULL, dep_delay)",
    "total_distance": "distance",
}

_RATIO_MEASURES = {
    "average_arrival_delay_minutes": ("total_arrival_delay", "arrival_result_flights"),
    "average_departure_delay_minutes": (
        "total_departure_delay",
        "departure_result_flights",
    ),
    "average_distance_miles": ("total_distance", "scheduled_flights"),
    "arrival_delay_rate": ("delayed_flights", "arrival_result_flights"),
    "departure_delay_rate": ("delayed_departures", "departure_result_flights"),
    "cancellation_rate": ("cancelled_flights", "scheduled_flights"),
}

# Maps the names used in airport departure and arrival reports to their canonical measures.
_MEASURE_ALIASES = {
    "scheduled_departures": "scheduled_flights",
    "operated_departures": "operated_flights",
    "cancelled_departures": "cancelled_flights",
    "departure_cancellation_rate": "cancellation_rate",
    "scheduled_arrivals": "scheduled_flights",
    "operated_arrivals": "operated_flights",
    "cancelled_arrivals": "cancelled_flights",
    "delayed_arrivals": "delayed_flights",
    "arrival_cancellation_rate": "cancellation_rate",
}


def require_positive_threshold(minutes: int) -> None:
    """Raise ``ValueError`` for a non-positive threshold, which would count on-time flights as delayed."""
    if minutes <= 0:
        raise ValueError(f"The delay threshold must be positive, not {minutes}")


def with_additive_measures(
    flights: DataFrame, threshold_minutes: int = DELAY_THRESHOLD_MINUTES
) -> DataFrame:
    """Add the additive measure columns to accepted flights. Spark prunes any that are unused."""
    require_positive_threshold(threshold_minutes)
    require_columns(
        flights, ("cancelled", "arr_delay", "dep_delay", "distance"), "Flights"
    )
    measure_exprs = [
        f"{sql.format(threshold=threshold_minutes)} AS {name}"
        for name, sql in _ADDITIVE_MEASURES.items()
    ]
    return flights.selectExpr("*", *measure_exprs)


def roll_up(
    additive_measures: DataFrame, group_cols: Iterable[str | Column]
) -> DataFrame:
    """Sum the additive measures to one row per combination of ``group_cols``."""
    return summarize(
        additive_measures,
        group_cols,
        [name for name in additive_measures.columns if name in _ADDITIVE_MEASURES],
    )


def summarize(
    additive_measures: DataFrame,
    group_cols: Iterable[str | Column],
    names: Iterable[str],
) -> DataFrame:
    """Compute the named measures for each combination of ``group_cols``."""
    return additive_measures.groupBy(*group_cols).agg(*build_measure_aggregates(names))


def build_measure_aggregates(names: Iterable[str]) -> list[Column]:
    """Build the aggregate expressions for the named measures."""
    return [measure(name) for name in names]


def measure(
    name: str, condition: str | None = None, alias: str | None = None
) -> Column:
    """Build the aggregate expression for one measure, optionally filtered by the SQL predicate ``condition``.

    If no rows match, counts are 0 and ratios are null.
    """

    def build_sum_sql(column: str) -> str:
        return (
            f"sum({column}) FILTER (WHERE {condition})"
            if condition
            else f"sum({column})"
        )

    canonical_name = _MEASURE_ALIASES.get(name, name)
    if canonical_name in _RATIO_MEASURES:
        aggregate = "try_divide({}, {})".format(
            *map(build_sum_sql, _RATIO_MEASURES[canonical_name])
        )
    elif canonical_name == "operated_flights":
        aggregate = f"coalesce({build_sum_sql('scheduled_flights')} - {build_sum_sql('cancelled_flights')}, 0)"
    else:
        aggregate = f"coalesce({build_sum_sql(canonical_name)}, 0)"
    return F.expr(f"{aggregate} AS {alias or name}")


def get_measure_types(names: Iterable[str]) -> dict[str, str]:
    """Return the SQL types of published measures."""
    return {
        name: (
            "double"
            if _MEASURE_ALIASES.get(name, name) in _RATIO_MEASURES
            else "bigint"
        )
        for name in names
    }
