"""Monthly summaries. Each takes ``tallies`` (pre-aggregated flights at any grain) and the period columns ``by``.

The airport and route summaries expect input enriched with airport details. The details are functionally
dependent on the airport code, so adding them to the grouping keys does not change the grain.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.calendar import season
from skyledger.functions.text import trimmed_or_unknown
from skyledger.operators.enrichment import ROUTE_ENDPOINTS
from skyledger.operators.measures import (
    roll_up,
    measure,
    build_measure_aggregates,
    summarize,
)
from skyledger.schemas import PERIOD_SCHEMA

COUNT_MEASURES = (
    "scheduled_flights",
    "operated_flights",
    "arrival_result_flights",
    "delayed_flights",
    "cancelled_flights",
)
RATE_MEASURES = ("arrival_delay_rate", "cancellation_rate")
PUNCTUALITY_MEASURES = (
    *COUNT_MEASURES,
    "average_arrival_delay_minutes",
    *RATE_MEASURES,
)
ROUTE_MEASURES = (
    *COUNT_MEASURES,
    "average_arrival_delay_minutes",
    "average_distance_miles",
    *RATE_MEASURES,
)

# Maps each airport measure to the route endpoint it is attributed to.
AIRPORT_MEASURES = {
    "scheduled_departures": "origin",
    "operated_departures": "origin",
    "departure_result_flights": "origin",
    "delayed_departures": "origin",
    "cancelled_departures": "origin",
    "scheduled_arrivals": "dest",
    "operated_arrivals": "dest",
    "arrival_result_flights": "dest",
    "delayed_arrivals": "dest",
    "cancelled_arrivals": "dest",
    "average_departure_delay_minutes": "origin",
    "average_arrival_delay_minutes": "dest",
    "departure_delay_rate": "origin",
    "arrival_delay_rate": "dest",
    "departure_cancellation_rate": "origin",
    "arrival_cancellation_rate": "dest",
}
AIRPORT_DETAILS_SCHEMA = {
    "airport_name": "string",
    "latitude": "double",
    "longitude": "double",
}
ROUTE_DETAILS_SCHEMA = {
    "origin_airport_name": "string",
    "destination_airport_name": "string",
    "origin_latitude": "double",
    "origin_longitude": "double",
    "destination_latitude": "double",
    "destination_longitude": "double",
}
ROUTE_GRAIN = (
    *ROUTE_ENDPOINTS,
    *[
        f"{endpoint}_{name}"
        for endpoint in ROUTE_ENDPOINTS
        for name in AIRPORT_DETAILS_SCHEMA
    ],
)


def carrier_summary(tallies: DataFrame, by: Iterable[str] = PERIOD_SCHEMA) -> DataFrame:
    """Aggregate volume, punctuality and cancellations per carrier."""
    return summarize(tallies, [*by, "reporting_airline"], PUNCTUALITY_MEASURES)


def month_summary(tallies: DataFrame, by: Iterable[str] = PERIOD_SCHEMA) -> DataFrame:
    """Aggregate volume, punctuality and cancellations per month, and add the season."""
    return summarize(tallies, by, PUNCTUALITY_MEASURES).select(
        *by, season().alias("season"), *PUNCTUALITY_MEASURES
    )


def season_summary(tallies: DataFrame, by: Iterable[str] = PERIOD_SCHEMA) -> DataFrame:
    """Roll up the months of each calendar year to seasons, weighted by flight count."""
    year_keys = [name for name in by if name != "report_month"]
    return (
        roll_up(tallies, by)
        .groupBy(*year_keys, season().alias("season"))
        .agg(
            F.expr("count(*) AS included_months"),
            *build_measure_aggregates(PUNCTUALITY_MEASURES),
        )
    )


def airport_summary(tallies: DataFrame, by: Iterable[str] = PERIOD_SCHEMA) -> DataFrame:
    """Aggregate departure and arrival measures per airport."""
    return _aggregate_by_airport(tallies, by)


def airport_summary_with_connectivity(
    tallies: DataFrame, by: Iterable[str] = PERIOD_SCHEMA
) -> DataFrame:
    """Build the airport summary with ``unique_destinations``, the number of outbound routes per airport."""
    routes = roll_up(tallies, [*by, *ROUTE_GRAIN])
    return _aggregate_by_airport(
        routes, by, F.expr("count_if(at_end = 'origin') AS unique_destinations")
    )


def airport_connectivity(
    tallies: DataFrame, by: Iterable[str] = PERIOD_SCHEMA
) -> DataFrame:
    """Compute departures and exact distinct destination and carrier counts per origin, including cancelled flights."""
    # Two distinct counts would triple the rows and shuffle twice. The collected sets are bounded by the network size.
    return (
        tallies.selectExpr("*", *_alias_endpoint_columns("origin"))
        .groupBy(*by, "airport", *AIRPORT_DETAILS_SCHEMA)
        .agg(
            *build_measure_aggregates(["scheduled_departures", "operated_departures"]),
            F.expr("CAST(size(collect_set(dest)) AS bigint) AS unique_destinations"),
            F.expr(
                "CAST(size(collect_set(reporting_airline)) AS bigint) AS unique_carriers"
            ),
        )
    )


def route_summary(tallies: DataFrame, by: Iterable[str] = PERIOD_SCHEMA) -> DataFrame:
    """Aggregate volume, punctuality, cancellations and mean distance per directed route."""
    group_keys = [*by, "origin", "destination", *ROUTE_DETAILS_SCHEMA]
    return summarize(rename_dest_columns(tallies), group_keys, ROUTE_MEASURES)


def rename_dest_columns(df: DataFrame) -> DataFrame:
    """Rename ``dest`` and its airport detail columns to the ``destination`` names that route summaries publish."""
    detail_renames = {
        f"dest_{name}": f"destination_{name}" for name in AIRPORT_DETAILS_SCHEMA
    }
    return df.withColumnsRenamed({"dest": "destination"} | detail_renames)


def cancellation_summary(
    tallies: DataFrame, by: Iterable[str] = PERIOD_SCHEMA
) -> DataFrame:
    """Count cancellations by cause code, with each code's share. Months without cancellations produce no rows."""
    cancellation_code = F.expr(trimmed_or_unknown("cancellation_code")).alias(
        "cancellation_code"
    )
    return (
        summarize(
            tallies.filter("cancelled_flights > 0"),
            [*by, cancellation_code],
            ["cancelled_flights"],
        )
        .withColumn(
            "all_cancelled_flights",
            F.sum("cancelled_flights").over(Window.partitionBy(*by)),
        )
        .withColumn(
            "cancellation_share", F.expr("cancelled_flights / all_cancelled_flights")
        )
    )


def to_additive_measures(summary: DataFrame) -> DataFrame:
    """Make a summary's arrival measures additive by converting the mean delay back to a total."""
    arrival_renames = {
        "scheduled_arrivals": "scheduled_flights",
        "delayed_arrivals": "delayed_flights",
        "cancelled_arrivals": "cancelled_flights",
    }
    total_delay = F.expr("average_arrival_delay_minutes * arrival_result_flights")
    return summary.withColumnsRenamed(arrival_renames).withColumn(
        "total_arrival_delay", total_delay
    )


def _aggregate_by_airport(
    tallies: DataFrame, by: Iterable[str], *extra_aggs: Column
) -> DataFrame:
    """Explode to one row per endpoint, so departures and arrivals are computed in one aggregation without a join."""
    endpoint_structs = [
        f"struct('{endpoint}' AS at_end, {', '.join(_alias_endpoint_columns(endpoint))})"
        for endpoint in ROUTE_ENDPOINTS
    ]
    measure_aggs = [
        measure(name, f"at_end = '{endpoint}'")
        for name, endpoint in AIRPORT_MEASURES.items()
    ]
    return (
        tallies.selectExpr("*", f"inline(array({', '.join(endpoint_structs)}))")
        .groupBy(*by, "airport", *AIRPORT_DETAILS_SCHEMA)
        .agg(*measure_aggs, *extra_aggs)
    )


def _alias_endpoint_columns(endpoint: str) -> list[str]:
    return [
        f"{endpoint} AS airport",
        *[f"{endpoint}_{name} AS {name}" for name in AIRPORT_DETAILS_SCHEMA],
    ]
