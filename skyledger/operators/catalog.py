"""Catalog of the nine published summary tables: their keys, schemas and how each is built from tallies."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from skyledger.operators import scores, summaries
from skyledger.operators.measures import get_measure_types
from skyledger.operators.summaries import (
    AIRPORT_DETAILS_SCHEMA,
    PUNCTUALITY_MEASURES,
    ROUTE_DETAILS_SCHEMA,
    ROUTE_GRAIN,
)
from skyledger.schemas import PERIOD_SCHEMA, Columns


@dataclass(frozen=True)
class Summary:
    """Definition of a published table. ``grain`` lists the flight columns its input tallies must be grouped by."""

    key: Columns
    values: Columns
    grain: tuple[str, ...]
    build: Callable[[DataFrame, Iterable[str]], DataFrame]

    @property
    def columns(self) -> Columns:
        """The output schema in published order: key columns, then value columns."""
        return {**self.key, **self.values}


def _route_score(tallies: DataFrame, by: Iterable[str]) -> DataFrame:
    return scores.compute_route_scores(summaries.route_summary(tallies, by), by)


def _airport_score(tallies: DataFrame, by: Iterable[str]) -> DataFrame:
    return scores.compute_airport_scores(
        summaries.airport_summary_with_connectivity(tallies, by), by
    )


def _bigint_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "bigint")


def _double_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "double")


_AIRPORT_KEY = PERIOD_SCHEMA | {"airport": "string"}
_ROUTE_KEY = PERIOD_SCHEMA | {"origin": "string", "destination": "string"}

SUMMARIES = {
    "carrier_summary": Summary(
        key=PERIOD_SCHEMA | {"reporting_airline": "string"},
        values=get_measure_types(PUNCTUALITY_MEASURES),
        grain=("reporting_airline",),
        build=summaries.carrier_summary,
    ),
    "month_summary": Summary(
        key=PERIOD_SCHEMA,
        values={"season": "string"} | get_measure_types(PUNCTUALITY_MEASURES),
        grain=(),
        build=summaries.month_summary,
    ),
    "season_summary": Summary(
        key={"report_year": "int", "season": "string"},
        values=_bigint_columns("included_months")
        | get_measure_types(PUNCTUALITY_MEASURES),
        grain=(),
        build=summaries.season_summary,
    ),
    "airport_summary": Summary(
        key=_AIRPORT_KEY,
        values=AIRPORT_DETAILS_SCHEMA | get_measure_types(summaries.AIRPORT_MEASURES),
        grain=ROUTE_GRAIN,
        build=summaries.airport_summary,
    ),
    "route_summary": Summary(
        key=_ROUTE_KEY,
        values=ROUTE_DETAILS_SCHEMA | get_measure_types(summaries.ROUTE_MEASURES),
        grain=ROUTE_GRAIN,
        build=summaries.route_summary,
    ),
    "cancellation_summary": Summary(
        key=PERIOD_SCHEMA | {"cancellation_code": "string"},
        values=_bigint_columns("cancelled_flights", "all_cancelled_flights")
        | _double_columns("cancellation_share"),
        grain=("cancellation_code",),
        build=summaries.cancellation_summary,
    ),
    "airport_connectivity": Summary(
        key=_AIRPORT_KEY,
        values=AIRPORT_DETAILS_SCHEMA
        | _bigint_columns(
            "scheduled_departures",
            "operated_departures",
            "unique_destinations",
            "unique_carriers",
        ),
        grain=(*ROUTE_GRAIN, "reporting_airline"),
        build=summaries.airport_connectivity,
    ),
    "airport_score": Summary(
        key=_AIRPORT_KEY,
        values=AIRPORT_DETAILS_SCHEMA
        | _bigint_columns(
            "scheduled_flights", "delay_result_flights", "unique_destinations"
        )
        | _double_columns(*scores.AIRPORT_WEIGHTS, "airport_score"),
        grain=ROUTE_GRAIN,
        build=_airport_score,
    ),
    "route_score": Summary(
        key=_ROUTE_KEY,
        values=_bigint_columns("scheduled_flights", "arrival_result_flights")
        | _double_columns(*scores.ROUTE_WEIGHTS, "route_score"),
        grain=ROUTE_GRAIN,
        build=_route_score,
    ),
}

# The summaries that are published together under one quality record.
ANALYTICS_BUNDLE = tuple(name for name in SUMMARIES if name != "carrier_summary")


def shared_grain(summary_names: Iterable[str]) -> list[str]:
    """Return the coarsest grain that supports all the given summaries, so that flights are scanned only once."""
    return list(
        dict.fromkeys(
            column for name in summary_names for column in SUMMARIES[name].grain
        )
    )
