"""Enriches flights or routes with origin and destination airport details."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.schemas import AIRPORT_SCHEMA, require_columns

ROUTE_ENDPOINTS = ("origin", "dest")

# Maps airport fields to their output column names, which are prefixed with the endpoint.
AIRPORT_COLUMN_MAPPING = {
    "airport_name": "airport_name",
    "country": "airport_country",
    "latitude": "latitude",
    "longitude": "longitude",
    "tz_name": "tz_name",
}

ENRICHMENT_SCHEMA = {
    f"{endpoint}_{name}": AIRPORT_SCHEMA[field]
    for endpoint in ROUTE_ENDPOINTS
    for field, name in AIRPORT_COLUMN_MAPPING.items()
} | {f"{endpoint}_airport_matched": "boolean" for endpoint in ROUTE_ENDPOINTS}

_BOTH_MATCHED = "origin_airport_matched AND dest_airport_matched"
COVERAGE_CONDITIONS = {
    "origin_matched_rows": "origin_airport_matched",
    "origin_unmatched_rows": "NOT origin_airport_matched",
    "destination_matched_rows": "dest_airport_matched",
    "destination_unmatched_rows": "NOT dest_airport_matched",
    "both_matched_rows": _BOTH_MATCHED,
    "either_unmatched_rows": f"NOT ({_BOTH_MATCHED})",
}


def build_airport_lookup(airports: DataFrame, within: Iterable[str] = ()) -> DataFrame:
    """Build a lookup of accepted airports with a unique IATA code, per list identified by the ``within`` columns.

    Duplicate codes are excluded: they would fan out the join, and there is no basis for preferring one row.
    """
    return (
        group_airports_by_code(airports, within).filter("holders = 1").drop("holders")
    )


def group_airports_by_code(
    airports: DataFrame, within: Iterable[str] = ()
) -> DataFrame:
    """Group accepted airports by IATA code, with the row count (``holders``) and the details of an arbitrary row."""
    detail_exprs = [
        F.expr(f"first({field}) AS {field}") for field in AIRPORT_COLUMN_MAPPING
    ]
    return airports.groupBy(*within, "iata").agg(
        F.expr("count(*) AS holders"), *detail_exprs
    )


def enrich_with_airports(df: DataFrame, airports: DataFrame) -> DataFrame:
    """Add airport details and a match flag for ``origin`` and ``dest``, without dropping or duplicating rows.

    ``airports`` contains the accepted rows of one list. Codes are three uppercase letters, so the lookup has at
    most 26 ** 3 = 17,576 rows regardless of input size and can always be broadcast.
    """
    require_columns(airports, ("iata", *AIRPORT_COLUMN_MAPPING), "Airports")
    return join_airport_lookup(df, build_airport_lookup(airports))


def join_airport_lookup(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Enrich rows like ``enrich_with_airports``, using the ``build_airport_lookup`` result for one list."""
    require_columns(df, ROUTE_ENDPOINTS, "Flights")
    joined = df
    for endpoint in ROUTE_ENDPOINTS:
        detail_exprs = [
            f"{field} AS {endpoint}_{name}"
            for field, name in AIRPORT_COLUMN_MAPPING.items()
        ]
        endpoint_lookup = lookup.selectExpr(f"iata AS {endpoint}_iata", *detail_exprs)
        joined = joined.join(
            F.broadcast(endpoint_lookup),
            F.expr(f"{endpoint} = {endpoint}_iata"),
            "left",
        )
    match_flags = [
        f"{endpoint}_iata IS NOT NULL AS {endpoint}_airport_matched"
        for endpoint in ROUTE_ENDPOINTS
    ]
    return joined.selectExpr("*", *match_flags).drop(
        *[f"{endpoint}_iata" for endpoint in ROUTE_ENDPOINTS]
    )


def compute_match_coverage(
    enriched: DataFrame, group_cols: Iterable[str], weight_sql: str = "1L"
) -> DataFrame:
    """Count flights in total (``flight_rows``) and by endpoint match status. ``weight_sql`` gives the flights per row."""
    coverage_counts = [
        F.expr(f"sum(if({condition}, {weight_sql}, 0)) AS {name}")
        for name, condition in COVERAGE_CONDITIONS.items()
    ]
    return enriched.groupBy(*group_cols).agg(
        F.expr(f"sum({weight_sql}) AS flight_rows"), *coverage_counts
    )
