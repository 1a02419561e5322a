"""Input loaders and store setup shared by the queries."""

from collections.abc import Iterable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger.execution import run_in_parallel
from skyledger.operators.enrichment import ROUTE_ENDPOINTS, enrich_with_airports
from skyledger.operators.measures import roll_up, with_additive_measures
from skyledger.operators.validation import (
    accept_airports,
    accept_cancellations,
    accept_flights,
)
from skyledger.plans.airport_silver import validate_airport_records
from skyledger.plans.flight_silver import validate_flight_records
from skyledger.plans.gold import NO_FLIGHTS
from skyledger.plans.options import Options
from skyledger.plans.store import Store
from skyledger.schemas import PERIOD_SCHEMA
from skyledger.session import new_workspace_path
from skyledger.sources.tables import read_table

# A duplicate airport code only leaves some names missing from a summary, so it should not block the metrics.
TOLERANT_OPTIONS = Options(allow_repeated_codes=True)

# Fail rather than return a result with a missing month. Only months with no flights may be omitted.
STRICT_OPTIONS = replace(TOLERANT_OPTIONS, tolerated_problems=(NO_FLIGHTS,))


def load_flights(
    spark: SparkSession, folder: str, table_name: str = "flight_records"
) -> DataFrame:
    """Load the accepted flights from a raw table, cast to their target types."""
    return accept_flights(read_table(spark, folder, table_name).drop("source_sha256"))


def load_cancellations(spark: SparkSession, folder: str) -> DataFrame:
    """Load the accepted flights that were cancelled, cast to their target types."""
    return accept_cancellations(
        read_table(spark, folder, "flight_records").drop("source_sha256")
    )


def load_airports(spark: SparkSession, folder: str) -> DataFrame:
    """Load the accepted rows of the current airport snapshot."""
    return accept_airports(
        read_table(spark, folder, "airport_records").drop("source_sha256")
    )


def load_flight_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Load the accepted flights with their additive measures."""
    return with_additive_measures(load_flights(spark, folder))


def load_route_measures(
    spark: SparkSession, folder: str, extra_group_keys: Iterable[str] = ()
) -> DataFrame:
    """Aggregate measures by month and route, then join airport details per route rather than per flight."""
    routes_df = roll_up(
        load_flight_measures(spark, folder),
        [*PERIOD_SCHEMA, *ROUTE_ENDPOINTS, *extra_group_keys],
    )
    return enrich_with_airports(routes_df, load_airports(spark, folder))


def create_empty_store(spark: SparkSession) -> Store:
    """Create an empty store in the session's shared directory."""
    return Store(spark, new_workspace_path(spark, "store"))


def create_validated_store(spark: SparkSession, folder: str) -> Store:
    """Create a store populated with the validated flights and airports."""
    store = create_empty_store(spark)
    run_in_parallel(
        spark,
        partial(
            validate_flight_records,
            store,
            read_table(spark, folder, "flight_records"),
            STRICT_OPTIONS,
        ),
        partial(
            validate_airport_records,
            store,
            read_table(spark, folder, "airport_records"),
            STRICT_OPTIONS,
        ),
    )
    return store
