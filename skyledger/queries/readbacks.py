"""Readback checks that publish to a new store and verify the stored data against its recorded metadata."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger.execution import run_in_parallel
from skyledger.plans import stages
from skyledger.plans.airport_silver import validate_landed_airports
from skyledger.plans.enriched import enrich_flights
from skyledger.plans.landing import land_airport_lists, land_flight_files
from skyledger.plans.options import Options
from skyledger.plans.readback import verify_published, verify_all_months
from skyledger.plans.workflows import TO_SUMMARIES, run_steps
from skyledger.queries.inputs import (
    TOLERANT_OPTIONS,
    create_empty_store,
    create_validated_store,
)
from skyledger.schemas import PERIOD_SCHEMA
from skyledger.sources.tables import read_table


def landing_readback(spark: SparkSession, folder: str) -> DataFrame:
    """Verify the size, row count and checksum of every landed flight and airport file against its manifest."""
    store = create_empty_store(spark)
    run_in_parallel(
        spark,
        partial(land_flight_files, store, read_table(spark, folder, "flight_files")),
        partial(land_airport_lists, store, read_table(spark, folder, "airport_files")),
    )
    return verify_published(store, stages.LANDING_STAGES)


def airport_readback(spark: SparkSession, folder: str) -> DataFrame:
    """Verify each feed's stored airports against the recorded schema, row counts, codes and rejection reasons."""
    store = create_empty_store(spark)
    land_airport_lists(store, read_table(spark, folder, "airport_files"))
    validate_landed_airports(store, Options(tolerated_problems=("duplicate_codes",)))
    return verify_published(store, [stages.AIRPORT_SILVER]).drop(
        *PERIOD_SCHEMA, "stage"
    )


def enriched_readback(spark: SparkSession, folder: str) -> DataFrame:
    """Verify each month's stored enriched flights against the recorded schema, row counts and match counts."""
    store = create_validated_store(spark, folder)
    enrich_flights(store, TOLERANT_OPTIONS)
    return verify_all_months(store, [stages.ENRICHED]).drop("feed_id", "stage")


def summary_readback(spark: SparkSession, folder: str) -> DataFrame:
    """Verify each month's nine stored summaries against the recorded schemas, row counts and totals."""
    store = create_validated_store(spark, folder)
    run_steps(store, TO_SUMMARIES, TOLERANT_OPTIONS)
    return verify_all_months(store, [stages.CARRIER_GOLD, stages.ANALYTICS_GOLD]).drop(
        "feed_id"
    )
