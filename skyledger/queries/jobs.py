"""Queries that each run a publishing job and its upstream stages against a new store."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.catalog import SUMMARIES
from skyledger.operators.enrichment import COVERAGE_CONDITIONS
from skyledger.plans.airport_silver import validate_landed_airports
from skyledger.plans.enriched import enrich_flights
from skyledger.plans.flight_silver import (
    validate_flight_records,
    validate_landed_flights,
)
from skyledger.plans.gold import NO_FLIGHTS
from skyledger.plans.inspection import summarize_month_outcomes
from skyledger.plans.landing import land_airport_lists, land_flight_files
from skyledger.plans.options import Options
from skyledger.plans.serving import document_index
from skyledger.plans.stages import ANALYTICS_GOLD, CARRIER_GOLD, MONTH, SERVING
from skyledger.plans.workflows import (
    TO_ANALYTICS,
    TO_CARRIER_SUMMARY,
    TO_SERVING,
    run_all_stages,
    run_steps,
)
from skyledger.queries.inputs import (
    STRICT_OPTIONS,
    TOLERANT_OPTIONS,
    create_empty_store,
    create_validated_store,
)
from skyledger.schemas import LINEAGE_SCHEMA, PERIOD_SCHEMA
from skyledger.sources.flight_csv import header_rules
from skyledger.sources.tables import read_table

_STATUS_EXPR = "coalesce(problem, outcome) AS status"
_FLIGHT_COUNTS = (
    "input_rows",
    "accepted_rows",
    "rejected_rows",
    "cancelled_rows",
    "diverted_rows",
)


def ingest_flight_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each feed's monthly file once, with a manifest, and return the status of every delivery."""
    deliveries_df = land_flight_files(
        create_empty_store(spark), read_table(spark, folder, "flight_files")
    )
    return deliveries_df.select(
        *MONTH,
        "delivered_at",
        "status",
        "source_file_name",
        "size_bytes",
        "sha256",
        "row_count",
    )


def ingest_airport_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest one well-formed airport snapshot per feed, with a manifest, and return every snapshot's status."""
    snapshots_df = land_airport_lists(
        create_empty_store(spark), read_table(spark, folder, "airport_files")
    )
    return snapshots_df.select(
        "snapshot_id",
        "feed_id",
        "status",
        "size_bytes",
        "sha256",
        "row_count",
        "bad_rows",
        "first_bad_row",
    )


def build_flight_silver_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest and validate the flight files, and return each file's row counts or rejection reason."""
    store = create_empty_store(spark)
    land_flight_files(store, read_table(spark, folder, "flight_files"))
    count_exprs = [
        f"if(problem IS NULL, {name}, NULL) AS {name}" for name in _FLIGHT_COUNTS
    ]
    results_df = validate_landed_flights(store)
    return results_df.selectExpr(
        *MONTH, "flight_source_sha256 AS source_sha256", _STATUS_EXPR, *count_exprs
    )


def build_flight_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Write typed flights and quarantined rows, and return monthly data quality metrics."""
    quality_df = validate_flight_records(
        create_empty_store(spark),
        read_table(spark, folder, "flight_records"),
        STRICT_OPTIONS,
    )
    return quality_df.selectExpr(
        *PERIOD_SCHEMA, "flight_source_sha256 AS source_sha256", *_FLIGHT_COUNTS
    )


def build_airport_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest and validate each feed's airport snapshot. Snapshots with duplicate codes are not published."""
    store = create_empty_store(spark)
    land_airport_lists(store, read_table(spark, folder, "airport_files"))
    return validate_landed_airports(store).selectExpr(
        "feed_id",
        "snapshot_id",
        "airport_source_sha256 AS source_sha256",
        _STATUS_EXPR,
        "input_rows",
        "accepted_rows",
        "coalesce(rejected_rows, input_rows - accepted_rows) AS rejected_rows",
        "distinct_iata_codes",
    )


def build_enriched_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Write enriched flights unless airport codes are duplicated, and return monthly match coverage."""
    options = Options(tolerated_problems=("duplicate_codes",))
    results_df = enrich_flights(create_validated_store(spark, folder), options).filter(
        "input_rows > 0"
    )
    return results_df.selectExpr(
        *PERIOD_SCHEMA,
        *LINEAGE_SCHEMA,
        "airport_rows AS airport_reference_rows",
        "input_rows AS input_flight_rows",
        "flight_rows AS output_flight_rows",
        *COVERAGE_CONDITIONS,
        "outcome = 'written' AS published",
    )


def build_carrier_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and publish the monthly carrier summary with source lineage, and return the stored table."""
    store = create_validated_store(spark, folder)
    run_steps(store, TO_CARRIER_SUMMARY, STRICT_OPTIONS)
    return store.read(CARRIER_GOLD, "carrier_summary").select(
        *SUMMARIES["carrier_summary"].columns
    )


def build_analytics_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the eight analytics tables as one bundle, and return each table's row and flight counts."""
    return (
        run_steps(create_validated_store(spark, folder), TO_ANALYTICS, STRICT_OPTIONS)[
            ANALYTICS_GOLD.name
        ]
        .filter("input_rows > 0")
        .selectExpr(
            *PERIOD_SCHEMA,
            "table_flights",
            "explode(table_rows) AS (table_name, stored_rows)",
        )
        .selectExpr(
            *PERIOD_SCHEMA,
            "table_name",
            "stored_rows",
            "table_flights[table_name] AS flight_total",
        )
    )


def load_serving_store(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all nine summaries to the serving layer, and return each document's ID and lineage."""
    store = create_validated_store(spark, folder)
    run_steps(store, TO_SERVING, STRICT_OPTIONS)
    return document_index(store.snapshot(SERVING)).select(
        "document_id", "collection_name", *PERIOD_SCHEMA, "lineage.*"
    )


def files_to_serving(spark: SparkSession, folder: str) -> DataFrame:
    """Run the pipeline end to end from source files, and return each feed's served route documents."""
    store = create_empty_store(spark)
    airports_df = read_table(spark, folder, "airport_records")
    # Invalid files are skipped by design. Tolerating other failures would drop expected routes.
    options = replace(
        STRICT_OPTIONS,
        tolerated_problems=(*header_rules(), "row_count_mismatch", NO_FLIGHTS),
    )
    run_all_stages(
        store, read_table(spark, folder, "flight_files"), airports_df, options
    )
    return store.read(SERVING, "route_summary").select(
        *MONTH,
        "origin",
        "destination",
        "origin_airport_name",
        "destination_airport_name",
        "scheduled_flights",
        "arrival_result_flights",
        "delayed_flights",
        "cancelled_flights",
        "arrival_delay_rate",
        "lineage.flight_source_sha256",
    )


def backfill_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Run the pipeline end to end from source files, and report each month's serving status or failure reason."""
    store = create_empty_store(spark)
    airports_df = read_table(spark, folder, "airport_records")
    return summarize_month_outcomes(
        store,
        run_all_stages(
            store,
            read_table(spark, folder, "flight_files"),
            airports_df,
            TOLERANT_OPTIONS,
        ),
    )
