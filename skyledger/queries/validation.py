"""Queries that cast, validate and enrich source rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import validation
from skyledger.operators.enrichment import enrich_with_airports, compute_match_coverage
from skyledger.operators.rejections import count_rejection_reasons
from skyledger.queries import inputs
from skyledger.schemas import PERIOD_SCHEMA
from skyledger.sources.tables import read_table


def typed_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Cast raw flights to their target types; unparseable values become null and no rows are dropped."""
    return validation.cast_flights(
        read_table(spark, folder, "flight_records").drop("source_sha256")
    )


def flights_accepted(spark: SparkSession, folder: str) -> DataFrame:
    """Return the flights that pass all 23 validation rules, cast to their target types."""
    return validation.accept_flights_all_columns(
        read_table(spark, folder, "flight_records").drop("source_sha256")
    )


def flights_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """Return invalid flights with their raw values and all rejection reasons."""
    return _format_for_display(
        validation.reject_flights(read_table(spark, folder, "flight_records"))
    )


def airports_accepted(spark: SparkSession, folder: str) -> DataFrame:
    """Return the airports that pass all 13 validation rules, trimmed and cast to their target types."""
    return inputs.load_airports(spark, folder)


def airports_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """Return invalid airports with their raw values and all rejection reasons."""
    return _format_for_display(
        validation.reject_airports(read_table(spark, folder, "airport_records"))
    )


def flight_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count accepted and rejected flights per month without writing any output."""
    return validation.compute_flight_quality(
        read_table(spark, folder, "flight_records"), PERIOD_SCHEMA
    )


def rejection_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count rejected flights by month and rejection reason."""
    return count_rejection_reasons(
        validation.reject_flights(read_table(spark, folder, "flight_records")),
        PERIOD_SCHEMA,
    )


def enriched_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich accepted flights with the name, country, coordinates and time zone of their origin and destination."""
    return enrich_with_airports(
        flights_accepted(spark, folder), inputs.load_airports(spark, folder)
    )


def join_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the flights per month that match the airport lookup table, without writing any output."""
    return compute_match_coverage(
        enrich_with_airports(
            inputs.load_flights(spark, folder), inputs.load_airports(spark, folder)
        ),
        PERIOD_SCHEMA,
    )


def _format_for_display(rejected_df: DataFrame) -> DataFrame:
    return rejected_df.drop("source_sha256").withColumn(
        "rejection_reasons", F.array_join("rejection_reasons", ",")
    )
