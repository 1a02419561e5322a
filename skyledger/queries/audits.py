"""Metadata audits of stored months, and flight data quality checks beyond source validation."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import anomalies, bookkeeping, flight_audits
from skyledger.queries import inputs
from skyledger.sources.tables import read_table


def manifest_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check that every stored month has a manifest referencing an existing file in its own directory."""
    return bookkeeping.audit_manifests(
        *_read_tables(spark, folder, "bronze_manifests", "stored_objects")
    )


def run_status(spark: SparkSession, folder: str) -> DataFrame:
    """Report the status of each stage for every stored month, and the action a rerun would take."""
    return bookkeeping.run_status(
        *_read_tables(
            spark, folder, "bronze_manifests", "stored_objects", "run_records"
        )
    )


def reclaimable_storage(spark: SparkSession, folder: str) -> DataFrame:
    """Report the orphaned files and bytes left in each stored month by incomplete uploads and interrupted runs."""
    return bookkeeping.find_orphaned_objects(
        *_read_tables(
            spark, folder, "bronze_manifests", "stored_objects", "run_records"
        )
    )


def stage_count_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile row counts between stages for each stored month."""
    return bookkeeping.reconcile_stages(
        *_read_tables(spark, folder, "bronze_manifests", "run_records")
    )


def serving_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each store serves the expected number of carrier documents for the recorded lineage."""
    return bookkeeping.verify_served_counts(
        *_read_tables(spark, folder, "run_records", "served_carriers")
    )


def carrier_invariants(spark: SparkSession, folder: str) -> DataFrame:
    """Check stored carrier summaries for invalid metrics, duplicate keys and missing flights."""
    return bookkeeping.audit_carriers(
        *_read_tables(spark, folder, "served_carriers", "run_records")
    )


def unmatched_airport_codes(spark: SparkSession, folder: str) -> DataFrame:
    """List airport codes in the flight data that match no airport, with the affected flight count and reason."""
    return flight_audits.find_unmatched_codes(
        inputs.load_flights(spark, folder), read_table(spark, folder, "airport_records")
    )


def repeated_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate flights, distinguishing exact duplicates from conflicting records."""
    return flight_audits.find_duplicate_flights(
        read_table(spark, folder, "flight_records")
    )


def flight_consistency_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the inconsistencies in each month's accepted flights."""
    return flight_audits.count_inconsistencies(inputs.load_flights(spark, folder))


def missing_flight_days(spark: SparkSession, folder: str) -> DataFrame:
    """Find date ranges in which a carrier reported no flights, to detect files truncated at a line boundary."""
    return flight_audits.find_missing_days(inputs.load_flights(spark, folder))


def blank_column_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Track each source column's monthly blank rate to detect columns that are no longer populated."""
    return anomalies.blank_column_drift(read_table(spark, folder, "flight_records"))


def route_distance_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each route's reported distances with the distance between its two airports."""
    return flight_audits.check_distances(
        inputs.load_flights(spark, folder), inputs.load_airports(spark, folder)
    )


def _read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]
