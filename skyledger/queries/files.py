"""Pre-ingestion checks and scans of source files, run independently of the landing stage."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.rules import first_violated_rule
from skyledger.operators import airport_lists, validation
from skyledger.operators.deliveries import resolve_sources
from skyledger.operators.rejections import count_rejection_reasons
from skyledger.schemas import PERIOD_SCHEMA, RAW_AIRPORT_SCHEMA, RAW_FLIGHT_SCHEMA
from skyledger.session import new_workspace_path
from skyledger.sources.airport_csv import (
    SHAPE_RULES,
    parse_snapshots,
    read_airport_files,
    with_shape_metrics,
)
from skyledger.sources.deliveries import fingerprint_flight_files, is_csv
from skyledger.sources.file_tasks import write_files
from skyledger.sources.flight_csv import (
    describe_headers,
    header_rules,
    read_flight_folders,
)
from skyledger.sources.listing import qualify_path
from skyledger.sources.tables import read_table

_log = logging.getLogger(__name__)

_ID_FROM_FILE_NAME = "CAST(substring_index(file_name, '.', 1) AS bigint)"


def source_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each feed's drop folder has zero, one or multiple source files for each month."""
    return resolve_sources(read_table(spark, folder, "flight_files"))


def source_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size, checksum and record count of every source CSV file."""
    return fingerprint_flight_files(_read_csv_files(spark, folder)).drop(
        "expected_rows"
    )


def source_contract_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check each source CSV header for schema drift: duplicate, missing or extra columns."""
    return describe_headers(
        _read_csv_files(spark, folder).filter("file_text != ''"), "file_text"
    ).select(
        "file_id",
        F.coalesce(first_violated_rule(header_rules()), F.lit("ok")).alias("status"),
        "column_count",
        F.expr("nullif(array_join(duplicate_columns, ', '), '') AS duplicate_columns"),
        F.expr("nullif(array_join(missing_columns, ', '), '') AS missing_columns"),
    )


def csv_shape_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check that every row of each airport snapshot has 14 fields, and report the first malformed row."""
    shape_metrics_df = with_shape_metrics(read_table(spark, folder, "airport_files"))
    status = F.coalesce(first_violated_rule(SHAPE_RULES), F.lit("ok")).alias("status")
    return shape_metrics_df.select(
        "snapshot_id", status, "row_count", "bad_rows", "first_bad_row"
    )


def scan_flights_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the source CSV files to monthly partitions and read those with a valid header as strings."""
    root = qualify_path(spark, new_workspace_path(spark, "flight-files"))
    file_uri = F.format_string(
        "%s/report_year=%d/report_month=%d/%d.csv",
        F.lit(root),
        *PERIOD_SCHEMA,
        "file_id",
    )
    write_files(_read_csv_files(spark, folder).withColumn("file_uri", file_uri))
    return read_flight_folders(spark, root).selectExpr(
        f"{_ID_FROM_FILE_NAME} AS file_id", *PERIOD_SCHEMA, *RAW_FLIGHT_SCHEMA
    )


def scan_airports_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the airport snapshots to CSV files and read the well-formed ones as strings.

    Empty or malformed files are rejected in full and recorded in a table whose path is logged.
    """
    snapshots_df = read_table(spark, folder, "airport_files")
    root = qualify_path(spark, new_workspace_path(spark, "airport-files"))
    write_files(
        snapshots_df.withColumn(
            "file_uri", F.format_string("%s/lists/%d.csv", F.lit(root), "snapshot_id")
        )
    )
    airports_df, malformed_df = read_airport_files(spark, f"{root}/lists")

    empty_files_df = snapshots_df.filter("file_text = ''").selectExpr(
        "snapshot_id", "0L AS row_count", "0L AS bad_rows"
    )
    rejected_df = empty_files_df.union(
        malformed_df.selectExpr(_ID_FROM_FILE_NAME, "row_count", "bad_rows")
    )
    rejected_df.withColumn("problem", first_violated_rule(SHAPE_RULES)).write.parquet(
        f"{root}/refused"
    )
    _log.info("Refused airport lists are reported in %s/refused", root)
    return airports_df.selectExpr(
        f"{_ID_FROM_FILE_NAME} AS snapshot_id", *RAW_AIRPORT_SCHEMA
    )


def airport_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count the valid rows and distinct airport codes in each well-formed airport snapshot."""
    airports_df = parse_snapshots(read_table(spark, folder, "airport_files"))
    return validation.compute_airport_quality(airports_df, ["snapshot_id"])


def airport_rejection_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count rejected rows by reason for each well-formed airport snapshot."""
    airports_df = parse_snapshots(read_table(spark, folder, "airport_files"))
    return count_rejection_reasons(
        validation.reject_airports(airports_df), ["snapshot_id"]
    )


def duplicate_airport_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate codes among the accepted airports in each well-formed snapshot."""
    return airport_lists.duplicate_codes(read_table(spark, folder, "airport_files"))


def airport_snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inserts, deletes and updates each newer airport snapshot would apply to its feed's lookup table."""
    return airport_lists.diff_snapshots(read_table(spark, folder, "airport_files"))


def _read_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flight_files").filter(is_csv())
