"""Dry-run ingestion and validation on source files in place, without writing to the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.execution import materialize
from skyledger.functions.rules import Rules, first_violated_rule, passes_all_rules
from skyledger.operators import validation
from skyledger.operators.rejections import compute_rejection_metrics
from skyledger.schemas import FLIGHT_FILE_COLUMN_COUNT
from skyledger.sources import airport_csv, flight_csv
from skyledger.sources.deliveries import fingerprint_flight_files
from skyledger.sources.lines import read_lines
from skyledger.sources.listing import list_files


def dry_run_flight_files(
    spark: SparkSession,
    path: str,
    year: int,
    month: int,
    expected_column_count: int = FLIGHT_FILE_COLUMN_COUNT,
) -> DataFrame:
    """Report ``status``, header errors and quality metrics for each flight file at ``path`` (a file or directory)."""
    rules = flight_csv.header_rules(expected_column_count)
    files_df = fingerprint_flight_files(
        list_files(spark, path).selectExpr("file_name", "uri AS source_uri")
    )
    files_df = materialize(
        files_df.join(flight_csv.describe_files(spark, path, {}), "file_name", "left")
    )
    layouts_df = files_df.filter(passes_all_rules(rules)).select("file_name", "layout")
    lines_df = flight_csv.read_record_lines(spark, path, {}).join(
        layouts_df, "file_name"
    )
    period_columns = {"report_year": F.lit(year), "report_month": F.lit(month)}
    raw_df = materialize(flight_csv.parse_source_columns(lines_df)).withColumns(
        period_columns
    )
    return _build_report(
        files_df.drop("source_uri", "layout", "parsed_rows"),
        validation.compute_flight_quality(raw_df, ["file_name"]),
        validation.reject_flights(raw_df),
        {**rules, "row_count_mismatch": "input_rows = row_count"},
    )


def dry_run_airport_lists(spark: SparkSession, path: str) -> DataFrame:
    """Report ``status``, shape and quality metrics for each airport list at ``path`` (a file or directory)."""
    shape_metrics_df = airport_csv.compute_shape_metrics(
        read_lines(spark, path, {}), ["file_name"]
    )
    raw_df, _ = airport_csv.read_airport_files(spark, path)
    return _build_report(
        shape_metrics_df,
        validation.compute_airport_quality(raw_df, ["file_name"]),
        validation.reject_airports(raw_df),
        {
            **airport_csv.SHAPE_RULES,
            "duplicate_codes": "distinct_iata_codes = accepted_rows",
        },
    )


def _build_report(
    files_df: DataFrame, quality_df: DataFrame, rejected_df: DataFrame, rules: Rules
) -> DataFrame:
    reasons_df = compute_rejection_metrics(rejected_df, ["file_name"]).drop(
        "rejected_rows"
    )
    metrics_df = (
        files_df.join(quality_df, "file_name", "left")
        .join(reasons_df, "file_name", "left")
        .fillna(0)
    )
    status = F.coalesce(first_violated_rule(rules), F.lit("ok")).alias("status")
    return materialize(metrics_df.select(status, "*"))
