"""Queries that each run a streaming job until all available input has been processed.

Calling a query again with the same ``root`` resumes from its checkpoint and processes only new files.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.measures import summarize, with_additive_measures
from skyledger.schemas import PERIOD_SCHEMA
from skyledger.session import new_workspace_path
from skyledger.streaming import jobs
from skyledger.streaming.files import monthly_arrivals
from skyledger.streaming.running import run_available_now
from skyledger.streaming.sinks import StreamTable


def stream_file_arrivals(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Log incoming flight files, and report each month's first version and whether a later one arrived."""
    _, versions_table = _run_until_caught_up(jobs.file_arrivals, spark, folder, root)
    return monthly_arrivals(versions_table.read())


def stream_flight_validation(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Validate the flight stream, and count stored rows by month and outcome (accepted or first rejection reason)."""
    (validated_table,) = _run_until_caught_up(
        jobs.flight_validation, spark, folder, root
    )
    return (
        validated_table.read("flights")
        .selectExpr(*PERIOD_SCHEMA, "'accepted' AS outcome")
        .union(
            validated_table.read("rejected_flights").selectExpr(
                *PERIOD_SCHEMA, "rejection_reasons[0]"
            )
        )
        .groupBy(*PERIOD_SCHEMA, "outcome")
        .agg(F.expr("count(*) AS stored_rows"))
    )


def stream_carrier_summary(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Incrementally update the monthly carrier summary from the flight stream."""
    (summary_table,) = _run_until_caught_up(jobs.carrier_summary, spark, folder, root)
    return summary_table.read()


def stream_route_serving(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Incrementally update the serving layer's route documents from the flight stream."""
    (documents_table,) = _run_until_caught_up(jobs.route_serving, spark, folder, root)
    return documents_table.read().select(
        *PERIOD_SCHEMA,
        "origin",
        "destination",
        "origin_airport_name",
        "destination_airport_name",
        "scheduled_flights",
        "arrival_result_flights",
        "delayed_flights",
        "cancelled_flights",
        "arrival_delay_rate",
    )


def stream_airport_hours(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Aggregate departures, delays and cancellations in the flight stream by airport and scheduled hour."""
    (hourly_table,) = _run_until_caught_up(jobs.airport_hours, spark, folder, root)
    return hourly_table.read()


def stream_distinct_flights(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Drop exact duplicates from the flight stream, and count the remaining flights by month and carrier."""
    (deduplicated_table,) = _run_until_caught_up(
        jobs.distinct_flights, spark, folder, root
    )
    measures = ["scheduled_flights", "cancelled_flights", "delayed_flights"]
    summary_df = summarize(
        with_additive_measures(deduplicated_table.read()),
        [*PERIOD_SCHEMA, "reporting_airline"],
        measures,
    )
    return summary_df.withColumnRenamed("scheduled_flights", "distinct_flights")


def stream_cancellation_waves(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Sessionize each airport's streamed cancellations into waves to show when disruptions started and ended."""
    (waves_table,) = _run_until_caught_up(jobs.cancellation_waves, spark, folder, root)
    return waves_table.read()


def _run_until_caught_up(
    job: Callable[[SparkSession, str, str], list[StreamTable]],
    spark: SparkSession,
    folder: str,
    root: str | None,
) -> list[StreamTable]:
    tables = job(spark, folder, root or new_workspace_path(spark, "streams"))
    run_available_now(*tables)
    return tables
