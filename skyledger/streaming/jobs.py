"""Streaming jobs. Each streams from the input tables in ``folder`` and returns its output tables under ``root``."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.validation import accept_airports
from skyledger.sources.tables import read_table, stream_table
from skyledger.streaming import files, flights
from skyledger.streaming.sinks import StreamTable


def file_arrivals(spark: SparkSession, folder: str, root: str) -> list[StreamTable]:
    """Build the file log and the table of file versions per feed and month."""
    log = files.file_log(stream_table(spark, folder, "flight_files"), root)
    return [log, files.file_versions(log, root)]


def flight_validation(spark: SparkSession, folder: str, root: str) -> list[StreamTable]:
    """Build the tables of accepted and quarantined flights."""
    return [flights.validated_flights(_stream_flight_records(spark, folder), root)]


def distinct_flights(spark: SparkSession, folder: str, root: str) -> list[StreamTable]:
    """Build the table of accepted flights with exact duplicates removed."""
    return [flights.distinct_flights(_stream_flight_records(spark, folder), root)]


def carrier_summary(spark: SparkSession, folder: str, root: str) -> list[StreamTable]:
    """Build the monthly carrier summary table."""
    return [flights.carrier_summaries(_stream_flight_records(spark, folder), root)]


def route_serving(spark: SparkSession, folder: str, root: str) -> list[StreamTable]:
    """Build the table of route documents, enriched with airport details."""
    airports_df = accept_airports(read_table(spark, folder, "airport_records"))
    return [
        flights.route_documents(
            _stream_flight_records(spark, folder), airports_df, root
        )
    ]


def airport_hours(spark: SparkSession, folder: str, root: str) -> list[StreamTable]:
    """Build the table of departures per airport and scheduled hour."""
    return [flights.airport_hours(_stream_flight_records(spark, folder), root)]


def cancellation_waves(
    spark: SparkSession, folder: str, root: str
) -> list[StreamTable]:
    """Build the table of cancellation waves per airport."""
    return [flights.cancellation_waves(_stream_flight_records(spark, folder), root)]


def _stream_flight_records(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(spark, folder, "flight_records")


STREAMS = {
    "file_arrivals": file_arrivals,
    "flight_validation": flight_validation,
    "distinct_flights": distinct_flights,
    "carrier_summary": carrier_summary,
    "route_serving": route_serving,
    "airport_hours": airport_hours,
    "cancellation_waves": cancellation_waves,
}
