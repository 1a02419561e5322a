"""Streaming tables derived from raw flights, using the same operators as the batch jobs.

Monthly files arrive weeks late and out of order, so no table sets a watermark. Each table converges to the batch
result, regardless of micro-batch order and size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.calendar import has_scheduled_departure, scheduled_departure
from skyledger.functions.identity import document_id
from skyledger.operators.catalog import SUMMARIES
from skyledger.operators.enrichment import ROUTE_ENDPOINTS, enrich_with_airports
from skyledger.operators.measures import (
    build_measure_aggregates,
    summarize,
    with_additive_measures,
)
from skyledger.operators.summaries import (
    ROUTE_MEASURES,
    carrier_summary,
    rename_dest_columns,
)
from skyledger.operators.validation import (
    accept_cancellations,
    accept_flights,
    accept_flights_all_columns,
)
from skyledger.schemas import PERIOD_SCHEMA, RAW_FLIGHT_SCHEMA
from skyledger.streaming.sinks import (
    MONTH_PARTITION_SQL,
    DistinctTable,
    KeyedTable,
    ValidatedTables,
)

WAVE_GAP_HOURS = 6
WEATHER_CODE = "B"


def validated_flights(raw_df: DataFrame, root: str) -> ValidatedTables:
    """Split raw flights into typed, accepted rows and quarantined rows with all their rejection reasons."""
    return ValidatedTables(raw_df, f"{root}/flight_validation")


def distinct_flights(raw_df: DataFrame, root: str) -> DistinctTable:
    """Deduplicate accepted flights, dropping records that were redelivered unchanged.

    The deduplication key is ``digest``, the SHA-256 of the raw record, so the check reads one narrow column.
    """
    digest = F.unhex(F.sha2(F.to_json(F.array(*RAW_FLIGHT_SCHEMA)), 256))
    # Keep the digest last: Spark would duplicate its expression for every subset of the columns aliased after it.
    accepted_df = accept_flights_all_columns(
        raw_df.select(*PERIOD_SCHEMA, *RAW_FLIGHT_SCHEMA, digest.alias("digest"))
    )
    return DistinctTable(accepted_df, f"{root}/distinct_flights", ["digest"])


def carrier_summaries(raw_df: DataFrame, root: str) -> KeyedTable:
    """Build the monthly carrier summary table."""
    summary_df = carrier_summary(with_additive_measures(accept_flights(raw_df)))
    return KeyedTable(
        summary_df,
        f"{root}/carrier_summary",
        list(SUMMARIES["carrier_summary"].key),
        "report_year",
    )


def route_documents(raw_df: DataFrame, airports_df: DataFrame, root: str) -> KeyedTable:
    """Build the route summary documents. Only updated routes are joined to the airport details."""
    collection = SUMMARIES["route_summary"]
    routes_df = summarize(
        with_additive_measures(accept_flights(raw_df)),
        [*PERIOD_SCHEMA, *ROUTE_ENDPOINTS],
        ROUTE_MEASURES,
    )
    documents_df = rename_dest_columns(
        enrich_with_airports(routes_df, airports_df)
    ).select(
        document_id("route_summary", collection.key).alias("document_id"),
        *collection.columns,
    )
    return KeyedTable(
        documents_df, f"{root}/route_documents", ["document_id"], MONTH_PARTITION_SQL
    )


def airport_hours(raw_df: DataFrame, root: str) -> KeyedTable:
    """Aggregate departures, cancellations and delays by origin and scheduled local hour."""
    # Truncating a timestamp would use the session time zone, in which a local hour may not exist.
    hour_start = F.expr(
        "departure - make_dt_interval(0, 0, minute(departure)) AS hour_start"
    )
    measures = [
        "scheduled_departures",
        "cancelled_departures",
        "departure_result_flights",
        "delayed_departures",
    ]
    max_delay = F.expr(
        "max(dep_delay) FILTER (WHERE NOT cancelled) AS max_departure_delay_minutes"
    )
    departures_df = with_additive_measures(_with_departure(accept_flights(raw_df)))
    hourly_df = departures_df.groupBy("origin", hour_start).agg(
        *build_measure_aggregates(measures), max_delay
    )
    return KeyedTable(
        hourly_df,
        f"{root}/airport_hours",
        ["origin", "hour_start"],
        _month_key_sql("hour_start"),
    )


def cancellation_waves(raw_df: DataFrame, root: str) -> KeyedTable:
    """Sessionize each origin's cancellations into waves, starting a new wave after a gap of over six hours.

    Cancellations in the same fixed six-hour bucket (``stretch``) always share a wave, so only per-bucket aggregates
    are stored, and a batch rewrites only the buckets it affects. Adjacent buckets are merged on read, which also
    lets a late-arriving cancellation join two waves.
    """
    bucket = F.expr(
        f"unix_date(date(departure)) * {24 // WAVE_GAP_HOURS}L + hour(departure) DIV {WAVE_GAP_HOURS}"
    )
    buckets_df = (
        _with_departure(accept_cancellations(raw_df))
        .groupBy("origin", bucket.alias("stretch"))
        .agg(
            F.expr("min(departure) AS wave_start"),
            F.expr("max(departure) AS wave_end"),
            F.expr("count(*) AS cancelled_flights"),
            F.expr(
                f"count_if(trim(cancellation_code) = '{WEATHER_CODE}') AS weather_cancellations"
            ),
        )
    )
    return KeyedTable(
        buckets_df,
        f"{root}/cancellation_waves",
        ["origin", "stretch"],
        _month_key_sql("wave_start"),
        _merge_into_waves,
    )


def _merge_into_waves(stretches: DataFrame) -> DataFrame:
    """Merge time buckets into waves. An airport's window has at most four rows per day, regardless of volume."""
    window_sql = "OVER (PARTITION BY origin ORDER BY stretch)"
    within_gap_sql = (
        f"wave_start <= lag(wave_end) {window_sql} + INTERVAL {WAVE_GAP_HOURS} HOURS"
    )
    return (
        stretches.selectExpr("*", f"({within_gap_sql}) IS NOT TRUE AS is_first")
        .selectExpr("*", f"count_if(is_first) {window_sql} AS wave")
        .groupBy("origin", "wave")
        .agg(
            F.expr("min(wave_start) AS wave_start"),
            F.expr("max(wave_end) AS wave_end"),
            F.expr("sum(cancelled_flights) AS cancelled_flights"),
            F.expr("sum(weather_cancellations) AS weather_cancellations"),
        )
        .drop("wave")
    )


def _month_key_sql(timestamp_col: str) -> str:
    return f"year({timestamp_col}) * 100 + month({timestamp_col})"


def _with_departure(flights_df: DataFrame) -> DataFrame:
    return flights_df.filter(has_scheduled_departure()).withColumn(
        "departure", scheduled_departure()
    )
