"""Data quality checks for issues that row-level validation does not catch."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.execution import materialize
from skyledger.functions.calendar import days_in_month, month_index
from skyledger.functions.geo import great_circle_miles
from skyledger.functions.text import blank, read_as
from skyledger.operators.enrichment import ROUTE_ENDPOINTS, enrich_with_airports
from skyledger.operators.keys import find_duplicate_keys
from skyledger.operators.validation import (
    accept_airports,
    accept_flights,
    reject_airports,
)
from skyledger.schemas import FLIGHT_SCHEMA, FLIGHT_KEY, PERIOD_SCHEMA

DISTANCE_TOLERANCE_MILES = 25

# The source's delay flags are defined at 15 minutes, regardless of the threshold the summaries use.
INCONSISTENCY_CONDITIONS = {
    "date_outside_period": "year(flight_date) != report_year OR month(flight_date) != report_month",
    "wrong_day_of_month": "day_of_month != day(flight_date)",
    "wrong_day_of_week": "day_of_week != weekday(flight_date) + 1",
    "wrong_departure_flag": "dep_del15 != CAST(dep_delay >= 15 AS int)",
    "wrong_arrival_flag": "arr_del15 != CAST(arr_delay >= 15 AS int)",
    "wrong_delay_minutes": "arr_delay IS NOT NULL AND arr_delay_minutes != greatest(arr_delay, 0)",
    "cancelled_with_arrival": "cancelled AND arr_delay IS NOT NULL",
    "code_without_cancellation": f"NOT cancelled AND NOT {blank('cancellation_code')}",
    "missing_arrival": "NOT cancelled AND NOT diverted AND arr_delay IS NULL",
}


def count_inconsistencies(flights: DataFrame) -> DataFrame:
    """Count the flights that fail each consistency check, per month. A flight may fail several checks."""
    counts = [
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in INCONSISTENCY_CONDITIONS.items()
    ]
    return flights.groupBy(*PERIOD_SCHEMA).agg(
        F.expr("count(*) AS accepted_rows"), *counts
    )


def find_duplicate_flights(raw_flights: DataFrame) -> DataFrame:
    """Find duplicates among accepted flights. ``distinct_outcomes`` above 1 means the duplicates conflict.

    Nearly all keys are unique, and distinct counts would shuffle each of those flights four times. Counting
    key hashes first leaves only a few candidates to validate and shuffle. A hash collision or a rejected
    row only adds a candidate and does not affect the result.
    """
    key_hash = F.xxhash64(
        *[F.expr(read_as(name, FLIGHT_SCHEMA[name])) for name in FLIGHT_KEY]
    )
    hashed = raw_flights.withColumn("key_hash", key_hash)
    duplicate_hashes = materialize(find_duplicate_keys(hashed, ["key_hash"], "holders"))
    # Materialize the candidates so that Spark does not push validation down below the join.
    candidates = materialize(hashed.join(duplicate_hashes, "key_hash", "left_semi"))
    return find_duplicate_keys(
        accept_flights(candidates),
        FLIGHT_KEY,
        "copies",
        F.count_distinct(month_index()).alias("periods_seen"),
        F.count_distinct(
            F.struct("dep_delay", "arr_delay", "cancelled", "diverted")
        ).alias("distinct_outcomes"),
    )


def find_missing_days(flights: DataFrame) -> DataFrame:
    """Find runs of consecutive days with no flights, for each carrier present in a month.

    A file truncated at a line boundary passes every other check, but leaves gaps that reach the end of the month.
    ``usual_daily_flights`` is the carrier's mean over the month's other days, and distinguishes data loss from
    a low-volume carrier. Flights dated outside their reporting month do not count towards any day.
    """
    carrier_key = [*PERIOD_SCHEMA, "reporting_airline"]
    # Add a sentinel day 0 for every carrier so that a gap at the start of the month needs no special case.
    day_sql = (
        f"if({INCONSISTENCY_CONDITIONS['date_outside_period']}, 0, day(flight_date))"
    )
    daily_counts = (
        flights.groupBy(*carrier_key, F.expr(day_sql).alias("day"))
        .count()
        .selectExpr(*carrier_key, "explode(array(0, day)) AS day", "count")
    )
    carrier_window = Window.partitionBy(*carrier_key)
    gap_end = F.coalesce(
        F.lead("day").over(carrier_window.orderBy("day")) - 1, days_in_month()
    )
    return daily_counts.select(
        *carrier_key,
        F.expr("day + 1 AS first_missing_day"),
        gap_end.alias("last_missing_day"),
        (gap_end - F.col("day")).alias("missing_days"),
        (gap_end == days_in_month()).alias("reaches_month_end"),
        F.avg(F.expr("if(day > 0, count, NULL)"))
        .over(carrier_window)
        .alias("usual_daily_flights"),
    ).filter("missing_days > 0")


def find_unmatched_codes(flights: DataFrame, raw_airports: DataFrame) -> DataFrame:
    """Find airport codes in ``flights`` that match no airport, with affected flight counts and the ``cause``."""
    code_counts = (
        flights.groupBy(*PERIOD_SCHEMA, *ROUTE_ENDPOINTS)
        .count()
        .selectExpr(
            *PERIOD_SCHEMA,
            "stack(2, origin, count, 0L, dest, 0L, count) AS (airport, leaving, arriving)",
        )
        .groupBy("airport")
        .agg(
            F.expr("sum(leaving) AS origin_flights"),
            F.expr("sum(arriving) AS destination_flights"),
            F.count_distinct(month_index()).alias("periods_seen"),
        )
    )
    reference_codes = (
        accept_airports(raw_airports)
        .selectExpr("iata AS tidied", "1 AS holders")
        .union(reject_airports(raw_airports).select(_normalize_code("iata"), F.lit(0)))
        .groupBy("tidied")
        .agg(F.expr("sum(holders) AS holders"))
    )
    cause_sql = """
        CASE WHEN holders > 1 THEN 'ambiguous'
             WHEN holders = 1 THEN 'spelling'
             WHEN holders = 0 THEN 'rejected_airport'
             ELSE 'not_listed'
        END"""
    return (
        code_counts.withColumn("tidied", _normalize_code("airport"))
        .join(reference_codes, "tidied", "left")
        .filter("(holders = 1 AND airport = tidied) IS NOT TRUE")
        .selectExpr(*code_counts.columns, f"{cause_sql} AS cause")
    )


def check_distances(
    flights: DataFrame,
    airports: DataFrame,
    tolerance_miles: float = DISTANCE_TOLERANCE_MILES,
) -> DataFrame:
    """Compare reported distances with great-circle distances between matched airports, to detect errors in either."""
    route_distances = enrich_with_airports(
        flights.groupBy(*ROUTE_ENDPOINTS, "distance").count(), airports
    )
    computed_distance = great_circle_miles(
        "origin_latitude", "origin_longitude", "dest_latitude", "dest_longitude"
    )
    exceeds_tolerance = (
        F.abs(F.col("distance") - F.col("great_circle_miles")) > tolerance_miles
    )
    return (
        route_distances.filter("origin_airport_matched AND dest_airport_matched")
        .withColumn("great_circle_miles", computed_distance)
        .groupBy("origin", F.col("dest").alias("destination"), "great_circle_miles")
        .agg(
            F.expr("min(distance) AS min_distance_miles"),
            F.expr("max(distance) AS max_distance_miles"),
            F.expr("sum(count) AS scheduled_flights"),
            F.sum(F.when(exceeds_tolerance, F.col("count")).otherwise(0)).alias(
                "suspect_flights"
            ),
        )
    )


def _normalize_code(column: str) -> Column:
    """Trim a code and uppercase only its ASCII letters; ``upper`` could turn non-ASCII letters into valid codes."""
    return F.translate(F.trim(column), ascii_lowercase, ascii_uppercase)
