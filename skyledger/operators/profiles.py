"""Additional breakdowns of the punctuality measures: by filter dimension, time of day, carrier share and week."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.calendar import season
from skyledger.functions.text import trimmed_or_unknown
from skyledger.operators.measures import roll_up, build_measure_aggregates, summarize
from skyledger.operators.summaries import PUNCTUALITY_MEASURES
from skyledger.schemas import PERIOD_SCHEMA

_DEPARTURE_COUNTS = (
    "scheduled_departures",
    "cancelled_departures",
    "departure_result_flights",
    "delayed_departures",
)


def build_performance_cube(additive_measures: DataFrame) -> DataFrame:
    """Compute KPIs for every combination of year, season, carrier and origin; a null dimension means all values.

    The cube expands its input sixteenfold, so flights are first pre-aggregated to its finest grain.
    """
    dimensions = ["report_year", "season", "reporting_airline", "origin"]
    pre_aggregated = roll_up(
        additive_measures.withColumn("season", season()), dimensions
    )
    return pre_aggregated.cube(*dimensions).agg(
        *build_measure_aggregates(
            name for name in PUNCTUALITY_MEASURES if name != "operated_flights"
        )
    )


def build_departure_time_profile(additive_measures: DataFrame) -> DataFrame:
    """Summarize departures and delays by origin, day of week and departure time block."""
    time_block = F.expr(trimmed_or_unknown("dep_time_blk")).alias("time_block")
    measure_names = [
        *_DEPARTURE_COUNTS,
        "average_departure_delay_minutes",
        "departure_delay_rate",
    ]
    return summarize(
        additive_measures, ["origin", "day_of_week", time_block], measure_names
    )


def compute_carrier_shares(flights: DataFrame) -> DataFrame:
    """Compute each origin's monthly top carrier and ``concentration`` (Herfindahl index: the sum of squared shares)."""
    group_cols = [*PERIOD_SCHEMA, "airport"]
    return (
        flights.withColumnRenamed("origin", "airport")
        .groupBy(*group_cols, "reporting_airline")
        .count()
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(count) AS scheduled_departures"),
            F.expr("count(*) AS unique_carriers"),
            F.expr(
                "min(struct(-count, reporting_airline)).reporting_airline AS top_carrier"
            ),
            F.expr("max(count) / sum(count) AS top_carrier_share"),
            F.expr("sum(pow(count, 2)) / pow(sum(count), 2) AS concentration"),
        )
    )


def compute_rolling_reliability(additive_measures: DataFrame) -> DataFrame:
    """Compute daily departures per origin, with rolling rates over that day and the six preceding calendar days.

    The window runs over daily aggregates rather than flights, so hub airports cause no skew.
    """
    rolling_window = (
        Window.partitionBy("origin")
        .orderBy(F.unix_date("flight_date"))
        .rangeBetween(-6, 0)
    )
    rolling_sums = {
        name: F.sum(name).over(rolling_window) for name in _DEPARTURE_COUNTS
    }
    return summarize(
        additive_measures, ["origin", "flight_date"], _DEPARTURE_COUNTS
    ).select(
        "origin",
        "flight_date",
        "scheduled_departures",
        "delayed_departures",
        "cancelled_departures",
        rolling_sums["scheduled_departures"].alias("week_departures"),
        F.try_divide(
            rolling_sums["delayed_departures"], rolling_sums["departure_result_flights"]
        ).alias("week_delay_rate"),
        (
            rolling_sums["cancelled_departures"] / rolling_sums["scheduled_departures"]
        ).alias("week_cancellation_rate"),
    )
