"""Detects rates that deviate significantly from their baseline.

``z_score`` is the deviation in standard errors. Flights are pre-aggregated by month or day, so window functions
run over periods rather than individual flights.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.text import blank
from skyledger.schemas import PERIOD_SCHEMA, RAW_FLIGHT_SCHEMA, require_columns

# With fewer daily departures than this, a few delays would be enough to flag a disruption.
DISRUPTION_MINIMUM_DEPARTURES = 10
DISRUPTION_Z_SCORE = 3.0


def blank_column_drift(raw_flights: DataFrame) -> DataFrame:
    """Compare each source column's monthly share of blank values with the previous available month.

    Many columns are optional, so one that the source stops populating passes validation and silently leaves gaps
    in the summaries. The z-score is null for the first month, and when both months are 0% or both 100% blank.
    """
    require_columns(raw_flights, PERIOD_SCHEMA | RAW_FLIGHT_SCHEMA, "Raw flights")
    blank_counts_sql = ", ".join(
        f"'{name}', count_if({blank(name)})" for name in RAW_FLIGHT_SCHEMA
    )
    prev_counts = F.lag(F.struct("raw_rows", "blank_rows")).over(
        Window.partitionBy("column_name").orderBy(*PERIOD_SCHEMA)
    )
    pooled_share = "((blank_rows + before.blank_rows) / (raw_rows + before.raw_rows))"
    standard_error = f"sqrt({pooled_share} * (1 - {pooled_share}) * (1 / raw_rows + 1 / before.raw_rows))"
    return (
        raw_flights.groupBy(*PERIOD_SCHEMA)
        .agg(
            F.expr("count(*) AS raw_rows"), F.expr(f"map({blank_counts_sql}) AS blanks")
        )
        .selectExpr(
            *PERIOD_SCHEMA, "raw_rows", "explode(blanks) AS (column_name, blank_rows)"
        )
        .withColumn("before", prev_counts)
        .selectExpr(
            *PERIOD_SCHEMA,
            "column_name",
            "raw_rows",
            "blank_rows",
            "blank_rows / raw_rows AS blank_share",
            "before.blank_rows / before.raw_rows AS previous_blank_share",
            f"try_divide(blank_share - previous_blank_share, {standard_error}) AS z_score",
        )
    )


def detect_disruption_days(
    tallies: DataFrame,
    min_departures: int = DISRUPTION_MINIMUM_DEPARTURES,
    min_z_score: float = DISRUPTION_Z_SCORE,
) -> DataFrame:
    """Find days when an airport's rate of delayed or cancelled departures is far above its rate on other days.

    ``disrupted_airports`` counts the airports flagged on the same date, which distinguishes local disruptions
    from network-wide ones.
    """
    daily_counts = tallies.groupBy(F.col("origin").alias("airport"), "flight_date").agg(
        F.expr("sum(scheduled_flights) AS scheduled_departures"),
        F.expr("sum(cancelled_flights + delayed_departures) AS disrupted_departures"),
    )
    scheduled = F.col("scheduled_departures")
    disrupted = F.col("disrupted_departures")
    rate = F.col("usual_rate")
    other_scheduled, other_disrupted = (
        F.sum(count).over(Window.partitionBy("airport")) - count
        for count in (scheduled, disrupted)
    )
    # Apply Laplace smoothing so that a baseline with no disruptions does not produce an infinite z-score.
    baseline_rate = F.when(
        other_scheduled > 0, (other_disrupted + 1) / (other_scheduled + 2)
    )
    return (
        daily_counts.withColumn("usual_rate", baseline_rate)
        .withColumn(
            "z_score",
            (disrupted - scheduled * rate) / F.sqrt(scheduled * rate * (1 - rate)),
        )
        .filter((scheduled >= min_departures) & (F.round("z_score", 9) >= min_z_score))
        .withColumn(
            "disrupted_airports", F.count("*").over(Window.partitionBy("flight_date"))
        )
    )
