"""Monthly summaries and scores, computed on demand from raw flights without being stored."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.execution import materialize
from skyledger.functions.calendar import season
from skyledger.operators import summaries
from skyledger.operators.catalog import SUMMARIES
from skyledger.operators.measures import summarize, with_additive_measures
from skyledger.operators.reconciliation import reconcile
from skyledger.operators.scores import compute_airport_scores, compute_route_scores
from skyledger.queries import inputs
from skyledger.schemas import PERIOD_SCHEMA


def carrier_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate volume, punctuality and cancellations by carrier and month."""
    return summaries.carrier_summary(inputs.load_flight_measures(spark, folder))


def month_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate volume, punctuality and cancellations by month, and add each month's season."""
    return summaries.month_summary(inputs.load_flight_measures(spark, folder))


def season_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up the loaded months to seasons, weighted by flight count."""
    return summaries.season_summary(inputs.load_flight_measures(spark, folder))


def airport_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate departure and arrival metrics by airport and month."""
    return summaries.airport_summary(inputs.load_route_measures(spark, folder))


def airport_connectivity(spark: SparkSession, folder: str) -> DataFrame:
    """Count departures, destinations and carriers by origin airport and month."""
    return summaries.airport_connectivity(
        inputs.load_route_measures(spark, folder, ["reporting_airline"])
    )


def route_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate volume, punctuality, cancellations and distance by directed route and month."""
    return summaries.route_summary(inputs.load_route_measures(spark, folder))


def cancellation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count cancellations by month and cancellation code, with each code's share of the monthly total."""
    return summaries.cancellation_summary(
        with_additive_measures(inputs.load_cancellations(spark, folder))
    )


def route_score(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly route scores from punctuality, completion and relative volume."""
    measures_df = inputs.load_flight_measures(spark, folder).withColumnRenamed(
        "dest", "destination"
    )
    return compute_route_scores(
        summarize(
            measures_df,
            [*PERIOD_SCHEMA, "origin", "destination"],
            summaries.PUNCTUALITY_MEASURES,
        )
    )


def airport_score(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly airport scores from punctuality, completion, connectivity and relative volume."""
    return compute_airport_scores(
        summaries.airport_summary_with_connectivity(
            inputs.load_route_measures(spark, folder)
        )
    )


def summary_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Run the monthly reconciliation checks that the nine summaries must pass before publishing."""
    measures_df = materialize(
        inputs.load_route_measures(
            spark, folder, ["reporting_airline", "cancellation_code"]
        )
    )
    control_totals_df = materialize(
        inputs.load_flights(spark, folder)
        .groupBy(*PERIOD_SCHEMA)
        .agg(
            F.expr("count(*) AS input_rows"),
            F.expr("count_if(cancelled) AS cancelled_flights"),
        )
        .withColumn("season", season())
        .withColumn(
            "season_input_rows",
            F.sum("input_rows").over(Window.partitionBy("report_year", "season")),
        )
    )
    summary_dfs = {
        name: summary.build(measures_df, PERIOD_SCHEMA)
        for name, summary in SUMMARIES.items()
    }
    month_seasons_df = control_totals_df.select(*PERIOD_SCHEMA, "season")
    summary_dfs["season_summary"] = summary_dfs["season_summary"].join(
        month_seasons_df, ["report_year", "season"]
    )
    return reconcile(summary_dfs, control_totals_df, PERIOD_SCHEMA)
