"""Dashboard queries for every saved filter, computed from the monthly summaries."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.execution import materialize
from skyledger.operators import dashboard
from skyledger.operators.catalog import SUMMARIES
from skyledger.queries import inputs, summaries
from skyledger.schemas import PERIOD_SCHEMA
from skyledger.sources.tables import read_table


def dashboard_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return the KPIs and the data for all six charts per filter, scanning the flights only once."""
    measures_df = materialize(
        inputs.load_route_measures(
            spark, folder, ["reporting_airline", "cancellation_code"]
        )
    )
    summary_dfs = {
        name: SUMMARIES[name].build(measures_df, PERIOD_SCHEMA)
        for name in dashboard.PANEL_SUMMARIES
    }
    # Materialize month_summary because three panels read it; the other summaries are each read once.
    summary_dfs["month_summary"] = materialize(summary_dfs["month_summary"])
    return dashboard.build_panels(summary_dfs, _read_filters(spark, folder))


def period_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return volume, delay and cancellation KPIs for each filter's year, month or season."""
    return dashboard.period_kpis(
        summaries.month_summary(spark, folder), _read_filters(spark, folder)
    )


def period_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the loaded calendar months for each filter."""
    return dashboard.period_coverage(
        summaries.month_summary(spark, folder), _read_filters(spark, folder)
    )


def carrier_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return carrier reliability metrics for each filter's period."""
    return dashboard.carrier_performance(
        summaries.carrier_summary(spark, folder), _read_filters(spark, folder)
    )


def airport_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return arrivals, delay rate and cancellation rate per airport for each filter's period."""
    return dashboard.airport_performance(
        summaries.airport_summary(spark, folder), _read_filters(spark, folder)
    )


def busiest_airports(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 40 airports by arrivals for each filter."""
    return dashboard.busiest_airports(
        summaries.airport_summary(spark, folder), _read_filters(spark, folder)
    )


def route_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Return flight counts and coordinates per route for each filter."""
    return dashboard.route_traffic(
        summaries.route_summary(spark, folder), _read_filters(spark, folder)
    )


def busiest_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each filter's 100 busiest routes with line widths, excluding any that cannot be mapped."""
    return dashboard.busiest_routes(
        summaries.route_summary(spark, folder), _read_filters(spark, folder)
    )


def cancellation_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Return cancellations by reason for each filter, with display labels."""
    cancellations_df = summaries.cancellation_summary(spark, folder)
    return dashboard.cancellation_reasons(
        cancellations_df, _read_filters(spark, folder)
    )


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the arrival delay rate for every loaded month."""
    return dashboard.monthly_trend(summaries.month_summary(spark, folder))


def yearly_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Return each year's delay and cancellation rates across all of its loaded months."""
    return dashboard.yearly_comparison(summaries.month_summary(spark, folder))


def filter_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sorted options for each dashboard filter, plus the default year."""
    return dashboard.filter_domains(inputs.load_flights(spark, folder))


def summary_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 10,000 monthly airport documents for each filter, ordered by period and airport."""
    documents_df = dashboard.look_up_airports(
        summaries.airport_summary(spark, folder), _read_filters(spark, folder)
    )
    metric_columns = [
        "scheduled_departures",
        "scheduled_arrivals",
        "arrival_delay_rate",
    ]
    return documents_df.select(
        "filter_id",
        "sort_order",
        *PERIOD_SCHEMA,
        "airport",
        "airport_name",
        *metric_columns
    )


def _read_filters(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dashboard_filters")
