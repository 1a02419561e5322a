"""Queries that train models on the accepted flights."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.models.forecast import backtest_departure_delays
from skyledger.models.peer_groups import assign_peer_groups
from skyledger.models.regression import fit_arrival_delay
from skyledger.models.risk import cancellation_risk, delay_risk
from skyledger.queries import inputs
from skyledger.schemas import FLIGHT_KEY, PERIOD_SCHEMA


def delay_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict arrival delay probability per flight for the latest six months, training on earlier months."""
    predictions_df = delay_risk(inputs.load_flights(spark, folder))
    return predictions_df.select(
        *PERIOD_SCHEMA, *FLIGHT_KEY, "is_delayed", "delay_probability"
    )


def cancellation_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict cancellation probability per flight for the latest six months, training on earlier months."""
    predictions_df = cancellation_risk(inputs.load_flights(spark, folder))
    return predictions_df.select(
        *PERIOD_SCHEMA, *FLIGHT_KEY, "cancelled", "cancellation_probability"
    )


def arrival_delay_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Regress arrival delay on departure delay and distance per carrier to measure in-flight delay recovery."""
    return fit_arrival_delay(inputs.load_flights(spark, folder))


def airport_peer_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster airports into four peer groups by size, connectivity and reliability."""
    return assign_peer_groups(inputs.load_flight_measures(spark, folder))


def airport_delay_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest a three-month forecast of each airport's departure delay rate against actuals."""
    return backtest_departure_delays(inputs.load_flight_measures(spark, folder))
