"""Forecasts each airport's monthly departure delay rate.

The forecast is the seasonal rate for the calendar month times an airport factor: the ratio of its observed
delays to those expected at network-wide rates. Both terms are shrunk towards a neutral prior, so that sampling
noise at small airports is not mistaken for a trend.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.execution import materialize_with_metrics
from skyledger.functions.calendar import month_index, distinct_periods_agg
from skyledger.models.holdout import split_periods
from skyledger.operators.measures import summarize
from skyledger.schemas import PERIOD_SCHEMA

HELD_OUT_MONTHS = 3

# Prior strengths, expressed as pseudo-counts.
_SEASON_PRIOR_RESULTS = 200
_AIRPORT_PRIOR_DELAYS = 15

# Half-life of the exponential decay used to weight an airport's monthly history.
_HALF_LIFE_MONTHS = 18


def backtest_departure_delays(
    tallies: DataFrame, held_out_months: int = HELD_OUT_MONTHS
) -> DataFrame:
    """Return ``actual_rate`` for the latest months alongside a ``forecast_rate`` fitted on earlier months."""
    count_cols = ["departure_result_flights", "delayed_departures"]
    monthly = summarize(
        tallies, [*PERIOD_SCHEMA, F.col("origin").alias("airport")], count_cols
    )
    monthly, metrics = materialize_with_metrics(monthly, periods=distinct_periods_agg())
    is_training, is_held_out = split_periods(metrics["periods"], held_out_months)
    monthly = monthly.filter("departure_result_flights > 0")
    actuals = monthly.filter(is_held_out).selectExpr(
        *PERIOD_SCHEMA,
        "airport",
        "departure_result_flights",
        "delayed_departures / departure_result_flights AS actual_rate",
    )
    return forecast_departure_delays(monthly.filter(is_training), actuals)


def forecast_departure_delays(history: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``forecast_rate`` to each month and airport in ``targets``, dropping airports with no history.

    ``history`` holds departure counts per period and airport, as in the airport summary.
    """
    rate_sql = "try_divide(sum(delayed_departures), sum(departure_result_flights))"
    overall_rate, last_month = history.select(
        F.expr(rate_sql), F.max(month_index())
    ).first()
    overall_rate = F.lit(overall_rate).cast("double")

    month_rate = (
        F.sum("delayed_departures") + _SEASON_PRIOR_RESULTS * overall_rate
    ) / (F.sum("departure_result_flights") + _SEASON_PRIOR_RESULTS)
    seasonal_rates = history.groupBy("report_month").agg(month_rate.alias("month_rate"))

    weight = F.pow(0.5, (F.lit(last_month) - month_index()) / _HALF_LIFE_MONTHS)
    observed = F.sum(weight * F.col("delayed_departures")) + _AIRPORT_PRIOR_DELAYS
    expected = (
        F.sum(weight * F.col("departure_result_flights") * F.col("network_rate"))
        + _AIRPORT_PRIOR_DELAYS
    )
    network_rates = history.groupBy(*PERIOD_SCHEMA).agg(
        F.expr(f"{rate_sql} AS network_rate")
    )
    factors = (
        history.join(network_rates, list(PERIOD_SCHEMA))
        .groupBy("airport")
        .agg((observed / expected).alias("factor"))
    )

    forecast = F.least(
        F.coalesce("month_rate", overall_rate) * F.col("factor"), F.lit(1.0)
    )
    return (
        targets.join(factors, "airport")
        .join(seasonal_rates, "report_month", "left")
        .select(*targets.columns, forecast.alias("forecast_rate"))
    )
