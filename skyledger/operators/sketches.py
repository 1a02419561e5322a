"""Estimates non-additive metrics using mergeable sketches of bounded size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.schemas import PERIOD_SCHEMA

QUANTILES = {"p50_minutes": 0.5, "p90_minutes": 0.9, "p99_minutes": 0.99}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# 2 ** 14 registers: at most about 16 kB per sketch, with a standard error below 1%.
HLL_REGISTER_BITS = 14

HEAVY_ROUTE_SHARE = 0.002


def compute_delay_quantiles(flights: DataFrame) -> DataFrame:
    """Estimate the median and tail arrival delays per year, carrier and destination."""
    group_keys = ["report_year", "reporting_airline", "destination"]
    # NaN sorts above all numbers, but the sketch cannot order it. Replace it with infinity and count it separately.
    delay_sql = "nanvl(arr_delay, double('Infinity'))"
    estimates_sql = f"percentile_approx({delay_sql}, array{tuple(QUANTILES.values())}, {QUANTILE_ACCURACY})"
    quantile_exprs = [
        f"""if({quantile} * arrival_result_flights > numbers, double('NaN'), least(estimates[{index}], greatest_number))
            AS {name}"""
        for index, (name, quantile) in enumerate(QUANTILES.items())
    ]
    return (
        flights.filter("NOT cancelled AND arr_delay IS NOT NULL")
        .withColumnRenamed("dest", "destination")
        .groupBy(*group_keys)
        .agg(
            F.expr("count(*) AS arrival_result_flights"),
            F.expr("count_if(NOT isnan(arr_delay)) AS numbers"),
            F.expr("max(nanvl(arr_delay, NULL)) AS greatest_number"),
            F.expr(f"{estimates_sql} AS estimates"),
        )
        .selectExpr(*group_keys, "arrival_result_flights", *quantile_exprs)
    )


def build_connectivity_sketches(flights: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of destinations and services, with one row per month and airport."""
    service_keys = ["reporting_airline", "flight_number", "dest"]
    # Pre-aggregate: a service flies many times a month, and counting is far cheaper than updating a sketch.
    service_counts = flights.groupBy(
        *PERIOD_SCHEMA, F.col("origin").alias("airport"), *service_keys
    ).count()
    return service_counts.groupBy(*PERIOD_SCHEMA, "airport").agg(
        F.expr("sum(count) AS scheduled_departures"),
        F.hll_sketch_agg("dest", HLL_REGISTER_BITS).alias("destinations"),
        F.hll_sketch_agg(F.xxhash64(*service_keys), HLL_REGISTER_BITS).alias(
            "services"
        ),
    )


def estimate_yearly_connectivity(sketches: DataFrame) -> DataFrame:
    """Estimate each airport's distinct destinations and services per year by merging its monthly sketches."""
    return sketches.groupBy("report_year", "airport").agg(
        F.expr("sum(scheduled_departures) AS scheduled_departures"),
        F.expr("count(*) AS active_months"),
        F.hll_sketch_estimate(F.hll_union_agg("destinations")).alias(
            "approx_destinations"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("services")).alias("approx_services"),
    )


def find_heavy_delay_routes(
    tallies: DataFrame, minimum_share: float = HEAVY_ROUTE_SHARE
) -> DataFrame:
    """Find the routes that account for at least ``minimum_share`` of a year's delayed flights.

    The counts are exact: one counter per route is no larger than a frequency sketch of useful accuracy and
    needs no second pass over the flights.
    """
    route_delays = (
        tallies.filter("delayed_flights > 0")
        .groupBy("report_year", "origin", F.col("dest").alias("destination"))
        .agg(F.expr("sum(delayed_flights) AS approx_delayed_flights"))
    )
    yearly_total = F.sum("approx_delayed_flights").over(
        Window.partitionBy("report_year")
    )
    is_heavy_hitter = (
        F.col("approx_delayed_flights") / F.col("all_delayed_flights") >= minimum_share
    )
    return route_delays.withColumn("all_delayed_flights", yearly_total).filter(
        is_heavy_hitter
    )
