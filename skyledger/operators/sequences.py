"""Window-based analysis of consecutive months and flight legs.

Each operator first aggregates flights to one row per month or leg, so window partitions stay small even if
the data is skewed towards one service or flight number.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.execution import materialize_with_metrics
from skyledger.functions.calendar import (
    has_scheduled_departure,
    month_index,
    period_from_index,
    scheduled_departure,
)
from skyledger.operators.measures import DELAY_THRESHOLD_MINUTES
from skyledger.schemas import PERIOD_SCHEMA

CHRONIC_MINIMUM_FLIGHTS = 10


def find_chronic_delay_streaks(
    tallies: DataFrame, minimum_flights: int = CHRONIC_MINIMUM_FLIGHTS
) -> DataFrame:
    """Find streaks of consecutive months in which most flights of a service were delayed or cancelled."""
    service_keys = ["reporting_airline", "flight_number", "origin", "dest"]
    chronic_months = (
        tallies.groupBy(*service_keys, month_index().alias("month"))
        .agg(
            F.expr("sum(scheduled_flights) AS scheduled"),
            F.expr("sum(cancelled_flights + delayed_flights) AS disrupted"),
        )
        .filter(f"scheduled >= {minimum_flights:d} AND 2 * disrupted > scheduled")
    )
    # Gaps and islands: the month index minus the row number is constant within a streak, so it identifies the streak.
    streak_id = F.col("month") - F.row_number().over(
        Window.partitionBy(*service_keys).orderBy("month")
    )
    first_period = period_from_index("min(month)")
    return (
        chronic_months.withColumn("streak", streak_id)
        .groupBy(*service_keys, "streak")
        .agg(
            first_period["report_year"].alias("first_year"),
            first_period["report_month"].alias("first_month"),
            F.expr("CAST(count(*) AS int) AS streak_months"),
            F.expr("sum(scheduled) AS scheduled_flights"),
            F.expr("sum(disrupted) AS disrupted_flights"),
        )
        .drop("streak")
    )


def compute_delay_propagation(
    flights: DataFrame, threshold_minutes: int = DELAY_THRESHOLD_MINUTES
) -> DataFrame:
    """Compute how often a flight's next leg departs late after a late arrival, and after an on-time arrival."""
    flight_keys = ["reporting_airline", "flight_number", "flight_date"]
    leg_keys = ["departure", "origin", "dest"]
    legs = (
        flights.filter("NOT cancelled")
        .filter(has_scheduled_departure())
        .withColumn("departure", scheduled_departure())
        .groupBy(*flight_keys, *leg_keys)
        .agg(
            F.expr(f"max(dep_delay) >= {threshold_minutes:d} AS left_late"),
            F.expr(f"max(arr_delay) >= {threshold_minutes:d} AS arrived_late"),
        )
    )
    leg_window = Window.partitionBy(*flight_keys).orderBy(*leg_keys)
    inbound_columns = {
        "came_to": F.lag("dest").over(leg_window),
        "came_late": F.lag("arrived_late").over(leg_window),
    }
    return (
        legs.withColumns(inbound_columns)
        .filter("came_to = origin AND came_late IS NOT NULL AND left_late IS NOT NULL")
        .groupBy("reporting_airline", F.col("origin").alias("airport"))
        .agg(
            F.expr("count(*) AS connections"),
            F.expr("count_if(came_late) AS late_inbound"),
            F.expr("count_if(came_late AND left_late) AS knock_on"),
            F.expr(
                "avg(CAST(left_late AS int)) FILTER (WHERE came_late) AS knock_on_rate"
            ),
            F.expr(
                "avg(CAST(left_late AS int)) FILTER (WHERE NOT came_late) AS baseline_rate"
            ),
        )
    )


def detect_network_changes(flights: DataFrame) -> DataFrame:
    """Find the routes that each carrier opened or dropped from one loaded month to the next."""
    route_keys = ["reporting_airline", "origin", "destination"]
    by_route_month = flights.withColumnRenamed("dest", "destination").groupBy(
        *route_keys, month_index().alias("month")
    )
    monthly_routes, metrics = materialize_with_metrics(
        by_route_month.agg(F.expr("count(*) AS scheduled_flights")),
        months=F.sort_array(F.collect_set("month")),
    )
    # Number the loaded months from 1, so that those separated only by missing months count as consecutive.
    loaded_months = F.lit(metrics["months"]).cast("array<bigint>")
    month_position = F.array_position(loaded_months, F.col("month")).cast("int")
    route_window = Window.partitionBy(*route_keys).orderBy("month")
    is_opened = (
        F.lag(month_position, default=0).over(route_window) != month_position - 1
    )
    is_dropped_next = (
        ~F.lead(month_position).over(route_window).eqNullSafe(month_position + 1)
    )
    return (
        monthly_routes.withColumn("opened_in", F.when(is_opened, F.col("month")))
        .withColumn(
            "dropped_in",
            F.when(
                is_dropped_next, F.try_element_at(loaded_months, month_position + 1)
            ),
        )
        .selectExpr(
            "*",
            "stack(2, 'opened', opened_in, 'dropped', dropped_in) AS (change, changed_in)",
        )
        .filter("changed_in IS NOT NULL")
        .withColumns(period_from_index("changed_in"))
        .select(*PERIOD_SCHEMA, *route_keys, "change", "scheduled_flights")
    )
