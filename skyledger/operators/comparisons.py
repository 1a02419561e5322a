"""Like-for-like comparisons across periods, data revisions and carriers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.measures import (
    roll_up,
    measure,
    build_measure_aggregates,
    require_positive_threshold,
    summarize,
    with_additive_measures,
)
from skyledger.schemas import FLIGHT_KEY, PERIOD_SCHEMA

SWEEP_THRESHOLDS_MINUTES = (5, 15, 30, 60, 120, 180)

# Non-key columns compared when diffing flight records.
REPORTED_FIELDS = (
    "crs_dep_time",
    "dep_delay",
    "arr_delay",
    "cancelled",
    "cancellation_code",
    "diverted",
    "distance",
)


def reissue_impact(old_flights: DataFrame, new_flights: DataFrame) -> DataFrame:
    """Report how each carrier's monthly measures would change if ``new_flights`` replaced ``old_flights``."""
    measures_by_suffix = {
        "scheduled": "scheduled_flights",
        "delayed": "delayed_flights",
        "cancelled": "cancelled_flights",
        "delay_rate": "arrival_delay_rate",
        "results": "arrival_result_flights",
    }
    combined = old_flights.withColumn("side", F.lit("old")).unionByName(
        new_flights.withColumn("side", F.lit("new"))
    )
    measure_specs = {
        f"{side}_{suffix}": (name, side)
        for suffix, name in measures_by_suffix.items()
        for side in ("old", "new")
    }
    is_unchanged = " AND ".join(
        f"old_{suffix} <=> new_{suffix}" for suffix in measures_by_suffix
    )
    change_sql = f"""
        CASE WHEN old_scheduled = 0 THEN 'added'
             WHEN new_scheduled = 0 THEN 'removed'
             ELSE if({is_unchanged}, 'unchanged', 'changed')
        END"""
    group_cols = [*PERIOD_SCHEMA, "reporting_airline"]
    return (
        with_additive_measures(combined)
        .groupBy(*group_cols)
        .agg(
            *[
                measure(name, f"side = '{side}'", alias)
                for alias, (name, side) in measure_specs.items()
            ]
        )
        .selectExpr(*group_cols, f"{change_sql} AS change", *measure_specs)
        .drop("old_results", "new_results")
    )


def diff_flights(old_flights: DataFrame, new_flights: DataFrame) -> DataFrame:
    """Return the flights added, removed or corrected in ``new_flights``, with ``changed_fields`` for corrections.

    Identical records cancel out one for one, so a flight that only has fewer duplicates counts as removed.
    Uses two aggregations instead of a join, which would produce a Cartesian product of a flight's duplicates.
    """
    key_cols = [*PERIOD_SCHEMA, *FLIGHT_KEY]
    combined = old_flights.withColumn("gain", F.lit(-1)).unionByName(
        new_flights.withColumn("gain", F.lit(1))
    )
    changed_field_exprs = [
        f"if(min({name}) != max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
        for name in REPORTED_FIELDS
    ]
    return (
        combined.groupBy(*key_cols, *REPORTED_FIELDS)
        .agg(F.expr("sum(gain) AS gain"))
        .filter("gain != 0")
        .groupBy(*key_cols)
        .agg(
            F.expr("sum(greatest(-gain, 0)) AS withdrawn_rows"),
            F.expr("sum(greatest(gain, 0)) AS new_rows"),
            F.expr(f"concat_ws(',', {', '.join(changed_field_exprs)}) AS differing"),
        )
        .selectExpr(
            "* EXCEPT (differing)",
            "CASE WHEN withdrawn_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'corrected' END AS change",
            "if(change = 'corrected', differing, NULL) AS changed_fields",
        )
    )


def compare_year_over_year(additive_measures: DataFrame) -> DataFrame:
    """Compare each carrier with its previous year, using only the months loaded in both years."""
    aligned_months = _align_year_over_year(additive_measures)
    month_window = (
        Window.partitionBy("report_year").orderBy("report_month").rangeBetween(0, 0)
    )
    is_common = F.max("is_current").over(month_window) & ~F.min("is_current").over(
        month_window
    )
    common_month_count = F.size(
        F.collect_set("report_month").over(Window.partitionBy("report_year"))
    )
    aggregates = [
        measure(name, condition, prefix + name)
        for name in ("scheduled_flights", "arrival_delay_rate", "cancellation_rate")
        for prefix, condition in (("", "is_current"), ("previous_", "NOT is_current"))
    ]
    return (
        aligned_months.withColumn("is_common", is_common)
        .filter("is_common")
        .withColumn("common_months", common_month_count)
        .groupBy("report_year", "reporting_airline", "common_months")
        .agg(*aggregates)
    )


def decompose_delay_rate(additive_measures: DataFrame) -> DataFrame:
    """Decompose each month's year-over-year change in arrival delay rate into two effects per carrier.

    ``rate_effect`` comes from the carrier's own delay rate, and ``mix_effect`` from its share of arrival results
    (Kitagawa, 1955). A carrier that flew in only one of the years has no rate effect. Summed over a month's
    carriers, the two effects equal the total change.
    """
    conditions_by_prefix = {"": "is_current", "previous_": "NOT is_current"}
    aggregates = [
        measure(name, condition, prefix + name)
        for name in ("arrival_result_flights", "arrival_delay_rate")
        for prefix, condition in conditions_by_prefix.items()
    ]
    result_counts = {
        f"{prefix}result_share": F.col(f"{prefix}arrival_result_flights")
        for prefix in conditions_by_prefix
    }
    period_window = Window.partitionBy(*PERIOD_SCHEMA)
    shares = [
        F.try_divide(count, F.sum(count).over(period_window)).alias(name)
        for name, count in result_counts.items()
    ]
    rate = "arrival_delay_rate"
    previous_rate = "previous_arrival_delay_rate"
    mean_rate = f"coalesce(({rate} + {previous_rate}) / 2, {rate}, {previous_rate})"
    return (
        _align_year_over_year(additive_measures.filter("arrival_result_flights > 0"))
        .groupBy(*PERIOD_SCHEMA, "reporting_airline")
        .agg(*aggregates)
        .select(*PERIOD_SCHEMA, "reporting_airline", *shares, rate, previous_rate)
        .dropna(subset=list(result_counts))
        .selectExpr(
            "*",
            f"(result_share + previous_result_share) / 2 * coalesce({rate} - {previous_rate}, 0) AS rate_effect",
            f"(result_share - previous_result_share) * {mean_rate} AS mix_effect",
        )
    )


def threshold_sweep(
    flights: DataFrame, thresholds: Sequence[int] = SWEEP_THRESHOLDS_MINUTES
) -> DataFrame:
    """Compute each carrier's monthly delay rate and rank for every threshold in a single pass over the flights."""
    require_positive_threshold(min(thresholds))
    group_cols = [*PERIOD_SCHEMA, "reporting_airline"]
    map_entries = ", ".join(
        f"{minutes:d}, count_if(arr_delay >= {minutes:d})"
        for minutes in sorted(set(thresholds))
    )
    rank_window = Window.partitionBy(*PERIOD_SCHEMA, "threshold_minutes").orderBy(
        "arrival_delay_rate"
    )
    return (
        flights.filter("NOT cancelled AND arr_delay IS NOT NULL")
        .groupBy(*group_cols)
        .agg(
            F.expr("count(*) AS arrival_result_flights"),
            F.expr(f"map({map_entries}) AS delayed"),
        )
        .selectExpr("*", "explode(delayed) AS (threshold_minutes, delayed_flights)")
        .select(
            *group_cols,
            "threshold_minutes",
            "arrival_result_flights",
            "delayed_flights",
        )
        .withColumn(
            "arrival_delay_rate", F.expr("delayed_flights / arrival_result_flights")
        )
        .withColumn("carrier_rank", F.rank().over(rank_window))
    )


def compute_route_adjusted_delay(additive_measures: DataFrame) -> DataFrame:
    """Compare each carrier's delayed flights per year with the number expected for its routes and months."""
    route_key = [*PERIOD_SCHEMA, "origin", "dest"]
    count_measures = ["arrival_result_flights", "delayed_flights"]
    route_window = Window.partitionBy(*route_key)
    baseline_rate = F.sum("delayed_flights").over(route_window) / F.sum(
        "arrival_result_flights"
    ).over(route_window)
    return (
        summarize(additive_measures, [*route_key, "reporting_airline"], count_measures)
        .filter("arrival_result_flights > 0")
        .withColumn("usual_rate", baseline_rate)
        .groupBy("report_year", "reporting_airline")
        .agg(
            *build_measure_aggregates(count_measures),
            F.expr(
                "sum(usual_rate * arrival_result_flights) AS expected_delayed_flights"
            ),
        )
        .withColumn(
            "delay_ratio", F.try_divide("delayed_flights", "expected_delayed_flights")
        )
    )


def _align_year_over_year(additive_measures: DataFrame) -> DataFrame:
    """Emit each carrier-month twice: as the current period in its own year and as the prior period in the next."""
    return roll_up(additive_measures, [*PERIOD_SCHEMA, "reporting_airline"]).selectExpr(
        "* EXCEPT (report_year)",
        "stack(2, report_year, true, try_add(report_year, 1), false) AS (report_year, is_current)",
    )
