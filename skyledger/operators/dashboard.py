"""Dashboard KPIs and chart data, computed from monthly summaries rather than individual flights."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.calendar import month_index, month_name, season
from skyledger.operators.keys import with_row_numbers
from skyledger.operators.measures import build_measure_aggregates, summarize
from skyledger.operators.selections import (
    FILTER_FIELDS,
    HAS_MONTH,
    clear_filters,
    is_selected_airport,
    is_selected_carrier,
    is_selected_route,
    select_periods,
)
from skyledger.operators.summaries import RATE_MEASURES, to_additive_measures
from skyledger.schemas import PERIOD_SCHEMA

# The summaries that ``build_panels`` reads.
PANEL_SUMMARIES = (
    "month_summary",
    "carrier_summary",
    "cancellation_summary",
    "airport_summary",
    "route_summary",
)

MAX_CHART_AIRPORTS = 40
MAX_MAP_ROUTES = 100
MAX_LOOKUP_DOCUMENTS = 10_000

# The documented cancellation codes and their meanings.
CANCELLATION_REASONS = {
    "A": "Carrier",
    "B": "Weather",
    "C": "National air system",
    "D": "Security",
    "UNKNOWN": "Unknown",
}
UNDOCUMENTED_REASON = "Other / undocumented"

_KPI_COUNTS = [
    "scheduled_flights",
    "arrival_result_flights",
    "delayed_flights",
    "cancelled_flights",
]
_KPIS = (*_KPI_COUNTS, *RATE_MEASURES, "average_arrival_delay_minutes")
_HEADLINE_KPIS = ("scheduled_flights", *RATE_MEASURES, "average_arrival_delay_minutes")
_COORDINATES = (
    "origin_latitude",
    "origin_longitude",
    "destination_latitude",
    "destination_longitude",
)


def period_kpis(months: DataFrame, filters: DataFrame) -> DataFrame:
    """Compute KPIs over each filter's periods. A filter with no matches gets zero counts and null rates."""
    kpis = summarize(
        select_periods(to_additive_measures(months), filters), ["filter_id"], _KPIS
    )
    return (
        filters.select("filter_id")
        .join(kpis, "filter_id", "left")
        .fillna(0, _KPI_COUNTS)
    )


def period_coverage(months: DataFrame, filters: DataFrame) -> DataFrame:
    """List the calendar months loaded for each filter, so a partial year is not mistaken for a full one."""
    loaded_months = (
        select_periods(months, filters)
        .groupBy("filter_id")
        .agg(F.collect_set("report_month").alias("months"))
    )
    month_names = F.array_join(F.transform(F.sort_array("months"), month_name), ", ")
    return filters.join(loaded_months, "filter_id", "left").select(
        "filter_id",
        F.expr("coalesce(array_size(months), 0) AS loaded_months"),
        F.coalesce(month_names, F.lit("none")).alias("month_names"),
        F.expr(f"filter_year IS NOT NULL AND NOT ({HAS_MONTH}) AS whole_year_view"),
    )


def carrier_performance(carriers: DataFrame, filters: DataFrame) -> DataFrame:
    """Compute KPIs for each selected carrier."""
    selected = select_periods(to_additive_measures(carriers), filters).filter(
        is_selected_carrier()
    )
    return summarize(selected, ["filter_id", "reporting_airline"], _KPIS)


def airport_performance(airports: DataFrame, filters: DataFrame) -> DataFrame:
    """Compute arrival counts and rates for each selected airport. A missing name falls back to the airport code."""
    return (
        select_periods(to_additive_measures(airports), filters)
        .filter(is_selected_airport())
        .groupBy("filter_id", "airport")
        .agg(
            F.coalesce(_earliest_non_null("airport_name"), "airport").alias(
                "airport_name"
            ),
            *build_measure_aggregates(
                [
                    "scheduled_arrivals",
                    "arrival_delay_rate",
                    "arrival_cancellation_rate",
                ]
            ),
        )
    )


def busiest_airports(
    airports: DataFrame, filters: DataFrame, limit: int = MAX_CHART_AIRPORTS
) -> DataFrame:
    """Return the selected airports with the most arrivals."""
    order_cols = [F.desc("scheduled_arrivals"), "airport"]
    return _top_n_per_filter(
        airport_performance(airports, filters), "traffic_rank", order_cols, limit
    )


def route_traffic(routes: DataFrame, filters: DataFrame) -> DataFrame:
    """Return the flight count of each selected route, with origin and destination coordinates."""
    return (
        select_periods(routes, filters)
        .filter(is_selected_route())
        .groupBy("filter_id", "origin", "destination")
        .agg(
            *[_earliest_non_null(name).alias(name) for name in _COORDINATES],
            *build_measure_aggregates(["scheduled_flights"]),
        )
    )


def busiest_routes(
    routes: DataFrame, filters: DataFrame, limit: int = MAX_MAP_ROUTES
) -> DataFrame:
    """Return the top routes for the map. Routes missing coordinates are dropped after ranking and not replaced."""
    order_cols = [F.desc("scheduled_flights"), "origin", "destination"]
    drawable_routes = _top_n_per_filter(
        route_traffic(routes, filters), "traffic_rank", order_cols, limit
    ).dropna(subset=_COORDINATES)
    return drawable_routes.withColumn(
        "line_width", F.expr("least(1 + scheduled_flights / 500, 5)")
    )


def cancellation_reasons(cancellations: DataFrame, filters: DataFrame) -> DataFrame:
    """Count cancellations by reason over each filter's periods and add display labels."""
    when_clauses = " ".join(
        f"WHEN '{code}' THEN '{reason}'"
        for code, reason in CANCELLATION_REASONS.items()
    )
    selected = select_periods(cancellations, filters)
    return summarize(
        selected, ["filter_id", "cancellation_code"], ["cancelled_flights"]
    ).selectExpr(
        "*",
        f"CASE cancellation_code {when_clauses} ELSE '{UNDOCUMENTED_REASON}' END AS cancellation_reason",
        "cancellation_reason || ' (' || cancellation_code || ')' AS reason_label",
    )


def monthly_trend(months: DataFrame) -> DataFrame:
    """Return each month's arrival delay rate, labelled for a chart with one line per year.

    Row numbering moves all months to a single partition, but there are only twelve rows per year.
    """
    return months.select(
        *PERIOD_SCHEMA,
        F.row_number().over(Window.orderBy(*PERIOD_SCHEMA)).alias("month_order"),
        F.col("report_year").cast("string").alias("year_label"),
        month_name(F.col("report_month")).alias("month_name"),
        "arrival_delay_rate",
    )


def yearly_comparison(months: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Compute yearly delay and cancellation rates, unpivoted to one row per ``measure``."""
    return summarize(
        to_additive_measures(months), [*group_cols, "report_year"], RATE_MEASURES
    ).selectExpr(
        *group_cols,
        "CAST(report_year AS string) AS year_label",
        "stack(2, 'Arrival delay', arrival_delay_rate, 'Cancellation', cancellation_rate) AS (measure, rate)",
    )


def filter_domains(flights: DataFrame) -> DataFrame:
    """Return the sorted options for each filter, from flights or summaries. The latest year is the default."""
    dimensions = flights.select(
        *PERIOD_SCHEMA, "reporting_airline", "origin", "dest"
    ).distinct()
    dimension_values = dimensions.withColumn("season", season()).selectExpr("""stack(7,
            'year', CAST(report_year AS string), report_year,
            'month', CAST(report_month AS string), report_month,
            'season', season, 0,
            'carrier', reporting_airline, 0,
            'airport', origin, 0,
            'airport', dest, 0,
            'route', origin || '|' || dest, 0
        ) AS (dimension, value, number)""")
    options = with_row_numbers(
        dimension_values.dropna(subset="value").distinct(),
        ["dimension"],
        ["number", "value"],
    )
    return options.selectExpr(
        "dimension",
        "value",
        "CAST(place AS int) AS sort_order",
        "dimension = 'year' AND place = places AS is_default",
    )


def look_up_airports(
    documents: DataFrame, filters: DataFrame, limit: int = MAX_LOOKUP_DOCUMENTS
) -> DataFrame:
    """Return the first page of monthly airport documents for each filter, without ids and lineage."""
    selected = select_periods(documents, filters).filter(is_selected_airport())
    return _top_n_per_filter(
        selected.drop("document_id", "lineage", *FILTER_FIELDS),
        "sort_order",
        [*PERIOD_SCHEMA, "airport"],
        limit,
    )


# Maps each dashboard report to its source summary and the function that builds it from that summary and the filters.
REPORTS: Mapping[str, tuple[str, Callable[[DataFrame, DataFrame], DataFrame]]] = {
    "kpis": ("month_summary", period_kpis),
    "coverage": ("month_summary", period_coverage),
    "carriers": ("carrier_summary", carrier_performance),
    "cancellations": ("cancellation_summary", cancellation_reasons),
    "airports": ("airport_summary", busiest_airports),
    "routes": ("route_summary", busiest_routes),
    "trend": ("month_summary", lambda months, _: monthly_trend(months)),
    "years": ("month_summary", lambda months, _: yearly_comparison(months)),
}


def build_panels(summaries: Mapping[str, DataFrame], filters: DataFrame) -> DataFrame:
    """Build all dashboard panels for each filter, as rows of ``panel``, ``item`` and ``value``."""
    months, carriers, cancellations, airports, routes = (
        summaries[name] for name in PANEL_SUMMARIES
    )
    all_months = select_periods(months, clear_filters(filters))
    panel_specs = {
        "kpis": (
            period_kpis(months, filters).unpivot(
                "filter_id", list(_HEADLINE_KPIS), "item", "value"
            ),
            "item",
            "value",
        ),
        "carriers": (
            carrier_performance(carriers, filters),
            "reporting_airline",
            "arrival_delay_rate",
        ),
        "cancellations": (
            cancellation_reasons(cancellations, filters),
            "reason_label",
            "cancelled_flights",
        ),
        "airports": (
            busiest_airports(airports, filters),
            "airport",
            "arrival_delay_rate",
        ),
        "routes": (
            busiest_routes(routes, filters),
            "origin || '|' || destination",
            "scheduled_flights",
        ),
        "trend": (
            all_months,
            "format_string('%04d-%02d', report_year, report_month)",
            "arrival_delay_rate",
        ),
        "years": (
            yearly_comparison(all_months, ("filter_id",)),
            "year_label || '|' || measure",
            "rate",
        ),
    }
    panel_dfs = [
        df.selectExpr(
            "filter_id",
            f"'{panel}' AS panel",
            f"{item} AS item",
            f"CAST({value} AS double) AS value",
        )
        for panel, (df, item, value) in panel_specs.items()
    ]
    return reduce(DataFrame.union, panel_dfs)


def _earliest_non_null(column: str) -> Column:
    """Return the earliest non-null value by month, as months may have been enriched from different airport lists."""
    return F.min_by(column, F.when(F.col(column).isNotNull(), month_index()))


def _top_n_per_filter(
    df: DataFrame, rank_col: str, order_cols: list[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per filter, with their row number in ``rank_col``."""
    row_number = (
        F.row_number()
        .over(Window.partitionBy("filter_id").orderBy(*order_cols))
        .alias(rank_col)
    )
    other_cols = [name for name in df.columns if name != "filter_id"]
    return df.select("filter_id", row_number, *other_cols).filter(
        F.col(rank_col) <= limit
    )
