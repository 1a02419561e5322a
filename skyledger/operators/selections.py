"""Applies dashboard filters to monthly summaries. All filters are evaluated in a single query plan.

A filter field is unset when it is null or empty. The month is also unset when it is ``all``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.calendar import SEASON_MONTHS
from skyledger.functions.text import read_as
from skyledger.schemas import null_column_exprs

FILTER_FIELDS = {
    "filter_year": "int",
    "filter_month": "string",
    "filter_season": "string",
    "filter_carrier": "string",
    "filter_airport": "string",
    "filter_route": "string",
}

HAS_MONTH = "coalesce(filter_month, '') NOT IN ('', 'all')"

_CYCLE_YEARS = 16


def create_single_filter(spark: SparkSession, **fields: int | str | None) -> DataFrame:
    """Create a one-row filter from any of ``year``, ``month``, ``season``, ``carrier``, ``airport``, ``route``."""
    filter_values = {f"filter_{name}": value for name, value in fields.items()}
    if unknown_fields := sorted(filter_values.keys() - FILTER_FIELDS.keys()):
        raise ValueError(f"Unknown filter fields: {', '.join(unknown_fields)}")
    filter_columns = {
        name: F.lit(filter_values.get(name)).cast(data_type)
        for name, data_type in FILTER_FIELDS.items()
    }
    return (
        spark.range(1, 2, numPartitions=1).toDF("filter_id").withColumns(filter_columns)
    )


def clear_filters(filters: DataFrame) -> DataFrame:
    """Keep the filter ids and set every field to null, for charts that always show unfiltered data."""
    return filters.selectExpr("filter_id", *null_column_exprs(FILTER_FIELDS))


def select_periods(summary: DataFrame, filters: DataFrame) -> DataFrame:
    """Join each filter to the summary rows in its periods. A month takes precedence over a season.

    Each filter is exploded into the months it matches within a 16-year cycle. This allows an equi-join on
    year and month, even for a filter without a year, and avoids querying the data for its distinct years.
    """
    season_cases = " ".join(
        f"WHEN filter_season = '{name}' THEN array{months}"
        for name, months in SEASON_MONTHS.items()
    )
    months = f"""
        CASE WHEN {HAS_MONTH} THEN array({read_as("filter_month", "int")})
             WHEN {_is_unset("filter_season")} THEN sequence(1, 12)
             {season_cases}
        END"""
    exploded_filters = filters.selectExpr(
        "filter_id", *FILTER_FIELDS, f"explode({months}) AS report_month"
    )
    cycle_years = f"if(filter_year IS NULL, sequence(0, {_CYCLE_YEARS - 1}), array(pmod(filter_year, {_CYCLE_YEARS})))"
    return (
        summary.withColumn("cycle_year", F.expr(f"pmod(report_year, {_CYCLE_YEARS})"))
        .join(
            exploded_filters.withColumn(
                "cycle_year", F.expr(f"explode({cycle_years})")
            ),
            ["cycle_year", "report_month"],
        )
        .filter("filter_year IS NULL OR filter_year = report_year")
        .drop("cycle_year")
    )


def is_selected_carrier() -> Column:
    """Return the carrier filter predicate. Apply it after ``select_periods``."""
    return F.expr(
        f"{_is_unset('filter_carrier')} OR filter_carrier = reporting_airline"
    )


def is_selected_airport() -> Column:
    """Return the airport filter predicate. Apply it after ``select_periods``."""
    return F.expr(f"{_is_unset('filter_airport')} OR filter_airport = airport")


def is_selected_route() -> Column:
    """Return the route filter predicate. Apply it after ``select_periods``.

    A filter's route takes precedence over its airport, which can match either endpoint.
    """
    endpoints_sql = "split(filter_route, '[|]', 2)"
    return F.expr(f"""
        if({_is_unset("filter_route")},
           {_is_unset("filter_airport")} OR filter_airport IN (origin, destination),
           startswith(filter_route, origin) AND {endpoints_sql} = array(origin, destination))
        """)


def _is_unset(field: str) -> str:
    return f"coalesce({field}, '') = ''"
