"""Seasons, month arithmetic and scheduled times."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.schemas import PERIOD_SCHEMA

# Meteorological seasons. Winter is January, February and December of the same calendar year.
SEASON_MONTHS = {
    "winter": (12, 1, 2),
    "spring": (3, 4, 5),
    "summer": (6, 7, 8),
    "autumn": (9, 10, 11),
}


def season() -> Column:
    """Return the season of ``report_month``."""
    cases = " ".join(
        f"WHEN report_month IN {months} THEN '{name}'"
        for name, months in SEASON_MONTHS.items()
    )
    return F.expr(f"CASE {cases} END")


def expand_to_full_seasons(periods: Iterable[Sequence[int]]) -> list[tuple[int, int]]:
    """Return all (year, month) pairs in the same season as any of the given periods."""
    season_months_by_month = {
        month: months for months in SEASON_MONTHS.values() for month in months
    }
    return sorted(
        {
            (year, season_month)
            for year, month in periods
            for season_month in season_months_by_month[month]
        }
    )


def month_name(month: Column) -> Column:
    """Return the three-letter English abbreviation for a month number."""
    return F.monthname(F.make_date(F.lit(2000), month, F.lit(1)))


def days_in_month() -> Column:
    """Return the number of days in the period. Uses the 400-year calendar cycle to keep any year in range."""
    return F.expr(
        "day(last_day(make_date(2000 + pmod(report_year, 400), report_month, 1)))"
    )


def month_index() -> Column:
    """Convert the period to a month index. Consecutive months differ by one, even across year boundaries."""
    return F.expr("report_year * 12L + report_month - 1")


def period_from_index(index_col: str) -> dict[str, Column]:
    """Convert a column of ``month_index`` values back to year and month columns."""
    return {
        "report_year": F.expr(f"CAST(floor({index_col} / 12) AS int)"),
        "report_month": F.expr(f"CAST(pmod({index_col}, 12) + 1 AS int)"),
    }


def distinct_periods_agg() -> Column:
    """Aggregate the distinct (year, month) pairs into a sorted array: at most 12 per year, regardless of table size."""
    return F.sort_array(F.collect_set(F.array(*PERIOD_SCHEMA)))


def collect_periods(df: DataFrame) -> list[list[int]]:
    """Collect the distinct (year, month) pairs in ``df``, oldest first."""
    return (
        df.select(*PERIOD_SCHEMA).distinct().select(distinct_periods_agg()).first()[0]
    )


def in_periods(periods: Iterable[Sequence[int]]) -> Column:
    """Build a predicate for the (year, month) pairs that supports partition and Parquet row group pruning."""
    months_by_year: dict[int, set[int]] = {}
    for year, month in periods:
        months_by_year.setdefault(year, set()).add(month)
    conditions = [
        f"(report_year = {year} AND report_month IN ({', '.join(map(str, sorted(months)))}))"
        for year, months in sorted(months_by_year.items())
    ]
    return F.expr(" OR ".join(conditions) or "false")


def has_scheduled_departure() -> Column:
    """Check whether ``crs_dep_time`` is a valid ``hhmm`` time. ``2400`` means midnight at the end of the day."""
    return F.col("crs_dep_time").rlike(r"\A(([01][0-9]|2[0-3])[0-5][0-9]|2400)\z")


def scheduled_departure() -> Column:
    """Combine ``flight_date`` and ``crs_dep_time`` into a ``timestamp_ntz``. Assumes a valid departure time."""
    hhmm = "try_cast(crs_dep_time AS int)"
    return F.expr(
        f"CAST(flight_date AS timestamp_ntz) + make_dt_interval(0, {hhmm} DIV 100, {hhmm} % 100)"
    )
