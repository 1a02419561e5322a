"""Reconciliation checks that verify summary totals against the input flights."""

from collections.abc import Collection, Iterable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.text import blank

# True for a carrier summary row that violates an invariant. Comparisons with null are not treated as violations.
INVALID_CARRIER_CONDITION = f"""(
    {blank("reporting_airline")}
    OR scheduled_flights <= 0
    OR least(operated_flights, arrival_result_flights, delayed_flights, cancelled_flights) < 0
    OR CAST(operated_flights AS decimal(20)) + cancelled_flights != scheduled_flights
    OR arrival_result_flights > operated_flights
    OR delayed_flights > arrival_result_flights
    OR (cancellation_rate BETWEEN 0 AND 1) IS NOT TRUE
    OR (arrival_result_flights = 0
        AND (arrival_delay_rate IS NOT NULL OR average_arrival_delay_minutes IS NOT NULL))
    OR (arrival_result_flights > 0
        AND ((arrival_delay_rate BETWEEN 0 AND 1) IS NOT TRUE OR average_arrival_delay_minutes IS NULL))
) IS TRUE"""


class ReconciliationRule(NamedTuple):
    """The sum of ``term`` over a month's rows of ``table`` must equal ``expected``."""

    table: str
    term: str
    expected: str


def indicator_sql(condition: str) -> str:
    """Return a SQL expression that is 1 for rows matching ``condition`` and 0 otherwise."""
    return f"if({condition}, 1L, 0L)"


# ``input_rows``, ``cancelled_flights`` and ``season_input_rows`` are counts of the input flights.
RECONCILIATION_RULES = {
    "carrier_summary_flights": ReconciliationRule(
        "carrier_summary", "scheduled_flights", "input_rows"
    ),
    "carrier_summary_cancellations": ReconciliationRule(
        "carrier_summary", "cancelled_flights", "cancelled_flights"
    ),
    "carrier_summary_impossible": ReconciliationRule(
        "carrier_summary", indicator_sql(INVALID_CARRIER_CONDITION), "0L"
    ),
    "month_summary_flights": ReconciliationRule(
        "month_summary", "scheduled_flights", "input_rows"
    ),
    "season_summary_flights": ReconciliationRule(
        "season_summary", "scheduled_flights", "season_input_rows"
    ),
    "airport_summary_flights": ReconciliationRule(
        "airport_summary", "scheduled_departures", "input_rows"
    ),
    "airport_summary_arrivals": ReconciliationRule(
        "airport_summary", "scheduled_arrivals", "input_rows"
    ),
    "route_summary_flights": ReconciliationRule(
        "route_summary", "scheduled_flights", "input_rows"
    ),
    "cancellation_summary_flights": ReconciliationRule(
        "cancellation_summary", "cancelled_flights", "cancelled_flights"
    ),
    "airport_connectivity_flights": ReconciliationRule(
        "airport_connectivity", "scheduled_departures", "input_rows"
    ),
    "airport_score_flights": ReconciliationRule(
        "airport_score", "scheduled_flights", "2 * input_rows"
    ),
    "airport_score_airports": ReconciliationRule(
        "airport_score", "1L", "airport_summary_rows"
    ),
    "route_score_flights": ReconciliationRule(
        "route_score", "scheduled_flights", "input_rows"
    ),
    "route_score_routes": ReconciliationRule("route_score", "1L", "route_summary_rows"),
}


def get_rules_for_tables(
    tables: Collection[str],
    rules: Mapping[str, ReconciliationRule] = RECONCILIATION_RULES,
) -> dict[str, ReconciliationRule]:
    """Return the reconciliation rules that apply to the given tables."""
    return {name: rule for name, rule in rules.items() if rule.table in tables}


def compute_table_totals(
    tables: Mapping[str, DataFrame],
    by: Iterable[str],
    rules: Mapping[str, ReconciliationRule] = RECONCILIATION_RULES,
) -> DataFrame:
    """Compute ``<table>_rows`` and each rule's actual total per ``by`` group, in a single aggregation."""
    terms = {f"{table}_rows": (table, "1L") for table in tables}
    terms |= {
        name: (rule.table, rule.term)
        for name, rule in get_rules_for_tables(tables, rules).items()
    }
    term_dfs = [
        df.selectExpr(
            *by,
            *[
                f"{term if term_table == table else '0L'} AS {name}"
                for name, (term_table, term) in terms.items()
            ],
        )
        for table, df in tables.items()
    ]
    return (
        reduce(DataFrame.union, term_dfs)
        .groupBy(*by)
        .agg(*[F.expr(f"sum({name}) AS {name}") for name in terms])
    )


def reconcile(
    tables: Mapping[str, DataFrame],
    input_totals: DataFrame,
    by: Iterable[str],
    rules: Mapping[str, ReconciliationRule] = RECONCILIATION_RULES,
) -> DataFrame:
    """Run ``evaluate_checks`` on the tables' rules. ``input_totals`` holds the expected values per ``by`` group."""
    checks = {
        name: (rule.expected, name)
        for name, rule in get_rules_for_tables(tables, rules).items()
    }
    return evaluate_checks(
        input_totals.join(
            compute_table_totals(tables, by, rules), list(by), "left"
        ).fillna(0),
        by,
        checks,
    )


def evaluate_checks(
    metrics: DataFrame, by: Iterable[str], checks: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Return one row per ``by`` group and ``check_name``, with ``expected``, ``actual`` and a ``passed`` flag."""
    check_structs = [
        f"struct('{name}' AS check_name, {expected} AS expected, {actual} AS actual)"
        for name, (expected, actual) in checks.items()
    ]
    results = metrics.selectExpr(*by, f"inline(array({', '.join(check_structs)}))")
    return results.withColumn("passed", F.expr("expected <=> actual"))
