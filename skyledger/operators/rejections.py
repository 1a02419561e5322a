"""Counts rejected rows by reason to help diagnose data quality issues in a source."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_rejection_reasons(rejected: DataFrame, by: Iterable[str]) -> DataFrame:
    """Count the rejected rows per ``reason``, and how many were rejected for that reason alone."""
    return _aggregate_by_reason(rejected, by).select(
        *by, "reason", "rejected_rows", "sole_reason_rows"
    )


def compute_rejection_metrics(rejected: DataFrame, by: Iterable[str]) -> DataFrame:
    """Compute ``rejected_rows`` (each counted once) and the ``rejection_reason_counts`` map for a quality record."""
    reason_counts_sql = (
        "map_from_entries(sort_array(collect_list(struct(reason, rejected_rows))))"
    )
    return (
        _aggregate_by_reason(rejected, by)
        .groupBy(*by)
        .agg(
            F.expr("sum(first_reason_rows) AS rejected_rows"),
            F.expr(f"{reason_counts_sql} AS rejection_reason_counts"),
        )
    )


def compute_validation_metrics(
    accepted: DataFrame,
    rejected: DataFrame,
    by: Iterable[str],
    reasons: Iterable[str],
    *accepted_aggs: str,
) -> DataFrame:
    """Compute ``accepted_rows``, the ``compute_rejection_metrics`` columns and ``accepted_aggs`` in one shuffle."""
    reason_counts_sql = ", ".join(
        f"'{name}', count_if(array_contains(rejection_reasons, '{name}'))"
        for name in sorted(reasons)
    )
    agg_exprs = [
        "count_if(rejection_reasons IS NULL) AS accepted_rows",
        "count(rejection_reasons) AS rejected_rows",
        f"map_filter(map({reason_counts_sql}), (reason, found) -> found > 0) AS rejection_reason_counts",
        *accepted_aggs,
    ]
    combined = accepted.unionByName(
        rejected.select(*by, "rejection_reasons"), allowMissingColumns=True
    )
    return combined.groupBy(*by).agg(*map(F.expr, agg_exprs))


def _aggregate_by_reason(rejected: DataFrame, by: Iterable[str]) -> DataFrame:
    exploded_reasons = rejected.selectExpr(
        *by,
        "size(rejection_reasons) AS reasons",
        "posexplode(rejection_reasons) AS (place, reason)",
    )
    return exploded_reasons.groupBy(*by, "reason").agg(
        F.expr("count(*) AS rejected_rows"),
        F.expr("count_if(reasons = 1) AS sole_reason_rows"),
        F.expr("count_if(place = 0) AS first_reason_rows"),
    )
