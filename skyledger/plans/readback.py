"""Verifies published data against its manifests and quality records.

A job validates its output once, before committing. These read-only checks can run at any later time to detect
files that have since been lost, duplicated or modified.
"""

from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.execution import run_in_parallel
from skyledger.functions.identity import document_id
from skyledger.operators.catalog import SUMMARIES
from skyledger.operators.enrichment import COVERAGE_CONDITIONS
from skyledger.operators.reconciliation import (
    ReconciliationRule,
    get_rules_for_tables,
    evaluate_checks,
    indicator_sql,
    reconcile,
)
from skyledger.plans import stages
from skyledger.plans.inspection import find_unfinished_months
from skyledger.plans.options import DEFAULT_OPTIONS, Options
from skyledger.plans.stages import MONTH, Stage
from skyledger.plans.store import Snapshot, Store
from skyledger.schemas import null_column_exprs
from skyledger.sources.file_tasks import fingerprint, repartition_files

_RECORDED_REASON_TOTAL_SQL = (
    "aggregate(map_values(rejection_reason_counts), 0L, (total, rows) -> total + rows)"
)

# Reconciliation rules for the recorded metrics other than table row counts.
_READBACK_RULES = {
    "cancelled_flights": ReconciliationRule(
        "flights", indicator_sql("cancelled"), "cancelled_rows"
    ),
    "diverted_flights": ReconciliationRule(
        "flights", indicator_sql("diverted"), "diverted_rows"
    ),
    "flight_rejection_reasons": ReconciliationRule(
        "rejected_flights", "size(rejection_reasons)", _RECORDED_REASON_TOTAL_SQL
    ),
    "airport_rejection_reasons": ReconciliationRule(
        "rejected_airports", "size(rejection_reasons)", _RECORDED_REASON_TOTAL_SQL
    ),
    **{
        name.removesuffix("_rows"): ReconciliationRule(
            "enriched_flights", indicator_sql(condition), name
        )
        for name, condition in COVERAGE_CONDITIONS.items()
    },
}


def verify_published(
    store: Store, published_stages: Iterable[Stage], options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return one row per committed slot, ``stage`` and ``check_name``, with ``expected``, ``actual`` and ``passed``.

    Period columns are null for airport lists. Raises ``SchemaError`` if a file has a missing column or a type mismatch.
    """
    reports = run_in_parallel(
        store.spark,
        *[partial(_verify_stage, store, stage, options) for stage in published_stages],
    )
    return reduce(DataFrame.union, reports)


def verify_all_months(
    store: Store, published_stages: Sequence[Stage], options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Run ``verify_published`` and add a failed ``finished`` check for each validated month missing downstream."""
    missing_month_checks = [
        find_unfinished_months(store, stage, options).selectExpr(
            *MONTH, f"'{stage.name}'", "'finished'", "1L", "0L", "false"
        )
        for stage in published_stages
        if stage.partition and stage not in (stages.FLIGHT_BRONZE, stages.FLIGHT_SILVER)
    ]
    return reduce(
        DataFrame.union,
        missing_month_checks,
        verify_published(store, published_stages, options),
    )


def _verify_stage(store: Store, stage: Stage, options: Options) -> DataFrame:
    records = store.records(stage).filter(options.slots(stage))
    checks = (
        _check_tables(store.snapshot(stage, records))
        if stage.tables
        else _check_landed_files(stage, records)
    )
    null_period_cols = null_column_exprs(
        {name: dtype for name, dtype in MONTH.items() if name not in stage.slot}
    )
    return checks.selectExpr(
        *stage.slot,
        *null_period_cols,
        f"'{stage.name}' AS stage",
        "check_name",
        "expected",
        "actual",
        "passed",
    )


def _check_landed_files(stage: Stage, manifests: DataFrame) -> DataFrame:
    """Check each landed file's size, row count and checksum against its manifest. A missing file counts as zero bytes."""
    header_lines = 1 if stage is stages.FLIGHT_BRONZE else 0
    comparisons = {
        "file_bytes": ("size_bytes", "found.size_bytes"),
        "file_rows": ("row_count", f"greatest(found.line_count - {header_lines}, 0)"),
        "files_with_checksum": ("1L", indicator_sql("found.sha256 = sha256")),
    }
    actual_fingerprint = fingerprint(manifests.sparkSession, "file_uri")
    return evaluate_checks(
        repartition_files(manifests).withColumn("found", actual_fingerprint),
        stage.slot,
        comparisons,
    )


def _check_tables(snapshot: Snapshot) -> DataFrame:
    stage = snapshot.stage
    run_in_parallel(
        snapshot.store.spark,
        *[partial(snapshot.require_types, name) for name in stage.tables],
    )
    tables = {name: snapshot.slot_rows(name) for name in stage.tables}
    rules = {
        f"{name}_rows": ReconciliationRule(name, "1L", f"table_rows['{name}']")
        for name in tables
    }
    rules |= get_rules_for_tables(tables, _READBACK_RULES)

    if stage is stages.AIRPORT_SILVER:
        tables["codes"] = tables["airports"].select(*stage.slot, "iata").distinct()
        rules["airport_codes"] = ReconciliationRule(
            "codes", "1L", "distinct_iata_codes"
        )
    elif stage in stages.GOLD_STAGES:
        rules |= get_rules_for_tables(tables)
        if season_rule := rules.get("season_summary_flights"):
            # Months may have been added to the season since, so check this month's copy against its recorded count.
            rules["season_summary_flights"] = season_rule._replace(
                expected="table_flights['season_summary']"
            )
    elif stage in stages.SERVING_STAGES:
        for name in stage.tables:
            has_expected_id = F.col("document_id") == document_id(
                name, SUMMARIES[name].key
            )
            tables[f"{name}_ids"] = (
                tables[name]
                .filter(has_expected_id)
                .select(*stage.slot, "document_id")
                .distinct()
            )
            rules[f"{name}_ids"] = ReconciliationRule(
                f"{name}_ids", "1L", f"table_rows['{name}']"
            )
    return reconcile(tables, snapshot.records, stage.slot, rules)
