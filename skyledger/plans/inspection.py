"""Read-only checks that compare a store's contents with its commit records."""

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.execution import run_in_parallel
from skyledger.plans.options import DEFAULT_OPTIONS, Options
from skyledger.plans.stages import (
    ANALYTICS_GOLD,
    CARRIER_GOLD,
    ENRICHED,
    FLIGHT_BRONZE,
    FLIGHT_SILVER,
    MONTH,
    SERVING,
    Stage,
)
from skyledger.plans.store import Store
from skyledger.schemas import null_column_exprs

# The monthly stages in pipeline order, each paired with its upstream stages.
_INPUT_STAGES = (
    (FLIGHT_SILVER, ()),
    (ENRICHED, (FLIGHT_SILVER,)),
    (CARRIER_GOLD, (ENRICHED,)),
    (ANALYTICS_GOLD, (ENRICHED,)),
    (SERVING, (CARRIER_GOLD, ANALYTICS_GOLD)),
)


def get_pipeline_progress(
    store: Store, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return one row per feed and month with a status column per stage: ``finished``, ``outdated`` or ``not_finished``.

    A stage is outdated if any upstream stage has been rebuilt since it ran.
    """
    months = store.records(FLIGHT_BRONZE).selectExpr(
        *MONTH, f"'finished' AS {FLIGHT_BRONZE.name}"
    )
    status_exprs = [
        f"coalesce({FLIGHT_BRONZE.name}, 'not_finished') AS {FLIGHT_BRONZE.name}"
    ]
    for stage, sources in _INPUT_STAGES:
        runs = store.records(stage).selectExpr(
            *MONTH, f"struct(run_id, input_run_ids) AS {stage.name}_run"
        )
        months = months.join(runs, list(MONTH), "full")
        freshness_checks = [
            f"{source.name} = 'finished' AND array_contains({stage.name}_run.input_run_ids, {source.name}_run.run_id)"
            for source in sources
        ]
        status_exprs.append(f"""CASE WHEN {stage.name}_run IS NULL THEN 'not_finished'
                     WHEN {" AND ".join(freshness_checks) or "true"} THEN 'finished'
                     ELSE 'outdated'
                END AS {stage.name}""")
    return months.filter(options.months()).selectExpr(*MONTH, *status_exprs)


def summarize_month_outcomes(store: Store, report: DataFrame) -> DataFrame:
    """Summarize the ``report`` of a full pipeline run as one row per feed and month.

    ``outcome`` is ``served``, ``not_landed`` or the problem reported by ``refused_stage``, the first stage to reject
    the month. The landed file's checksum and the flight counts come from the commit records, while
    ``served_documents`` is counted directly from the monthly collections.
    """
    stage_order = ", ".join(f"'{stage.name}'" for stage, _ in _INPUT_STAGES)
    stage_position = f"nullif(array_position(array({stage_order}), stage), 0)"
    first_rejection = (
        f"min_by(struct(stage, problem), if(problem IS NULL, NULL, {stage_position}))"
    )
    months = (
        report.filter("report_year IS NOT NULL")
        .groupBy(*MONTH)
        .agg(F.expr(f"{first_rejection} AS refusal"))
    )
    snapshot = store.snapshot(SERVING)
    documents = [
        snapshot.table(name).select(*MONTH)
        for name, table in SERVING.tables.items()
        if not table.seasonal
    ]
    return (
        months.join(
            store.records(FLIGHT_BRONZE).select(*MONTH, "sha256"), list(MONTH), "left"
        )
        .join(
            store.records(FLIGHT_SILVER).select(
                *MONTH, "accepted_rows", "rejected_rows"
            ),
            list(MONTH),
            "left",
        )
        .join(
            reduce(DataFrame.union, documents).groupBy(*MONTH).count(),
            list(MONTH),
            "left",
        )
        .selectExpr(
            *MONTH,
            "if(sha256 IS NULL, 'not_landed', coalesce(refusal.problem, 'served')) AS outcome",
            "if(sha256 IS NULL, 'landing', refusal.stage) AS refused_stage",
            "sha256 AS source_sha256",
            "accepted_rows",
            "rejected_rows",
            "coalesce(count, 0) AS served_documents",
        )
    )


def find_unfinished_months(
    store: Store, stage: Stage, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return validated months that have accepted flights but no commit record in the downstream ``stage``."""
    validated = (
        store.records(FLIGHT_SILVER)
        .filter(options.months())
        .filter("accepted_rows > 0")
    )
    return validated.select(*MONTH).join(store.records(stage), list(MONTH), "left_anti")


def verify_stored_row_counts(
    store: Store, stages: Iterable[Stage], options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compare the stored and recorded row counts of every committed slot.

    Returns one row per slot, ``stage`` and ``table_name``, with ``recorded_rows``, ``stored_rows`` and ``passed``.
    Period columns are null for airport lists.
    """
    counts = run_in_parallel(
        store.spark,
        *[partial(_count_stage_rows, store, stage, options) for stage in stages],
    )
    return reduce(DataFrame.union, counts).withColumn(
        "passed", F.expr("recorded_rows = stored_rows")
    )


def find_unused_folders(store: Store, stages: Iterable[Stage]) -> DataFrame:
    """Return each data ``folder`` that no active commit record references, with its ``size_bytes``.

    ``state`` is ``superseded`` if an older record references the folder, and ``unrecorded`` otherwise.
    Folders that a job is still writing also appear as ``unrecorded``.
    """
    return reduce(
        DataFrame.union, [_find_unused_stage_folders(store, stage) for stage in stages]
    )


def _find_unused_stage_folders(store: Store, stage: Stage) -> DataFrame:
    partition_cols = [*stage.partition, "run_id"]
    superseded = (
        store.history(stage)
        .selectExpr(*partition_cols, "'superseded' AS state")
        .distinct()
    )
    return (
        reduce(DataFrame.union, [store.files(stage, table) for table in stage.tables])
        .groupBy(
            *partition_cols, F.regexp_replace("uri", "/[^/]*$", "").alias("folder")
        )
        .agg(F.expr("sum(size_bytes) AS size_bytes"))
        .join(store.records(stage), partition_cols, "left_anti")
        .join(superseded, partition_cols, "left")
        .selectExpr("folder", "coalesce(state, 'unrecorded') AS state", "size_bytes")
    )


def _count_stage_rows(store: Store, stage: Stage, options: Options) -> DataFrame:
    snapshot = store.snapshot(stage, store.records(stage).filter(options.slots(stage)))
    join_keys = [*stage.slot, "table_name"]
    table_dfs = [
        snapshot.slot_rows(name).selectExpr(*stage.slot, f"'{name}' AS table_name")
        for name in stage.tables
    ]
    return (
        snapshot.records.selectExpr(
            *stage.slot, "explode(table_rows) AS (table_name, recorded_rows)"
        )
        .join(
            reduce(DataFrame.union, table_dfs).groupBy(*join_keys).count(),
            join_keys,
            "left",
        )
        .selectExpr(
            *stage.slot,
            *null_column_exprs(
                {name: dtype for name, dtype in MONTH.items() if name not in stage.slot}
            ),
            f"'{stage.name}' AS stage",
            "table_name",
            "recorded_rows",
            "coalesce(count, 0) AS stored_rows",
        )
    )
