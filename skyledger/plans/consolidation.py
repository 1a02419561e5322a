"""Compacts the active data into a new store, dropping superseded versions and the output of interrupted runs.

In the new store, reading a table's directory directly returns exactly the active rows, even if a run wrote several
feeds or months and only some have since been superseded. The source store is never modified. Its owner deletes it
after readers have migrated, so neither a wrong path nor an interruption can cause data loss.

Run directories containing only active rows are copied file by file. Only the rest are decoded, filtered and rewritten.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.execution import run_in_parallel, materialize, materialize_with_metrics
from skyledger.functions.calendar import season
from skyledger.plans.stages import LANDING_STAGES, MONTH, TABLE_STAGES, Stage
from skyledger.plans.store import Store, new_run_id
from skyledger.schemas import create_empty_df, null_column_exprs
from skyledger.sources.file_tasks import can_copy, copy_files, write_files
from skyledger.sources.listing import OwnFolder, exists, make_folder
from skyledger.sources.staging import Staged, staged

_STORED_FILE_SCHEMA = {
    "run_id": "string",
    "table_name": "string",
    "file_name": "string",
    "file_size": "bigint",
}


def consolidate(
    store: Store, target: Store, stages: Iterable[Stage] = TABLE_STAGES
) -> DataFrame:
    """Copy the active landed files, tables and commit records to ``target``. No job may be writing to either store.

    Returns one row per slot, ``stage`` and ``table_name``, with ``kept_rows`` (in the target's files) and
    ``dropped_rows`` (only in the source store). Idempotent: a rerun resumes an interrupted copy and skips finished work.
    """
    if f"{target.root}/".startswith(f"{store.root}/"):
        raise ValueError("The target must lie outside the store")
    for stage in LANDING_STAGES:
        _copy_landed_files(store, target, stage)
    return reduce(
        DataFrame.union,
        run_in_parallel(
            store.spark, *[partial(_copy_stage, store, target, s) for s in stages]
        ),
    )


def _copy_landed_files(store: Store, target: Store, stage: Stage) -> None:
    if store.recorded_runs(stage) and target.history(stage).isEmpty():
        target_uri = F.concat(
            F.lit(target.root), F.substr("source_uri", F.lit(len(store.root) + 1))
        )
        manifests = (
            store.records(stage)
            .withColumnRenamed("file_uri", "source_uri")
            .withColumn("file_uri", target_uri)
        )
        write_files(manifests)
        target.copy_records(stage, new_run_id(), manifests)


def _copy_stage(store: Store, target: Store, stage: Stage) -> DataFrame:
    """Copy a stage's tables. Commit records are copied last, and only if the target's row counts match them."""
    records, record_metrics = materialize_with_metrics(
        _drop_stale_seasons(stage, store.records(stage)), slots=F.count("*")
    )
    missing_tables = [
        table
        for table in stage.tables
        if not exists(store.spark, target.path(stage, table))
    ]
    copy_plan, plan_metrics = materialize_with_metrics(
        _plan_copies(
            stage,
            _count_rows_per_file(store, stage),
            records,
            missing_tables,
            can_copy(store.root, target.root),
        ),
        files=F.count_if("is_copied"),
        size_bytes=F.expr("sum(if(is_copied, file_size, 0))"),
        rewritten=F.expr("collect_set(if(is_rewritten, table_name, NULL))"),
    )
    if record_metrics["slots"] and missing_tables:
        _copy_tables(store, target, stage, missing_tables, copy_plan, plan_metrics)
    counts, count_metrics = materialize_with_metrics(
        _compare_row_counts(copy_plan, target, stage, records),
        mismatches=F.expr("count_if(kept_rows != recorded_rows)"),
    )
    if count_metrics["mismatches"]:
        raise OSError(
            f"{target.path(stage)} does not hold the rows that are recorded as in force"
        )
    if record_metrics["slots"] and target.history(stage).isEmpty():
        target.copy_records(stage, new_run_id(), records)
    null_period_cols = null_column_exprs(
        {name: dtype for name, dtype in MONTH.items() if name not in stage.slot}
    )
    report_cols = ["table_name", "kept_rows", "old_rows - kept_rows AS dropped_rows"]
    return counts.selectExpr(
        *stage.slot, *null_period_cols, f"'{stage.name}' AS stage", *report_cols
    )


def _count_rows_per_file(store: Store, stage: Stage) -> DataFrame:
    """Count the stage's rows per file and slot as ``old_rows``, including inactive rows."""
    file_cols = ["_metadata.file_name", "_metadata.file_size"]
    table_dfs = [
        store.plain(stage, table).selectExpr(
            *stage.slot, "run_id", f"'{table}'", *file_cols
        )
        for table in stage.tables
        if exists(store.spark, store.path(stage, table))
    ]
    df = reduce(
        DataFrame.union,
        table_dfs,
        create_empty_df(store.spark, {**stage.slot, **_STORED_FILE_SCHEMA}),
    )
    return df.groupBy(*df.columns).agg(F.expr("count(*) AS old_rows"))


def _plan_copies(
    stage: Stage,
    file_stats: DataFrame,
    records: DataFrame,
    tables: list[str],
    can_copy_files: bool,
) -> DataFrame:
    """Flag the files of ``tables`` to copy unchanged (once per file) and the slots to rewrite."""
    dir_cols = ["table_name", *stage.partition, "run_id"]
    is_retained = F.col("table_name").isin(tables) & F.expr(
        "(table_rows[table_name] > 0) IS TRUE"
    )
    can_copy_dir = F.lit(can_copy_files) & F.bool_and(is_retained).over(
        Window.partitionBy(*dir_cols)
    )
    is_first = (
        F.row_number().over(
            Window.partitionBy(*dir_cols, "file_name").orderBy("feed_id")
        )
        == 1
    )
    join_keys = [*stage.slot, "run_id"]
    return file_stats.join(
        records.select(*join_keys, "table_rows"), join_keys, "left"
    ).select(
        *file_stats.columns,
        (can_copy_dir & is_first).alias("is_copied"),
        (is_retained & ~can_copy_dir).alias("is_rewritten"),
    )


def _copy_tables(
    store: Store,
    target: Store,
    stage: Stage,
    tables: Sequence[str],
    copy_plan: DataFrame,
    metrics: Mapping[str, Any],
) -> None:
    """Assemble the tables in a staging directory, then move each one into the target as a unit."""
    spark = store.spark
    partition_cols = [*stage.partition, "run_id"]
    staging = OwnFolder(spark, target.path(stage), "writing")

    def rewrite_table(table: str) -> None:
        slots = (
            copy_plan.filter(f"is_rewritten AND table_name = '{table}'")
            .select(*stage.slot, "run_id")
            .distinct()
        )
        with staged(
            store.snapshot(stage, slots).run_rows(table), staging.path, partition_cols
        ) as files:
            files.as_one().publish(lambda _: f"{staging.path}/{table}")

    def build_file_uri(root: str) -> Column:
        return F.concat_ws(
            "/",
            F.lit(root),
            "table_name",
            *(F.expr(f"'{c}=' || {c}") for c in partition_cols),
            "file_name",
        )

    try:
        if metrics["rewritten"]:
            run_in_parallel(
                spark,
                *[partial(rewrite_table, table) for table in metrics["rewritten"]],
            )
        if metrics["files"]:
            uri_cols = {
                "source_uri": build_file_uri(store.path(stage)),
                "file_uri": build_file_uri(staging.path),
            }
            copy_files(
                copy_plan.filter("is_copied").withColumns(uri_cols),
                metrics["files"],
                metrics["size_bytes"],
            )
        for table in tables:
            make_folder(spark, f"{staging.path}/{table}")
            files = Staged(
                create_empty_df(spark, stage.stored_columns(table)),
                staging,
                f"{staging.path}/{table}",
                partition_cols,
            )
            files.as_one().publish(lambda _, table=table: target.path(stage, table))
    finally:
        staging.remove()


def _drop_stale_seasons(stage: Stage, records: DataFrame) -> DataFrame:
    """Zero the recorded counts of stale season rows, since readers only see the last processed month's copy."""
    seasonal_tables = [name for name, table in stage.tables.items() if table.seasonal]
    if not seasonal_tables:
        return records
    latest_first = Window.partitionBy("feed_id", "report_year", season()).orderBy(
        F.desc("processed_at"), F.desc("report_month")
    )
    counts = {
        column: F.transform_values(
            column,
            lambda name, count: F.when(
                name.isin(seasonal_tables) & F.col("is_outdated"), 0
            ).otherwise(count),
        )
        for column in ("table_rows", "table_flights")
        if column in stage.record
    }
    return records.withColumn(
        "is_outdated", F.row_number().over(latest_first) > 1
    ).withColumns(counts)


def _compare_row_counts(
    file_stats: DataFrame, target: Store, stage: Stage, records: DataFrame
) -> DataFrame:
    recorded_df = records.selectExpr(
        *stage.slot,
        "explode(table_rows) AS (table_name, recorded)",
        "0 AS old",
        "0 AS kept",
    )
    source_df = file_stats.selectExpr(*stage.slot, "table_name", "0", "old_rows", "0")
    target_dfs = [
        target.plain(stage, table).selectExpr(*stage.slot, f"'{table}'", "0", "0", "1")
        for table in stage.tables
    ]
    totals = [
        F.expr(f"sum({name}) AS {name}_rows") for name in ("recorded", "old", "kept")
    ]
    return (
        reduce(DataFrame.union, [recorded_df, source_df, *target_dfs])
        .groupBy(*stage.slot, "table_name")
        .agg(*totals)
    )
