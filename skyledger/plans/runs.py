"""Shared workflow for publishing jobs: plan, validate the input, write, validate the output, commit.

A run tracks its logical partitions (``Stage.slot``) as rows of a DataFrame and processes them together. A
partition that fails validation is rejected with a problem code, while the others continue.
"""

import logging
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.execution import (
    broadcast_if_small,
    run_in_parallel,
    materialize_with_metrics,
    measure,
    total_bytes,
)
from skyledger.functions.calendar import in_periods
from skyledger.functions.rules import Rules, first_violated_rule
from skyledger.operators.keys import get_latest_records
from skyledger.plans.options import Options, Rerun
from skyledger.plans.stages import Stage
from skyledger.plans.store import Extent, Store, new_run_id
from skyledger.schemas import null_column_exprs

_log = logging.getLogger(__name__)

# Partitions remain pending only after a dry run.
SUCCESSFUL_OUTCOMES = ("written", "already_written", "reinstated", "pending")
_OUTCOMES = (*SUCCESSFUL_OUTCOMES, "refused")

_IS_PENDING = "outcome = 'pending'"
_WAS_BUILT_BEFORE = "outcome IN ('already_written', 'reinstated')"


class _RunOverview(NamedTuple):
    """Driver-side summary of a run's partitions. Its size scales with periods, not with feeds or flights."""

    slots_by_outcome: dict[str, int]
    problems: list[str]
    pending_bytes: int
    pending_input: Extent
    built_before: Extent


class RejectedPartitionsError(RuntimeError):
    """Raised when a stage rejects partitions, so results read from the store would be incomplete."""


class StageRun:
    """A single run of a stage.

    ``requested_df`` has one row per logical partition, with its key and version columns, ``input_rows``, and any
    other columns the job needs. For input from upstream stages, ``input_run_ids`` lists the runs that wrote it,
    so a rebuilt input is detected even when its checksums are unchanged. Pending partitions must pass ``rules``,
    which may only use metrics available in ``requested_df``.
    """

    def __init__(
        self,
        store: Store,
        stage: Stage,
        requested_df: DataFrame,
        options: Options,
        rules: Rules | None = None,
    ):
        self.store = store
        self.stage = stage
        self.run_id = new_run_id()
        self._slot = list(stage.slot)
        self._is_dry = options.dry_run
        self._options = options
        planned_df = _plan_partitions(store, stage, requested_df, options.rerun)
        self._adopt(
            _reject_partitions(
                planned_df, F.when(F.expr(_IS_PENDING), first_violated_rule(rules))
            )
            if rules
            else planned_df
        )
        self._refuse_lost_data()
        if not stage.rebuilds_unrecorded and options.rerun is not Rerun.REBUILD:
            self._refuse_unrecorded_data()

    @property
    def pending(self) -> DataFrame:
        """The partitions that still need to be built and have passed every check so far."""
        return self._slots.filter(_IS_PENDING)

    @property
    def input_extent(self) -> Extent:
        """The periods, feed range and input run range of the pending partitions."""
        return self._overview.pending_input

    @property
    def pending_bytes(self) -> int:
        """The measured size of ``pending`` in bytes."""
        return self._overview.pending_bytes

    @property
    def has_work(self) -> bool:
        """Whether this run has partitions left to build. Always false for a dry run."""
        return self._has("pending") and not self._is_dry

    @property
    def problems(self) -> set[str]:
        """The problem codes of the partitions rejected so far."""
        return set(self._overview.problems)

    def pending_columns(self, *columns: str) -> DataFrame:
        """Select SQL expressions from ``pending``, with a broadcast hint if it is small enough."""
        return broadcast_if_small(self.pending.selectExpr(*columns), self.pending_bytes)

    def join_pending(
        self, df: DataFrame, *columns: str, also_on: Sequence[str] = ()
    ) -> DataFrame:
        """Filter ``df`` to the pending partitions and add ``columns``, given as SQL expressions over ``pending``.

        Other periods and feeds are pruned from the scan of ``df``. If ``pending`` is too large to broadcast, this
        falls back to a shuffle join, where adaptive query execution splits skewed partitions.
        """
        pending_df = self.pending_columns(*self._slot, *columns)
        pruning_filter = self.input_extent._replace(runs=()).condition()
        if self.stage.partition:
            pruning_filter &= in_periods(self.input_extent.periods)
        return df.filter(pruning_filter).join(pending_df, [*self._slot, *also_on])

    def stamp(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the pending partitions and attach each partition's version columns."""
        return self.join_pending(df.drop(*self.stage.version), *self.stage.version)

    def read_input(self, source: Stage, table: str) -> DataFrame:
        """Read a ``source`` table for each pending partition's ``input_run_ids`` and attach the version columns."""
        source_df = self.store.scan(source, table, self.input_extent).drop(
            *source.version
        )
        columns = (*self.stage.version, "explode(input_run_ids) AS run_id")
        return self.join_pending(source_df, *columns, also_on=["run_id"]).drop("run_id")

    def check(self, rules: Rules, *metrics_dfs: DataFrame) -> None:
        """Join per-partition metrics to the pending partitions and reject those that violate a rule.

        A partition missing from one of ``metrics_dfs`` had no rows to count, so those metrics default to zero.
        """
        if not self._has("pending"):
            return
        pending_df = self.pending
        for metrics_df in metrics_dfs:
            metric_columns = [
                name for name in metrics_df.columns if name not in self._slot
            ]
            pending_df = (
                pending_df.drop(*metric_columns)
                .join(metrics_df, self._slot, "left")
                .fillna(0, metric_columns)
            )
        non_pending_df = self._slots.filter(f"NOT ({_IS_PENDING})")
        self._adopt(
            _reject_partitions(pending_df, first_violated_rule(rules)).unionByName(
                non_pending_df, allowMissingColumns=True
            )
        )

    def write(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write the version-stamped tables and read them back. Readers cannot see the rows until commit."""
        write_tasks = [
            partial(self.store.write, self.stage, name, self.run_id, df)
            for name, df in tables.items()
        ]
        written_dfs = run_in_parallel(self.store.spark, *write_tasks)
        return dict(zip(tables, written_dfs, strict=True))

    def commit(self, **fields: Column) -> DataFrame:
        """Write commit records for the pending partitions, with ``fields`` computed from their metrics.

        Returns every requested partition with its record columns, its ``outcome`` and, if rejected, its ``problem``.
        """
        partitions_df = self._slots
        if self.has_work:
            fields |= {"run_id": F.lit(self.run_id), "outcome": F.lit("written")}
            is_pending = F.expr(_IS_PENDING)
            partitions_df = partitions_df.withColumns(
                {
                    name: F.when(is_pending, value).otherwise(F.col(name))
                    for name, value in fields.items()
                }
            )
        if self.has_work or (self._has("reinstated") and not self._is_dry):
            self.store.append_records(
                self.stage,
                self.run_id,
                partitions_df.filter("outcome IN ('written', 'reinstated')"),
            )
        self._log_outcomes()
        raise_on_untolerated_problems(
            self.stage.name, self._overview.problems, self._options
        )
        return partitions_df.selectExpr(*self.stage.record, "outcome", "problem").drop(
            "processed_at"
        )

    def _has(self, outcome: str) -> bool:
        return self._overview.slots_by_outcome[outcome] > 0

    def _log_outcomes(self) -> None:
        counts = dict(self._overview.slots_by_outcome)
        if self.has_work:
            counts["written"] = counts.pop("pending")
        summary = ", ".join(
            f"{count} {outcome}" for outcome, count in sorted(counts.items()) if count
        )
        _log.info("%s, run %s: %s", self.stage.name, self.run_id, summary or "no input")

    def _adopt(self, partitions_df: DataFrame) -> None:
        """Materialize the partition outcomes, since the store they were derived from is about to change."""
        self._slots, metrics = materialize_with_metrics(
            partitions_df,
            outcomes=build_count_map(
                {name: f"count_if(outcome = '{name}')" for name in _OUTCOMES}
            ),
            problems=F.collect_set("problem"),
            bytes=total_bytes(partitions_df, _IS_PENDING),
            input=Extent.measure(self.stage, "input_run_ids", _IS_PENDING),
            built=Extent.measure(self.stage, "array(run_id)", _WAS_BUILT_BEFORE),
        )
        extents = Extent(*metrics["input"]), Extent(*metrics["built"])
        self._overview = _RunOverview(
            metrics["outcomes"], metrics["problems"], metrics["bytes"], *extents
        )

    def _refuse_lost_data(self) -> None:
        """Reject, rather than skip, previously built partitions that have a nonzero row count but no data files."""
        store = self.store
        stage = self.stage
        extent = self._overview.built_before
        if not extent.periods:
            return
        join_keys = [*stage.partition, "run_id"]
        file_dfs = [
            store.files(stage, table, extent).selectExpr(
                *join_keys, f"'{table}' AS name"
            )
            for table in stage.tables
        ]
        present_tables_df = (
            reduce(DataFrame.union, file_dfs)
            .groupBy(*join_keys)
            .agg(F.expr("collect_set(name) AS present"))
        )
        nonempty_tables = (
            "map_keys(map_filter(table_rows, (name, stored_rows) -> stored_rows > 0))"
        )
        is_missing = F.expr(
            f"{_WAS_BUILT_BEFORE} AND size(array_except({nonempty_tables}, coalesce(present, array()))) > 0"
        )
        checked_df = _reject_partitions(
            self._slots.join(present_tables_df, join_keys, "left"),
            F.when(is_missing, "data_missing"),
        )
        self._adopt(checked_df.select(self._slots.columns))

    def _refuse_unrecorded_data(self) -> None:
        """Reject partitions with rows of the requested version that are newer than their last commit.

        Such rows indicate an interrupted or failed run.
        """
        store = self.store
        stage = self.stage
        all_runs_extent = self.input_extent._replace(runs=())
        if not any(
            store.period_folders(stage, table, all_runs_extent)
            for table in stage.tables
        ):
            return
        last_commit_df = (
            store.history(stage)
            .groupBy(*self._slot)
            .agg(F.expr("max(run_id) AS last_recorded"))
        )
        newer_extent = self._written_after(last_commit_df)
        if not newer_extent.periods:
            return
        key_columns = [*self._slot, *stage.version]
        stored_dfs = [
            store.scan(stage, table, newer_extent).select(*key_columns, "run_id")
            for table in stage.tables
        ]
        uncommitted_df = (
            self.join_pending(
                reduce(DataFrame.union, stored_dfs).distinct(),
                *stage.version,
                also_on=list(stage.version),
            )
            .join(last_commit_df, self._slot, "left")
            .filter("last_recorded IS NULL OR run_id > last_recorded")
            .groupBy(*self._slot)
            .agg(F.expr("count(*) AS unrecorded_runs"))
        )
        self.check({"unrecorded_data": "unrecorded_runs = 0"}, uncommitted_df)

    def _written_after(self, last_commit_df: DataFrame) -> Extent:
        """Return the extent that may hold rows newer than a pending partition's last commit, using only paths."""
        store, stage = self.store, self.stage
        periods = [list(period) for period in self.input_extent.periods]
        last_runs = [store.last_run(stage, period) for period in periods]
        last_run_by_period = F.map_from_arrays(F.lit(periods), F.lit(last_runs))
        pending_df = self.pending.join(last_commit_df, self._slot, "left").fillna(
            "", ["last_recorded"]
        )
        pending_df = pending_df.withColumn(
            "last_run", last_run_by_period[F.array(*stage.partition)]
        )
        extent = Extent.measure(
            stage, "array(last_recorded, last_run)", "last_run > last_recorded"
        )
        return Extent(*measure(pending_df, extent=extent)["extent"])


def read_shared_input(runs: Sequence[StageRun], source: Stage, table: str) -> DataFrame:
    """Read the rows of a ``source`` table needed by any of ``runs``, without duplicating shared rows."""
    key_exprs = [*source.slot, "explode(input_run_ids) AS run_id"]
    keys_df = reduce(
        DataFrame.union, [run.pending.selectExpr(*key_exprs) for run in runs]
    )
    source_df = runs[0].store.scan(
        source, table, reduce(Extent.united, [run.input_extent for run in runs])
    )
    return source_df.join(
        broadcast_if_small(keys_df, sum(run.pending_bytes for run in runs)),
        keys_df.columns,
        "left_semi",
    )


def raise_on_untolerated_problems(
    job_name: str, problems: Sequence[str], options: Options
) -> None:
    """Raise ``RejectedPartitionsError`` if ``options.tolerated_problems`` is set and omits any of ``problems``."""
    if options.tolerated_problems is not None and (
        untolerated := set(problems) - set(options.tolerated_problems)
    ):
        raise RejectedPartitionsError(
            f"{job_name} refused slots for {', '.join(sorted(untolerated))}"
        )


def build_count_map(columns: Mapping[str, str]) -> Column:
    """Build a map column for a commit record, mapping each name to the value of its SQL expression."""
    return F.expr(
        "map({})".format(
            ", ".join(f"'{name}', {column}" for name, column in columns.items())
        )
    )


def _reject_partitions(partitions_df: DataFrame, problem: Column) -> DataFrame:
    """Mark partitions as rejected where ``problem`` is not null."""
    flagged_df = partitions_df.withColumn("problem", F.coalesce("problem", problem))
    return flagged_df.withColumn(
        "outcome", F.expr("if(problem IS NULL, outcome, 'refused')")
    )


def _plan_partitions(
    store: Store, stage: Stage, requested_df: DataFrame, rerun_policy: Rerun
) -> DataFrame:
    """Add ``outcome`` and ``problem`` to each requested partition, plus its commit record if already built."""
    if "input_run_ids" not in requested_df.columns:
        requested_df = requested_df.withColumn(
            "input_run_ids", F.expr("CAST(array() AS array<string>)")
        )
    missing_columns = {
        name: dtype
        for name, dtype in stage.record.items()
        if name not in requested_df.columns
    }
    requested_df = requested_df.selectExpr(
        "*",
        *null_column_exprs(missing_columns | {"problem": "string"}),
        "'pending' AS outcome",
    )
    if rerun_policy is Rerun.REBUILD or not store.recorded_runs(stage):
        return requested_df

    build_keys = [*stage.version, "input_run_ids"]
    result_columns = [
        name for name in stage.record if name not in (*stage.slot, *build_keys)
    ]
    history_df = store.history(stage)
    is_current = F.col("processed_at") == F.max("processed_at").over(
        Window.partitionBy(*stage.slot)
    )
    builds_df = get_latest_records(
        history_df.withColumn("is_in_force", is_current),
        [*stage.slot, *build_keys],
        ["processed_at"],
    )
    partitions_df = requested_df.join(
        builds_df.select(
            *stage.slot,
            *build_keys,
            "is_in_force",
            F.struct(*result_columns).alias("recorded"),
        ),
        [*stage.slot, *build_keys],
        "left",
    )
    if stage.guards_source and not rerun_policy.accepts_other_source:
        committed_df = store.records(stage).selectExpr(
            *stage.slot, "true AS is_finished"
        )
        problem = F.expr(
            "if(is_finished AND is_in_force IS NOT TRUE, 'other_source', NULL)"
        )
        partitions_df = partitions_df.join(
            committed_df, list(stage.slot), "left"
        ).withColumn("problem", problem)

    # An earlier build can be restored, unless it aggregates other months that may have changed since.
    is_reusable = not any(table.seasonal for table in stage.tables.values())
    outcome_sql = f"""
        CASE WHEN problem IS NOT NULL THEN 'refused'
             WHEN is_in_force THEN 'already_written'
             WHEN {is_reusable} AND recorded IS NOT NULL THEN 'reinstated'
             ELSE 'pending'
        END"""
    return (
        partitions_df.withColumn("outcome", F.expr(outcome_sql))
        .withColumns(
            {
                name: F.expr(f"if({_WAS_BUILT_BEFORE}, recorded.{name}, {name})")
                for name in result_columns
            }
        )
        .selectExpr(*requested_df.columns)
    )
