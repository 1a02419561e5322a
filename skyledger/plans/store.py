"""Storage layout: append-only, partitioned Parquet under a single root.

    <root>/<stage>/<table>/report_year=Y/report_month=M/run_id=R/   data files, clustered by feed
    <root>/<stage>/records/R/                                       one commit record per logical partition

The latest commit record of a logical partition (``Stage.slot``) points to the run that holds its rows, and readers
see only those rows. Writing that record therefore replaces the partition atomically across all of a stage's tables,
even if the new data is empty. A job that stops before committing has no effect on readers.

A scan specifies only its month directories. Spark discovers the runs below them, and a join with the commit records
selects the right ones, so a job's driver-side state does not grow with the number of feeds or runs.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.execution import broadcast_if_small, measure, total_bytes
from skyledger.functions.calendar import season
from skyledger.operators.keys import get_latest_records
from skyledger.plans.stages import SEASON_KEY, Stage
from skyledger.schemas import PERIOD_SCHEMA, to_ddl, create_empty_df, require_types
from skyledger.sources.listing import (
    count_matches,
    list_existing_folders,
    exists,
    glob,
    list_files,
    read_parquet_columns,
    qualify_path,
)
from skyledger.sources.staging import Staged, staged

_FILES_PER_TYPE_CHECK = 10_000


def new_run_id() -> str:
    """Generate a unique run ID that sorts by start time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class Extent(NamedTuple):
    """Scan bounds for a set of logical partitions: periods, feed ID range and, if known, run ID range."""

    periods: Sequence[Sequence[int]]
    feeds: Sequence[int]
    runs: Sequence[str] = ()

    @staticmethod
    def measure(stage: Stage, run_ids_sql: str, where: str = "true") -> Column:
        """Build an aggregate for the extent of partitions matching ``where``. ``run_ids_sql`` must yield an array."""

        def null_unless_matched(expr: str) -> str:
            return f"if({where}, {expr}, NULL)"

        def build_range(min_expr: str, max_expr: str) -> str:
            return f"array_compact(array(min({null_unless_matched(min_expr)}), max({null_unless_matched(max_expr)})))"

        period = null_unless_matched(
            f"CAST(array({', '.join(stage.partition)}) AS array<int>)"
        )
        run_range = build_range(
            f"array_min({run_ids_sql})", f"array_max({run_ids_sql})"
        )
        return F.expr(
            f"struct(collect_set({period}) AS periods, {build_range('feed_id', 'feed_id')} AS feeds, {run_range} AS runs)"
        )

    def united(self, other: "Extent") -> "Extent":
        """Return an extent that covers both this extent and ``other``."""
        return Extent(
            *([*left, *right] for left, right in zip(self, other, strict=True))
        )

    def condition(self) -> Column:
        """Build a filter that prunes run directories and feed row groups outside this extent."""
        in_feed_range = F.col("feed_id").between(
            min(self.feeds, default=None), max(self.feeds, default=None)
        )
        return (
            in_feed_range & F.col("run_id").between(min(self.runs), max(self.runs))
            if self.runs
            else in_feed_range
        )


class Store:
    """Reads and writes the tables and commit records of all stages under one root."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = qualify_path(spark, root)

    def path(self, stage: Stage, *parts: str) -> str:
        """Build a path under the stage's directory."""
        return "/".join((self.root, stage.name, *parts))

    def recorded_runs(self, stage: Stage) -> int:
        """Count the stage's runs that have written commit records."""
        return count_matches(self.spark, self.path(stage, "records", "*"))

    def history(self, stage: Stage) -> DataFrame:
        """Return all of the stage's commit records, including superseded ones."""
        records_dir = self.path(stage, "records")
        if not exists(self.spark, records_dir):
            return create_empty_df(self.spark, stage.record)
        return self.spark.read.schema(to_ddl(stage.record)).parquet(
            records_dir, recursiveFileLookup=True
        )

    def records(self, stage: Stage) -> DataFrame:
        """Return the latest commit record for each logical partition."""
        history_df = self.history(stage)
        return (
            get_latest_records(history_df, stage.slot, ["processed_at"])
            if self.recorded_runs(stage) > 1
            else history_df
        )

    def snapshot(self, stage: Stage, records_df: DataFrame | None = None) -> "Snapshot":
        """Create a snapshot from ``records_df`` (default: the latest commit records). Later runs do not affect it."""
        records_df = self.records(stage) if records_df is None else records_df
        if not exists(self.spark, self.path(stage, "records")):
            return Snapshot(self, stage, records_df, Extent([], []), 0)
        key_bytes = total_bytes(records_df.select(*stage.slot, "run_id"), "true")
        metrics = measure(
            records_df,
            extent=Extent.measure(stage, "array(run_id)"),
            key_bytes=key_bytes,
        )
        return Snapshot(
            self, stage, records_df, Extent(*metrics["extent"]), metrics["key_bytes"]
        )

    def read(self, stage: Stage, table: str, where: Column | str = "true") -> DataFrame:
        """Read a table's current rows for the logical partitions whose commit records match ``where``."""
        return self.snapshot(stage, self.records(stage).filter(where)).table(table)

    def read_versions(
        self, stage: Stage, table: str, versions_df: DataFrame
    ) -> DataFrame:
        """Read the given partition versions, current or superseded. Files from earlier and later runs are pruned."""
        records_df = self.history(stage).join(
            versions_df, versions_df.columns, "left_semi"
        )
        return self.snapshot(
            stage,
            get_latest_records(
                records_df, [*stage.slot, *stage.version], ["processed_at"]
            ),
        ).table(table)

    def period_folders(self, stage: Stage, table: str, extent: Extent) -> list[str]:
        """List a table's existing period directories in ``extent``, or the table root if the stage has no periods."""
        relative_paths = {
            "/".join(
                [
                    table,
                    *(
                        f"{name}={value}"
                        for name, value in zip(stage.partition, period, strict=True)
                    ),
                ]
            )
            for period in extent.periods
        }
        folders = [self.path(stage, path) for path in sorted(relative_paths)]
        existing_folders = {
            entry.uri
            for entry in glob(
                self.spark, self.path(stage, table) + "/*" * len(stage.partition)
            )
        }
        return [folder for folder in folders if folder in existing_folders]

    def last_run(self, stage: Stage, period: Sequence[int]) -> str:
        """Return the latest run ID, committed or not, with a directory for ``period`` in any stage table, or ''."""
        path_parts = [
            f"{name}={value}"
            for name, value in zip(stage.partition, period, strict=True)
        ]
        run_dirs = glob(
            self.spark,
            self.path(
                stage, "{" + ",".join(stage.tables) + "}", *path_parts, "run_id=*"
            ),
        )
        return max(
            (run_dir.uri.rpartition("run_id=")[2] for run_dir in run_dirs), default=""
        )

    def scan(self, stage: Stage, table: str, extent: Extent) -> DataFrame:
        """Read all rows within ``extent``, committed or not, including their ``run_id``."""
        return self._scan(
            stage, table, self.period_folders(stage, table, extent)
        ).filter(extent.condition())

    def plain(self, stage: Stage, table: str) -> DataFrame:
        """Read all rows in a table's directory, ignoring commit records."""
        return self._scan(
            stage, table, list_existing_folders(self.spark, self.path(stage, table))
        )

    def files(
        self, stage: Stage, table: str, extent: Extent | None = None
    ) -> DataFrame:
        """List a table's files with their period and ``run_id``, optionally limited to the periods in ``extent``."""
        root = self.path(stage, table)
        folders = None if extent is None else self.period_folders(stage, table, extent)
        relative_paths = folders and [folder[len(root) + 1 :] for folder in folders]
        return list_files(
            self.spark,
            root,
            {name: PERIOD_SCHEMA[name] for name in stage.partition}
            | {"run_id": "string"},
            relative_paths,
        )

    def write(self, stage: Stage, table: str, run_id: str, df: DataFrame) -> DataFrame:
        """Write a run's rows to a table without a shuffle, then read them back."""
        df = df.selectExpr(*stage.stored_columns(table))
        if not stage.tables[table].bulky:
            df = df.sortWithinPartitions(
                *stage.partition, "feed_id", *stage.tables[table].sorted_by
            )
        with staged(df, self.path(stage), stage.partition) as staged_files:
            return self.adopt(stage, table, run_id, staged_files)

    def adopt(
        self, stage: Stage, table: str, run_id: str, staged_files: Staged
    ) -> DataFrame:
        """Publish staged files to a table's run directories, validate their schema, and read them back."""

        def build_run_path(partition: str) -> str:
            return self.path(stage, table, f"{partition}run_id={run_id}")

        folders = list(map(build_run_path, staged_files.publish(build_run_path)))
        for folder in folders[:1]:
            require_types(
                PERIOD_SCHEMA | read_parquet_columns(self.spark, folder),
                stage.stored_columns(table),
                f"Stored {table}",
            )
        return self._scan(stage, table, folders).drop("run_id")

    def append_records(self, stage: Stage, run_id: str, records_df: DataFrame) -> None:
        """Append commit records with the current timestamp, superseding earlier ones."""
        self.copy_records(
            stage, run_id, records_df.withColumn("processed_at", F.current_timestamp())
        )

    def copy_records(self, stage: Stage, run_id: str, records_df: DataFrame) -> None:
        """Append commit records, preserving their timestamps."""
        typed_df = records_df.selectExpr(
            *[
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in stage.record.items()
            ]
        )
        typed_df.write.parquet(self.path(stage, "records", run_id))

    def _scan(self, stage: Stage, table: str, folders: list[str]) -> DataFrame:
        schema = {**stage.stored_columns(table), "run_id": "string"}
        if not folders:
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(to_ddl(schema))
            .option("basePath", self.path(stage, table))
            .parquet(*folders)
        )


@dataclass(frozen=True)
class Snapshot:
    """A consistent view of all of a stage's tables, defined by a fixed set of commit records."""

    store: Store
    stage: Stage
    records: DataFrame
    extent: Extent

    key_bytes: int
    """Measured size of the join keys (``slot`` columns and ``run_id``), the only columns needed to select rows."""

    def table(self, name: str) -> DataFrame:
        """Read a table as published. Each month of a seasonal table stores the season, so only the latest is kept."""
        if not self.stage.tables[name].seasonal:
            return self.slot_rows(name)
        # The latest commit covers all of the season's months.
        latest_records_df = get_latest_records(
            self.records.withColumn("season", season()),
            SEASON_KEY,
            ["processed_at", "report_month"],
        )
        return (
            replace(self, records=latest_records_df)
            .slot_rows(name)
            .drop("report_month")
        )

    def slot_rows(self, name: str) -> DataFrame:
        """Read the table rows referenced by the snapshot's commit records."""
        return self.run_rows(name).drop("run_id")

    def run_rows(self, name: str) -> DataFrame:
        """Read ``slot_rows`` with their ``run_id``. Shuffles only if the record keys are too large to broadcast."""
        table_df = self.store.scan(self.stage, name, self.extent)
        keys_df = self.records.select(*self.stage.slot, "run_id")
        # Double the size estimate: a broadcast stores each record both as a key and as a row.
        committed_df = table_df.join(
            broadcast_if_small(keys_df, 2 * self.key_bytes),
            keys_df.columns,
            "left_semi",
        )
        return committed_df.selectExpr(*self.stage.stored_columns(name), "run_id")

    def require_types(self, name: str) -> None:
        """Raise if a table's files lack the expected columns or types. Scans do not validate the schema."""
        store, stage = self.store, self.stage
        files_df = store.files(stage, name, self.extent).join(
            self.records, [*stage.partition, "run_id"], "left_semi"
        )
        for batch in batched(
            files_df.select("uri").toLocalIterator(), _FILES_PER_TYPE_CHECK
        ):
            reader = store.spark.read.options(
                basePath=store.path(stage, name), mergeSchema=True
            )
            stored_df = reader.parquet(*(file.uri for file in batch))
            require_types(
                dict(stored_df.dtypes), stage.stored_columns(name), f"Stored {name}"
            )
