"""File layout for streaming tables: ``<partition>/batch=<id>-<generation>/``.

Partitions are the top level, so a micro-batch lists and rewrites only the partitions it affects, regardless of how
long the stream has run. Generation 0 holds the output of a single batch. A later generation is a compacted copy of
all folders that sort before it in its partition, and supersedes them as soon as it is published.

A superseded folder is deleted only by the instance that wrote it. Folders left by an earlier run are listed by
``replaced`` so that their owner can delete them.
"""

import math
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import ExitStack
from functools import partial
from itertools import batched, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skyledger.execution import run_in_parallel, measure
from skyledger.schemas import Columns, to_ddl, create_empty_df
from skyledger.sources.listing import OwnFolder, glob, list_files, qualify_path
from skyledger.sources.staging import Staged, staged

TARGET_FILE_BYTES = 128 << 20

_BATCH_FOLDER_PATTERN = re.compile(
    r"(?P<partition>.*)batch=(?P<batch_id>[0-9]+)-(?P<generation>[0-9]+)"
)

# Compaction replaces its input files, so it must not skip any of them, regardless of the session config.
_STRICT_READ_OPTIONS = {"ignoreCorruptFiles": False, "ignoreMissingFiles": False}


class BatchFolder(NamedTuple):
    """One folder of files. ``partition`` is the path above it, such as ``report_year=2025/report_month=1/``."""

    partition: str
    batch_id: int
    generation: int

    @property
    def path(self) -> str:
        """The folder's path relative to the table root."""
        return f"{self.partition}batch={self.batch_id:012}-{self.generation}"


class CommitLog:
    """Tracks the last committed batch of a stream's tables. Readers ignore folders from later batches."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        self._own_marker: OwnFolder | None = None

    def last(self) -> int:
        """Return the last committed batch ID, or -1 if there is none."""
        names = [
            marker.uri.rpartition("/")[2]
            for marker in glob(self._spark, f"{self._folder}/*")
        ]
        return max((int(name.partition("-")[0]) for name in names), default=-1)

    def commit(self, batch_id: int) -> None:
        """Mark a batch as committed."""
        previous_marker, self._own_marker = self._own_marker, OwnFolder(
            self._spark, self._folder, str(batch_id)
        )
        if previous_marker:
            previous_marker.remove()


class BatchFiles:
    """Manages the batch folders of a table with schema ``columns``, partitioned by ``partition_by``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        columns: Columns,
        partition_by: Sequence[str],
        log: CommitLog,
    ):
        self.spark = spark
        self.root = qualify_path(spark, root)
        self.columns = columns
        self.partition_by = partition_by
        self._log = log
        self._own = dict[BatchFolder, OwnFolder]()

    def live(self, partitions: Iterable[str] | None = None) -> list[BatchFolder]:
        """List the folders visible to readers, optionally limited to ``partitions``."""
        return self._sorted_out(partitions)[0]

    def replaced(self, partitions: Iterable[str] | None = None) -> list[BatchFolder]:
        """List the folders superseded by compaction but not yet deleted."""
        return self._sorted_out(partitions)[1]

    def read(
        self, folders: Sequence[BatchFolder] | None = None, **options: bool
    ) -> DataFrame:
        """Read ``folders`` (default: all live folders), passing ``options`` to the Spark reader."""
        folders = self.live() if folders is None else folders
        if not folders:
            return create_empty_df(self.spark, self.columns)
        reader = self.spark.read.schema(to_ddl(self.columns)).options(
            basePath=self.root, **options
        )
        return reader.parquet(
            *(f"{self.root}/{folder.path}" for folder in folders)
        ).select(*self.columns)

    def files(self, folders: Sequence[BatchFolder] | None = None) -> DataFrame:
        """List the files in ``folders`` (default: all live folders) with their partition columns."""
        paths = [
            folder.path for folder in (self.live() if folders is None else folders)
        ]
        return list_files(
            self.spark,
            self.root,
            {name: self.columns[name] for name in self.partition_by},
            paths,
        )

    def row_counts(self, known_counts: Mapping[str, int]) -> DataFrame:
        """Return each partition's live row ``count``. Partitions whose path is in ``known_counts`` are not scanned."""
        uncounted_df = self.read(
            [folder for folder in self.live() if folder.partition not in known_counts]
        )
        counts = F.map_from_arrays(
            F.lit(list(known_counts)), F.lit(list(known_counts.values()))
        ).cast("map<string,bigint>")
        values = [
            F.expr("str_to_map(key, '/', '=')")[name].cast(self.columns[name])
            for name in self.partition_by
        ]
        known_counts_df = (
            self.spark.range(1, numPartitions=1)
            .select(F.explode(counts))
            .select(*values, "value")
        )
        return uncounted_df.groupBy(*self.partition_by).count().union(known_counts_df)

    def write(self, rows: DataFrame, batch_id: int) -> list[str]:
        """Write a batch and return the affected partitions."""
        with staged(
            rows.select(*self.columns), self._beside, self.partition_by
        ) as files:
            return self.adopt(files, batch_id)

    def adopt(self, files: Staged, batch_id: int) -> list[str]:
        """Like ``write``, but for staged files. Keeps any output published by an earlier attempt at the batch."""
        return self._publish(
            files, lambda partition: BatchFolder(partition, batch_id, 0)
        )

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> dict[str, int]:
        """Compact each partition that has more files than its size requires, and delete the superseded folders.

        Must not run while a stream is writing to the table. An interrupted run loses no data and is safe to retry.
        Returns the row counts read back from the new files, keyed by partition path.
        """
        compacted_counts = self._merge(self.live(), target_bytes, lambda rows: rows)
        self._remove_replaced(None)
        return compacted_counts

    def tidy(
        self,
        partitions: Sequence[str],
        max_folders: int,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Compact any of ``partitions`` with more than ``max_folders`` folders, applying ``transform`` to their rows.

        Folders superseded by the previous compaction are deleted only now, giving in-flight reads time to finish.
        """
        to_compact = {
            key: list(group)
            for key, group in groupby(
                self.live(partitions), lambda folder: folder.partition
            )
        }
        to_compact = {
            partition: folders
            for partition, folders in to_compact.items()
            if len(folders) > max_folders
        }
        if to_compact:
            self._remove_replaced(to_compact)
            self._merge(
                [folder for folders in to_compact.values() for folder in folders],
                TARGET_FILE_BYTES,
                transform,
            )

    @property
    def _beside(self) -> str:
        return self.root.rpartition("/")[0]

    def _merge(
        self,
        folders: Sequence[BatchFolder],
        target_bytes: int,
        transform: Callable[[DataFrame], DataFrame],
    ) -> dict[str, int]:
        sizes = (
            self.files(folders)
            .groupBy(self._partition_path())
            .agg(F.count("*"), F.sum("size_bytes"))
            .collect()
        )
        target_files = {
            partition: n
            for partition, count, size in sizes
            if count > (n := math.ceil(size / target_bytes))
        }
        latest = {
            folder.partition: folder
            for folder in folders
            if folder.partition in target_files
        }
        if not latest:
            return {}
        observations = {partition: Observation() for partition in latest}

        def compact_partition(partition: str, stack: ExitStack) -> Staged:
            """Stage a compacted copy of one partition. Reading it alone lets ``coalesce`` merge without a shuffle."""
            df = transform(
                self.read(
                    [folder for folder in folders if folder.partition == partition],
                    **_STRICT_READ_OPTIONS,
                )
            )
            coalesced_df = df.coalesce(target_files[partition]).observe(
                observations[partition], F.expr("count(*) AS rows")
            )
            return stack.enter_context(
                staged(coalesced_df, self._beside, self.partition_by)
            )

        with ExitStack() as stack:
            staged_outputs = []
            for chunk in batched(latest, self.spark.sparkContext.defaultParallelism):
                staged_outputs += run_in_parallel(
                    self.spark,
                    *[partial(compact_partition, path, stack) for path in chunk],
                )
            staged_counts = self._count_staged(staged_outputs)
            if any(
                staged_counts.get(partition, 0) != obs.get["rows"]
                for partition, obs in observations.items()
            ):
                raise OSError(
                    f"Merging the files of {self.root} changed their row counts"
                )
            for files in staged_outputs:
                self._publish(
                    files,
                    lambda path: latest[path]._replace(
                        generation=latest[path].generation + 1
                    ),
                )
        return staged_counts

    def _count_staged(self, staged_outputs: Sequence[Staged]) -> dict[str, int]:
        """Count the staged rows per partition path in a single scan."""
        reader = self.spark.read.schema(to_ddl(self.columns)).option(
            "recursiveFileLookup", True
        )
        counts_df = (
            reader.parquet(*(files.path for files in staged_outputs))
            .groupBy("_metadata.file_path")
            .count()
        )
        partition = F.regexp_extract(
            "file_path", f"/({'[^/]+/' * len(self.partition_by)})[^/]+$", 1
        )
        totals_df = counts_df.groupBy(partition.alias("path")).agg(
            F.expr("sum(count) AS rows")
        )
        return measure(
            totals_df, rows=F.expr("map_from_entries(collect_list(struct(path, rows)))")
        )["rows"]

    def _partition_path(self) -> Column:
        return F.concat(
            *(F.expr(f"'{name}=' || {name} || '/'") for name in self.partition_by)
        )

    def _publish(
        self, files: Staged, get_folder: Callable[[str], BatchFolder]
    ) -> list[str]:
        published = files.publish(
            lambda partition: f"{self.root}/{get_folder(partition).path}"
        )
        self._own |= {
            get_folder(partition): owned
            for partition, owned in published.items()
            if owned
        }
        return list(published)

    def _remove_replaced(self, partitions: Iterable[str] | None) -> None:
        for folder in self.replaced(partitions):
            if folder in self._own:
                self._own.pop(folder).remove()

    def _sorted_out(
        self, partitions: Iterable[str] | None
    ) -> tuple[list[BatchFolder], list[BatchFolder]]:
        last_committed = self._log.last()
        live = []
        superseded = []
        patterns = ["*/" * len(self.partition_by)] if partitions is None else partitions
        paths = [
            entry.uri
            for pattern in patterns
            for entry in glob(self.spark, f"{self.root}/{pattern}batch=*")
        ]
        matches = [
            _BATCH_FOLDER_PATTERN.fullmatch(path.removeprefix(f"{self.root}/"))
            for path in paths
        ]
        folders = sorted(
            BatchFolder(
                match["partition"], int(match["batch_id"]), int(match["generation"])
            )
            for match in matches
        )
        for _, group in groupby(
            (f for f in folders if f.batch_id <= last_committed), lambda f: f.partition
        ):
            sorted_folders = list(group)
            first_live = max(
                (
                    index
                    for index, folder in enumerate(sorted_folders)
                    if folder.generation
                ),
                default=0,
            )
            live += sorted_folders[first_live:]
            superseded += sorted_folders[:first_live]
        return live, superseded
