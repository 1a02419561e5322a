"""Idempotent streaming sinks. Replaying a micro-batch after a failure leaves the tables unchanged.

Each table stores its checkpoint in its own folder, alongside its data. A batch's I/O depends on its own rows and
the months they fall in, not on the preceding batches.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.execution import (
    BROADCAST_LIMIT_BYTES,
    materialize,
    materialize_with_metrics,
)
from skyledger.functions.calendar import distinct_periods_agg
from skyledger.operators.keys import get_latest_records
from skyledger.operators.validation import (
    accept_flights,
    classify_flights,
    get_quarantined_flights,
    reject_flights,
)
from skyledger.schemas import PERIOD_SCHEMA, Columns, to_ddl, create_empty_df
from skyledger.sources.listing import (
    exists,
    make_folder,
    period_folders,
    temporary_folder,
)
from skyledger.sources.staging import staged
from skyledger.streaming.batches import TARGET_FILE_BYTES, BatchFiles, CommitLog

MONTH_PARTITION_SQL = "report_year * 100L + report_month"

_FOLDERS_PER_PARTITION = 20

# Conservative size estimate for one entry in a broadcast hash table.
_BYTES_PER_HASH = 64


class StreamTable(ABC):
    """Base class for sinks that write the streaming DataFrame ``rows`` to a table in ``folder``."""

    def __init__(self, rows: DataFrame, folder: str) -> None:
        self.rows, self.folder = rows, folder

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Return the stream writer, fully configured except for its trigger."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""

    def _resumable(self) -> DataStreamWriter:
        return self.rows.writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )


class AppendedTable(StreamTable):
    """Append-only table with exactly-once writes. Spark's file sink logs which files belong to committed batches."""

    def writer(self) -> DataStreamWriter:
        return self._resumable().format("parquet").option("path", f"{self.folder}/data")

    def read(self) -> DataFrame:
        spark = self.rows.sparkSession
        columns = dict(self.rows.dtypes)
        if not exists(spark, f"{self.folder}/data"):
            return create_empty_df(spark, columns)
        return spark.read.schema(to_ddl(columns)).parquet(f"{self.folder}/data")

    def follow(self) -> DataFrame:
        """Read committed batches as a stream, for use by downstream tables."""
        spark = self.rows.sparkSession
        make_folder(spark, f"{self.folder}/data")
        return spark.readStream.schema(self.rows.schema).parquet(f"{self.folder}/data")


class _BatchTable(StreamTable):
    """Base class for ``foreachBatch`` sinks backed by ``BatchFiles`` that share one commit log."""

    def __init__(self, rows: DataFrame, folder: str) -> None:
        super().__init__(rows, folder)
        self._log = CommitLog(rows.sparkSession, f"{folder}/committed")

    def writer(self) -> DataStreamWriter:
        return self._resumable().outputMode("update").foreachBatch(self.apply_batch)

    def apply_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch unless it is already committed."""
        if batch_id > self._log.last():
            self._store(rows, batch_id)
        else:
            # Force evaluation: the state store commits a batch only once all of its rows have been computed.
            rows.write.format("noop").mode("append").save()

    @abstractmethod
    def _store(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch and commit it."""

    def _files(
        self, name: str, columns: Columns, partition_by: Sequence[str]
    ) -> BatchFiles:
        return BatchFiles(
            self.rows.sparkSession,
            f"{self.folder}/{name}",
            columns,
            partition_by,
            self._log,
        )


class ValidatedTables(_BatchTable):
    """Validates each raw flight once and routes it to typed ``flights`` or, with all reasons, ``rejected_flights``."""

    def __init__(self, raw_df: DataFrame, folder: str) -> None:
        super().__init__(raw_df, folder)
        outputs = {
            "flights": accept_flights(raw_df),
            "rejected_flights": reject_flights(raw_df),
        }
        self.tables = {
            name: self._files(name, dict(df.dtypes), list(PERIOD_SCHEMA))
            for name, df in outputs.items()
        }

    def read(self, table: str = "flights") -> DataFrame:
        return self.tables[table].read()

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
        """Compact the small files of both tables. The stream must be stopped; see ``BatchFiles.compact``.

        Returns one row per period and ``dataset`` with ``stored_rows``, ``files_before``, ``files_after`` and
        ``replaced_files`` (superseded files from earlier runs, no longer visible to readers).
        """
        metric_dfs = []
        for name, table in self.tables.items():
            files_before_df = materialize(table.files().groupBy(*PERIOD_SCHEMA).count())
            compacted_counts = table.compact(target_bytes)
            counts = {
                "files_before": files_before_df,
                "stored_rows": table.row_counts(compacted_counts),
                "files_after": table.files().groupBy(*PERIOD_SCHEMA).count(),
                "replaced_files": table.files(table.replaced())
                .groupBy(*PERIOD_SCHEMA)
                .count(),
            }
            metric_dfs += [
                df.selectExpr("*", f"'{name}' AS dataset", f"'{metric}' AS figure")
                for metric, df in counts.items()
            ]
        metric_names = ["stored_rows", "files_before", "files_after", "replaced_files"]
        combined_df = reduce(DataFrame.union, metric_dfs)
        return (
            combined_df.groupBy(*PERIOD_SCHEMA, "dataset")
            .pivot("figure", metric_names)
            .sum("count")
            .fillna(0)
        )

    def _store(self, rows: DataFrame, batch_id: int) -> None:
        with staged(
            classify_flights(rows), self.folder, ["is_rejected", *PERIOD_SCHEMA]
        ) as files:
            self.tables["rejected_flights"].write(
                get_quarantined_flights(files.read()), batch_id
            )
            self.tables["flights"].adopt(files.with_first("false"), batch_id)
        self._log.commit(batch_id)


class KeyedTable(_BatchTable):
    """Upsert sink for a streaming aggregation. Reads apply ``view`` to the latest row for each ``key``.

    A batch writes only its updated rows, partitioned by ``part``: a numeric SQL expression that depends only on the
    key, such as its month. Partitions exceeding ``folders_per_part`` folders are compacted to bound read cost.
    """

    def __init__(
        self,
        rows: DataFrame,
        folder: str,
        key: Sequence[str],
        part: str,
        view: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        folders_per_part: int = _FOLDERS_PER_PARTITION,
    ) -> None:
        super().__init__(rows, folder)
        self._key = key
        self._part = part
        self._view = view
        self._folders_per_part = folders_per_part
        self.files = self._files(
            "data",
            dict(rows.dtypes) | {"batch_id": "bigint", "part": "bigint"},
            ["part"],
        )

    def read(self) -> DataFrame:
        folders = self.files.live()
        has_updates = len(folders) > len({folder.partition for folder in folders})
        df = self.files.read(folders)
        return self._view(
            (self._latest(df) if has_updates else df).drop("batch_id", "part")
        )

    def _store(self, rows: DataFrame, batch_id: int) -> None:
        updates_df = rows.selectExpr(
            "*", f"{batch_id:d}L AS batch_id", f"CAST({self._part} AS bigint) AS part"
        )
        affected_partitions = self.files.write(
            updates_df.hint("rebalance", "part"), batch_id
        )
        self._log.commit(batch_id)
        self.files.tidy(affected_partitions, self._folders_per_part, self._latest)

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        return get_latest_records(versions_df, self._key, ["batch_id"])


class DistinctTable(_BatchTable):
    """Deduplicating sink with no limit on how late a duplicate arrives. ``key`` identifies a row within a period.

    Each batch is checked against the table itself and appends only keys not yet stored for its months. Unlike
    streaming ``dropDuplicates``, this keeps no state that grows with the input, and heavily repeated rows are
    deduplicated within each task instead of all being sent to one. Unique rows are not shuffled at all, as long
    as the set of duplicate keys is small enough to broadcast.
    """

    def __init__(
        self,
        rows: DataFrame,
        folder: str,
        key: Sequence[str],
        folders_per_month: int = _FOLDERS_PER_PARTITION,
    ) -> None:
        super().__init__(rows, folder)
        self._key = key
        self._folders_per_month = folders_per_month
        self.files = self._files("data", dict(rows.dtypes), list(PERIOD_SCHEMA))

    def read(self) -> DataFrame:
        return self.files.read()

    def _store(self, rows: DataFrame, batch_id: int) -> None:
        with temporary_folder(rows.sparkSession, self.folder) as temp_dir:
            batch_df, metrics = materialize_with_metrics(
                rows, f"{temp_dir}/arrivals", periods=distinct_periods_agg()
            )
            existing_df = self.files.read(
                self.files.live(
                    f"{folder}/" for folder in period_folders(metrics["periods"])
                )
            )
            affected_partitions = self.files.write(
                self._new_rows(batch_df, existing_df, temp_dir), batch_id
            )
        self._log.commit(batch_id)
        self.files.tidy(affected_partitions, self._folders_per_month, lambda df: df)

    def _new_rows(
        self, batch_df: DataFrame, existing_df: DataFrame, temp_dir: str
    ) -> DataFrame:
        """Return the distinct batch rows whose key is not yet stored.

        A key whose hash occurs only once is new. Other rows are compared in full, so hash collisions lose no data.
        """
        join_keys = [*PERIOD_SCHEMA, *self._key]
        key_hash = F.xxhash64(*join_keys)
        hash_counts_df = (
            batch_df.select(key_hash.alias("key_hash"))
            .union(existing_df.select(key_hash))
            .groupBy("key_hash")
            .count()
        )
        duplicate_hashes_df, metrics = materialize_with_metrics(
            hash_counts_df.filter("count > 1").drop("count"),
            f"{temp_dir}/repeated",
            hashes=F.count("*"),
        )
        if metrics["hashes"] * _BYTES_PER_HASH > BROADCAST_LIMIT_BYTES:
            return batch_df.distinct().join(existing_df, join_keys, "left_anti")

        def join_duplicates(rows: DataFrame, how: str) -> DataFrame:
            return rows.join(
                F.broadcast(duplicate_hashes_df),
                key_hash == duplicate_hashes_df["key_hash"],
                how,
            )

        deduped_df = (
            join_duplicates(batch_df, "left_semi")
            .distinct()
            .join(join_duplicates(existing_df, "left_semi"), join_keys, "left_anti")
        )
        return join_duplicates(batch_df, "left_anti").unionByName(deduped_df)
