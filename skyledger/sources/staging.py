"""Write partitioned Parquet to a staging folder, so each partition can then be published as a unit.

This lets a single pass over the input populate several tables, and gives jobs that write to the same table
separate staging folders.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.listing import OwnFolder, exists, glob, qualify_path

# By default Spark sorts a task's rows by output partition, spilling several times their stored size. Keeping one
# writer open per partition avoids the sort. A task that exceeds this limit falls back to sorting its remaining rows.
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = "128"

# Each open writer buffers up to one row group in memory.
_ROW_GROUP_BYTES = 16 * 1024 * 1024

# Flight data is mostly dictionary-encoded with highly skewed frequencies, which Zstandard compresses but Snappy cannot.
_CODEC_SETTING = "spark.sql.parquet.compression.codec"
_CODEC = "zstd"

_active_writes = Counter[SparkSession]()
_WRITES_LOCK = Lock()


@dataclass(frozen=True)
class Staged:
    """Data staged at ``path``, partitioned into ``name=value`` folders by the ``partition_by`` columns."""

    rows: DataFrame
    folder: OwnFolder
    path: str
    partition_by: Sequence[str]

    def read(self) -> DataFrame:
        """Read the staged files. The DataFrame must be consumed before the files are published."""
        return self.rows.sparkSession.read.schema(self.rows.schema).parquet(self.path)

    def with_first(self, value: str) -> "Staged":
        """Select the staged files whose first partition column equals ``value``."""
        first_column, *remaining_columns = self.partition_by
        return replace(
            self,
            path=f"{self.path}/{first_column}={value}",
            partition_by=remaining_columns,
        )

    def as_one(self) -> "Staged":
        """Return the same staged files as a single unit to publish, preserving their partition folders."""
        return replace(self, partition_by=())

    def publish(
        self, get_destination: Callable[[str], str]
    ) -> dict[str, OwnFolder | None]:
        """Move each partition to the ``destination`` for its path, such as ``report_year=2025/``.

        A destination that exists is left as it is, and is given as None.
        """
        spark, published = self.rows.sparkSession, {}
        for entry in glob(spark, self.path + "/*=*" * len(self.partition_by)):
            partition = f"{entry.uri}/".removeprefix(f"{self.path}/")
            target = get_destination(partition)
            published[partition] = (
                None
                if exists(spark, target)
                else self.folder.move_out(entry.uri, target)
            )
        return published


@contextmanager
def staged(
    rows: DataFrame,
    parent: str,
    partition_by: Sequence[str],
    file_format: str = "parquet",
) -> Iterator[Staged]:
    """Write the rows to a new staging folder in ``parent``. Unpublished files are deleted when the context exits.

    Parquet is compressed with Zstandard unless the session explicitly configures a codec.
    """
    codec = rows.sparkSession.conf.get(_CODEC_SETTING, _CODEC)
    folder = OwnFolder(
        rows.sparkSession, qualify_path(rows.sparkSession, parent), "writing"
    )
    try:
        with _concurrent_output_writers(rows.sparkSession):
            writer = rows.write.partitionBy(*partition_by).option(
                "parquet.block.size", _ROW_GROUP_BYTES
            )
            writer.option("parquet.compression", codec).save(
                f"{folder.path}/rows", file_format
            )
        yield Staged(rows, folder, f"{folder.path}/rows", partition_by)
    finally:
        folder.remove()


@contextmanager
def _concurrent_output_writers(spark: SparkSession) -> Iterator[None]:
    """Set ``OPEN_FILES_SETTING`` until the session's last active write finishes, unless it is already configured."""
    with _WRITES_LOCK:
        if (
            uses_override := spark in _active_writes
            or spark.conf.get(OPEN_FILES_SETTING, None) is None
        ):
            spark.conf.set(OPEN_FILES_SETTING, OPEN_FILES)
            _active_writes[spark] += 1
    try:
        yield
    finally:
        if uses_override:
            with _WRITES_LOCK:
                _active_writes[spark] -= 1
                if not _active_writes[spark]:
                    del _active_writes[spark]
                    spark.conf.unset(OPEN_FILES_SETTING)
