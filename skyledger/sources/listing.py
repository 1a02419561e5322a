"""List files and manage folders through the Hadoop FileSystem API, which supports any location Spark can read."""

import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from copy import copy
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger.schemas import Columns, create_empty_df

_FILE_COLUMNS = {
    "uri": "string",
    "file_name": "string",
    "size_bytes": "bigint",
    "modified_at": "timestamp",
}


class Entry(NamedTuple):
    """A file or folder in a listing."""

    uri: str
    is_file: bool


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including scheme and authority, in the format used by listings."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.mkdirs(hadoop_path)


class OwnFolder:
    """A uniquely named folder created by this class. Only these folders and their contents are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._file_system, self._created = _resolve(spark, self.path)
        self._file_system.mkdirs(self._created)

    def move_out(self, source: str, destination: str) -> "OwnFolder":
        """Move ``source``, which must be within this folder, to ``destination``, which must not exist yet."""
        if not f"{source}/".startswith(f"{self.path}/"):
            raise ValueError(f"{source} is not within {self.path}")
        moved = copy(self)
        moved.path, (_, moved._created) = destination, _resolve(
            self._spark, destination
        )
        self._file_system.mkdirs(moved._created.getParent())
        if exists(self._spark, destination) or not self._file_system.rename(
            _resolve(self._spark, source)[1], moved._created
        ):
            raise OSError(f"{source} could not be moved to {destination}")
        return moved

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._file_system.delete(self._created, True)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder in ``parent`` and delete it when the context exits."""
    folder = OwnFolder(spark, parent, "scratch")
    try:
        yield folder.path
    finally:
        folder.remove()


def glob(spark: SparkSession, pattern: str) -> list[Entry]:
    """Return the sorted matches of a glob pattern. Intended for small listings, such as one entry per month or run."""
    file_system, hadoop_path = _resolve(spark, pattern)
    matches = file_system.globStatus(hadoop_path) or []
    return sorted(
        Entry(match.getPath().toString(), match.isFile()) for match in matches
    )


def count_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and folders that match a glob pattern."""
    file_system, hadoop_path = _resolve(spark, pattern)
    return len(file_system.globStatus(hadoop_path) or [])


def has_content(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder exists and contains any entry that Spark's readers do not treat as hidden."""
    return count_matches(spark, f"{folder}/[!_.]*") > 0


def period_folders(periods: Iterable[Sequence[int]]) -> list[str]:
    """Return the relative ``name=value`` partition path for each (year, month) pair."""
    return [f"report_year={year}/report_month={month}" for year, month in periods]


def list_existing_folders(
    spark: SparkSession, root: str, within: Iterable[str] | None = None
) -> list[str]:
    """Return the subfolders in ``within`` that exist under ``root``. If ``within`` is None, check ``root`` itself."""
    folders = [root] if within is None else [f"{root}/{folder}" for folder in within]
    return [folder for folder in folders if exists(spark, folder)]


def list_files(
    spark: SparkSession,
    root: str,
    partition_columns: Columns | None = None,
    within: Iterable[str] | None = None,
) -> DataFrame:
    """List ``uri``, ``file_name``, ``size_bytes`` and ``modified_at`` for each visible, non-empty file under ``root``.

    No files are opened. File names are URL-encoded, as in all Spark scans. ``partition_columns`` are parsed from the
    ``name=value`` segments of each file's path. ``within`` restricts the listing to the given subfolders.
    """
    partition_columns = dict(partition_columns or {})
    folders = list_existing_folders(spark, root, within)
    if not folders:
        return create_empty_df(spark, _FILE_COLUMNS | partition_columns)
    # Parse partition values from the path, because Spark's partition discovery fails when folders contain no files.
    partition_exprs = [
        f"try_cast(regexp_extract(path, '.*/{name}=([^/]*)/', 1) AS {data_type}) AS {name}"
        for name, data_type in partition_columns.items()
    ]
    return spark.read.load(folders, "binaryFile", recursiveFileLookup=True).selectExpr(
        "path AS uri",
        "_metadata.file_name",
        "length AS size_bytes",
        "modificationTime AS modified_at",
        *partition_exprs,
    )


def read_parquet_columns(spark: SparkSession, folder: str) -> Columns:
    """Read the Spark schema from the footer of a folder's first Parquet file, without starting a job."""
    _, hadoop_path = _resolve(spark, glob(spark, f"{folder}/*.parquet")[0].uri)
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    metadata = (
        reader.readFooter(spark._jsc.hadoopConfiguration(), hadoop_path)
        .getFileMetaData()
        .getKeyValueMetaData()
    )
    schema = StructType.fromJson(
        json.loads(metadata["org.apache.spark.sql.parquet.row.metadata"])
    )
    return {field.name: field.dataType.simpleString() for field in schema}


def _resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
