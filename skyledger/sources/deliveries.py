"""Collect metadata for delivered files, either from drop folders or from a table containing their text."""

import posixpath
import re
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import csv
from skyledger.schemas import PERIOD_SCHEMA, to_ddl
from skyledger.sources.airport_csv import with_shape_metrics
from skyledger.sources.file_tasks import fingerprint, repartition_files
from skyledger.sources.listing import glob

_DELIVERED_FILE_COLUMNS = {
    "file_id": "bigint",
    "feed_id": "bigint",
    **PERIOD_SCHEMA,
    "delivered_at": "timestamp",
    "file_name": "string",
    "expected_rows": "bigint",
    "source_uri": "string",
}
_MONTH_FOLDER_PATTERN = re.compile(r"(?P<year>[0-9]{4})-(?P<month>0[1-9]|1[0-2])")


def is_csv() -> Column:
    """Return whether ``file_name`` ends in ``.csv`` (case-sensitive), making the file a candidate source."""
    return F.col("file_name").endswith(".csv")


def list_drop_folders(
    spark: SparkSession,
    root: str,
    feed_id: int,
    year: int | None = None,
    month: int | None = None,
    expected_rows: int | None = None,
    file_pattern: str = "*.csv",
) -> DataFrame:
    """List the files currently in a feed's ``YYYY-MM`` folders, as one delivery per month.

    Files that do not match ``file_pattern``, such as the original source archives, are excluded and never read.
    A folder with no matches produces one row with null file columns, so its delivery is reported as missing.
    """
    folder_glob = "{}-{}".format(
        "*" if year is None else f"{year:04}", "*" if month is None else f"{month:02}"
    )
    now, files = datetime.now(UTC), []
    for folder in glob(spark, f"{root}/{folder_glob}"):
        period = _MONTH_FOLDER_PATTERN.fullmatch(posixpath.basename(folder.uri))
        if period and not folder.is_file:
            delivery = (feed_id, int(period["year"]), int(period["month"]), now)
            uris = [
                entry.uri
                for entry in glob(spark, f"{folder.uri}/{file_pattern}")
                if entry.is_file
            ]
            matched_files = [
                (posixpath.basename(uri), expected_rows, uri) for uri in uris
            ]
            files += [
                (*delivery, *file) for file in matched_files or [(None, None, None)]
            ]
    return spark.createDataFrame(
        [(file_id, *file) for file_id, file in enumerate(files)],
        to_ddl(_DELIVERED_FILE_COLUMNS),
    )


def fingerprint_flight_files(files: DataFrame) -> DataFrame:
    """Add ``size_bytes``, ``sha256`` and ``row_count`` (lines after the header), and drop ``file_text``.

    Content comes from ``file_text`` if that column exists; otherwise it is read from ``source_uri``.
    """
    if "file_text" in files.columns:
        text = F.col("file_text")
        fingerprint_struct = F.struct(
            F.octet_length(text).cast("bigint").alias("size_bytes"),
            F.sha2(text, 256).alias("sha256"),
            csv.line_count(text).alias("line_count"),
        )
    else:
        files, fingerprint_struct = repartition_files(files), fingerprint(
            files.sparkSession, "source_uri"
        )
    return (
        files.withColumn("measured", fingerprint_struct)
        .selectExpr(
            "*",
            "measured.size_bytes",
            "measured.sha256",
            "greatest(measured.line_count - 1, 0) AS row_count",
        )
        .drop("measured", "file_text")
    )


def read_airport_download(
    spark: SparkSession, path: str, feed_id: int, source_url: str
) -> DataFrame:
    """Read a downloaded airport file as a snapshot row, using its modification time as ``retrieved_at``."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select(
            F.xxhash64("path", "modificationTime").alias("snapshot_id"),
            F.lit(feed_id).cast("bigint").alias("feed_id"),
            F.col("modificationTime").alias("retrieved_at"),
            F.lit(source_url).alias("source_url"),
            F.col("content").cast("string").alias("file_text"),
        )
    )


def fingerprint_airport_snapshots(snapshots: DataFrame) -> DataFrame:
    """Replace ``file_text`` with ``size_bytes``, ``sha256`` and the metrics from ``with_shape_metrics``."""
    return with_shape_metrics(snapshots).selectExpr(
        "* EXCEPT (file_text)",
        "CAST(octet_length(file_text) AS bigint) AS size_bytes",
        "sha2(file_text, 256) AS sha256",
    )
