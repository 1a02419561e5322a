"""Streaming tables that track flight file deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.schemas import PERIOD_SCHEMA
from skyledger.sources.deliveries import fingerprint_flight_files, is_csv
from skyledger.streaming.sinks import MONTH_PARTITION_SQL, AppendedTable, KeyedTable

_FEED_MONTH_KEY = ["feed_id", *PERIOD_SCHEMA]


def file_log(files_df: DataFrame, root: str) -> AppendedTable:
    """Build a log of the name, size, checksum and row count of every non-empty CSV file."""
    csv_files_df = files_df.filter(is_csv()).filter("file_text != ''")
    return AppendedTable(fingerprint_flight_files(csv_files_df), f"{root}/file_log")


def file_versions(log: AppendedTable, root: str) -> KeyedTable:
    """Track the delivery count and times of each version (file name and checksum) per feed and month.

    The table streams from the file log, so no file is read twice. Keeping one row per version bounds the size of
    each state entry, even if a month keeps being redelivered in new versions.
    """
    key = [*_FEED_MONTH_KEY, "file_name", "sha256"]
    versions_df = (
        log.follow()
        .groupBy(*key)
        .agg(
            F.expr("count(*) AS files_seen"),
            F.expr("min(struct(delivered_at, file_id)) AS first_delivery"),
            F.expr("max(delivered_at) AS last_delivered_at"),
        )
    )
    return KeyedTable(versions_df, f"{root}/file_versions", key, MONTH_PARTITION_SQL)


def monthly_arrivals(versions_df: DataFrame) -> DataFrame:
    """Aggregate ``file_versions`` rows per feed and month, reporting the first version and flagging conflicts."""
    return versions_df.groupBy(*_FEED_MONTH_KEY).agg(
        F.expr("sum(files_seen) AS files_seen"),
        F.expr("count(*) AS versions"),
        F.expr("count(*) > 1 AS conflict"),
        F.expr("min_by(sha256, first_delivery) AS first_sha256"),
        F.expr("min(first_delivery.delivered_at) AS first_delivered_at"),
        F.expr("max(last_delivered_at) AS last_delivered_at"),
    )
