"""Start the streaming queries for a set of tables. Each query resumes from its checkpoint, if one exists."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyledger.streaming.sinks import StreamTable

# Defaults, applied only when not already set on the session.
STREAM_SETTINGS = {
    # Late rows are never dropped, so state is never evicted. Use RocksDB to keep it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SETTINGS_LOCK = Lock()


def run_available_now(*tables: StreamTable) -> None:
    """Process all available input, then stop. Tables run sequentially, so one can stream from an earlier one."""
    for table in tables:
        query = _start_query(table, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()


def start_streams(
    *tables: StreamTable, interval: str = "1 minute"
) -> list[StreamingQuery]:
    """Start and return one query per table, triggered every ``interval`` until stopped."""
    return [_start_query(table, processingTime=interval) for table in tables]


def _start_query(table: StreamTable, **trigger: bool | str) -> StreamingQuery:
    with _SETTINGS_LOCK, _stream_settings(table.rows.sparkSession):
        return table.writer().trigger(**trigger).start()


@contextmanager
def _stream_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the streaming defaults. A query copies the session config on start, so it can be restored."""
    unset_keys = [key for key in STREAM_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STREAM_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
