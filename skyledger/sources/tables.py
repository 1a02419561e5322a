"""Read input tables stored at ``<folder>/<name>.parquet``, either as a single file or as a folder of files."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.schemas import PERIOD_SCHEMA, RAW_FLIGHT_SCHEMA, to_ddl

_FLIGHT_RECORDS = PERIOD_SCHEMA | {"source_sha256": "string"} | RAW_FLIGHT_SCHEMA

# Streams need explicit schemas, because a schema cannot be inferred from files that have not arrived yet.
STREAM_SCHEMAS = {
    "flight_records": _FLIGHT_RECORDS,
    "flight_reissues": _FLIGHT_RECORDS,
    "flight_files": {
        "file_id": "bigint",
        "feed_id": "bigint",
        **PERIOD_SCHEMA,
        "delivered_at": "timestamp",
        "file_name": "string",
        "expected_rows": "bigint",
        "file_text": "string",
    },
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the full table with its stored schema, so missing columns can be detected."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the table's existing and newly arriving files, oldest first."""
    reader = spark.readStream.schema(to_ddl(STREAM_SCHEMAS[name])).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # A plain path would have to be a folder; a glob may also match a single file.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")
