"""Read text files as lines using Spark's built-in reader, which splits large files across tasks."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.csv import strip_carriage_return
from skyledger.schemas import Columns, to_ddl, create_empty_df
from skyledger.sources.listing import list_existing_folders


def read_lines(
    spark: SparkSession,
    root: str,
    partition_columns: Columns,
    within: Iterable[str] | None = None,
) -> DataFrame:
    """Read every ``line`` of the UTF-8 files under ``root``, including empty lines, with its ``file_name``.

    ``in_first_split`` flags lines from the input split that starts at the beginning of the file.
    """
    folders = list_existing_folders(spark, root, within)
    if not folders:
        return create_empty_df(
            spark,
            {
                **partition_columns,
                "file_name": "string",
                "line": "string",
                "in_first_split": "boolean",
            },
        )
    reader = spark.read.schema(to_ddl({"value": "string", **partition_columns}))
    if partition_columns:
        reader = reader.option("basePath", root)
    return reader.text(folders, lineSep="\n").select(
        *partition_columns,
        F.col("_metadata.file_name"),
        strip_carriage_return(F.col("value")).alias("line"),
        F.expr("_metadata.file_block_start = 0 AS in_first_split"),
    )
