"""Per-key DataFrame operations that tolerate data skew."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.execution import materialize


def find_duplicate_keys(
    df: DataFrame, key_cols: Iterable[str], count_col: str, *aggregates: Column
) -> DataFrame:
    """Return the keys that occur in more than one row, with their row count and any additional aggregates."""
    key_counts = df.groupBy(*key_cols).agg(F.count("*").alias(count_col), *aggregates)
    return key_counts.filter(F.col(count_col) > 1)


def get_latest_records(
    df: DataFrame, key_cols: Iterable[str | Column], order_cols: Iterable[str]
) -> DataFrame:
    """Return the latest row per key by ``order_cols``. Each task deduplicates locally before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*key_cols).orderBy(*map(F.desc, order_cols))
    )
    return (
        df.withColumn("place_from_last", row_number)
        .filter("place_from_last = 1")
        .drop("place_from_last")
    )


def with_previous_values(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of ``order_cols`` from the key's preceding row, or null for its first row."""
    partitioned, row_window, range_window = _range_partition(df, key_cols, order_cols)
    boundary_values = (
        partitioned.groupBy(*key_cols, "range_id")
        .agg(F.max(F.struct(*order_cols)).alias("last"))
        .select(
            *key_cols, "range_id", F.lag("last").over(range_window).alias("carried")
        )
    )
    previous = F.coalesce(
        F.lag(F.struct(*order_cols)).over(row_window), "carried"
    ).alias("previous")
    return partitioned.join(boundary_values, [*key_cols, "range_id"]).select(
        *df.columns, previous
    )


def with_row_numbers(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add a 1-based row number per key (``place``), ordered by ``order_cols``, and the key's row count (``places``)."""
    partitioned, row_window, range_window = _range_partition(df, key_cols, order_cols)
    range_sizes = partitioned.groupBy(*key_cols, "range_id").agg(
        F.expr("count(*) AS size")
    )
    offsets = range_sizes.select(
        *key_cols,
        "range_id",
        (F.sum("size").over(range_window) - F.col("size")).alias("offset"),
        F.sum("size").over(Window.partitionBy(*key_cols)).alias("places"),
    )
    row_number = (F.col("offset") + F.row_number().over(row_window)).alias("place")
    return partitioned.join(offsets, [*key_cols, "range_id"]).select(
        *df.columns, row_number, "places"
    )


def _range_partition(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> tuple[DataFrame, WindowSpec, WindowSpec]:
    """Range-partition the rows evenly, since a window partitioned by key alone would send a hot key to one task.

    Returns the rows with their ``range_id``, a window over a key's rows within a range, and one over its ranges.
    """
    # Range bounds are sampled. Materializing keeps the partitions consistent across uses and retries.
    partitioned = materialize(
        df.repartitionByRange(*key_cols, *order_cols).withColumn(
            "range_id", F.spark_partition_id()
        )
    )
    return (
        partitioned,
        Window.partitionBy(*key_cols, "range_id").orderBy(*order_cols),
        Window.partitionBy(*key_cols).orderBy("range_id"),
    )
