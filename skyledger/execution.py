"""Helpers for materializing intermediate results and running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skyledger.session import new_workspace_path, create_temp_workspace, scratch_space
from skyledger.sources.listing import OwnFolder

Result = TypeVar("Result")

# Size limit for explicit broadcasts: enough for the metadata of about 500,000 slots or files.
BROADCAST_LIMIT_BYTES = 256 * 1024 * 1024


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet on shared storage and return a DataFrame that reads them back.

    This truncates the lineage in a way that survives executor loss. It also replaces Spark's size estimate
    with the actual size, so a downstream join broadcasts the table only if it is under
    ``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise.
    """
    spark = rows.sparkSession
    path = path or new_workspace_path(spark, "intermediate")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, path: str | None = None, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute global aggregates in the same pass."""
    observation = Observation()
    agg_exprs = [aggregate.alias(name) for name, aggregate in metrics.items()]
    return materialize(rows.observe(observation, *agg_exprs), path), observation.get


def measure(rows: DataFrame, /, **metrics: Column) -> dict[str, Any]:
    """Compute global aggregates of bounded size in one job, using an Observation to avoid a shuffle."""
    observation = Observation()
    agg_exprs = [aggregate.alias(name) for name, aggregate in metrics.items()]
    rows.observe(observation, *agg_exprs).write.format("noop").mode("append").save()
    return observation.get


class IterationState:
    """State of an iterative algorithm. Materializes each iteration's DataFrame and deletes the previous one."""

    def __init__(self) -> None:
        self._current: OwnFolder | None = None

    def advance(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize the next state and compute its metrics. The previous state can no longer be read."""
        previous_dir, self._current = self._current, create_temp_workspace(
            rows.sparkSession, "iteration"
        )
        state = materialize_with_metrics(rows, f"{self._current.path}/rows", **metrics)
        if previous_dir:
            previous_dir.remove()
        return state


def apply_materialized_steps(
    rows: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the steps in order, materializing each result. Only the final result is retained.

    A step's intermediate tables and the previous step's output are deleted as soon as the step finishes.
    """
    spark, previous_dir = rows.sparkSession, None
    for step in steps:
        output_dir = create_temp_workspace(spark, "step")
        with scratch_space(spark):
            rows = materialize(step(rows), f"{output_dir.path}/rows")
        if previous_dir:
            previous_dir.remove()
        previous_dir = output_dir
    return rows


@contextmanager
def partitioned(
    rows: DataFrame, key: Sequence[str], in_ranges: bool = False
) -> Iterator[DataFrame]:
    """Repartition by ``key`` and persist within the context, so operations on that key need no further shuffle.

    ``in_ranges`` selects range partitioning, which colocates adjacent keys. The input should be backed by stored
    tables, since lost partitions are recomputed from it.
    """
    repartition = rows.repartitionByRange if in_ranges else rows.repartition
    partitioned_df = repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key
    ).persist()
    try:
        yield partitioned_df
    finally:
        partitioned_df.unpersist()


def total_bytes(rows: DataFrame, where: str) -> Column:
    """Return an aggregate for the JSON size of the rows matching ``where``. This overestimates in-memory size."""
    return F.expr(
        f"coalesce(sum(if({where}, octet_length(to_json(struct({', '.join(rows.columns)}))), 0)), 0)"
    )


def broadcast_if_small(rows: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if ``rows`` is within the size limit, to avoid shuffling the other side of a join."""
    return F.broadcast(rows) if size_bytes <= BROADCAST_LIMIT_BYTES else rows


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs concurrently, so that small ones do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
