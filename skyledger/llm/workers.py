"""Helpers for broadcasting objects to Python workers and partitioning work across tasks."""

import pickle
from collections.abc import Callable
from typing import Generic, TypeVar

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

Value = TypeVar("Value")

_MAX_TASKS = 100_000


class PerWorker(Generic[Value]):
    """Broadcasts a factory function of bounded size. Each Python worker calls it once and caches the result."""

    def __init__(self, spark: SparkSession, build: Callable[[], Value]):
        self._shared = spark.sparkContext.broadcast(
            {"recipe": cloudpickle.dumps(build)}
        )

    @classmethod
    def holding(cls, spark: SparkSession, value: Value) -> "PerWorker[Value]":
        """Broadcast an existing object."""
        return cls(spark, lambda: value)

    def get(self) -> Value:
        """Return this worker's instance, building it on first access."""
        cache = self._shared.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache["recipe"])()
            del cache["recipe"]
        return cache["value"]

    def release(self) -> None:
        """Destroy the broadcast variable. Call this only when no further computation depends on it."""
        self._shared.destroy()


def repartition_round_robin(
    df: DataFrame, chunk_id_col: str, num_chunks: int
) -> DataFrame:
    """Repartition equal-sized chunks by integer ID: one per task, or spread evenly above the task limit.

    Hash partitioning would assign several chunks to some tasks and leave others empty.
    """
    return df.repartitionById(min(num_chunks, _MAX_TASKS), chunk_id_col)
