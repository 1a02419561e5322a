"""Spark session setup and management of the shared directory for intermediate tables."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import cache

from pyspark.sql import SparkSession

from skyledger.sources.listing import OwnFolder, temporary_folder
from skyledger.sources.staging import OPEN_FILES, OPEN_FILES_SETTING

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SCRATCH_PROPERTY = "skyledger.scratch"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle for the downstream operator.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    OPEN_FILES_SETTING: OPEN_FILES,
    # The stages share hundreds of small plans. With one class loader and a larger codegen cache, each compiles once.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "3000",
    # The JVM does not JIT-compile larger methods, so fall back from whole-stage to per-operator codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every Column costs more than planning a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def local_settings(cores: int) -> dict[str, str]:
    """Return local-mode settings tuned to spread inputs of a few megabytes across all cores."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-Xms2g -Xmn1g -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        # By default, every small sort, join and aggregation would zero a memory page of 32 MB or more.
        "spark.buffer.pageSize": "2m",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "256k",
        # Listing local directories on the driver is faster than launching a parallel listing job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    }


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the Spark session. Cluster sizing is left to ``spark-submit``."""
    return (
        SparkSession.builder.appName("skyledger")
        .config(map=SETTINGS | dict(settings or {}))
        .getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory that lasts for the
    lifetime of the process.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _get_process_temp_dir().name


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the application's subdirectory of the shared directory."""
    return f"{_get_workspace_parent(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_temp_workspace(spark: SparkSession, prefix: str) -> OwnFolder:
    """Eagerly create a workspace directory that the caller owns and may delete."""
    return OwnFolder(spark, _get_workspace_parent(spark), prefix)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Delete workspaces created inside the block on exit. Save any results before the block ends.

    Applies only to the calling thread and the parallel jobs it launches.
    """
    sc = spark.sparkContext
    previous_scratch_dir = sc.getLocalProperty(_SCRATCH_PROPERTY)
    with temporary_folder(spark, _get_application_dir(spark)) as scratch_dir:
        sc.setLocalProperty(_SCRATCH_PROPERTY, scratch_dir)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCRATCH_PROPERTY, previous_scratch_dir)


def _get_workspace_parent(spark: SparkSession) -> str:
    return spark.sparkContext.getLocalProperty(
        _SCRATCH_PROPERTY
    ) or _get_application_dir(spark)


def _get_application_dir(spark: SparkSession) -> str:
    return f"{get_shared_dir(spark)}/skyledger-{spark.sparkContext.applicationId}"


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="skyledger-", ignore_cleanup_errors=True)
