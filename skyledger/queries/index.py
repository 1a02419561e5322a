"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skyledger.queries import (
    analyses,
    audits,
    dashboard,
    files,
    jobs,
    models,
    network,
    readbacks,
    streams,
    summaries,
    updates,
    validation,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    files,
    validation,
    summaries,
    jobs,
    updates,
    readbacks,
    dashboard,
    audits,
    analyses,
    streams,
    network,
    models,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in TOPICS
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
