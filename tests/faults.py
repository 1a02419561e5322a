"""Fault injection helpers for store tests, and file snapshots for verifying that nothing changed."""

from pathlib import Path

import pytest
from pyspark import TaskContext

from skyledger.plans.store import Store


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


class _CrashingStore(Store):
    def append_records(self, stage, run_id, records):
        raise SimulatedCrash


class LossyStore(Store):
    """Store that simulates data loss by dropping rows matching a per-table predicate when a write is read back."""

    def __init__(self, store, **drop_predicates):
        super().__init__(store.spark, store.root)
        self._lost = drop_predicates

    def adopt(self, stage, table, run_id, files):
        return (
            super()
            .adopt(stage, table, run_id, files)
            .filter(f"NOT ({self._lost.get(table, 'false')})")
        )


def crash_before_records(job, store, *args):
    """Run a job and simulate a crash after it writes its data but before it appends its run records."""
    with pytest.raises(SimulatedCrash):
        job(_CrashingStore(store.spark, store.root), *args)


def fail_first_attempt(df):
    """Return the same rows, forcing a retry by failing each task's first attempt after it emits them."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of an executor")

    return df.mapInArrow(yield_then_fail, df.schema)


def to_local_path(uri):
    return Path(str(uri).removeprefix("file:"))


def delete_files(store, pattern):
    """Delete the files matching a glob pattern from the test's own store."""
    paths = list(to_local_path(store.root).glob(pattern))
    assert paths
    for path in paths:
        path.unlink()


def snapshot_files(uri):
    """Return the size and modification time of every file under a local folder."""
    paths = [path for path in to_local_path(uri).rglob("*") if path.is_file()]
    return {path: (path.stat().st_size, path.stat().st_mtime_ns) for path in paths}
