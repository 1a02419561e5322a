"""Tests for compaction of the files written by micro-batches."""

import pyarrow.parquet as pq
import pytest

from skyledger.sources.staging import staged
from skyledger.streaming import batches
from skyledger.streaming.batches import BatchFiles, CommitLog
from skyledger.streaming.sinks import ValidatedTables
from tests.comparing import collect_by_key
from tests.faults import snapshot_files
from tests.test_publishing import months
from tests.test_reads import COPIES, run_with_read_count, replicate_rows


def make_batch_table(spark, folder, *months_by_batch):
    commit_log = CommitLog(spark, f"{folder}/committed")
    table = BatchFiles(
        spark, f"{folder}/data", {"month": "int", "id": "bigint"}, ["month"], commit_log
    )
    for batch_id, months_sql in enumerate(months_by_batch):
        table.write(
            spark.sql(
                f"SELECT explode(array({months_sql})) AS month, bigint(NULL) AS id"
            ),
            batch_id,
        )
        commit_log.commit(batch_id)
    return table


def test_compaction_concatenates_files_without_shuffle(spark, tmp_path):
    commit_log = CommitLog(spark, f"{tmp_path}/committed")
    table = BatchFiles(
        spark,
        f"{tmp_path}/data",
        {"month": "int", "id": "bigint"},
        ["month"],
        commit_log,
    )
    for batch_id in range(4):
        table.write(
            spark.range(batch_id * 100, batch_id * 100 + 100, 1, 1).selectExpr(
                "1 AS month", "id"
            ),
            batch_id,
        )
        commit_log.commit(batch_id)
    table.compact(
        target_bytes=sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
        // 2
        + 1
    )

    ids_per_file = [
        pq.ParquetFile(path).read()["id"].to_pylist()
        for path in tmp_path.rglob("*.parquet")
    ]
    assert len(ids_per_file) == 2
    chunks = sorted(
        ids[start : start + 100]
        for ids in ids_per_file
        for start in range(0, len(ids), 100)
    )
    assert chunks == [list(range(start, start + 100)) for start in range(0, 400, 100)]


def test_rows_are_read_once_to_compact_and_once_to_verify(spark, tmp_path):
    raw_df = replicate_rows(months(spark, 1))
    tables = ValidatedTables(raw_df, str(tmp_path))
    for batch_id in range(2):
        tables.apply_batch(raw_df, batch_id)
    metric_columns = ["stored_rows", "files_before", "files_after"]
    report, rows_read = run_with_read_count(
        spark, lambda: collect_by_key(tables.compact(), "dataset", *metric_columns)
    )
    assert report == {
        "flights": (4 * COPIES, 2, 1),
        "rejected_flights": (2 * COPIES, 2, 1),
    }
    assert rows_read // (6 * COPIES) == 2


def test_row_counts_include_duplicates_across_compacted_skipped_and_null_partitions(
    spark, tmp_path
):
    table = make_batch_table(spark, tmp_path, "1, 1, 2, 11, NULL", "1, 11, NULL")
    for compacted_counts in ({"month=1/": 3, "month=11/": 2}, {}):
        assert table.compact() == compacted_counts
        assert dict(table.row_counts(compacted_counts).collect()) == {
            1: 3,
            2: 1,
            11: 2,
            None: 2,
        }
    empty_table = make_batch_table(spark, tmp_path / "empty")
    assert empty_table.row_counts(empty_table.compact()).isEmpty()


def test_compaction_leaves_files_unchanged_on_row_count_mismatch(
    spark, tmp_path, monkeypatch
):
    table = make_batch_table(spark, tmp_path, "1, 2", "1, 2, 2")
    before = snapshot_files(tmp_path)
    monkeypatch.setattr(
        batches, "staged", lambda df, *args: staged(df.offset(1), *args)
    )
    with pytest.raises(OSError, match="changed their row counts"):
        table.compact()
    assert snapshot_files(tmp_path) == before


def test_corrupt_file_fails_compaction_even_with_ignore_corrupt_files(
    spark, tmp_path, configure
):
    table = make_batch_table(spark, tmp_path, "1", "1")
    # Simulate a corrupt file.
    next(tmp_path.rglob("*.parquet")).write_bytes(b"no longer a Parquet file")
    before = snapshot_files(tmp_path)
    configure("spark.sql.files.ignoreCorruptFiles", "true")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        table.compact()
    assert snapshot_files(tmp_path) == before
