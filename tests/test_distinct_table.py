"""Tests for streaming row deduplication."""

import pyarrow.parquet as pq

from skyledger.streaming import sinks
from skyledger.streaming.sinks import DistinctTable


def make_range_df(spark, start, end):
    return spark.range(start, end, 1, 2).selectExpr(
        "2025 AS report_year", "1 AS report_month", "id"
    )


def test_unique_rows_are_written_without_shuffle(spark, tmp_path):
    table = DistinctTable(make_range_df(spark, 0, 1), str(tmp_path), ["id"])
    table.apply_batch(
        make_range_df(spark, 0, 1000).union(make_range_df(spark, 990, 1000)), 0
    )
    ids_per_file = [
        pq.ParquetFile(path).read()["id"].to_pylist()
        for path in tmp_path.rglob("*.parquet")
    ]
    assert sorted(row_id for ids in ids_per_file for row_id in ids) == list(range(1000))
    assert sorted(ids for ids in ids_per_file if min(ids) < 990) == [
        list(range(500)),
        list(range(500, 990)),
    ]


def test_removes_duplicates_when_broadcast_limit_is_exceeded(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "BROADCAST_LIMIT_BYTES", 0)
    table = DistinctTable(make_range_df(spark, 0, 1), str(tmp_path), ["id"])
    table.apply_batch(make_range_df(spark, 0, 10).union(make_range_df(spark, 5, 10)), 0)
    table.apply_batch(make_range_df(spark, 8, 12), 1)
    assert sorted(row.id for row in table.read().collect()) == list(range(12))
