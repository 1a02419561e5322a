"""Tests for reading landed files through their manifests, using synthetic files."""

import pytest

from skyledger.plans.flight_silver import validate_landed_flights
from skyledger.plans.landing import land_flight_files
from skyledger.plans.stages import FLIGHT_SILVER
from skyledger.sources.file_tasks import read_blocks
from skyledger.sources.flight_csv import describe_blocks, extract_record_lines
from tests import rows


@pytest.mark.scenario
def test_validating_many_feeds_keeps_all_rows_and_bounds_output_file_count(
    spark, store
):
    slots = [(feed_id, month) for feed_id in range(1, 17) for month in range(1, 7)]
    files = [
        rows.flight_file(
            file_id,
            rows.flight_csv([rows.flight(month=month)] * feed_id),
            feed_id=feed_id,
            month=month,
        )
        for file_id, (feed_id, month) in enumerate(slots)
    ]
    land_flight_files(store, rows.make_df(spark, "flight_files", files))
    validate_landed_flights(store)
    assert store.read(FLIGHT_SILVER, "flights").count() == sum(
        feed_id for feed_id, _ in slots
    )
    assert (
        store.files(FLIGHT_SILVER, "flights").count()
        < spark.sparkContext.defaultParallelism + 6
    )


@pytest.mark.parametrize("block_bytes", [1, 7])
def test_each_line_is_read_exactly_once_regardless_of_declared_file_size(
    spark, tmp_path, block_bytes
):
    content = "\ufeffa,b\r\nZoë\r\n\n \n\ufeffa line that is longer than a block\nno end".encode()
    (tmp_path / "whole").write_bytes(content)
    (tmp_path / "empty").touch()
    declared_sizes = [
        ("whole", len(content)),
        ("whole", 9),
        ("whole", 99),
        ("empty", 0),
        ("gone", 5),
    ]
    files = [
        (1, file_id, str(tmp_path / name), size)
        for file_id, (name, size) in enumerate(declared_sizes)
    ]
    files_df = spark.createDataFrame(
        files, "month int, number int, file_uri string, size_bytes bigint"
    )
    blocks_df = read_blocks(files_df, ["month"], ["number"], block_bytes)

    expected_lines = ["Zoë", "\ufeffa line that is longer than a block", "no end"]
    lines = extract_record_lines(blocks_df).select("number", "line").collect()
    assert lines == [(file_id, line) for file_id in range(3) for line in expected_lines]
    block_stats = describe_blocks(blocks_df).collect()
    assert [block.column_count for block in block_stats if block.block_start == 0] == [
        2,
        2,
        2,
    ]
    assert sum(block.parsed_rows for block in block_stats) == 9
