"""Tests that streaming results match batch results regardless of arrival order or interruptions."""

import shutil
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from skyledger.operators.validation import reject_flights
from skyledger.queries import streams
from skyledger.queries.index import QUERIES
from skyledger.streaming import batches
from skyledger.streaming.jobs import cancellation_waves, distinct_flights
from skyledger.streaming.running import start_streams
from skyledger.streaming.sinks import DistinctTable, KeyedTable, ValidatedTables
from tests import rows
from tests.comparing import collect_by_key
from tests.faults import snapshot_files

STREAM_QUERIES = [
    name for name, query in QUERIES.items() if query.__module__ == streams.__name__
]


def add_input_file(input_dir, table_name, table):
    """Atomically add a Parquet file to an input table."""
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(table, table_dir / ".arriving")
    (table_dir / ".arriving").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def remove_last_commit(streams_root):
    """Delete each checkpoint's last commit to simulate a crash after a batch write and force a replay."""
    commit_dirs = list(streams_root.glob("*/checkpoint/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(int(path.name) for path in commit_dir.glob("[0-9]*"))
        (commit_dir / str(last_batch_id)).unlink()
        (commit_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture(scope="module")
def interrupted(spark, table_folders, tmp_path_factory):
    """Yield a future per query for its result after half the shuffled input, a simulated crash, and the other half."""
    source_dir = table_folders["awkward"]
    input_tables = {
        name: pq.read_table(f"{source_dir}/{name}.parquet")
        for name in ("flight_records", "flight_files")
    }

    def run_with_restart(query, input_dir):
        streams_root = input_dir / "streams"
        shutil.copy(f"{source_dir}/airport_records.parquet", input_dir)
        for name, table in input_tables.items():
            add_input_file(input_dir, name, table[1::2])
        QUERIES[query](spark, str(input_dir), str(streams_root))
        remove_last_commit(streams_root)
        for name, table in input_tables.items():
            add_input_file(input_dir, name, table[::2])
        return QUERIES[query](spark, str(input_dir), str(streams_root)).toArrow()

    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            query: pool.submit(run_with_restart, query, tmp_path_factory.mktemp(query))
            for query in STREAM_QUERIES
        }


def test_late_cancellation_merges_two_waves_in_running_stream(spark, tmp_path):
    (waves,) = cancellation_waves(spark, str(tmp_path), str(tmp_path / "streams"))
    (query,) = start_streams(waves, interval="200 milliseconds")

    def process_cancellations(*departure_times):
        cancellations = [
            rows.flight(cancelled=1, crs_dep_time=time) for time in departure_times
        ]
        add_input_file(
            tmp_path,
            "flight_records",
            rows.make_arrow_table("flight_records", cancellations),
        )
        # Call twice: the first call may return after a file listing that started before the new file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        return collect_by_key(waves.read(), "wave_start", "cancelled_flights")

    midnight = datetime(2025, 1, 6)
    noon = datetime(2025, 1, 6, 12)
    evening = datetime(2025, 1, 6, 18, 1)
    try:
        assert process_cancellations("0000", "1200", "1801") == {
            midnight: 1,
            noon: 1,
            evening: 1,
        }
        assert process_cancellations("0600") == {midnight: 3, evening: 1}
    finally:
        query.stop()


def test_keyed_table_preserves_unchanged_rows_across_rewrites(spark, tmp_path):
    def make_updates_df(updates):
        return spark.createDataFrame(list(updates.items()), "name string, total int")

    table = KeyedTable(
        make_updates_df({}), str(tmp_path), ["name"], "0", folders_per_part=2
    )
    expected = {}
    for batch_id, updates in enumerate(
        [{"a": 1, "b": 1}, {"b": 2}, {"c": 3}, {"a": 4}]
    ):
        table.apply_batch(make_updates_df(updates), batch_id)
        expected |= updates
        assert collect_by_key(table.read(), "name", "total") == expected
    assert [(folder.batch_id, folder.generation) for folder in table.files.live()] == [
        (2, 1),
        (3, 0),
    ]


def make_cancelled_flights(month, day):
    return [
        rows.flight(2024, month, day, cancelled=1, crs_dep_time=time)
        for time in ("0100", "0200", "2300")
    ]


def test_rows_written_and_paths_listed_per_batch_stay_constant(
    spark, tmp_path, monkeypatch
):
    listing_counts = Counter()
    original_glob = batches.glob

    def counting_glob(session, pattern):
        matches = original_glob(session, pattern)
        listing_counts[
            pattern.removeprefix("file:").removeprefix(f"{tmp_path}/").split("/")[0]
        ] += len(matches)
        return matches

    monkeypatch.setattr(batches, "glob", counting_glob)
    (waves,), (deduplicated,) = (
        job(spark, str(tmp_path), str(tmp_path))
        for job in (cancellation_waves, distinct_flights)
    )
    queries = start_streams(waves, deduplicated, interval="50 milliseconds")
    counts_per_batch = []
    try:
        for month in range(1, 9):
            listing_counts.clear()
            add_input_file(
                tmp_path,
                "flight_records",
                rows.make_arrow_table(
                    "flight_records", make_cancelled_flights(month, 5) * 2
                ),
            )
            for query in queries * 2:
                query.processAllAvailable()
            counts_per_batch.append(
                (
                    listing_counts["cancellation_waves"],
                    listing_counts["distinct_flights"],
                )
            )
    finally:
        for query in queries:
            query.stop()
    assert len(set(counts_per_batch[1:])) == 1
    for table, rows_per_batch in ((waves, 2), (deduplicated, 3)):
        batch_ids = pq.read_table(f"{table.folder}/data")["batch"].to_pylist()
        assert list(Counter(batch_ids).values()) == [rows_per_batch] * 8


def test_folder_count_per_month_stays_bounded_across_batches(spark, tmp_path):
    def make_batch_df(*numbers):
        return spark.range(1).selectExpr(
            "2025 AS report_year",
            "1 AS report_month",
            f"explode(array{numbers}) AS number",
        )

    table = DistinctTable(
        make_batch_df(0, 0), str(tmp_path), ["number"], folders_per_month=2
    )
    for batch_id in range(8):
        table.apply_batch(make_batch_df(0, batch_id, batch_id + 1), batch_id)
        assert len(table.files.live()) <= 2
        assert len(table.files.replaced()) <= 3
    assert sorted(collect_by_key(table.read(), "number")) == list(range(9))


def test_compaction_preserves_rows_and_deletes_only_current_run_files(spark, tmp_path):
    def make_batch_df(month, day):
        return rows.make_df(
            spark,
            "flight_records",
            [rows.flight(2024, month, day), rows.flight(2024, month, origin=None)],
        )

    previous_run_tables = ValidatedTables(make_batch_df(1, 1), str(tmp_path))
    previous_run_tables.apply_batch(make_batch_df(1, 1), 0)
    previous_run_tables.apply_batch(make_batch_df(2, 1), 1)
    previous_run_files = snapshot_files(tmp_path)
    tables = ValidatedTables(make_batch_df(1, 1), str(tmp_path))
    # Simulate a failed batch attempt that wrote only the quarantine table.
    tables.tables["rejected_flights"].write(reject_flights(make_batch_df(1, 2)), 2)
    assert tables.read("rejected_flights").count() == 2
    tables.apply_batch(make_batch_df(1, 2), 2)
    expected_flights = sorted(tables.read().collect())

    metric_columns = ["stored_rows", "files_before", "files_after", "replaced_files"]
    report = collect_by_key(
        tables.compact(), ["dataset", "report_month"], *metric_columns
    )
    assert report == {
        (name, month): expected
        for name in tables.tables
        for month, expected in {1: (2, 2, 1, 1), 2: (1, 1, 1, 0)}.items()
    }
    compacted_files = snapshot_files(tmp_path)
    assert previous_run_files.items() <= compacted_files.items()
    tables.apply_batch(make_batch_df(1, 2), 2)
    tables.compact()
    assert (snapshot_files(tmp_path), sorted(tables.read().collect())) == (
        compacted_files,
        expected_flights,
    )
