"""Tests that file landing is idempotent, byte-exact and safe across restarts, using synthetic files."""

import pytest
from pyspark.errors import PythonException

from skyledger.plans.landing import land_airport_lists, land_flight_files
from skyledger.plans.options import Options, Rerun
from skyledger.plans.stages import AIRPORT_BRONZE, FLIGHT_BRONZE
from skyledger.sources.deliveries import list_drop_folders
from skyledger.sources.file_tasks import write_files
from tests import rows
from tests.comparing import collect_by_key
from tests.faults import (
    snapshot_files,
    to_local_path,
    delete_files,
    crash_before_records,
)

TEXT = "\ufeffName\r\nZoë\r\n\r\nlast line without an end"


def deliveries(spark, *files):
    return rows.make_df(spark, "flight_files", files)


@pytest.mark.scenario
def test_landing_preserves_bytes_and_is_idempotent(spark, store):
    land_flight_files(
        store,
        deliveries(
            spark, rows.flight_file(1, TEXT), rows.flight_file(2, TEXT, month=2)
        ),
    )
    manifest = store.records(FLIGHT_BRONZE).filter("report_month = 1").first()
    assert to_local_path(manifest.file_uri).read_bytes() == TEXT.encode()
    assert "/report_year=2025/report_month=1/feed_id=1/" in manifest.file_uri
    assert (manifest.sha256, manifest.size_bytes, manifest.row_count) == (
        rows.sha256(TEXT),
        len(TEXT.encode()),
        3,
    )

    delete_files(store, "flight_bronze/files/*/report_month=2/*/*.csv")
    files_before = snapshot_files(store.root)
    redeliveries_df = deliveries(
        spark,
        rows.flight_file(1, TEXT),
        rows.flight_file(2, TEXT, month=2),
        rows.flight_file(3, TEXT, name="renamed.csv"),
        rows.flight_file(4, TEXT + "!", hour=0),
    )
    statuses = collect_by_key(
        land_flight_files(store, redeliveries_df), "file_id", "status"
    )
    assert statuses == {
        1: "already_ingested",
        2: "landed_file_missing",
        3: "conflict",
        4: "conflict",
    }
    assert snapshot_files(store.root) == files_before


@pytest.mark.scenario
def test_supersede_lands_latest_valid_delivery_and_keeps_original(spark, store):
    land_flight_files(store, deliveries(spark, rows.flight_file(1, TEXT)))
    files_before = snapshot_files(store.root)

    deliveries_df = deliveries(
        spark,
        rows.flight_file(1, TEXT),
        rows.flight_file(2, TEXT + "!"),
        rows.flight_file(3, ""),
    )
    statuses = collect_by_key(
        land_flight_files(store, deliveries_df, Options(rerun=Rerun.SUPERSEDE)),
        "status",
        "file_id",
    )
    assert statuses == {"conflict": 1, "ingested": 2, "empty": None}
    (manifest,) = store.records(FLIGHT_BRONZE).collect()
    assert to_local_path(manifest.file_uri).read_bytes() == (TEXT + "!").encode()
    assert files_before.items() <= snapshot_files(store.root).items()


@pytest.mark.scenario
def test_restart_writes_only_missing_manifest(spark, store):
    airport_files_df = rows.make_df(
        spark,
        "airport_files",
        [rows.airport_file(1, rows.airport_csv([rows.airport()]))],
    )
    crash_before_records(land_airport_lists, store, airport_files_df)
    landed_files = snapshot_files(store.root)
    assert len(landed_files) == 1

    assert (
        land_airport_lists(store, airport_files_df, license_name="Test-1.0")
        .first()
        .status
        == "ingested"
    )
    manifest = store.records(AIRPORT_BRONZE).first()
    assert (manifest.row_count, manifest.column_count, manifest.license) == (
        1,
        14,
        "Test-1.0",
    )
    assert snapshot_files(to_local_path(manifest.file_uri).parent) == landed_files


def test_drop_folders_require_exactly_one_file_with_expected_row_count(
    spark, store, tmp_path
):
    source_files = {
        "2025-01/On time (1987 +%).csv": TEXT,
        "2025-01/readme.html": "",
        "2025-02/a.csv": TEXT,
        "2025-02/b.csv": TEXT,
        "2025-03/a.csv": "",
        "2025-04/a.zip": TEXT,
        "2025-05/a.csv": "Name\n",
        "archive/a.csv": TEXT,
    }
    for name, text in source_files.items():
        (tmp_path / "drop" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "drop" / name).write_bytes(text.encode())
    (tmp_path / "drop" / "2025-06").mkdir()

    files_df = list_drop_folders(
        spark, str(tmp_path / "drop"), feed_id=1, expected_rows=3
    )
    statuses = collect_by_key(
        land_flight_files(store, files_df), "report_month", "status"
    )
    assert statuses == {
        1: "ingested",
        2: "ambiguous",
        3: "empty",
        4: "missing",
        5: "row_count_mismatch",
        6: "missing",
    }
    (manifest,) = store.records(FLIGHT_BRONZE).collect()
    assert (to_local_path(manifest.file_uri).read_bytes(), manifest.sha256) == (
        TEXT.encode(),
        rows.sha256(TEXT),
    )

    filtered_df = list_drop_folders(
        spark, str(tmp_path / "drop"), feed_id=1, month=2, file_pattern="b*.csv"
    )
    assert collect_by_key(
        land_flight_files(store, filtered_df), "source_file_name", "status"
    ) == {"b.csv": "ingested"}


def test_source_modified_during_copy_raises_and_leaves_no_file(spark, tmp_path):
    source = tmp_path / "source.csv"
    target = tmp_path / "landed" / "final.csv"
    source.write_text("changed")
    copy_tasks = [(f"file:{target}", f"file:{source}", rows.sha256("original"))]
    with pytest.raises(PythonException, match="changed while it was being copied"):
        write_files(
            spark.createDataFrame(
                copy_tasks, "file_uri string, source_uri string, sha256 string"
            )
        )
    assert list(target.parent.iterdir()) == []
