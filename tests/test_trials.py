"""Tests for dry runs, which validate source files in place. The files and their errors are synthetic."""

from skyledger.plans.trials import dry_run_airport_lists, dry_run_flight_files
from tests import rows
from tests.comparing import collect_by_key
from tests.faults import snapshot_files


def write(directory, file_contents):
    for file_name, text in file_contents.items():
        (directory / file_name).write_text(text)
    return str(directory)


def test_dry_run_reports_validation_status_per_flight_file(spark, tmp_path):
    flights = [rows.flight(), rows.flight(cancelled=1), rows.flight(distance=-1)]
    file_contents = {
        "good.csv": rows.flight_csv(flights),
        "header_only.csv": rows.flight_csv([]),
        "gap.csv": rows.flight_csv(flights) + "\n",
        "drifted.csv": rows.flight_csv(flights, ["Dest", *rows.VALID_HEADER[1:]]),
    }
    input_dir = write(tmp_path, file_contents)
    files_before = snapshot_files(input_dir)
    report_df = dry_run_flight_files(spark, input_dir, 2025, 1)
    assert collect_by_key(
        report_df,
        "file_name",
        "status",
        "accepted_rows",
        "rejection_reason_counts",
        "missing_columns",
    ) == {
        "good.csv": ("ok", 2, {"invalid_distance": 1}, []),
        "header_only.csv": ("ok", 0, None, []),
        "gap.csv": ("row_count_mismatch", 2, {"invalid_distance": 1}, []),
        "drifted.csv": ("duplicate_columns", 0, None, ["Year"]),
    }
    assert snapshot_files(input_dir) == files_before


def test_dry_run_reports_validation_status_per_airport_list(spark, tmp_path):
    valid_csv = rows.airport_csv(map(rows.airport, ["AAA", "BBB", "aaa"]))
    report_df = dry_run_airport_lists(
        spark,
        write(
            tmp_path,
            {"good": valid_csv, "twice": valid_csv * 2, "page": "<html></html>"},
        ),
    )
    assert collect_by_key(
        report_df, "file_name", "status", "accepted_rows", "distinct_iata_codes"
    ) == {
        "good": ("ok", 2, 2),
        "twice": ("duplicate_codes", 4, 2),
        "page": ("malformed", 0, 0),
    }
