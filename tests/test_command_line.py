"""End-to-end tests that load a store from drop folders and query it using only the CLI."""

import json
from collections import Counter
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest

from skyledger.cli import main
from skyledger.cli.arguments import build_parser
from skyledger.cli.settings import read_settings
from skyledger.plans.stages import STAGES
from tests import rows
from tests.faults import snapshot_files, to_local_path

JANUARY_FLIGHTS = [
    rows.flight(arr_delay=30),
    rows.flight(dest="ZZZ", cancelled=1, cancellation_code="B"),
    rows.flight(month=3),
]
FEBRUARY_FLIGHTS = [rows.flight(month=2, reporting_airline="X2")] * 3


class StoreArguments(NamedTuple):
    """CLI arguments that specify a store and its drop folder."""

    store: list[str]
    drop_folder: list[str]

    def drop(self, month, flights):
        path = to_local_path(self.drop_folder[1]) / month / "flights.csv"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(rows.flight_csv(flights))


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    """Build a store, processing January stage by stage and February with a single ``run`` command."""
    root = tmp_path_factory.mktemp("site")
    cli_args = StoreArguments(
        ["--store", str(root / "a store")], ["--drop-folder", str(root / "drop")]
    )
    (root / "airports.dat").write_text(
        rows.airport_csv([rows.airport("AAA"), rows.airport("BBB")])
    )
    cli_args.drop("2025-01", JANUARY_FLIGHTS)
    cli_args.drop("2025-02", FEBRUARY_FLIGHTS)

    source_args = [
        "--file",
        str(root / "airports.dat"),
        "--source-url",
        "https://lists.invalid/airports.dat",
    ]
    assert main(["ingest-airports", *cli_args.store, *source_args]) == 0
    assert main(["validate-airports", *cli_args.store]) == 0
    january_args = [*cli_args.store, "--year", "2025", "--month", "1"]
    assert (
        main(
            [
                "ingest-flights",
                *january_args,
                *cli_args.drop_folder,
                "--expected-rows",
                "3",
            ]
        )
        == 0
    )
    for stage in (
        "validate-flights",
        "enrich",
        "publish-carriers",
        "publish-analytics",
        "load-documents",
    ):
        assert main([stage, *january_args]) == 0
    assert main(["run", *cli_args.store, *cli_args.drop_folder]) == 0
    return cli_args


@pytest.fixture
def ask(spark, tmp_path_factory):
    """Provide a helper that runs a CLI command, checks its exit status and returns its output rows."""

    def run_command(*args, status=0):
        output_path = tmp_path_factory.mktemp("answer") / "rows"
        assert main([*args, "--output", str(output_path), "--format", "json"]) == status
        return read_json_lines(output_path)

    return run_command


def read_json_lines(folder):
    return [
        json.loads(line)
        for path in sorted(folder.glob("*.json"))
        for line in path.read_text().splitlines()
    ]


def test_dashboard_filters_apply_to_all_panels_except_trend_and_years(site, ask):
    panels = ask(
        "dashboard", *site.store, "--year", "2025", "--month", "1", "--airport", "BBB"
    )
    assert {(row["panel"], row["item"]): row["value"] for row in panels} == {
        ("kpis", "scheduled_flights"): 2,
        ("kpis", "arrival_delay_rate"): 1,
        ("kpis", "cancellation_rate"): 0.5,
        ("kpis", "average_arrival_delay_minutes"): 30,
        ("carriers", "X1"): 1,
        ("cancellations", "Weather (B)"): 1,
        ("airports", "BBB"): 1,
        ("routes", "AAA|BBB"): 1,
        ("trend", "2025-01"): 1,
        ("trend", "2025-02"): 0,
        ("years", "2025|Arrival delay"): 0.25,
        ("years", "2025|Cancellation"): 0.2,
    }


def test_dashboard_report_option_returns_all_columns(site, ask):
    (coverage,) = ask(
        "dashboard", *site.store, "--year", "2025", "--report", "coverage"
    )
    assert coverage == {
        "loaded_months": 2,
        "month_names": "Jan, Feb",
        "whole_year_view": True,
    }
    (route,) = ask("dashboard", *site.store, "--report", "routes")
    assert (
        route["destination"],
        route["origin_latitude"],
        route["scheduled_flights"],
    ) == ("BBB", 10.5, 4)


def test_filter_choices_cover_all_served_months(site, ask):
    values = {row["value"] for row in ask("choices", *site.store)}
    assert values == {
        "2025",
        "1",
        "2",
        "winter",
        "X1",
        "X2",
        "AAA",
        "BBB",
        "ZZZ",
        "AAA|BBB",
        "AAA|ZZZ",
    }


def test_find_omits_document_id_and_lineage(site, ask):
    (route,) = ask("find", "route_summary", *site.store, "--where", "report_month = 2")
    assert (route["origin_airport_name"], route["scheduled_flights"]) == (
        "AAA Field",
        3,
    )
    assert not {"document_id", "lineage"} & route.keys()


def test_exported_season_covers_both_months_with_lineage_from_latest_file(
    site, ask, tmp_path
):
    counts = {
        row["collection"]: row["documents"]
        for row in ask("export", *site.store, "--target", str(tmp_path))
    }
    assert (len(counts), counts["route_summary"], counts["cancellation_summary"]) == (
        9,
        3,
        1,
    )
    (winter,) = read_json_lines(tmp_path / "season_summary")
    assert (winter["included_months"], winter["scheduled_flights"]) == (2, 5)
    assert winter["_id"] == rows.sha256(
        '{"collection":"season_summary","keys":{"report_year":2025,"season":"winter"}}'
    )
    assert winter["lineage"]["flight_source_sha256"] == rows.sha256(
        rows.flight_csv(FEBRUARY_FLIGHTS)
    )


def test_store_is_complete_and_matches_run_records(site, ask):
    assert [month["serving"] for month in ask("status", *site.store)] == [
        "finished",
        "finished",
    ]
    checks = ask("verify", *site.store)
    assert all(check["passed"] for check in checks)
    assert {check["stage"] for check in checks} == STAGES.keys() - {
        "period_gold",
        "route_serving",
    }
    assert ask("unused", *site.store) == []


def test_quarantined_rows_and_run_record_are_queryable(site, ask):
    (rejected,) = ask("read", "rejected_flights", *site.store)
    assert (rejected["source_month"], rejected["rejection_reasons"]) == (
        "3",
        ["unexpected_month"],
    )
    (run_record,) = ask("records", "flight_silver", *site.store, "--month", "1")
    assert run_record["rejection_reason_counts"] == {"unexpected_month": 1}


def test_rerun_is_idempotent_and_reports_conflict_for_changed_file(site, ask):
    before = snapshot_files(site.store[1])
    site.drop("2025-02", FEBRUARY_FLIGHTS[1:])
    report = ask("run", *site.store, *site.drop_folder, status=1)
    failures = [
        (row["report_month"], row["problem"])
        for row in report
        if row["outcome"] != "already_written"
    ]
    assert failures == [(2, "conflict")]
    assert snapshot_files(site.store[1]) == before


def test_dry_run_reports_new_month_as_pending_in_every_stage(site, ask, tmp_path):
    before = snapshot_files(site.store[1])
    new_drop_args = StoreArguments(site.store, ["--drop-folder", str(tmp_path)])
    new_drop_args.drop("2025-04", [rows.flight(month=4)])
    report = ask(
        "run", *site.store, *new_drop_args.drop_folder, "--month", "4", "--dry-run"
    )
    assert Counter((row.get("report_month"), row["outcome"]) for row in report) == {
        (None, "already_written"): 1,
        (4, "pending"): 6,
    }
    assert snapshot_files(site.store[1]) == before


def test_stage_fails_without_completed_upstream_input(site, capsys):
    assert (
        main(["publish-carriers", *site.store, "--year", "2025", "--month", "3"]) == 1
    )
    assert "no finished input" in capsys.readouterr().err


def test_streaming_result_matches_batch_query(ask, table_folders, tmp_path):
    table_args = ["--tables", table_folders["sf0.001"]]
    streamed_rows = ask(
        "stream", "carrier_summary", *table_args, "--target", str(tmp_path)
    )
    assert streamed_rows
    assert sorted(map(json.dumps, streamed_rows)) == sorted(
        map(json.dumps, ask("query", "carrier_summary", *table_args))
    )


def test_ingests_multiple_feeds_with_different_column_counts_from_deliveries_table(
    ask, tmp_path
):
    headers = {1: rows.VALID_HEADER[:30], 2: rows.VALID_HEADER}
    files = [
        rows.flight_file(n, rows.flight_csv(JANUARY_FLIGHTS, header), feed_id=n)
        for n, header in headers.items()
    ]
    pq.write_table(
        rows.make_arrow_table("flight_files", files), tmp_path / "files.parquet"
    )
    store_args = ["--store", str(tmp_path / "store")]

    assert (
        len(
            ask(
                "ingest-flights",
                *store_args,
                "--deliveries",
                str(tmp_path / "files.parquet"),
            )
        )
        == 2
    )
    report = ask("validate-flights", *store_args, "--source-columns", "30", status=1)
    outcomes = {
        row["feed_id"]: row.get("problem") or row["accepted_rows"] for row in report
    }
    assert outcomes == {1: 2, 2: "wrong_column_count"}


def test_try_commands_validate_files_without_ingesting(ask, tmp_path):
    (tmp_path / "On time (1).csv").write_text(rows.flight_csv(JANUARY_FLIGHTS))
    (flight_report,) = ask(
        "try-flights",
        str(tmp_path / "On time (1).csv"),
        "--year",
        "2025",
        "--month",
        "1",
    )
    assert (
        flight_report["accepted_rows"],
        flight_report["rejection_reason_counts"],
    ) == (2, {"unexpected_month": 1})

    (tmp_path / "airports.dat").write_text(rows.airport_csv([rows.airport("AAA")] * 2))
    (airport_report,) = ask("try-airports", str(tmp_path / "airports.dat"), status=1)
    assert airport_report["status"] == "duplicate_codes"


def test_cli_options_override_defaults_from_settings():
    settings_path = Path(__file__).parent.parent / "docs" / "settings.example.toml"
    argv = ["run", "--settings", str(settings_path), "--delay-threshold", "30"]
    args = build_parser(read_settings(argv)).parse_args(argv)
    assert (args.store, args.source_columns, args.delay_threshold) == ("store", 110, 30)
    assert args.allow_repeated_codes is False
    assert (
        build_parser({"year": 2025, "month": 2})
        .parse_args(["status", "--store", "store"])
        .month
        == 2
    )


@pytest.mark.parametrize(
    "settings",
    [
        {"stor": "x"},
        {"delay-threshold": 0},
        {"month": 13},
        {"allow-repeated-codes": "no"},
    ],
    ids=str,
)
def test_error_message_names_invalid_setting(settings, capsys):
    with pytest.raises(SystemExit):
        build_parser(settings).parse_args(["enrich", "--store", "store"])
    assert next(iter(settings)) in capsys.readouterr().err.splitlines()[-1]


def test_backfill_reports_every_month_and_fails_if_any_is_not_served(
    site, ask, tmp_path
):
    (tmp_path / "2025-05").mkdir()
    report = ask("backfill", *site.store, "--drop-folder", str(tmp_path), status=1)
    assert {row["report_month"]: row["outcome"] for row in report} == {
        1: "served",
        2: "served",
        5: "not_landed",
    }


def test_consolidate_then_adopt_airports_and_publish_versions(site, ask, tmp_path):
    target_args = ["--store", str(tmp_path / "tidy")]
    january_args = ["--year", "2025", "--month", "1"]
    pruned_tables = [
        row["table_name"]
        for row in ask("consolidate", *site.store, "--target", target_args[1])
        if row["dropped_rows"]
    ]
    assert pruned_tables == ["season_summary"] * 2
    pq.write_table(
        rows.make_arrow_table("airport_records", [rows.airport("ZZZ")]),
        tmp_path / "revised.parquet",
    )
    report = ask(
        "adopt-airports",
        *target_args,
        *january_args,
        "--table",
        str(tmp_path / "revised.parquet"),
    )
    assert [row["outcome"] for row in report] == ["written"] * 5
    assert (
        len(
            ask(
                "publish-versions",
                *target_args,
                *january_args,
                "--target",
                str(tmp_path / "versions"),
            )
        )
        == 2 * 10
    )


def test_compact_merges_streaming_validation_output(ask, tmp_path):
    (tmp_path / "flight_records.parquet").mkdir()
    flights = rows.make_arrow_table(
        "flight_records", [rows.flight(), rows.flight(), rows.flight(origin=None)]
    )
    for part in range(2):
        pq.write_table(flights, tmp_path / "flight_records.parquet" / f"{part}.parquet")
    report = ask(
        "compact", "--tables", str(tmp_path), "--target", str(tmp_path / "live")
    )
    metrics = {
        row["dataset"]: (row["stored_rows"], row["files_before"], row["files_after"])
        for row in report
    }
    assert metrics == {"flights": (4, 2, 1), "rejected_flights": (2, 2, 1)}
