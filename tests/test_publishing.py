"""Tests for how jobs skip, reject and rebuild data. Most set up a different state per month, then run the job once."""

import pytest

from skyledger.plans.airport_silver import validate_landed_airports
from skyledger.plans.flight_silver import (
    validate_flight_records,
    validate_landed_flights,
)
from skyledger.plans.gold import publish_analytics, publish_carrier_summary
from skyledger.plans.inspection import get_pipeline_progress, find_unused_folders
from skyledger.plans.landing import land_airport_lists, land_flight_files
from skyledger.plans.options import Options, Rerun
from skyledger.plans.stages import AIRPORT_SILVER, ENRICHED, FLIGHT_SILVER
from tests import rows
from tests.comparing import collect_by_key
from tests.faults import (
    LossyStore,
    fail_first_attempt,
    snapshot_files,
    delete_files,
    crash_before_records,
)

REBUILD = Options(rerun=Rerun.REBUILD)
SUPERSEDE = Options(rerun=Rerun.SUPERSEDE)


def months(spark, *month_numbers, **overrides):
    """Build a DataFrame with one delayed flight, one cancelled flight and one invalid row per month."""
    templates = [
        {"arr_delay": 20},
        {"dest": "CCC", "cancelled": 1, "cancellation_code": "A"},
        {"origin": None},
    ]
    flights = [
        rows.flight(month=month, **template | overrides)
        for month in month_numbers
        for template in templates
    ]
    return rows.make_df(spark, "flight_records", flights)


def make_airports_df(spark, *codes):
    return rows.make_df(
        spark, "airport_records", [rows.airport(code) for code in codes]
    )


def collect_outcomes(report_df, key="report_month"):
    return collect_by_key(
        report_df.selectExpr(key, "coalesce(problem, outcome) AS ending"), key, "ending"
    )


def count_rows_by_month(df):
    return collect_by_key(df.groupBy("report_month").count(), "report_month", "count")


def collect_unused_folders(store):
    return {
        (row.folder.split("/")[-2], row.state)
        for row in find_unused_folders(store, [FLIGHT_SILVER]).collect()
    }


@pytest.mark.scenario
def test_validation_skips_completed_reprocesses_unrecorded_and_rejects_inconsistent_months(
    spark, store
):
    validate_flight_records(store, months(spark, 1, 2, 3))
    crash_before_records(validate_flight_records, store, months(spark, 4))
    delete_files(store, "flight_silver/rejected_flights/*/report_month=2/*/*.parquet")
    files_before = snapshot_files(store.root)

    raw_df = months(spark, 1, 2, 4, 5, 6).union(months(spark, 3, source_sha256="other"))
    report_df = validate_flight_records(
        LossyStore(store, flights="report_month = 6 AND cancelled"), raw_df
    )
    assert collect_outcomes(report_df) == {
        1: "already_written",
        2: "data_missing",
        3: "other_source",
        4: "written",
        5: "written",
        6: "stored_count_mismatch",
    }
    assert count_rows_by_month(store.read(FLIGHT_SILVER, "flights")) == dict.fromkeys(
        [1, 2, 3, 4, 5], 2
    )
    assert files_before.items() <= snapshot_files(store.root).items()

    record = store.records(FLIGHT_SILVER).filter("report_month = 4").first()
    assert (record.input_rows, record.accepted_rows, record.cancelled_rows) == (3, 2, 1)
    assert record.rejection_reason_counts == {"missing_origin": 1}
    assert collect_unused_folders(store) == {
        ("report_month=4", "unrecorded"),
        ("report_month=6", "unrecorded"),
    }


@pytest.mark.scenario
def test_task_retries_do_not_drop_or_duplicate_rows(spark, store):
    files = [
        rows.flight_file(n, rows.flight_csv([rows.flight(month=n)]), month=n)
        for n in (1, 2)
    ]
    land_flight_files(
        store, fail_first_attempt(rows.make_df(spark, "flight_files", files))
    )
    assert collect_outcomes(validate_landed_flights(store)) == {
        1: "written",
        2: "written",
    }

    report_df = validate_flight_records(
        store, fail_first_attempt(months(spark, 3, 4).coalesce(2))
    )
    assert collect_outcomes(report_df) == {3: "written", 4: "written"}
    assert count_rows_by_month(store.read(FLIGHT_SILVER, "flights")) == {
        1: 1,
        2: 1,
        3: 2,
        4: 2,
    }
    assert count_rows_by_month(store.read(FLIGHT_SILVER, "rejected_flights")) == {
        3: 1,
        4: 1,
    }


@pytest.mark.scenario
def test_row_count_mismatch_writes_nothing(spark, store):
    report_df = validate_flight_records(
        store, months(spark, 1, 2), Options(year=2025, month=2), expected_rows=4
    )
    assert collect_outcomes(report_df) == {2: "row_count_mismatch"}
    assert not snapshot_files(store.root)


@pytest.mark.scenario
def test_month_over_rejection_threshold_does_not_supersede_valid_version(spark, store):
    strict_options = Options(rerun=Rerun.SUPERSEDE, max_rejected_share=0.5)
    assert collect_outcomes(
        validate_flight_records(store, months(spark, 1), strict_options)
    ) == {1: "written"}
    wrong_month_df = months(spark, 1, source_sha256="second", source_month=2)
    assert collect_outcomes(
        validate_flight_records(store, wrong_month_df, strict_options)
    ) == {1: "too_many_rejected"}
    assert count_rows_by_month(store.read(FLIGHT_SILVER, "flights")) == {1: 2}


@pytest.mark.scenario
def test_earlier_version_is_reinstated_without_rewriting_data(spark, store):
    validate_flight_records(store, months(spark, 1))
    validate_flight_records(
        store,
        months(spark, 1, source_sha256="second", reporting_airline="X2"),
        SUPERSEDE,
    )
    second_version_df = store.read(FLIGHT_SILVER, "flights")
    files_before = snapshot_files(store.path(FLIGHT_SILVER, "flights"))

    assert collect_outcomes(
        validate_flight_records(store, months(spark, 1), SUPERSEDE)
    ) == {1: "reinstated"}
    assert snapshot_files(store.path(FLIGHT_SILVER, "flights")) == files_before
    assert [
        flight.reporting_airline
        for flight in store.read(FLIGHT_SILVER, "flights").collect()
    ] == ["X1", "X1"]
    assert [flight.reporting_airline for flight in second_version_df.collect()] == [
        "X2",
        "X2",
    ]
    assert collect_unused_folders(store) == {("report_month=1", "superseded")}


@pytest.mark.scenario
def test_missing_flight_file_fails_only_its_own_feed(spark, store):
    csv_text = rows.flight_csv([rows.flight()])
    land_flight_files(
        store,
        rows.make_df(
            spark,
            "flight_files",
            [rows.flight_file(n, csv_text, feed_id=n) for n in (1, 2)],
        ),
    )
    delete_files(store, "flight_bronze/files/*/*/feed_id=2/*.csv")
    assert collect_outcomes(validate_landed_flights(store), "feed_id") == {
        1: "written",
        2: "landed_file_missing",
    }
    assert collect_outcomes(
        validate_landed_flights(store, Options(feed_id=1)), "feed_id"
    ) == {1: "already_written"}


@pytest.mark.scenario
def test_airport_list_must_match_manifest_and_have_unique_codes(spark, store):
    codes_by_feed = {1: ["AAA", "BBB", "aaa"], 2: ["AAA", " AAA"], 3: ["AAA"]}
    files = [
        rows.airport_file(n, rows.airport_csv(map(rows.airport, codes)), feed_id=n)
        for n, codes in codes_by_feed.items()
    ]
    land_airport_lists(store, rows.make_df(spark, "airport_files", files))
    delete_files(store, "airport_bronze/files/feed_id=3/*.csv")

    report_df = validate_landed_airports(store)
    assert collect_outcomes(report_df, "feed_id") == {
        1: "written",
        2: "duplicate_codes",
        3: "row_count_mismatch",
    }
    assert collect_by_key(
        store.read(AIRPORT_SILVER, "airports"), "iata", "feed_id"
    ) == {"AAA": 1, "BBB": 1}
    assert store.records(AIRPORT_SILVER).first().rejection_reason_counts == {
        "invalid_iata": 1
    }
    assert collect_outcomes(
        validate_landed_airports(store, Options(feed_id=1)), "feed_id"
    ) == {1: "already_written"}


@pytest.mark.parametrize(
    "settings", [{"month": 13}, {"delay_threshold_minutes": 0}, {"source_columns": 27}]
)
def test_invalid_options_raise_value_error(settings):
    with pytest.raises(ValueError, match="must be"):
        Options(**settings)
