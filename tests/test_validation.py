"""Tests for each source validation rule in isolation. The invalid values are synthetic."""

from datetime import date

import pytest

from skyledger.operators import validation
from skyledger.operators.rejections import compute_rejection_metrics
from skyledger.schemas import (
    PERIOD_SCHEMA,
    SOURCE_FLIGHT_SCHEMA,
    SchemaError,
    require_types,
)
from tests import rows
from tests.awkward_tables import OUT_OF_GRAMMAR_VALUES
from tests.comparing import collect_by_key

INVALID_FLIGHT_CASES = {
    "invalid_year": {"source_year": "x"},
    "unexpected_year": {"source_year": 2024},
    "invalid_month": {"source_month": None},
    "unexpected_month": {"source_month": 13},
    "invalid_day_of_month": {"day_of_month": "7.0"},
    "invalid_day_of_week": {"day_of_week": ""},
    "invalid_flight_date": {"flight_date": "2025-02-30"},
    "missing_reporting_airline": {"reporting_airline": None},
    "missing_origin": {"origin": "  "},
    "missing_destination": {"dest": ""},
    "invalid_dot_id_reporting_airline": {"dot_id": 2**31},
    "invalid_flight_number_reporting_airline": {"flight_number": "12A"},
    "invalid_originairportid": {"origin_airport_id": "1e2"},
    "invalid_destairportid": {"dest_airport_id": None},
    "invalid_cancelled": {"cancelled": "true"},
    "invalid_diverted": {"diverted": 2},
    "invalid_depdelay": {"dep_delay": "late"},
    "invalid_depdel15": {"dep_del15": "\t"},
    "invalid_arrdelay": {"arr_delay": "1,5"},
    "invalid_arrdelayminutes": {"arr_delay_minutes": "-"},
    "invalid_arrdel15": {"arr_del15": "no"},
    "invalid_flights": {"flights": 0},
    "invalid_distance": {"distance": -1},
}

INVALID_AIRPORT_CASES = {
    "invalid_airport_id": {"airport_id": 0},
    "missing_name": {"airport_name": " "},
    "missing_iata": {"iata": None},
    "invalid_iata": {"iata": "aaa"},
    "missing_latitude": {"latitude": ""},
    "invalid_latitude": {"latitude": "north"},
    "latitude_out_of_range": {"latitude": "NaN"},
    "missing_longitude": {"longitude": None},
    "invalid_longitude": {"longitude": "20W"},
    "longitude_out_of_range": {"longitude": -180.01},
    "invalid_altitude": {"altitude": 12.5},
    "invalid_timezone": {"utc_offset": "UTC"},
    "invalid_type": {"facility_type": "station"},
}


def test_each_invalid_flight_fails_only_the_expected_rule(spark):
    assert list(INVALID_FLIGHT_CASES) == list(validation.FLIGHT_RULES)
    flights = [
        rows.flight(source_sha256=reason, **overrides)
        for reason, overrides in INVALID_FLIGHT_CASES.items()
    ]
    raw_df = rows.make_df(spark, "flight_records", flights)
    reasons = collect_by_key(
        validation.reject_flights(raw_df), "source_sha256", "rejection_reasons"
    )
    assert reasons == {reason: [reason] for reason in INVALID_FLIGHT_CASES}
    assert validation.accept_flights(raw_df).isEmpty()


def test_each_invalid_airport_fails_only_the_expected_rule(spark):
    assert list(INVALID_AIRPORT_CASES) == list(validation.AIRPORT_RULES)
    airports = [
        rows.airport(source_sha256=reason, **overrides)
        for reason, overrides in INVALID_AIRPORT_CASES.items()
    ]
    raw_df = rows.make_df(spark, "airport_records", airports)
    reasons = collect_by_key(
        validation.reject_airports(raw_df), "source_sha256", "rejection_reasons"
    )
    assert reasons == {reason: [reason] for reason in INVALID_AIRPORT_CASES}
    assert validation.accept_airports(raw_df).isEmpty()


def test_row_failing_multiple_rules_is_rejected_once_with_raw_values(spark):
    flight = rows.flight(distance="-1", flight_date="soon", source_year=" 2024")
    rejected_df = validation.reject_flights(
        rows.make_df(spark, "flight_records", [flight, rows.flight()])
    )
    reasons = ["unexpected_year", "invalid_flight_date", "invalid_distance"]
    assert [row.asDict() for row in rejected_df.collect()] == [
        flight | {"rejection_reasons": reasons}
    ]

    metrics = compute_rejection_metrics(rejected_df, PERIOD_SCHEMA).first()
    assert (metrics.rejected_rows, metrics.rejection_reason_counts) == (
        1,
        dict.fromkeys(reasons, 1),
    )


def test_flights_with_unusual_but_parseable_values_are_accepted(spark):
    raw_values = {
        "day_of_month": "99",
        "flight_date": "2024-2",
        "origin": " aaa",
        "dep_delay": " ",
        "cancelled": "1e0",
    }
    typed_values = {
        "day_of_month": 99,
        "flight_date": date(2024, 2, 1),
        "origin": " aaa",
        "dep_delay": None,
    }
    flights_df = rows.make_df(
        spark, "flight_records", [rows.flight(distance=0, **raw_values)]
    )
    assert validation.accept_flights(flights_df).select(
        *raw_values
    ).first().asDict() == typed_values | {"cancelled": True}


def test_airports_with_boundary_values_are_accepted_and_trimmed(spark):
    raw_values = {
        "iata": " POL ",
        "latitude": -90,
        "longitude": 180,
        "altitude": "",
        "facility_type": " AirPort",
    }
    airports_df = rows.make_df(spark, "airport_records", [rows.airport(**raw_values)])
    assert validation.accept_airports(airports_df).select(*raw_values).first() == (
        "POL",
        -90.0,
        180.0,
        None,
        "AirPort",
    )


def test_schema_errors_report_columns_before_any_job_starts(spark):
    raw_df = rows.make_df(spark, "flight_records", [])
    with pytest.raises(SchemaError, match="lack columns: dest, origin"):
        validation.accept_flights(raw_df.drop("origin", "dest"))
    with pytest.raises(SchemaError, match="repeat columns: origin"):
        validation.accept_flights(raw_df.select("*", "origin"))
    with pytest.raises(
        SchemaError, match="distance is string, not double; speed is absent"
    ):
        require_types(
            dict(raw_df.dtypes), {"distance": "double", "speed": "int"}, "Flights"
        )


def test_out_of_grammar_values_are_nulled_and_rejected_even_if_castable(spark):
    reason_by_column = {
        "dot_id": "invalid_dot_id_reporting_airline",
        "arr_delay": "invalid_arrdelay",
    }
    reason_by_column |= {
        name: f"invalid_{name}"
        for name in ("flight_date", "cancelled", "flights", "distance")
    }
    cases = [
        (name, text)
        for name in reason_by_column
        for text in OUT_OF_GRAMMAR_VALUES[SOURCE_FLIGHT_SCHEMA[name]]
    ]
    raw_df = rows.make_df(
        spark,
        "flight_records",
        [rows.flight(source_sha256=name, **{name: text}) for name, text in cases],
    )
    assert [
        row[row.source_sha256] for row in validation.cast_flights(raw_df).collect()
    ] == [None] * len(cases)
    rejections = [
        (row.source_sha256, row.rejection_reasons)
        for row in validation.reject_flights(raw_df).collect()
    ]
    assert sorted(rejections) == sorted(
        (name, [reason_by_column[name]]) for name, _ in cases
    )
    assert validation.accept_flights(raw_df).isEmpty()

    airports_df = rows.make_df(
        spark,
        "airport_records",
        [rows.airport(latitude="0x1p4", longitude="0x1p9", airport_id="\x011")],
    )
    expected_reasons = ["invalid_airport_id", "invalid_latitude", "invalid_longitude"]
    assert (
        validation.reject_airports(airports_df).first().rejection_reasons
        == expected_reasons
    )
    assert validation.accept_airports(airports_df).isEmpty()


def test_single_pass_classification_matches_separate_accept_and_reject(
    spark, table_folders
):
    raw_df = spark.read.parquet(f"{table_folders['awkward']}/flight_records.parquet")
    classified_df = validation.classify_flights(raw_df)
    accepted_df = classified_df.filter("NOT is_rejected").drop(
        "is_rejected", "rejected"
    )
    for actual_df, reference_fn in [
        (accepted_df, validation.accept_flights),
        (validation.get_quarantined_flights(classified_df), validation.reject_flights),
    ]:
        assert sorted(map(repr, actual_df.collect())) == sorted(
            map(repr, reference_fn(raw_df).collect())
        )
