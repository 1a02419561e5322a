"""Tests that the audits and analyses detect injected data quality issues and anomalies."""

from datetime import date

import pytest

from skyledger.operators import anomalies, comparisons, flight_audits
from skyledger.operators.measures import with_additive_measures
from skyledger.operators.validation import accept_flights
from tests import rows
from tests.comparing import collect_by_key


def make_typed_flights_df(spark, flights):
    return accept_flights(rows.make_df(spark, "flight_records", flights))


def test_missing_days_extend_to_leap_month_end_for_truncated_file(spark):
    flights = [rows.flight(2024, 2, day) for day in (1, 2, 2, 2, 5, 5)]
    flights.append(
        rows.flight(2024, 2, reporting_airline="X2", flight_date="2024-03-01")
    )
    gaps_df = flight_audits.find_missing_days(make_typed_flights_df(spark, flights))
    value_columns = ("last_missing_day", "reaches_month_end", "usual_daily_flights")
    assert collect_by_key(
        gaps_df, ["reporting_airline", "first_missing_day"], *value_columns
    ) == {
        ("X1", 3): (4, False, 2.0),
        ("X1", 6): (29, True, 2.0),
        ("X2", 1): (29, True, None),
    }


def test_drift_detects_newly_blank_column(spark):
    flights = [rows.flight(month=1), rows.flight(month=3, arr_delay=" ")] * 50
    drift_df = anomalies.blank_column_drift(
        rows.make_df(spark, "flight_records", flights)
    )
    scores = collect_by_key(
        drift_df.dropna(), ["report_month", "column_name"], "z_score"
    )
    assert scores == {(3, "arr_delay"): pytest.approx(10)}


def test_distinguishes_widespread_from_local_disruptions(spark):
    disrupted_days = {"AAA": (7, 20), "BBB": (7,), "CCC": ()}
    flights = [
        rows.flight(day=day, origin=origin, cancelled=int(day in days))
        for origin, days in disrupted_days.items()
        for day in range(1, 29)
    ]
    disruptions_df = anomalies.detect_disruption_days(
        with_additive_measures(make_typed_flights_df(spark, flights * 10))
    )
    widespread_date = date(2025, 1, 7)
    local_date = date(2025, 1, 20)
    assert collect_by_key(
        disruptions_df, ["airport", "flight_date"], "disrupted_airports"
    ) == {
        ("AAA", widespread_date): 2,
        ("BBB", widespread_date): 2,
        ("AAA", local_date): 1,
    }


def test_delay_rate_increase_is_all_mix_effect_when_carrier_rates_are_unchanged(spark):
    flight_counts = {
        (2024, "late"): 1,
        (2024, "punctual"): 3,
        (2025, "late"): 3,
        (2025, "new"): 1,
    }
    flights = [
        rows.flight(
            year, reporting_airline=carrier, arr_delay=30 if carrier == "late" else 0
        )
        for (year, carrier), count in flight_counts.items()
        for _ in range(count)
    ]
    effects_df = comparisons.decompose_delay_rate(
        with_additive_measures(make_typed_flights_df(spark, flights))
    )
    assert collect_by_key(
        effects_df, "reporting_airline", "rate_effect", "mix_effect"
    ) == {
        "late": (0, 0.5),
        "punctual": (0, 0),
        "new": (0, 0),
    }


def test_reissue_diff_reports_removed_corrected_and_added_records(spark):
    def make_flight(flight_number, **overrides):
        return rows.flight(flight_number=flight_number, **overrides)

    old = [
        make_flight(1),
        make_flight(2),
        make_flight(2),
        make_flight(3, arr_delay=None),
        make_flight(3),
    ]
    new = [
        make_flight(1, arr_delay="0"),
        make_flight(2),
        make_flight(3),
        make_flight(3, arr_delay=9, diverted=1),
        make_flight(4),
    ]
    diff_df = comparisons.diff_flights(
        make_typed_flights_df(spark, old), make_typed_flights_df(spark, new)
    )
    assert collect_by_key(
        diff_df,
        "flight_number",
        "change",
        "withdrawn_rows",
        "new_rows",
        "changed_fields",
    ) == {
        2: ("removed", 1, 0, None),
        3: ("corrected", 1, 1, "arr_delay,diverted"),
        4: ("added", 0, 1, None),
    }
