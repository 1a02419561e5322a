"""Tests that evaluate the models on held-out months or against a reference solution."""

import numpy as np
import pandas as pd
import pytest

from skyledger.models.forecast import backtest_departure_delays
from skyledger.models.regression import fit_arrival_delay
from skyledger.models.risk import cancellation_risk, delay_risk
from skyledger.operators.measures import with_additive_measures
from skyledger.operators.validation import accept_flights
from skyledger.schemas import FLIGHT_KEY, PERIOD_SCHEMA
from tests import rows
from tests.comparing import collect_by_key, parametrize_query


def make_typed_flights_df(spark, flights):
    return accept_flights(rows.make_df(spark, "flight_records", flights))


def split(flights, held_out_months):
    months = flights.report_year * 12 + flights.report_month
    is_held_out = months.isin(sorted(months.unique())[-held_out_months:])
    return flights[~is_held_out], flights[is_held_out]


def area_under_curve(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def log_loss(labels, probabilities):
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def assert_scores_each_flight(predictions, flights, label_column, probability_column):
    columns = [*PERIOD_SCHEMA, *FLIGHT_KEY, label_column]
    assert (
        predictions.value_counts(columns).to_dict()
        == flights.value_counts(columns).to_dict()
    )
    assert predictions[probability_column].between(0, 1, inclusive="neither").all()


@parametrize_query("delay_risk_model", "sf0.01", "awkward")
def test_delay_risk_scores_every_held_out_flight_with_arrival_result(result, accepted):
    _, held_out = split(accepted, 6)
    assert_scores_each_flight(
        result.to_pandas(),
        held_out[held_out.has_arrival],
        "is_delayed",
        "delay_probability",
    )


@parametrize_query("delay_risk_model", "sf0.01", "sf0.1")
def test_delay_risk_outperforms_historical_rate_baseline(result, accepted):
    predictions, (train, _) = result.to_pandas(), split(accepted, 6)
    base_rate = train.is_delayed.sum() / train.has_arrival.sum()
    assert (
        area_under_curve(predictions.is_delayed, predictions.delay_probability) >= 0.58
    )
    assert log_loss(predictions.is_delayed, predictions.delay_probability) < log_loss(
        predictions.is_delayed, base_rate
    )


@parametrize_query("cancellation_risk_model", "sf0.01", "awkward")
def test_cancellation_risk_scores_every_held_out_flight(result, accepted):
    assert_scores_each_flight(
        result.to_pandas(),
        split(accepted, 6)[1],
        "cancelled",
        "cancellation_probability",
    )


@parametrize_query("cancellation_risk_model", "sf0.01", "sf0.1")
def test_cancellation_risk_meets_auc_and_calibration_thresholds(result):
    predictions = result.to_pandas()
    assert (
        area_under_curve(predictions.cancelled, predictions.cancellation_probability)
        >= 0.6
    )
    assert (
        0.5
        <= predictions.cancellation_probability.mean() / predictions.cancelled.mean()
        <= 2
    )


def test_delay_risk_learns_from_history_without_target_leakage(spark):
    train = [rows.flight(arr_delay=60), rows.flight(reporting_airline="X2")] * 300
    delays = {"X1": 0, "X2": 90, "unseen": 90, "also unseen": 0}
    held_out = [
        rows.flight(
            month=2,
            reporting_airline=carrier,
            arr_delay=minutes,
            dep_delay=minutes,
            crs_dep_time=None,
        )
        for carrier, minutes in delays.items()
    ]
    risk = collect_by_key(
        delay_risk(make_typed_flights_df(spark, train + held_out), scored_months=1),
        "reporting_airline",
        "delay_probability",
    )
    assert risk["X2"] < 0.3 < risk["unseen"] == risk["also unseen"] < 0.7 < risk["X1"]


def test_cancellation_risk_is_low_without_positive_labels_and_empty_without_training_data(
    spark,
):
    flights_df = make_typed_flights_df(
        spark, [rows.flight(), rows.flight(month=2, cancelled=1)]
    )
    assert (
        0
        < cancellation_risk(flights_df, scored_months=1)
        .first()
        .cancellation_probability
        < 0.01
    )
    assert cancellation_risk(flights_df, scored_months=2).isEmpty()


@parametrize_query("arrival_delay_regression", "sf0.01", "awkward")
def test_regression_matches_least_squares_fit(result, accepted):
    is_finite = np.isfinite(accepted[["dep_delay", "arr_delay", "distance"]]).all(
        axis=1
    )
    expected = {}
    for carrier, flights in accepted[is_finite & ~accepted.cancelled].groupby(
        "reporting_airline"
    ):
        if len(flights) >= 30:
            design_matrix = np.column_stack(
                [np.ones(len(flights)), flights.dep_delay, flights.distance]
            )
            coefficients = np.linalg.lstsq(
                design_matrix, flights.arr_delay, rcond=None
            )[0]
            rmse = np.sqrt(
                np.mean((design_matrix @ coefficients - flights.arr_delay) ** 2)
            )
            expected[carrier] = pytest.approx(
                [len(flights), *coefficients, rmse], rel=1e-7
            )
    assert {
        row.pop("reporting_airline"): list(row.values()) for row in result.to_pylist()
    } == expected


def test_rank_deficient_regression_returns_null(spark):
    distance_fns = {
        "constant": lambda n: 0.1,
        "collinear": lambda n: 100 + 0.3 * n,
        "free": lambda n: 100 + n % 7,
    }
    flights = [
        rows.flight(
            reporting_airline=carrier,
            dep_delay=n,
            arr_delay=2 * n,
            distance=distance_fn(n),
        )
        for carrier, distance_fn in distance_fns.items()
        for n in range(30)
    ]
    slopes = collect_by_key(
        fit_arrival_delay(make_typed_flights_df(spark, flights)),
        "reporting_airline",
        "dep_delay_slope",
    )
    assert slopes == {"constant": None, "collinear": None, "free": pytest.approx(2)}


@parametrize_query("airport_peer_groups", "sf0.01", "awkward")
def test_peer_profiles_cover_airports_meeting_minimum_sample_size(result, accepted):
    expected = {
        key: pytest.approx(
            (
                len(group),
                group.dest.nunique(),
                group.left_late.sum() / group.has_departure.sum(),
                group.cancelled.mean(),
            )
        )
        for key, group in accepted.groupby(["report_year", "origin"])
        if group.has_departure.sum() >= 30
    }
    assert {
        row[:2]: row[2:6] for row in result.to_pandas().itertuples(index=False)
    } == expected


@parametrize_query("airport_peer_groups", "sf0.01", "sf0.1")
def test_peer_groups_are_compact_and_ordered_by_departure_volume(result):
    profiles = result.to_pandas()
    features = profiles[
        ["unique_destinations", "departure_delay_rate", "departure_cancellation_rate"]
    ]
    features = features.assign(log_departures=np.log(profiles.scheduled_departures))
    standardized = (features - features.mean()) / features.std(ddof=0)
    centroids = standardized.groupby(profiles.peer_group).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    assert centroids.log_departures.is_monotonic_increasing

    squared_distances = (
        (standardized.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == profiles.peer_group).mean() >= 0.98
    assert (
        squared_distances[profiles.index, profiles.peer_group].sum()
        <= 0.55 * (standardized.to_numpy() ** 2).sum()
    )


@parametrize_query("airport_delay_forecast", "sf0.01", "awkward")
def test_forecast_covers_every_airport_with_history(result, accepted):
    train, held_out = (flights[flights.has_departure] for flights in split(accepted, 3))
    observed = (
        held_out[held_out.origin.isin(train.origin)]
        .groupby([*PERIOD_SCHEMA, "origin"])
        .left_late.agg(["size", "mean"])
    )
    forecasts = result.to_pandas().set_index(
        [*PERIOD_SCHEMA, "airport"], verify_integrity=True
    )
    assert forecasts.departure_result_flights.to_dict() == observed["size"].to_dict()
    assert forecasts.actual_rate.to_dict() == pytest.approx(observed["mean"].to_dict())
    assert forecasts.forecast_rate.between(0, 1).all()


@parametrize_query("airport_delay_forecast", "sf0.01", "sf0.1")
def test_forecast_error_is_within_tolerance_of_naive_and_mean_baselines(
    result, accepted
):
    forecasts, (train, _) = result.to_pandas(), split(accepted, 3)
    train = train[train.has_departure]
    last_rates = (
        train.groupby(["origin", *PERIOD_SCHEMA])
        .left_late.mean()
        .groupby("origin")
        .last()
    )

    def compute_weighted_mae(rates):
        return np.average(
            abs(rates - forecasts.actual_rate),
            weights=forecasts.departure_result_flights,
        )

    baselines = [
        forecasts.airport.map(last_rates),
        pd.Series(train.left_late.mean(), forecasts.index),
    ]
    assert compute_weighted_mae(forecasts.forecast_rate) <= 1.05 * min(
        map(compute_weighted_mae, baselines)
    )


def test_forecast_has_no_leakage_from_held_out_months(spark):
    def backtest(held_out_delay):
        flights = [
            rows.flight(dep_delay=30),
            *[rows.flight()] * 3,
            rows.flight(month=2, dep_delay=held_out_delay),
        ]
        (forecast,) = backtest_departure_delays(
            with_additive_measures(make_typed_flights_df(spark, flights)),
            held_out_months=1,
        ).collect()
        return forecast.actual_rate, forecast.forecast_rate

    assert [backtest(0), backtest(99)] == [
        (0, pytest.approx(0.25)),
        (1, pytest.approx(0.25)),
    ]
