"""Tests that approximate aggregations stay within their error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.operators.sketches import (
    QUANTILES,
    build_connectivity_sketches,
    compute_delay_quantiles,
    estimate_yearly_connectivity,
)
from tests.comparing import parametrize_query


@parametrize_query("approx_delay_quantiles", "sf0.01", "awkward")
def test_quantiles_are_observed_delays_within_rank_error(result, accepted):
    groups = (
        accepted[accepted.has_arrival]
        .groupby(["report_year", "reporting_airline", "dest"])
        .arr_delay
    )
    # NumPy sorts NaN above all numbers, as Spark does.
    delays = {key: np.sort(group.to_numpy()) for key, group in groups}
    assert result.num_rows == len(delays)
    for row in result.to_pylist():
        sorted_delays = delays.pop(
            (row["report_year"], row["reporting_airline"], row["destination"])
        )
        assert row["arrival_result_flights"] == len(sorted_delays)
        for name, probability in QUANTILES.items():
            lower_rank, upper_rank = (
                np.searchsorted(sorted_delays, row[name], side)
                for side in ("left", "right")
            )
            assert lower_rank < upper_rank
            assert lower_rank <= (probability + 0.005) * len(sorted_delays) + 1
            assert upper_rank >= (probability - 0.005) * len(sorted_delays) - 1


@parametrize_query("approx_airport_connectivity", "sf0.01", "awkward")
def test_yearly_connectivity_approximates_exact_distinct_counts(result, accepted):
    expected = {
        key: (
            len(flights),
            flights.report_month.nunique(),
            pytest.approx(flights.dest.nunique(), rel=0.05, abs=2),
            pytest.approx(
                flights.groupby(["reporting_airline", "flight_number", "dest"]).ngroups,
                rel=0.05,
                abs=2,
            ),
        )
        for key, flights in accepted.groupby(["report_year", "origin"])
    }
    assert {
        row[:2]: row[2:] for row in result.to_pandas().itertuples(index=False)
    } == expected


def test_large_group_is_estimated_accurately_with_bounded_sketch_size(spark):
    row_count = 120_000
    flights_df = spark.range(row_count).selectExpr(
        "2025 AS report_year",
        "CAST(id % 12 + 1 AS int) AS report_month",
        "'X1' AS reporting_airline",
        "CAST(id DIV 2 AS int) AS flight_number",
        "'AAA' AS origin",
        "'BBB' AS dest",
        "false AS cancelled",
        "CAST(id AS double) AS arr_delay",
    )
    quantiles = compute_delay_quantiles(flights_df).first()
    assert [quantiles[name] / row_count for name in QUANTILES] == pytest.approx(
        list(QUANTILES.values()), abs=0.005
    )

    sketches_df = build_connectivity_sketches(flights_df)
    assert sketches_df.select(F.max(F.length("services"))).first()[0] < 20_000
    assert estimate_yearly_connectivity(
        sketches_df
    ).first().approx_services == pytest.approx(row_count / 2, rel=0.05)
