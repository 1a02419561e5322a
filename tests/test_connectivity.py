"""Tests for airport connectivity over additive measures partitioned by month. The flights are synthetic."""

from skyledger.execution import materialize
from skyledger.operators.enrichment import enrich_with_airports
from skyledger.operators.measures import with_additive_measures
from skyledger.operators.summaries import airport_connectivity
from skyledger.operators.validation import accept_flights
from skyledger.schemas import AIRPORT_SCHEMA, PERIOD_SCHEMA, create_empty_df
from tests import rows


def test_counts_distinct_destinations_and_carriers_without_extra_shuffle(spark, capsys):
    dest_carrier_pairs = [
        ("BBB", "X1"),
        ("BBB", "X1"),
        ("BBB", "X2"),
        ("CCC", "X2"),
        ("ccc", "X1"),
    ]
    raw_df = rows.make_df(
        spark,
        "flight_records",
        [
            rows.flight(dest=dest, reporting_airline=carrier)
            for dest, carrier in dest_carrier_pairs
        ],
    )
    measures_df = materialize(
        with_additive_measures(
            enrich_with_airports(
                accept_flights(raw_df), create_empty_df(spark, AIRPORT_SCHEMA)
            )
        )
    )
    connectivity_df = airport_connectivity(measures_df.repartition(*PERIOD_SCHEMA))
    connectivity_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1

    counts_df = connectivity_df.select(
        "scheduled_departures", "unique_destinations", "unique_carriers"
    )
    assert counts_df.collect() == [(5, 3, 2)]
    assert {dtype for _, dtype in counts_df.dtypes} == {"bigint"}
